"""Command-line interface: one subcommand per job, with the job's keyword parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from springshed.errors import SpringshedError
from springshed.jobs import JOBS, TARGET_JOBS, Job
from springshed.session import build_session
from springshed.sources.reader import CombinedSource, open_source
from springshed.sources.scratch import scratch_scope

log = logging.getLogger("springshed")

PREVIEW_ROWS = 20

# argparse settings by parameter type. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="springshed", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (JOBS | TARGET_JOBS).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    if job.__name__ in TARGET_JOBS:
        parser.add_argument("target", help="the folder that was published in")
    else:
        parser.add_argument(
            "source", help="a folder of Parquet tables, a snapshot or a JDBC URL"
        )
        parser.add_argument(
            "--district-tables", help="where the tables lie that the source lacks"
        )
    parser.add_argument(
        "--output", help="a new folder for the result; without it, show a preview"
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if (kwargs := _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)) is not None:
            help_text = (
                "the folder to publish in"
                if name == "target"
                else "default: %(default)s"
            )
            option = "--" + name.replace("_", "-")
            if parameter.default is parameter.empty:
                parser.add_argument(option, required=True, **kwargs)
            else:
                parser.add_argument(
                    option, default=parameter.default, help=help_text, **kwargs
                )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, write or preview its result, and clean up its scratch tables."""
    options = dict(vars(args))
    job = (JOBS | TARGET_JOBS)[options.pop("job")]
    output = options.pop("output")
    with scratch_scope():
        if district_tables := options.pop("district_tables", None):
            sources = (
                open_source(spark, uri) for uri in (options["source"], district_tables)
            )
            options["source"] = CombinedSource(*sources)
        result = job(spark, **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(PREVIEW_ROWS)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return 0 on success, or 1 if input validation or publishing fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        run(build_session(), args)
    except SpringshedError as error:
        log.error("%s: %s", args.job, error)
        return 1
    return 0
