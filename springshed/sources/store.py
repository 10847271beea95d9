"""Atomic publishing of Parquet tables.

Spark's overwrite mode deletes the old rows before it writes the new ones. Here every refresh writes
a new folder instead, then commits it by creating an empty marker file::

    <target>/<dataset>/<release>/<table>/part-*.parquet
    <target>/<dataset>/_published/<release>

Published releases are immutable and never deleted, so concurrent readers are unaffected. A blocked
release gets its marker in ``_held`` instead, which readers ignore.
"""

import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from springshed.errors import PublishError, ReleaseBlockedError
from springshed.session import map_concurrently
from springshed.sources.files import Location, ManagedFolder
from springshed.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

PUBLISHED_MARKERS_DIR = "_published"
HELD_MARKERS_DIR = "_held"

# Run id prefix for incremental releases, which contain only the output of one micro-batch.
BATCH_RUN_PREFIX = "batch-"


def to_safe_folder_name(text: str) -> str:
    """Convert an arbitrary string from the data into a path-safe dataset name."""
    return f"{re.sub('[^a-z0-9_]', '', text)[:40]}_{sha256(text.encode()).hexdigest()[:16]}"


@dataclass(frozen=True)
class Release:
    """One version of a dataset: a folder of tables, named ``<number>-<run id>-<random>``."""

    folder: Location

    @property
    def number(self) -> int:
        return int(self.folder.name.partition("-")[0])

    @property
    def run_id(self) -> str:
        return self.folder.name.partition("-")[2].rpartition("-")[0]

    def tables(self) -> list[str]:
        return [name for name in self.folder.children() if not name.startswith("_")]

    def note(self, name: str, value: object) -> None:
        """Write a small JSON metadata file alongside the tables."""
        (self.folder / f"_{name}.json").create(json.dumps(value))

    def noted(self, name: str) -> Any:
        file = self.folder / f"_{name}.json"
        return json.loads(file.text()) if file.exists() else None

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        if not schema and (schema_json := self.noted(f"{table}_schema")):
            schema = StructType.fromJson(schema_json)
        reader = self.folder.spark.read
        return (reader.schema(schema) if schema else reader).parquet(
            (self.folder / table).path
        )

    def write(
        self,
        table: str,
        df: DataFrame,
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        writer = df.write.options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
            # Save the schema: partition folder names are untyped, and an empty table has no files
            # to infer it from.
            self.note(f"{table}_schema", df.schema.jsonValue())
        writer.parquet((self.folder / table).path)
        return self.read(table, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        spark = self.folder.spark
        written_dfs = map_concurrently(
            spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))


class Store:
    """A folder of single-writer datasets. Uses a scratch folder if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = Location(spark, path) if path else create_scratch_folder(spark)

    def releases(self, dataset: str) -> list[Release]:
        """Return the published releases of a dataset, oldest first."""
        folder = self.root / dataset
        return [
            Release(folder / name)
            for name in (folder / PUBLISHED_MARKERS_DIR).children()
        ]

    def held(self, dataset: str) -> list[Release]:
        """Return the blocked releases of a dataset. Each has a ``reason`` metadata entry."""
        folder = self.root / dataset
        return [
            Release(folder / name) for name in (folder / HELD_MARKERS_DIR).children()
        ]

    def current(self, dataset: str) -> Release | None:
        releases = self.releases(dataset)
        return releases[-1] if releases else None

    def require(self, dataset: str) -> Release:
        """Return the current release of a dataset, or raise PublishError if there is none."""
        release = self.current(dataset)
        if release is None:
            raise PublishError(f"{dataset} has not been published in {self.root.path}")
        return release

    def read(
        self,
        dataset: str,
        table: str | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read a table from the current release. ``table`` defaults to the dataset name."""
        release = self.require(dataset)
        if release.run_id.startswith(BATCH_RUN_PREFIX):
            raise PublishError(
                f"{dataset} is stored batch by batch; use StreamTable.read"
            )
        return release.read(table or dataset, schema)

    def is_from_run(self, dataset: str, run_id: str) -> bool:
        """Return whether the dataset's current release was published by the given run."""
        release = self.current(dataset)
        return release is not None and release.run_id == run_id

    @contextmanager
    def publish(self, dataset: str, run_id: str = "single") -> Iterator[Release]:
        """Yield an empty release and commit it as the current one if the block succeeds.

        If the block raises :class:`ReleaseBlockedError`, the release is retained but not
        published. On any other error it is deleted.
        """
        if not run_id.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a run id consists of letters, digits, - and _, unlike {run_id!r}"
            )
        release_number = self._next_number(dataset)
        staging_folder = ManagedFolder(
            self.root / dataset, f"{release_number:010d}-{run_id}"
        )
        try:
            yield Release(staging_folder)
            if self._next_number(dataset) != release_number:
                raise PublishError(f"another job published {dataset} in the meantime")
        except ReleaseBlockedError as error:
            Release(staging_folder).note("reason", str(error))
            (self.root / dataset / HELD_MARKERS_DIR / staging_folder.name).create()
            raise
        except Exception:
            staging_folder.discard()
            raise
        (self.root / dataset / PUBLISHED_MARKERS_DIR / staging_folder.name).create()
        log.info("published %s", staging_folder.path)

    def publish_all(
        self,
        run_name: str,
        writers: Mapping[str, Callable[[Release], object]],
        input_fingerprint: str,
        run_id: str | None = None,
    ) -> None:
        """Publish several datasets independently, then record completion under ``run_name``.

        ``input_fingerprint`` must cover everything the writers depend on. Datasets already
        published with the same run id and fingerprint are skipped. The default id changes only
        when a run completes, so a retry after an interruption or failure does only the remaining
        work.
        """
        run_id = run_id or f"{run_name}-{self._next_number(run_name)}"
        run_id += f"-{sha256(input_fingerprint.encode()).hexdigest()[:12]}"
        failures: dict[str, Exception] = {}

        def try_publish(dataset: str) -> None:
            try:
                with self.publish(dataset, run_id) as release:
                    writers[dataset](release)
            except Exception as error:
                log.exception("could not publish %s", dataset)
                failures[dataset] = error

        pending = [
            dataset for dataset in writers if not self.is_from_run(dataset, run_id)
        ]
        map_concurrently(self.spark, try_publish, pending)
        if failures:
            failed = sorted(failures)
            raise PublishError(
                f"{run_id} failed for {', '.join(failed)}"
            ) from failures[failed[0]]
        with self.publish(run_name, run_id):
            log.info("%s is complete", run_id)

    def _next_number(self, dataset: str) -> int:
        release = self.current(dataset)
        return release.number + 1 if release else 1
