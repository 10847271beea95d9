"""Tests for the command-line interface."""

from datetime import date

from springshed import cli
from springshed.plans.spatial.basins import basin_permit_summary
from springshed.sources.store import Store
from tests.support import assert_matches_sql


def test_job_parameters_become_options():
    parse = cli.build_parser().parse_args
    args = parse(
        "all_layers_refresh in --target out --refreshes erp_site --strict".split()
    )
    assert (args.target, args.refreshes) == ("out", ["erp_site"])
    assert args.strict and not args.old_rules
    assert parse(["compliance_backlog", "in", "--as-of", "2020-02-03"]).as_of == date(
        2020, 2, 3
    )


def test_writes_output_before_scratch_table_cleanup(spark, small, target):
    assert cli.main(["basin_permit_summary", small, "--output", target]) == 0
    assert_matches_sql(spark.read.parquet(target), basin_permit_summary, small)


def test_refresh_validation_failure_returns_nonzero_exit_code(
    spark, rough, target, caplog
):
    assert (
        cli.main(["well_inventory_refresh", rough, "--target", target, "--strict"]) == 1
    )
    assert "wider than its field" in caplog.text
    assert Store(spark, target).current("well_inventory") is None
