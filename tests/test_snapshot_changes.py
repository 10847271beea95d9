"""Tests for change detection between snapshots: small edits, skewed keys and shuffle counts."""

from datetime import datetime, timedelta

import pytest

from springshed.errors import PublishError
from springshed.plans.layers.changes import find_changed_keys, snapshot_changes
from springshed.plans.layers.snapshot import source_snapshot_extract
from springshed.sources.reader import open_source
from tests.support import to_sorted_tuples, write_tables
from tests.test_plans import get_initial_plan

NOON = datetime(2020, 5, 6, 12)


def test_detects_minimal_changes_and_ignores_row_order(spark, tmp_path):
    def make_project(cur_id: int, **values) -> dict:
        return {"cur_id": cur_id, **values}

    edits = [
        ({"proj_nm": "Same"}, {"proj_nm": "Same"}),
        ({"long_no": 5.0}, {"lat_no": 5.0}),
        ({"proj_nm": ""}, {}),
        ({"parties": [None]}, {"parties": []}),
        ({"parties": [{"frst_nm": "Lee"}]}, {"parties": [{"last_nm": "Lee"}]}),
        (
            {"timeline": (NOON, None)},
            {"timeline": (NOON + timedelta(microseconds=1), None)},
        ),
    ]
    old, new = (
        [make_project(n, **values) for n, values in enumerate(version)]
        for version in zip(*edits)
    )
    before = open_source(
        spark, write_tables(tmp_path / "old", projects=[*old, make_project(8)])
    )
    after = open_source(
        spark, write_tables(tmp_path / "new", projects=[make_project(9), *new[::-1]])
    )
    assert to_sorted_tuples(
        find_changed_keys(before, after, "projects").select("key", "change")
    ) == [
        *((key, "changed") for key in range(1, 6)),
        (8, "removed"),
        (9, "added"),
    ]


def test_buckets_are_compared_without_shuffle_when_skewed_keys_change(
    spark, tmp_path, target
):
    old_links = [(n, n) for n in range(200)] + [(7, n) for n in range(40)] + [(None, 1)]
    new_links = [
        *old_links[1:],
        (3, 3),
        (3, 3),
        (None, 2),
        *((9, n) for n in range(400)),
    ]
    for name, rows in (("old", old_links), ("new", new_links)):
        with pytest.raises(PublishError):
            snapshot_changes(spark, target)
        source = write_tables(tmp_path / name, proj_stations=rows)
        source_snapshot_extract(spark, source, target, buckets=8)
        skewed_keys = open_source(spark, target).bucketed("proj_stations").layout.heavy
        assert skewed_keys == {"old": (7,), "new": (9,)}[name]

    changes_df = snapshot_changes(spark, target, tables=["proj_stations"])
    assert to_sorted_tuples(changes_df.drop("table_name")) == [
        ("cur_id", None, 1, 2, "changed"),
        ("cur_id", 0, 1, 0, "removed"),
        ("cur_id", 3, 1, 3, "changed"),
        ("cur_id", 9, 1, 401, "changed"),
    ]
    # The only shuffle aggregates the sums for the null key and the two skewed keys.
    assert get_initial_plan(changes_df).count("Exchange hashpartitioning") == 1
