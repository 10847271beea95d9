"""Test history tables against a pure-Python reference that replays releases in order."""

import random
from collections import Counter

import pytest

from springshed.cli import main
from springshed.errors import DataError, SchemaError
from springshed.plans.layers.archive import HistoryTable, RowSetHistoryTable
from springshed.sources.store import Store
from tests.support import make_df, to_sorted_tuples

ROW_SCHEMA = "release int, id int, a int, b string"


def expected_versions(rows: list[tuple], releases: list[int]) -> list[tuple]:
    versions = []
    for record_id in sorted({row[1] for row in rows}):
        record_versions, previous = [], []
        for release in releases:
            current = [row[2:] for row in rows if row[:2] == (release, record_id)]
            if current != previous and previous:
                record_versions[-1][5:7] = release, "update" if current else "delete"
            if current != previous and current:
                field_values = (
                    zip("ab", record_versions[-1][1:3], current[0])
                    if record_versions
                    else None
                )
                changed_fields = field_values and ",".join(
                    name for name, old, new in field_values if old != new
                )
                record_versions.append(
                    [
                        record_id,
                        *current[0],
                        len(record_versions) + 1,
                        release,
                        None,
                        None,
                        changed_fields,
                    ]
                )
            previous = current
        versions += map(tuple, record_versions)
    return versions


def test_incremental_loads_record_all_versions_and_support_as_of_reads(spark, target):
    rng = random.Random(4)
    releases = [1, 2, 4, 5, 7, 8, 9]
    rows = [
        row
        for release in releases
        for record_id in range(60 if release != 7 else 0)
        for row in [(release, record_id, rng.choice([1, 1, None]), rng.choice("xxxy"))]
        * rng.choice([0, 1, 1, 1, 1, 2])
    ]
    history = HistoryTable(Store(spark, target), "things", ["id"])
    input_df = make_df(spark, ROW_SCHEMA, rows)
    for batch in (releases[:2], releases[:3], releases, releases):
        history.add(input_df, batch)
    assert (
        history.releases() == releases
        and history.store.require(history.dataset).number == 3
    )
    versions_df = history.versions().orderBy("id", "version_no")
    actual_df = versions_df.selectExpr(
        *versions_df.columns[:7], "array_join(changes.field, ',')"
    )
    assert actual_df.collect() == expected_versions(rows, releases)
    for requested_release, expected_release in [
        (0, 0),
        (1, 1),
        (3, 2),
        (4, 4),
        (7, 7),
        (99, 9),
    ]:
        expected_df = input_df.filter(f"release = {expected_release}").drop("release")
        assert to_sorted_tuples(history.as_of(requested_release)) == to_sorted_tuples(
            expected_df
        )

    with pytest.raises(DataError, match="too late"):
        history.add(input_df, [3])
    with pytest.raises(SchemaError):
        history.add(input_df.drop("b"), [10])
    with pytest.raises(DataError, match="agree in id"):
        history.add(
            make_df(spark, ROW_SCHEMA, [(10, 1, 1, "x"), (10, 1, 2, "x")]), [10]
        )
    assert history.releases() == releases


def test_published_layer_is_archived_without_object_ids(spark, target):
    store = Store(spark, target)
    history = HistoryTable(store, "gauges", ["tag"])
    for object_id, x in enumerate([1.0, 1.0, 2.5]):
        schema = "objectid int, tag string, shape struct<x: double>"
        with store.publish("gauges") as release:
            release.write(
                "gauges", make_df(spark, schema, [(object_id, "A", {"x": x})])
            )
    assert main(["archive_layer", target, "--layer", "gauges", "--key", "tag"]) == 0
    history.catch_up()
    assert to_sorted_tuples(history.changes()) == [("A", 3, "shape", "{1.0}", "{2.5}")]
    assert len(store.releases(history.dataset)) == 1


def expected_row_sets(rows: list[tuple], releases: list[int]) -> tuple[set, set]:
    """Return the expected versions and changes, treating each record as a multiset of rows."""
    versions, changes = set(), set()
    for record_id in {row[1] for row in rows}:
        record_versions, previous, last_counts = [], Counter(), None
        for release in releases:
            current = Counter(
                row[2:] for row in rows if row[:2] == (release, record_id)
            )
            if current != previous and previous:
                record_versions[-1][3:5] = release, "update" if current else "delete"
            if current != previous and current:
                string_rows = ((a and str(a), b) for a, b in current.elements())
                value_counts = Counter(
                    pair for row in string_rows for pair in zip("ab", row)
                )
                deltas = (
                    {
                        pair: value_counts[pair] - last_counts[pair]
                        for pair in value_counts + last_counts
                    }
                    if last_counts
                    else {}
                )
                new_changes = {
                    (record_id, release, *pair, delta)
                    for pair, delta in deltas.items()
                    if delta
                }
                changed_fields = (
                    ",".join(sorted({change[2] for change in new_changes}))
                    if last_counts
                    else None
                )
                record_versions.append(
                    [
                        record_id,
                        len(record_versions) + 1,
                        release,
                        None,
                        None,
                        current.total(),
                        changed_fields,
                    ]
                )
                changes, last_counts = changes | new_changes, value_counts
            previous = current
        versions |= set(map(tuple, record_versions))
    return versions, changes


def test_multi_row_records_are_versioned_as_a_unit(spark, target):
    rng, releases = random.Random(5), [1, 2, 4, 5, 8]
    row_sets = [
        [],
        [(1, "x"), (2, "y")],
        [(1, "y"), (2, "x")],
        [(1, "x"), (1, "x"), (None, "y")],
    ]
    rows = [
        (release, record_id, *row)
        for release in releases
        for record_id in [None, *range(60)]
        for row in rng.choice(row_sets)
    ]
    store = Store(spark, target)
    input_df = make_df(spark, ROW_SCHEMA, rows)
    history = RowSetHistoryTable(store, "things", ["id"])
    for batch in (releases[:2], releases, releases):
        history.add(input_df, batch)
    versions, changes = expected_row_sets(rows, releases)
    columns = history.versions().columns[:-1]
    actual_df = history.versions().selectExpr(
        *columns, "array_join(changed_fields, ',')"
    )
    assert Counter(to_sorted_tuples(actual_df)) == Counter(versions) and "" in {
        v[-1] for v in versions
    }
    assert Counter(to_sorted_tuples(history.changes())) == Counter(changes)
    assert to_sorted_tuples(history.as_of(6)) == to_sorted_tuples(
        input_df.filter("release = 5").drop("release")
    )
    for incompatible_table in (
        HistoryTable(store, "things", ["id"]),
        RowSetHistoryTable(store, "things", ["a"]),
    ):
        with pytest.raises(SchemaError, match="is kept as"):
            incompatible_table.add(input_df, [9])
