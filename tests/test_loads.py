"""Test lineage catalog loads, the land migration and loads gated by integrity checks."""

import pytest
from pyspark.sql import functions as F

from springshed.errors import DataError, SchemaError
from springshed.plans.integrity.checks import key_violations, orphan_references
from springshed.plans.land import migration
from springshed.plans.lineage import catalog, reports
from springshed.sources.reader import open_source
from springshed.sources.store import Store
from tests.support import assert_matches_sql, read_rows, to_sorted_tuples, write_tables


def make_entry(entry_id: int, tier: str, column: str) -> dict:
    return {"id": entry_id, "tier": tier, "table_name": "bores", "column_name": column}


def test_incremental_load_adds_only_new_entries_and_links(spark, tmp_path, target):
    first_source = write_tables(
        tmp_path / "first",
        catalog_columns=[
            make_entry(1, "legacy", "depth"),
            make_entry(2, "legacy", "DEPTH"),
            make_entry(3, "hosted", "depth"),
            make_entry(4, "hosted", "ß" * 16),
            make_entry(5, "archive", "depth"),
        ],
        catalog_links=[
            (1, 3, "b"),
            (1, 3, "a"),
            (2, 3, None),
            (1, 99, None),
            (None, 3, None),
        ],
    )
    store = Store(spark, target)
    loaded_df = catalog.lineage_catalog_load(spark, first_source, target)
    assert to_sorted_tuples(loaded_df.select("id", "catalog_id").dropna()) == [
        (1, 1),
        (3, 2),
    ]
    release = store.current(catalog.CATALOG_DATASET)
    rejected_entries = to_sorted_tuples(
        release.read("refused_entries").select("id", "reason")
    )
    assert rejected_entries == [(2, "duplicate"), (4, "too long"), (5, "bad tier")]
    rejected_links = to_sorted_tuples(
        release.read("refused_links").select("from_id", "reason")
    )
    assert rejected_links == [
        (None, "null end"),
        (1, "unknown end"),
        (2, "refused end"),
    ]
    assert spark.table("catalog_hosted_derived_no_target").first().from_catalog_id == 2

    second_source = write_tables(
        tmp_path / "second",
        catalog_columns=[
            make_entry(1, "derived", "feet"),
            make_entry(2, "hosted", "Depth"),
            make_entry(3, "legacy", "depth"),
        ],
        catalog_links=[(2, 1, None), (3, 2, "again")],
    )
    loaded_df = catalog.lineage_catalog_load(spark, second_source, target)
    assert to_sorted_tuples(loaded_df.select("id", "catalog_id")) == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]
    release = store.current(catalog.CATALOG_DATASET)
    tier_dfs = [release.read(f"{tier}_columns") for tier in catalog.TIERS]
    entries_by_tier = [
        to_sorted_tuples(df.select("catalog_id", "column_name")) for df in tier_dfs
    ]
    assert entries_by_tier == [[(1, "DEPTH")], [(2, "DEPTH")], [(3, "FEET")]]
    assert to_sorted_tuples(release.read("links")) == [(1, 2, "a"), (2, 3, None)]
    for tier_pair, expected_link in [
        ("legacy_hosted", ("DEPTH", "DEPTH")),
        ("hosted_derived", ("DEPTH", "FEET")),
    ]:
        assert to_sorted_tuples(
            spark.sql(f"SELECT from_column, to_column FROM catalog_{tier_pair}_mapping")
        ) == [expected_link]
        assert all(
            spark.table(f"catalog_{tier_pair}_{suffix}").isEmpty()
            for suffix in ("no_target", "no_source")
        )


def test_rejects_caller_supplied_catalog_ids(spark, small, target):
    source = open_source(spark, small)
    entries_df = source.table("catalog_columns").withColumn("catalog_id", F.lit(7))
    with pytest.raises(SchemaError):
        catalog.load_catalog(
            Store(spark, target), entries_df, source.table("catalog_links")
        )


@pytest.mark.parametrize(
    "job, views",
    [
        (reports.lineage_mapping, ["legacy_to_hosted", "hosted_to_derived"]),
        (reports.lineage_no_target, ["legacy_no_target", "hosted_no_target"]),
        (reports.lineage_no_source, ["hosted_no_source", "derived_no_source"]),
    ],
)
def test_lineage_report_equals_union_of_its_views(spark, small, job, views):
    job(spark, small)
    first_df, second_df = (spark.table(f"lineage_{view}") for view in views)
    assert_matches_sql(first_df.unionByName(second_df), job, small)


def test_migration_is_idempotent_and_preserves_shapes(spark, small, target):
    for job in (migration.land_projects_migration,) * 2 + (
        migration.land_wma_assignment,
    ):
        job(spark, small, target)
    release = Store(spark, target).current(migration.LAYER_NAME)
    migrated_table = (
        release.read(migration.LAYER_NAME).orderBy("source_objectid").toArrow()
    )
    source_rows = sorted(
        read_rows(small, "land_projects"), key=lambda row: row["objectid"]
    )
    assert migrated_table["shape"].to_pylist() == [row["shape"] for row in source_rows]
    assert migrated_table["wma"].null_count == sum(
        not row["wma"] for row in source_rows
    )
    assert ("Units", "Acres") in to_sorted_tuples(release.read("value_lists"))
    for check in (migration.domain_violations, migration.subtype_violations):
        assert_matches_sql(release.read(check.__name__), check, small)


def test_attribute_only_field_map_preserves_ids_and_shapes(spark, small, target):
    migration.land_projects_migration(
        spark, small, target, field_map=[("name", "title")]
    )
    with pytest.raises(SchemaError, match="twice"):
        migration.land_projects_migration(
            spark, small, target, field_map=[("name", "Shape")]
        )
    assert Store(spark, target).read(migration.LAYER_NAME).columns == [
        "source_objectid",
        "title",
        "shape",
    ]


def test_backfilled_wmas_survive_migration_and_are_not_treated_as_recorded(
    spark, small, target
):
    migration.land_projects_migration(spark, small, target)
    assignments_df = migration.land_wma_assignment(spark, small, target)
    assert not assignments_df.filter(
        "wma IS NOT NULL AND basis != 'recorded'"
    ).isEmpty()
    migration.land_projects_migration(spark, small, target)
    release = Store(spark, target).require(migration.ASSIGNED_LAYER_NAME)
    backfilled_df = release.read(migration.ASSIGNED_LAYER_NAME).select(
        "source_objectid", "wma"
    )
    assert to_sorted_tuples(backfilled_df) == to_sorted_tuples(
        assignments_df.select("objectid", "wma")
    )
    assert to_sorted_tuples(release.read("assignments")) == to_sorted_tuples(
        assignments_df
    )
    assert to_sorted_tuples(
        migration.land_wma_assignment(spark, small, target)
    ) == to_sorted_tuples(assignments_df)


@pytest.mark.parametrize(
    "check, dataset",
    [(key_violations, "key_checked"), (orphan_references, "reference_checked")],
)
def test_load_leaves_target_unchanged_on_integrity_violations(
    spark, rough, tmp_path, target, check, dataset
):
    check(spark, write_tables(tmp_path / "sound", well_inv=[{"inv_id": 1}]), target)
    with pytest.raises(DataError):
        check(spark, rough, target)
    assert to_sorted_tuples(
        Store(spark, target).read(dataset, "well_inv").select("inv_id")
    ) == [(1,)]
