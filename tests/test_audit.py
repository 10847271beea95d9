"""Test the stored audit table and the datasets derived from it."""

import pytest
from pyspark.sql import functions as F

from springshed.errors import DataError
from springshed.operators.integrity import append_attributes
from springshed.plans.audit import diagnostics
from springshed.plans.layers.all_layers import all_layers_refresh
from springshed.plans.layers.erp_sites import erp_sites_refresh
from springshed.plans.layers.search import find_by_key, find_in_window, read_index
from springshed.plans.layers.well_permits import well_permits_refresh
from springshed.plans.spatial.basins import basin_sites
from springshed.sources.store import Store
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    make_df,
    count_scanned_rows,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def audited(spark, medium, tmp_path_factory) -> Store:
    target = str(tmp_path_factory.mktemp("audit"))
    diagnostics.well_permit_diagnostics(spark, medium, target)
    return Store(spark, target)


def test_each_view_has_at_most_one_point_and_all_scalar_columns(spark, audited, empty):
    points_df = diagnostics.diagnostic_shape_views(spark, empty, audited.root.path)
    assert to_sorted_tuples(
        points_df.groupBy("row_id", "stn_id").count().select("count").distinct()
    ) == [(3,)]
    scalar_dtypes = spark.table("well_permit_audit_attributes").dtypes
    assert len(scalar_dtypes) == 73 and not any(
        "struct" in dtype for _, dtype in scalar_dtypes
    )
    for name in ("new", "old", "salvage"):
        view_df = spark.table(f"well_permit_audit_{name}")
        assert (
            "shape" in view_df.columns and view_df.drop("shape").dtypes == scalar_dtypes
        )


def test_movement_lines_and_export_share_stored_audit_ids(spark, audited, empty):
    diagnostics.movement_lines_layer(spark, empty, audited.root.path)
    diagnostics.diagnostic_attribute_export(spark, empty, audited.root.path)
    lines_df = audited.read(diagnostics.MOVEMENT_LINES_DATASET)
    export_df = audited.read(diagnostics.EXPORT_DATASET)
    assert to_sorted_tuples(lines_df.selectExpr("size(shape)").distinct()) == [(2,)]
    assert to_sorted_tuples(lines_df.drop("shape")) == to_sorted_tuples(
        export_df.filter("diag_status_move = 'Moved'")
    )


def test_old_rules_never_salvage_utm(spark, audited, medium):
    def count_by_salvage_code(audit_df) -> dict:
        return dict(audit_df.groupBy("diag_coord_code_salvage").count().collect())

    expected = count_by_salvage_code(audited.read(diagnostics.AUDIT_LAYER.name))
    expected["Invalid"] += expected.pop("UTM")
    assert (
        count_by_salvage_code(
            diagnostics.well_permit_diagnostics(spark, medium, old_rules=True)
        )
        == expected
    )


def test_append_attributes_rejects_duplicate_keys(spark):
    with pytest.raises(DataError, match="repeated"):
        append_attributes(
            spark.range(2), make_df(spark, "id bigint", [(1,), (1,)]), "id"
        )


def test_basin_view_reads_published_sites(spark, small, target):
    ids_df = erp_sites_refresh(spark, small, target).select("objectid", "site_id")
    basin_sites(spark, small, target)
    assert Store(spark, target).current("erp_site").number == 1
    assert_matches_sql(spark.table("basin_sites").drop("shape"), basin_sites, small)
    assert to_sorted_tuples(
        spark.sql("SELECT DISTINCT shape.x = longitude FROM basin_sites")
    ) == [(True,)]
    assert spark.table("basin_sites").select(ids_df.columns).subtract(ids_df).isEmpty()


def test_basin_view_ignores_placeholder_site_layer(spark, small, target):
    all_layers_refresh(spark, small, target, refreshes=["well_inventory"])
    assert_matches_sql(basin_sites(spark, small, target), basin_sites, small)
    assert not Store(spark, target).read("erp_site", "erp_site_62_330").isEmpty()


def test_searches_scan_small_fraction_of_audit_table_and_index(spark, target):
    diagnostics.well_permit_diagnostics(spark, get_data_folder("sf0.1"), target)
    layer = diagnostics.AUDIT_LAYER
    release = Store(spark, target).current(diagnostics.AUDIT_LAYER.name)
    audit_df = release.read(layer.name)
    index_df = read_index(release, layer)
    for field in layer.indexed:
        value = audit_df.dropna(subset=field).orderBy(F.xxhash64(field)).first()[field]
        if isinstance(value, str):
            result_df, index_matches = (
                find_by_key(release, layer, field, value),
                F.col("text") == value,
            )
        else:
            result_df = find_in_window(
                release, layer, field, (value.x, value.y, value.x, value.y)
            )
            index_matches = (F.col("x") == value.x) & (F.col("y") == value.y)
        index_matches = index_df.filter((F.col("field") == field) & index_matches)
        expected = [
            row.row_id
            for row in audit_df.select("row_id", field).collect()
            if row[1] == value
        ]
        assert sorted(row.row_id for row in result_df.collect()) == sorted(expected)
        assert (
            count_scanned_rows(result_df) < audit_df.count() / 5
            and count_scanned_rows(index_matches) < index_df.count() / 10
        )
