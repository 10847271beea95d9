"""Test the persisted outputs and failure handling of layer refreshes."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from springshed.errors import DataError, PublishError, SchemaError
from springshed.jobs import equivalent_sql
from springshed.operators.conform import Layer
from springshed.plans.layers import layouts, legacy_layers, maintenance
from springshed.plans.layers.all_layers import (
    all_layers_refresh,
    count_layer_records,
    layer_width_forecast,
    register_layer_views,
)
from springshed.plans.layers.comparison import compare_releases
from springshed.plans.layers.directory import well_tag_directory
from springshed.plans.layers.erp_sites import (
    erp_site_subsets_refresh,
    erp_sites_refresh,
)
from springshed.plans.layers.publishing import write_layer
from springshed.plans.layers.reg_stations import reg_stations_refresh
from springshed.plans.layers.search import find_by_key
from springshed.plans.layers.specs import WELL_INVENTORY
from springshed.plans.layers.well_inventory import (
    CONFORMED_DATASET,
    well_inventory_conform,
    well_inventory_refresh,
)
from springshed.plans.layers.well_permits import well_permits_refresh
from springshed.sources.schemas import SCHEMAS
from springshed.sources.store import Store
from tests import examples
from tests.examples import X, Y, utm_coords, links, with_sequential_ids, make_permit
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_data_folder,
    read_rows,
    count_scanned_rows,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

CODES = [
    {"tp_id": 1, "tp_dsc": "40A-4", "alias_tp_dsc": "Forestry Authorization"},
    {"tp_id": 2, "tp_dsc": "UTM"},
]


@pytest.fixture
def one_project(tmp_path) -> str:
    """Write a project with two parties, three items and UTM, untagged degree and untagged DMS sites."""
    project = {
        "cur_id": 1,
        "fac_rule_id": 1,
        "full_app_no": "IND-073-123456789-1",
        "parties": [{"last_nm": "One"}, {"last_nm": "Two"}, {"last_nm": "Two"}],
    }
    sites = [
        {
            "site_id": 1,
            "cur_id": 1,
            "crdnt_cd": 2,
            "long_no": 600000.0,
            "lat_no": 3400000.0,
        },
        {"site_id": 2, "cur_id": 1, "long_no": -84.28, "lat_no": 30.44},
        {"site_id": 3, "cur_id": 1, "long_no": 872511.0, "lat_no": 302317.0},
    ]
    items = [{"cmplnc_item_id": item_id, "cur_id": 1} for item_id in (1, 2, 3, 3)]
    tables = {
        "code_dict": CODES,
        "projects": [project],
        "proj_sites": sites,
        "cmplnc_items": items,
    }
    return write_tables(tmp_path / "source", **tables)


def test_site_layers_are_published_atomically(spark, one_project, target):
    store = Store(spark, target)
    subsets_df = erp_site_subsets_refresh(spark, one_project, target)
    assert dict(subsets_df.groupBy("layer").count().collect()) == {
        "40a_4": 9,
        "forestry": 9,
    }
    master_df = store.read("erp_site")
    assert dict(master_df.groupBy("shape.srid").count().collect()) == {
        26916: 12,
        None: 6,
    }
    width_report_df = (
        store.read("erp_site", "erp_site_too_wide").drop("objectid").distinct()
    )
    assert to_sorted_tuples(width_report_df) == [
        ("official_permit_number", "123456789", 9, 8)
    ]

    with pytest.raises(DataError, match="wider"):
        erp_site_subsets_refresh(spark, one_project, target, strict=True)
    assert store.current("erp_site").number == 1

    erp_sites_refresh(spark, one_project, target, old_rules=True)
    for layer in ("erp_site", "erp_site_forestry"):
        assert to_sorted_tuples(
            store.read("erp_site", layer).select("site_id").distinct()
        ) == [(3,)]


def test_sites_without_geometry_are_deduplicated_by_coordinates_only(spark, tmp_path):
    site = {"site_id": 1, "cur_id": 1, "crdnt_cd": 2, "long_no": 0.0, "lat_no": 0.0}
    sites = [site, site | {"crdnt_cd": None}, site | {"lat_no": 1.0}]
    projects = [{"cur_id": 1, "fac_rule_id": 1}]
    folder = write_tables(
        tmp_path, code_dict=CODES, projects=projects, proj_sites=sites
    )
    assert erp_sites_refresh(spark, folder).count() == 2


def test_restart_skips_completed_refreshes_unless_source_changed(
    spark, one_project, target
):
    store = Store(spark, target)
    refreshes = ["erp_site", "well_inventory"]

    def get_inventory_release_after_failure() -> int:
        with pytest.raises(PublishError, match="failed for erp_site$"):
            all_layers_refresh(
                spark, one_project, target, refreshes=refreshes, strict=True
            )
        return store.current("well_inventory").number

    assert (
        get_inventory_release_after_failure()
        == get_inventory_release_after_failure()
        == 2
    )
    new_inventory = make_arrow_table(SCHEMAS["well_inv"], [{"inv_id": 1}])
    pq.write_table(new_inventory, f"{one_project}/well_inv.parquet")
    assert get_inventory_release_after_failure() == 3
    assert store.read("well_inventory").count() == 1


def test_missing_layers_are_created_alongside_existing_layers(
    spark, one_project, target
):
    erp_sites_refresh(spark, one_project, target)
    counts = to_sorted_tuples(
        all_layers_refresh(spark, one_project, target, refreshes=[])
    )
    expected_nonempty = [
        ("erp_site", 18, 12, 18),
        ("erp_site_40a_4", 9, 6, 9),
        ("erp_site_forestry", 9, 6, 9),
    ]
    assert (
        len(counts) == 8
        and [row for row in counts if any(row[1:])] == expected_nonempty
    )
    register_layer_views(Store(spark, target))
    assert to_sorted_tuples(spark.sql("SELECT count(shape) FROM erp_site")) == [(12,)]


def test_invalid_source_writes_nothing(spark, tmp_path, target):
    with pytest.raises(SchemaError):
        all_layers_refresh(spark, str(tmp_path), target)
    assert not Path(target).exists()


def test_valid_and_quarantined_counts_sum_to_input_count(spark, rough, target):
    well_inventory_conform(spark, rough, target)
    release = Store(spark, target).current(CONFORMED_DATASET)
    valid_df = release.read(WELL_INVENTORY.name)
    quarantine_df = release.read("quarantine")
    inventory = read_rows(rough, "well_inv")
    assert valid_df.columns == ["objectid", *WELL_INVENTORY.fields]
    assert quarantine_df.columns == list(inventory[0])
    assert 0 < quarantine_df.count() == len(inventory) - valid_df.count()


@pytest.mark.parametrize("key", ["inv_id", "state_id"])
def test_key_lookup_uses_data_skipping(spark, target, key):
    folder = get_data_folder("sf0.1")
    values = [well[key] for well in read_rows(folder, "well_inv")]
    lookup_value = next(filter(None, values[len(values) // 2 :]))
    layouts.well_lookup_layout(spark, folder, target, key=key)
    matches_df = layouts.look_up_inventory(spark, target, key, lookup_value)
    assert matches_df.count() == values.count(lookup_value)
    assert count_scanned_rows(matches_df) < len(values) / 10


def test_published_inventory_and_tag_directory_lookups_use_data_skipping(spark, target):
    directory_df = well_tag_directory(spark, get_data_folder("sf0.1"), target)
    tag_df = directory_df.filter(F.col("fluwid") == directory_df.first().fluwid)
    assert 0 < count_scanned_rows(tag_df) < directory_df.count() / 10

    release = Store(spark, target).current(WELL_INVENTORY.name)
    records = read_rows(get_data_folder("sf0.1"), "well_inv")
    for key in ("inv_id", "state_id"):
        values = [record[key] for record in records]
        lookup_value = next(filter(None, values[len(values) // 2 :]))
        matches_df = find_by_key(release, WELL_INVENTORY, key, lookup_value)
        assert matches_df.count() == values.count(lookup_value)
        assert count_scanned_rows(matches_df) < len(values) / 10


def test_secondary_key_lookup_uses_data_skipping(spark, target, many_partitions):
    fields = {"tag": StringType(), "number": StringType()}
    layer = Layer("permits", fields, lookup_keys=("tag", "number"))
    df = spark.range(80_000).selectExpr(
        "md5(string(id)) AS tag", "string(id) AS number"
    )
    with Store(spark, target).publish(layer.name) as release:
        stored_df = write_layer(release, layer, df)
    assert 0 < count_scanned_rows(stored_df.filter("number = '54321'")) < 80_000 / 3


def test_bounding_box_query_uses_data_skipping(spark, target):
    layer_df = layouts.spatial_grid_layout(spark, get_data_folder("sf0.1"), target)
    matches_df = layouts.find_stations_in_window(
        spark, target, (600500, 3400500, 620000, 3420000)
    )
    expected_df = layer_df.filter(
        "x BETWEEN 600500 AND 620000 AND y BETWEEN 3400500 AND 3420000"
    )
    assert (
        to_sorted_tuples(matches_df.select("stn_id"))
        == to_sorted_tuples(expected_df.select("stn_id"))
        != []
    )
    assert count_scanned_rows(matches_df) < layer_df.count() / 5


def test_bulk_update_changes_only_coordinate_codes_and_is_idempotent(
    spark, small, target
):
    updated_df = maintenance.salvage_bulk_update(spark, small, target).filter("updated")
    release = Store(spark, target).current(maintenance.REPAIRED_STATIONS_DATASET)
    code_changes_df = updated_df.select("stn_id", "crdnt_cd_before", "crdnt_cd")
    assert_same_rows(release.read("changes"), code_changes_df)
    original_df = spark.read.parquet(f"{small}/stations.parquet").drop("crdnt_cd")
    assert release.read("stations").drop("crdnt_cd").exceptAll(original_df).isEmpty()
    assert not updated_df.isEmpty()
    assert (
        maintenance.salvage_bulk_update(spark, small, target)
        .filter("updated")
        .isEmpty()
    )


def test_merge_preserves_ids_and_is_idempotent(spark, small, target):
    maintenance.permit_points_merge(spark, small, target)
    rerun_df = maintenance.permit_points_merge(spark, small, target)
    assert to_sorted_tuples(rerun_df.select("action").distinct()) == [("keep",)]

    name = maintenance.PERMIT_POINTS_LAYER.name
    initial_df, merged_df, remerged_df = (
        r.read(name) for r in Store(spark, target).releases(name)
    )
    assert sorted(merged_df.collect()) == sorted(remerged_df.collect())
    ids_before, ids_after = (
        dict(df.select("cur_id", "objectid").collect())
        for df in (initial_df, merged_df)
    )
    assert len(set(ids_after.values())) == len(ids_after)
    assert all(
        ids_after[key] == ids_before[key]
        for key in ids_after.keys() & ids_before.keys()
    )
    inserted_ids = {ids_after[key] for key in ids_after.keys() - ids_before.keys()}
    assert inserted_ids and not inserted_ids & set(ids_before.values())


def test_merge_does_not_reuse_deleted_ids(spark, tmp_path, target):
    def run_merge(run_number: int, *projects: dict) -> dict:
        tables = {
            "projects": with_sequential_ids("cur_id", *projects),
            "proj_stations": links((1, 1), (2, 2), (3, 1)),
        }
        stations = with_sequential_ids("stn_id", utm_coords(0, 0), {})
        source = write_tables(
            tmp_path / str(run_number),
            code_dict=examples.CODES,
            stations=stations,
            **tables,
        )
        maintenance.permit_points_merge(spark, source, target)
        actions_df = Store(spark, target).read(
            maintenance.PERMIT_POINTS_LAYER.name, "actions"
        )
        return {row.action: row.objectid for row in actions_df.collect()}

    initial_ids = run_merge(
        1, make_permit(**utm_coords(0, 0)), make_permit(**utm_coords(0, 0))
    )
    run_merge(2, make_permit())
    assert run_merge(3, make_permit(), make_permit(), make_permit())["insert"] > max(
        initial_ids["keep"], initial_ids["delete"]
    )


def test_compare_releases_detects_moved_and_lost_points(spark, tmp_path, target):
    for i, second_station in enumerate([utm_coords(4, 3), {}]):
        stations = with_sequential_ids(
            "stn_id", utm_coords(3, 4 + i), second_station, utm_coords(0, 0)
        )
        tables = examples.PERMIT_TABLES | {
            "code_dict": examples.CODES,
            "stations": stations,
        }
        well_permits_refresh(spark, write_tables(tmp_path / str(i), **tables), target)
    changes_df = compare_releases(
        *Store(spark, target).releases("well_permits"),
        "well_permits",
        ["permit_number"],
    )
    assert to_sorted_tuples(changes_df) == [
        ("A", "moved", X + 3, Y + 4, X + 3, Y + 5, 1.0),
        ("B", "lost", X + 4, Y + 3, None, None, None),
    ]


def test_legacy_layers_populate_attributes_and_report_oversized_text(
    spark, tmp_path, target
):
    parties = [
        {"prty_role_tp_cd": examples.AGENT},
        {"prty_role_tp_cd": examples.APPLICANT, "frst_nm": "N" * 21},
    ]
    project = {
        "fac_rule_id": examples.DAM_RULE,
        "full_app_no": "P",
        "prmt_wtr_alloc_qty": 5.0,
    }
    source = write_tables(
        tmp_path / "source",
        code_dict=examples.CODES,
        projects=with_sequential_ids("cur_id", project | {"parties": parties}),
        proj_applications=[(1, datetime(2001, 2, 3), 9.0)],
        proj_sites=[utm_coords(1, 2, site_id=1, cur_id=1)],
        proj_stations=links((1, 1), (1, 1)),
        stations=[utm_coords(3, 4, stn_id=1, stn_tp_cd=examples.WELL)],
    )
    legacy_layers.legacy_layers_refresh(spark, source, target)
    with pytest.raises(DataError, match="wup_permitted has text"):
        legacy_layers.legacy_layers_refresh(spark, source, target, strict=True)
    (release,), features = Store(spark, target).releases(legacy_layers.DATASET), {}
    for name, layer in legacy_layers.LAYERS.items():
        stored_df = release.read(name)
        assert stored_df.columns == ["objectid", *layer.fields]
        for row in stored_df.collect():
            attrs = {
                field: row[field]
                for field in layer.attributes[:-2]
                if row[field] is not None
            }
            features[name] = (row.shape.x - X, row.shape.y - Y, attrs)
    permit_attrs = {"cu_apnum": 1, "cu_permit": "P", "ownerfirst": "N" * 21}
    application_attrs = {"appl_received": datetime(2001, 2, 3)}
    assert features == {
        "mssw": (
            1,
            2,
            {"permit_number": "P", "appl_first_name": "N" * 21, **application_attrs},
        ),
        "wup_permitted": (1, 2, {"owner_first_name": "N" * 21, "rule_type": "40A-4"}),
        "wup_groundwater": (
            3,
            4,
            {**permit_attrs, "pmtmaxgpd": 9.0, "pmtavggpd": 5.0, "well_key": 1},
        ),
    }
    assert release.read("mssw_too_wide").isEmpty()
    assert release.read("wup_permitted_too_wide").first()[1:] == (
        "owner_first_name",
        "N" * 21,
        21,
        20,
    )


def test_legacy_layers_deduplicate_sites_and_withdrawals(spark, rough, target):
    features_df = legacy_layers.legacy_layers_refresh(spark, rough, target)
    sites_sql = "FROM (SELECT DISTINCT site_id, cur_id FROM proj_sites) JOIN projects USING (cur_id)"
    expected_sql = f"""
        WITH water_use AS (FROM projects WHERE NOT isnan(prmt_wtr_alloc_qty))
        SELECT if(tp_dsc = '40A-4', 'mssw', 'erp'), count(*) {sites_sql}
        JOIN code_dict ON tp_id = fac_rule_id AND tp_dsc IN ('40A-4', '40A-44', '62-330') GROUP BY 1
        UNION ALL SELECT 'wup_permitted', count(*) {sites_sql} SEMI JOIN water_use USING (cur_id)
        UNION ALL
        SELECT if(tp_dsc = 'Well', 'wup_groundwater', 'wup_surface'),
               count(DISTINCT (cur_id, stn_id))
        FROM water_use JOIN proj_stations USING (cur_id) JOIN stations USING (stn_id)
        JOIN code_dict ON tp_id = stn_tp_cd AND tp_dsc IN ('Well', 'Pump') GROUP BY 1"""
    counts_df = features_df.groupBy("layer").agg(F.count_distinct("objectid"))
    assert_same_rows(counts_df, run_sql(rough, expected_sql))
