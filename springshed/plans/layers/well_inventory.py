"""The district's well inventory layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.functions.cleansing import inventory_method
from springshed.operators.conform import any_exceeds_width, find_width_violations
from springshed.operators.locate import with_point
from springshed.plans import records
from springshed.plans.layers.publishing import (
    RefreshSpec,
    read_layer,
    with_xy_columns,
    write_layer,
)
from springshed.plans.layers.specs import WELL_INVENTORY
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.store import Store

# Inventory columns that are renamed in the layer.
LAYER_FIELD_NAMES = {
    "depth_of_well": "well_depth",
    "depth_of_casing": "casing_depth",
    "construction_permit": "cps_permit",
}

CONFORMED_DATASET = "well_inventory_conformed"


def build_inventory_rows(inventory: DataFrame) -> DataFrame:
    """Build exactly one layer row for each inventory row."""
    located = with_point(inventory, records.inventory_coord_pair()).withColumnsRenamed(
        LAYER_FIELD_NAMES
    )
    return located.withColumn("loc_method", inventory_method(F.col("loc_method")))


# The legacy refresh rules dropped no inventory rows, so the old_rules flag is ignored.
WELL_INVENTORY_REFRESH = RefreshSpec(
    WELL_INVENTORY,
    ("well_inv",),
    lambda source, _: build_inventory_rows(source.table("well_inv")),
)


def well_inventory_refresh(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    strict: bool = False,
    min_point_percent: float = 0.0,
) -> DataFrame:
    """Rebuild and publish the well inventory layer, and return its rows."""
    release = WELL_INVENTORY_REFRESH.run(
        spark, source, Store(spark, target), strict, min_point_percent=min_point_percent
    )
    return with_xy_columns(read_layer(release, WELL_INVENTORY), WELL_INVENTORY)


def well_inventory_conform(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Publish the inventory rows that fit the layer's field widths and return the violations.

    Intended for consumers that enforce field widths. Oversized rows are written untruncated to a
    ``quarantine`` table alongside the layer, so the two tables together cover every input row.
    """
    source = open_source(spark, source)
    source.check(["well_inv"])
    rows = source.table("well_inv").withColumnsRenamed(LAYER_FIELD_NAMES)
    widths = {
        name: WELL_INVENTORY.widths[name]
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    source_names = {new: old for old, new in LAYER_FIELD_NAMES.items()}
    with Store(spark, target).publish(CONFORMED_DATASET) as release:
        write_layer(
            release,
            WELL_INVENTORY,
            build_inventory_rows(rows.filter(~any_exceeds_width(widths))),
        )
        oversized_rows = rows.filter(any_exceeds_width(widths)).withColumnsRenamed(
            source_names
        )
        quarantine = release.write("quarantine", oversized_rows)
    return find_width_violations(
        quarantine.withColumnsRenamed(LAYER_FIELD_NAMES), "inv_id", widths
    )
