"""Scheduled job that refreshes all layers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.operators.conform import conform_to_schema
from springshed.operators.joins import union_all
from springshed.plans.layers.erp_sites import ERP_SITE_REFRESH
from springshed.plans.layers.publishing import (
    PLACEHOLDER_RUN,
    PointCountGuard,
    RefreshSpec,
    read_layer,
    build_width_report,
    write_layer,
)
from springshed.plans.layers.reg_stations import REG_STATION_REFRESH
from springshed.plans.layers.well_inventory import WELL_INVENTORY_REFRESH
from springshed.plans.layers.well_permits import WELL_PERMITS_REFRESH
from springshed.session import create_empty_df, map_concurrently
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.store import Store

REFRESH_SPECS = {
    spec.layer.name: spec
    for spec in (
        ERP_SITE_REFRESH,
        REG_STATION_REFRESH,
        WELL_INVENTORY_REFRESH,
        WELL_PERMITS_REFRESH,
    )
}


def all_layers_refresh(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    refreshes: Sequence[str] = tuple(REFRESH_SPECS),
    run_id: str | None = None,
    strict: bool = False,
    old_rules: bool = False,
    min_point_percent: float = 0.0,
) -> DataFrame:
    """Run the selected refreshes concurrently and return record counts for all eight layers.

    All source schemas are validated before anything is written. Each refresh is published
    atomically. A failed refresh does not stop the others, but the run raises an error at the end.
    A rerun skips the refreshes that already completed, unless the source, options or ``run_id``
    have changed.
    """
    if unknown := sorted(set(refreshes) - set(REFRESH_SPECS)):
        raise ValueError(
            f"unknown refreshes {unknown}; choose from {list(REFRESH_SPECS)}"
        )
    source = open_source(spark, source)
    store = Store(spark, target)
    tables = sorted(
        {table for name in refreshes for table in REFRESH_SPECS[name].tables}
    )
    source.check(tables)
    create_missing_layers(store)
    options = {"source": source, "strict": strict, "old_rules": old_rules}
    make_guard = partial(PointCountGuard, store, min_percent=min_point_percent)
    writers = {
        name: partial(REFRESH_SPECS[name].write, guard=make_guard(name), **options)
        for name in refreshes
    }
    if writers:
        input_fingerprint = str(
            [source.state(tables), strict, old_rules, min_point_percent]
        )
        store.publish_all("refresh", writers, input_fingerprint, run_id)
    return count_layer_records(store)


def create_missing_layers(store: Store) -> None:
    """Publish every layer that does not exist yet, with its declared schema.

    A missing subset is derived from the stored master layer. Other layers are created empty.
    """

    def create_layers(spec: RefreshSpec) -> None:
        master = spec.layer
        current = store.current(spec.layer.name)
        existing_tables = current.tables() if current else []
        if all(layer.name in existing_tables for layer in spec.layers):
            return
        tables = {master.name: create_empty_df(store.spark, master.schema)}
        tables |= {name: current.read(name) for name in existing_tables}
        with store.publish(
            master.name, current.run_id if current else PLACEHOLDER_RUN
        ) as release:
            master_df = release.write_all(tables)[master.name]
            for layer, derive in spec.derived:
                if layer.name not in existing_tables:
                    write_layer(
                        release,
                        layer,
                        derive(master_df if current else master_df.limit(0)),
                    )

    map_concurrently(store.spark, create_layers, REFRESH_SPECS.values())


def published_layers(store: Store) -> dict[str, DataFrame]:
    """Return all eight layers by name. Layers that share a refresh come from the same release."""
    releases = {name: store.require(name) for name in REFRESH_SPECS}
    return {
        layer.name: read_layer(releases[name], layer)
        for name, spec in REFRESH_SPECS.items()
        for layer in spec.layers
    }


def register_layer_views(store: Store) -> None:
    """Register each of the eight layers as a temporary SQL view with the same name."""
    for name, layer_df in published_layers(store).items():
        layer_df.createOrReplaceTempView(name)


def count_layer_records(store: Store) -> DataFrame:
    """Count the rows, points and distinct ids in each published layer; empty layers report zeros.

    Distinct ids are counted with 64-bit bitmaps, so consecutive ids need only one shuffled row per
    64 ids.
    """
    layers = published_layers(store)
    records_df = union_all(
        layer_df.selectExpr(
            f"'{name}' AS layer", "true AS present", "objectid", "shape.x"
        )
        for name, layer_df in layers.items()
    )
    layer_names_df = store.spark.tvf.explode(F.lit(list(layers))).toDF("layer")
    bucket_counts_df = (
        records_df.unionByName(layer_names_df, allowMissingColumns=True)
        .groupBy("layer", F.shiftright("objectid", 6))
        .agg(
            F.count("present").alias("row_count"),
            F.count("x").alias("with_point"),
            F.expr(
                "bit_count(bit_or(shiftleft(1L, int(objectid & 63)))) AS distinct_ids"
            ),
        )
    )
    totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in bucket_counts_df.columns[2:]
    )
    return bucket_counts_df.groupBy("layer").agg(*totals)


def layer_width_forecast(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the field width violations that would fail a strict refresh, without publishing."""
    source = open_source(spark, source)
    violations_df = union_all(
        build_width_report(
            conform_to_schema(spec.rows(source, False), spec.layer).withColumn(
                "layer", F.lit(name)
            ),
            spec.layer,
            key="layer",
        )
        for name, spec in REFRESH_SPECS.items()
    )
    return violations_df.groupBy("layer", "field", "width").agg(
        F.count("*").alias("too_wide"), F.max("value_length").alias("longest")
    )
