"""Incremental updates to stored tables, and a recovery drill for failed refreshes."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from springshed.errors import SpringshedError
from springshed.functions.cleansing import first_matching_label
from springshed.functions.coordinates import Pair
from springshed.functions.movement import has_moved
from springshed.operators.conform import POINT_TYPE, Layer
from springshed.operators.ids import next_id, assign_sparse_ids
from springshed.operators.locate import with_point
from springshed.plans import records
from springshed.plans.layers.publishing import write_layer
from springshed.sources.reader import Source, SourceLike, blanks_as_null, open_source
from springshed.sources.schemas import SCHEMAS
from springshed.sources.store import Store

PERMIT_POINTS_LAYER = Layer(
    "permit_points",
    {"shape": POINT_TYPE, "cur_id": LongType(), "permit_number": StringType()},
)
HIGHEST_ID = "highest_id"
DRILL_LAYER = Layer("drill_stations", {"shape": POINT_TYPE, "stn_id": LongType()})
REPAIRED_STATIONS_DATASET = "repaired_stations"


def salvage_bulk_update(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Backfill missing station coordinate formats where they can be inferred from the coordinates.

    The update is applied to the target's copy of the station table, which the first run reads from
    the source. It is published together with a ``changes`` table of old and new codes.
    """
    source = open_source(spark, source)
    store = Store(spark, target)
    current_release = store.current(REPAIRED_STATIONS_DATASET)
    stations = (
        current_release.read("stations", SCHEMAS["stations"])
        if current_release
        else source.stored("stations")
    )
    with store.publish(REPAIRED_STATIONS_DATASET) as release:
        changes = release.write("changes", _format_changes(source, stations))
        merged = stations.join(changes, "stn_id", "left")
        merged = merged.withColumn("crdnt_cd", F.coalesce("new_code", "crdnt_cd"))
        repaired = release.write("stations", merged.selectExpr(*stations.columns))
    return (
        blanks_as_null(repaired)
        .join(changes, "stn_id", "left")
        .selectExpr(
            "stn_id",
            "IF(new_code IS NULL, crdnt_cd, old_code) AS crdnt_cd_before",
            "crdnt_cd",
            "new_code IS NOT NULL AS updated",
            "long_no",
            "lat_no",
        )
    )


def _format_changes(source: Source, stations: DataFrame) -> DataFrame:
    coord_pair = records.current_coord_pair()
    format_codes = (
        source.lookup("code_dict")
        .filter(F.col("tp_dsc").isin(*coord_pair.area.bounds))
        .groupBy(F.col("tp_dsc").alias("inferred"))
        .agg(F.min("tp_id").alias("new_code"))
    )
    return (
        records.with_labels(source, stations, format="crdnt_cd")
        .withColumn("inferred", coord_pair.inferred_format())
        .join(format_codes, "inferred")
        .selectExpr("stn_id", "crdnt_cd AS old_code", "new_code")
    )


def permit_points_merge(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Merge station points into the permit layer and return the merge action for each row.

    If the target has no such layer, it is first initialized from the application points. Retained
    rows keep their ``objectid`` so that references to them stay valid, and the IDs of deleted rows
    are never reused. The new layer, the ``actions`` table and the ``highest_id`` high-water mark
    are published in one release.
    """
    source = open_source(spark, source)
    store = Store(spark, target)
    layer = PERMIT_POINTS_LAYER
    permits = records.get_active_permits(source)
    if store.current(layer.name) is None:
        with store.publish(layer.name) as release:
            write_layer(
                release,
                layer,
                _locate_permits(permits, records.application_coord_pair()),
            )

    current = store.require(layer.name)
    existing = current.read(layer.name, layer.schema)
    used_ids = (
        current.read(HIGHEST_ID)
        if HIGHEST_ID in current.tables()
        else existing.select("objectid")
    )
    incoming = _locate_permits(permits, records.current_coord_pair())
    actions = _compute_merge_actions(
        existing, incoming, first_id=next_id(used_ids, "objectid")
    )
    with store.publish(layer.name) as release:
        actions = release.write("actions", actions)
        remaining = actions.filter(F.col("action") != "delete")
        release.write(layer.name, remaining.select(layer.id_column, *layer.fields))
        used_ids = used_ids.union(actions.select("objectid"))
        release.write(HIGHEST_ID, used_ids.agg(F.max("objectid").alias("objectid")))
    return actions.select("cur_id", "permit_number", "action", "shape.x", "shape.y")


def _locate_permits(permits: DataFrame, coord_pair: Pair) -> DataFrame:
    located = with_point(permits.filter(coord_pair.has_point()), coord_pair)
    return located.selectExpr("cur_id", "full_app_no AS permit_number", "shape")


def _compute_merge_actions(
    existing: DataFrame, incoming: DataFrame, first_id: int
) -> DataFrame:
    """Return the merge ``action`` and resulting layer row for each permit in either input."""
    old_shape = F.col("shape")
    new_shape = F.col("new_shape")
    incoming = incoming.withColumnsRenamed(
        {"shape": "new_shape", "permit_number": "new_number"}
    )
    joined = assign_sparse_ids(
        existing.join(incoming, "cur_id", "full"), "unused_id", first_id
    )
    action = first_matching_label(
        {
            "insert": old_shape.isNull(),
            "delete": new_shape.isNull(),
            "update": has_moved(old_shape, new_shape),
        },
        "keep",
    )
    return joined.withColumn("action", action).selectExpr(
        "coalesce(objectid, unused_id) AS objectid",
        "IF(action = 'keep', shape, new_shape) AS shape",
        "cur_id",
        "IF(action = 'delete', permit_number, new_number) AS permit_number",
        "action",
    )


class InjectedFailure(SpringshedError):
    """Raised deliberately to simulate a failure during a recovery drill."""


def refresh_drill_layer(
    source: Source, store: Store, coord_pair: Pair, *, interrupt: bool = False
) -> None:
    """Publish all stations located by ``coord_pair``; with ``interrupt``, fail after the write."""
    with store.publish(DRILL_LAYER.name) as release:
        write_layer(
            release, DRILL_LAYER, records.get_station_points(source, coord_pair)
        )
        if interrupt:
            raise InjectedFailure(f"stopped after writing {release.folder.path}")


def failed_refresh_recovery(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Simulate a failed refresh on the target's storage and return the rows visible to readers.

    A layer of original station points is refreshed to the current points, first with an injected
    failure and then without. The output labels the two reads ``after_failure`` and ``after_restart``.
    """
    source = open_source(spark, source)
    store = Store(spark, target)

    def read_published(stage: str) -> DataFrame:
        layer_df = store.read(DRILL_LAYER.name, schema=DRILL_LAYER.schema)
        return layer_df.select(
            F.lit(stage).alias("moment"), "stn_id", "shape.x", "shape.y"
        )

    refresh_drill_layer(source, store, records.original_coord_pair())
    with suppress(InjectedFailure):
        refresh_drill_layer(source, store, records.current_coord_pair(), interrupt=True)
    after_failure = read_published("after_failure")
    refresh_drill_layer(source, store, records.current_coord_pair())
    return after_failure.unionByName(read_published("after_restart"))
