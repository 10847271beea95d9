"""Join the station stream with the stream of project-station links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.operators.locate import with_point
from springshed.plans import records
from springshed.sources.layout import prune_by_key_ranges
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.store import Release, Store
from springshed.streaming.runner import (
    FILES_PER_BATCH,
    StreamTable,
    deduplicate_stream,
    run_stream,
)

DATASET = "stream_project_station"

# The links that a micro-batch tried to join. Those with a null ``stations`` are still unmatched.
LINKS_TABLE = "links"


def project_totals(links: DataFrame) -> DataFrame:
    """Return each project's lowest station id, that station's point and the total station count."""
    return links.groupBy("cur_id").agg(
        F.min("stn_id").alias("stn_id"),
        F.sum("stations").alias("stations"),
        F.min_by("x", "stn_id").alias("x"),
        F.min_by("y", "stn_id").alias("y"),
    )


STATIONS = StreamTable(
    DATASET, "stations", "stn_id bigint, x double, y double", sorted_by="stn_id"
)
PROJECTS = StreamTable(
    DATASET,
    "projects",
    "cur_id bigint, stn_id bigint, stations bigint, x double, y double",
    merge=project_totals,
)


def stream_project_station(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    merged_copy: bool = False,
) -> DataFrame:
    """Maintain each project's lowest station id, that station's point and the station count.

    Unmatched links are stored and retried until their station arrives, with no timeout. Each
    micro-batch runs a batch join, which unlike a stream-stream join can handle skew from a station
    with very many links. Earlier stations are stored sorted by id, so reads are pruned to the key
    ranges that the batch references.
    """
    source = open_source(spark, source)
    store = Store(spark, target)
    links = (
        source.stream("proj_stations", files_per_batch)
        .select("cur_id", "stn_id")
        .dropna()
    )
    stations = records.with_labels(
        source, source.stream("stations", files_per_batch), format="crdnt_cd"
    )
    stations = with_point(stations, records.current_coord_pair()).select(
        "stn_id", "shape.x", "shape.y"
    )

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        staged_df = release.write("arrivals", batch_df)
        new_stations = STATIONS.add(
            store, release, staged_df.filter("cur_id IS NULL").drop("cur_id")
        )
        pending_links = staged_df.filter("cur_id IS NOT NULL").select(
            "cur_id", "stn_id"
        )
        known_stations = prune_by_key_ranges(
            STATIONS.read(store), pending_links, "stn_id"
        ).unionByName(new_stations)
        if previous_release := store.current(DATASET):
            unmatched_links = previous_release.read(LINKS_TABLE).filter(
                "stations IS NULL"
            )
            pending_links = pending_links.union(
                unmatched_links.select("cur_id", "stn_id")
            )
        joined_df = pending_links.join(
            known_stations.withColumn("stations", F.lit(1)), "stn_id", "left"
        )
        PROJECTS.add(
            store, release, release.write(LINKS_TABLE, joined_df).filter("stations = 1")
        )

    combined_stream = deduplicate_stream(links).unionByName(
        stations, allowMissingColumns=True
    )
    run_stream(combined_stream, store, DATASET, process_batch, output_mode="update")
    return PROJECTS.result(store, merged_copy)
