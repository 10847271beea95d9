"""Replay the past releases of each layer through the point count guard."""

from contextlib import suppress
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from springshed.district import DISTRICT
from springshed.errors import ReleaseBlockedError
from springshed.functions.coordinates import make_point
from springshed.operators.conform import POINT_TYPE, Layer
from springshed.operators.metering import WriteMetricsCollector
from springshed.plans.layers.publishing import (
    PointCountGuard,
    get_layer_metrics,
    read_layer,
    write_layer_with_metrics,
)
from springshed.session import map_concurrently, create_small_df
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.scratch import materialize
from springshed.sources.store import Release, Store, to_safe_folder_name

POINTS_LAYER = Layer(
    "points",
    {"shape": POINT_TYPE, "source_objectid": LongType(), "record_id": LongType()},
)

_OUTCOME_SCHEMA = """
    layer string, release_no int, row_count bigint, with_point bigint,
    baseline_release_no int, outcome string, visible_rows bigint, visible_points bigint
"""


def guarded_layer_publish(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    min_point_percent: float = 90.0,
) -> DataFrame:
    """Publish each layer's releases in order, blocking any that has lost too many points.

    Each release is compared with the currently published one, so a blocked release never becomes
    the baseline. The result contains each release's counts, its outcome, and the counts visible to
    readers just afterwards. Releases already submitted to the target are reported, not resubmitted.
    """
    source = open_source(spark, source)
    store = Store(spark, target)
    source.check(["layer_releases"])
    release_key = ["layer", "release_no"]
    point = make_point(F.col("x"), F.col("y"), DISTRICT.srid)
    releases_df = source.table("layer_releases").dropna(subset=release_key)
    releases_df = releases_df.withColumnRenamed(
        "objectid", "source_objectid"
    ).withColumn("shape", point)
    # Sort the files so that reading one release can skip the Parquet pages of all the others.
    releases_df = materialize(
        releases_df.drop("x", "y").sortWithinPartitions(release_key)
    )
    releases_by_layer = dict(
        releases_df.groupBy("layer")
        .agg(F.sort_array(F.collect_set("release_no")))
        .collect()
    )

    def replay_releases(layer: str) -> list[dict]:
        guard = PointCountGuard(store, guarded_dataset_name(layer), min_point_percent)
        layer_df = releases_df.filter(F.col("layer") == layer)
        return [
            {"layer": layer, **_submit_release(guard, layer_df, release_no)}
            for release_no in releases_by_layer[layer]
        ]

    return create_small_df(
        spark,
        _OUTCOME_SCHEMA,
        chain(*map_concurrently(spark, replay_releases, releases_by_layer)),
    )


def guarded_dataset_name(layer: str) -> str:
    return f"guarded_{to_safe_folder_name(layer)}"


def _submit_release(
    guard: PointCountGuard, layer_df: DataFrame, release_no: int
) -> dict:
    """Submit a release unless already submitted, and return its stored metrics and outcome."""
    store, dataset = guard.store, guard.dataset

    def index_by_release_no(releases: list[Release]) -> dict[int, Release]:
        return {
            int(release.run_id.removeprefix("no_")): release for release in releases
        }

    if release_no not in index_by_release_no(
        store.releases(dataset) + store.held(dataset)
    ):
        with suppress(ReleaseBlockedError), store.publish(
            dataset, f"no_{release_no}"
        ) as draft:
            write_layer_with_metrics(
                draft, POINTS_LAYER, layer_df.filter(F.col("release_no") == release_no)
            )
            guard.judge(draft, POINTS_LAYER)

    published = index_by_release_no(store.releases(dataset))
    blocked = index_by_release_no(store.held(dataset))
    submitted = (published | blocked)[release_no]
    baseline_no = {release.number + 1: n for n, release in published.items()}.get(
        submitted.number
    )
    visible_metrics = WriteMetricsCollector(POINTS_LAYER).scan(
        read_layer(published.get(release_no) or published[baseline_no], POINTS_LAYER)
    )
    return get_layer_metrics(submitted, POINTS_LAYER)._asdict() | {
        "release_no": release_no,
        "baseline_release_no": baseline_no,
        "outcome": "held" if release_no in blocked else "published",
        "visible_rows": visible_metrics.row_count,
        "visible_points": visible_metrics.with_point,
    }
