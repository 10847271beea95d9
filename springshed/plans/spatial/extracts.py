"""Per-county extracts of the polygon and line layers, clipped to county boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.functions import planar
from springshed.operators.clipping import clip_shapes
from springshed.operators.joins import union_all
from springshed.operators.polygons import PolygonIndex
from springshed.operators.polylines import clip_polylines
from springshed.plans import records
from springshed.plans.audit.paths import MAX_SEGMENT_LENGTH_M, build_geodesic_lines
from springshed.session import map_concurrently
from springshed.sources.reader import Source, SourceLike, open_source
from springshed.sources.scratch import materialize
from springshed.sources.store import Store

EXTRACTS_DATASET = "county_extracts"
LINE_EXTRACTS_DATASET = "county_line_extracts"
MOVES_LAYER = "moves"
UNPLACED = "unplaced"

_SHAPE_KEY = ["layer", "shape_id"]


def county_polygon_extracts(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Publish the land, management area and basin layers clipped by county, and return measures.

    Each clipped shape is the full intersection of a shape with a county and keeps the source row's
    attributes. Layers are partitioned as ``<layer>/county_id=<id>``, so each county can be read or
    distributed independently. Shapes with no intersection are written to ``unplaced`` with a reason.
    """
    source = open_source(spark, source)
    source.check(["land_projects", "wma_areas", "areas"])
    layers = records.get_polygon_layers(source)
    shapes = records.get_layer_shapes(source)
    clipped_df = materialize(
        clip_shapes(shapes, _SHAPE_KEY, _build_county_index(source))
    ).hint("merge")
    has_vertex = F.size(F.flatten(planar.drop_incomplete_vertices(F.col("shape")))) > 0
    reason = (
        F.when(has_vertex, "no area in any county")
        .otherwise("no shape")
        .alias("reason")
    )
    unmatched_df = shapes.select(*_SHAPE_KEY, reason).join(
        clipped_df, _SHAPE_KEY, "left_anti"
    )

    with Store(spark, target).publish(EXTRACTS_DATASET) as release:

        def write_layer(layer: str) -> DataFrame:
            id_col = layers[layer].columns[0]
            layer_shapes = clipped_df.filter(F.col("layer") == layer)
            layer_shapes = layer_shapes.selectExpr(
                f"shape_id AS {id_col}", "shape", "county_id"
            )
            extract_df = layers[layer].drop("shape").join(layer_shapes, id_col)
            written_df = release.write(layer, extract_df, partition_by=["county_id"])
            key_exprs = f"'{layer}' AS layer", f"{id_col} AS shape_id"
            return written_df.selectExpr(*key_exprs, "county_id", "shape")

        all_extracts = union_all(map_concurrently(spark, write_layer, layers))
        release.write(UNPLACED, unmatched_df)
    measures = planar.measures(planar.shape_edges(F.col("shape")))
    return all_extracts.select(*_SHAPE_KEY, "county_id", F.inline(F.array(measures)))


def county_line_extracts(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Publish the geodesic move lines clipped by county, and return each part's line offsets.

    A county's extract includes every move that crosses it, even one that starts and ends elsewhere.
    Clipped parts keep the attributes of the full line and are partitioned by county. ``entry_m``
    and ``exit_m`` are map distances in metres along the line from the permit's old point.
    """
    source = open_source(spark, source)
    source.check(["projects", "proj_stations", "stations", "code_dict", "areas"])
    lines = materialize(build_geodesic_lines(source, MAX_SEGMENT_LENGTH_M))
    clipped_df = clip_polylines(lines, ["cur_id"], _build_county_index(source)).hint(
        "merge"
    )
    with Store(spark, target).publish(LINE_EXTRACTS_DATASET) as release:
        extract_df = lines.drop("shape").join(clipped_df, "cur_id")
        written_df = release.write(MOVES_LAYER, extract_df, partition_by=["county_id"])
    return written_df.selectExpr(
        "cur_id",
        "county_id",
        "piece_no",
        "size(shape) AS n_vertices",
        "array_min(shape.m) AS entry_m",
        "array_max(shape.m) AS exit_m",
    )


def read_county_layer(store: Store, county_id: int, layer: str) -> DataFrame:
    """Read only one county's partition of the ``land``, ``wma``, ``basin`` or ``moves`` layer."""
    dataset = LINE_EXTRACTS_DATASET if layer == MOVES_LAYER else EXTRACTS_DATASET
    return store.read(dataset, layer).filter(F.col("county_id") == county_id)


def _build_county_index(source: Source) -> PolygonIndex:
    counties = records.get_areas_by_kind(source, "county").withColumnRenamed(
        "area_id", "county_id"
    )
    return PolygonIndex.build(counties, ["county_id"], records.AREA_CELL_M).stored()
