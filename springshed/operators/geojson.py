"""Convert point, line and polygon layers to GeoJSON features in degrees (RFC 7946)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType

from springshed.functions import planar
from springshed.operators.projection import to_degrees

POINT = "Point"
LINE = "LineString"
POLYGONS = "MultiPolygon"


def infer_geometry_type(df: DataFrame) -> str:
    """Infer the GeoJSON type from the ``shape`` schema: a point, vertex array or ring array."""
    shape_type = df.schema["shape"].dataType
    if not isinstance(shape_type, ArrayType):
        return POINT
    return POLYGONS if isinstance(shape_type.elementType, ArrayType) else LINE


def to_features(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Serialize each row as a single-line GeoJSON feature, with scalar columns as properties.

    A row without a point, or without an outer ring, has a null geometry. ``key`` identifies the
    rows of a line or polygon layer, whose vertices are exploded, reprojected and regrouped.
    """
    geom_type = infer_geometry_type(df)
    scalar_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    df = df.select(*key, "shape", F.struct(*scalar_cols).alias("properties"))
    if geom_type == POINT:
        coords_df = to_degrees(df, F.col("shape.x"), F.col("shape.y"), ("_lon", "_lat"))
        coordinates = F.when(F.isnotnull("_lon"), F.array("_lon", "_lat"))
    elif geom_type == LINE:
        parts = F.array(planar.drop_incomplete_vertices(F.array("shape")))
        coords_df = _with_coordinates(df, key, parts)
        coordinates = F.col("coordinates")[0][0]
    else:
        parts = _rings_to_polygons(F.col("shape"))
        coords_df = _with_coordinates(df, key, parts)
        coordinates = F.col("coordinates")
    geometry = F.struct(
        F.lit(geom_type).alias("type"), coordinates.alias("coordinates")
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.when(coordinates.isNotNull(), geometry).alias("geometry"),
        "properties",
    )
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return coords_df.select(F.to_json(feature, options).alias("value"))


def _rings_to_polygons(shape: Column) -> Column:
    """Group a shape's rings into closed polygons: outer rings counterclockwise, holes clockwise.

    Rings with fewer than three distinct vertices are dropped. A ring is a hole if its first vertex
    is inside an odd number of other rings. Each hole is assigned to the smallest outer ring that
    contains that vertex.
    """

    def close_ring(ring: Column) -> Column:
        first = F.get(ring, 0)
        return F.when(first == F.element_at(ring, -1), ring).otherwise(
            F.array_append(ring, first)
        )

    def to_ring_struct(ring: Column, index: Column) -> Column:
        area = planar.bind_once(planar.ring_edges(ring), planar.signed_area).alias(
            "area"
        )
        return F.struct(index.alias("number"), area, close_ring(ring).alias("vertices"))

    def encloses(outer: Column, inner: Column) -> Column:
        start = inner["vertices"][0]
        edges = planar.ring_edges(outer["vertices"])
        is_inside = planar.is_strictly_inside(edges, start["x"], start["y"])
        return (outer["number"] != inner["number"]) & is_inside

    def orient(ring: Column, direction: int) -> Column:
        vertices = ring["vertices"]
        return F.when(ring["area"] * direction < 0, F.reverse(vertices)).otherwise(
            vertices
        )

    def assign_holes(outers: Column, holes: Column) -> Column:
        def with_parent(hole: Column) -> Column:
            def sort_key(outer: Column) -> Column:
                ring_number = outer["number"].alias("number")
                return F.struct(
                    ~encloses(outer, hole), F.abs(outer["area"]), ring_number
                )

            return hole.withField(
                "parent", F.array_min(F.transform(outers, sort_key))["number"]
            )

        def build_polygon(outer: Column, assigned: Column) -> Column:
            inners = F.filter(assigned, lambda hole: hole["parent"] == outer["number"])
            return F.concat(
                F.array(orient(outer, 1)), F.transform(inners, lambda h: orient(h, -1))
            )

        return planar.bind_once(
            F.transform(holes, with_parent),
            lambda assigned: F.transform(
                outers, lambda outer: build_polygon(outer, assigned)
            ),
        )

    def group_rings(rings: Column) -> Column:
        def find_holes(outers: Column) -> Column:
            return F.filter(
                rings, lambda ring: ~F.array_contains(outers["number"], ring["number"])
            )

        def is_outer(ring: Column) -> Column:
            return ~planar.has_odd_count(rings, lambda other: encloses(other, ring))

        outer_rings = F.filter(rings, is_outer)
        return planar.bind_once(
            outer_rings, lambda outers: assign_holes(outers, find_holes(outers))
        )

    valid_rings = F.filter(
        planar.drop_incomplete_vertices(shape),
        lambda ring: F.size(F.array_distinct(ring)) >= 3,
    )
    return planar.bind_once(F.transform(valid_rings, to_ring_struct), group_rings)


def _with_coordinates(df: DataFrame, key: Sequence[str], polygons: Column) -> DataFrame:
    """Add ``coordinates``: the vertices of ``polygons`` in degrees, with the same nesting."""
    pos_cols = ["_polygon", "_ring", "_vertex"]
    parts = df.select(*key, polygons.alias("coordinates"))
    for depth, pos_col in enumerate(pos_cols):
        exploded = F.posexplode_outer("coordinates").alias(pos_col, "coordinates")
        parts = parts.select(*key, *pos_cols[:depth], exploded)
    parts = to_degrees(
        parts.dropna(subset=pos_cols), F.col("coordinates.x"), F.col("coordinates.y")
    )
    parts = parts.withColumn(
        "coordinates", F.array("longitude", "latitude")
    ).repartition(*key)
    while pos_cols:
        ordered = F.sort_array(F.collect_list(F.struct(pos_cols.pop(), "coordinates")))
        parts = parts.groupBy(*key, *pos_cols).agg(
            ordered["coordinates"].alias("coordinates")
        )
    return df.join(parts, list(key), "left")
