"""The coordinate audit table and its derived views, export and line layer."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, VarcharType

from springshed.district import UTM
from springshed.functions.cleansing import first_matching_label
from springshed.functions.coordinates import (
    INVALID,
    VALID,
    Pair,
    pair_status,
    shape_status,
)
from springshed.functions.movement import (
    MOVED,
    move_bearing,
    move_distance,
    move_status,
)
from springshed.operators.conform import POINT_TYPE, Layer
from springshed.operators.integrity import append_attributes, require_key
from springshed.operators.joins import union_all
from springshed.operators.locate import with_point, with_expensive_columns
from springshed.plans import records
from springshed.plans.layers.publishing import read_layer, write_layer
from springshed.plans.layers.search import write_index
from springshed.plans.layers.specs import INTEGER, NUMBER, WELL_PERMITS
from springshed.plans.layers.well_permits import WELL_PERMITS_REFRESH, build_permit_rows
from springshed.session import map_concurrently
from springshed.sources.reader import Source, SourceLike, open_source
from springshed.sources.store import Store

# Point column for each view, then the column suffixes for the stored pairs and for all three points.
POINT_COLUMNS = {
    "new": "shape",
    "old": "diag_shape_old",
    "salvage": "diag_shape_salvage",
}
_STORED_SUFFIXES = ("", "_old")
_ALL_SUFFIXES = ("", "_old", "_salvage")
_STATUS_TYPE = VarcharType(32)


def _fields(
    names: Sequence[str], suffixes: Sequence[str], data_type: DataType
) -> dict[str, DataType]:
    return {f"diag_{name}{suffix}": data_type for suffix in suffixes for name in names}


DEGREE_FIELDS = _fields(["longitude", "latitude"], _ALL_SUFFIXES, NUMBER)
RAW_ORDINATE_FIELDS = _fields(
    ["raw_longitude", "raw_latitude"], _STORED_SUFFIXES, NUMBER
)
FORMAT_FIELDS = _fields(["coord_code"], _ALL_SUFFIXES, _STATUS_TYPE)
DIAGNOSTIC_FIELDS = {
    **_fields(["status_shape"], _ALL_SUFFIXES, _STATUS_TYPE),
    **_fields(["status_ll"], _STORED_SUFFIXES, _STATUS_TYPE),
    **_fields(["status_longitude", "status_latitude"], _STORED_SUFFIXES, _STATUS_TYPE),
    **_fields(["status_coord_code"], _ALL_SUFFIXES, _STATUS_TYPE),
    "diag_status_move": _STATUS_TYPE,
    "diag_move_distance": NUMBER,
    "diag_move_bearing": INTEGER,
}

AUDIT_LAYER = Layer(
    "well_permit_audit",
    {
        **{name: WELL_PERMITS.fields[name] for name in WELL_PERMITS.attributes},
        **dict.fromkeys(POINT_COLUMNS.values(), POINT_TYPE),
        **DEGREE_FIELDS,
        **RAW_ORDINATE_FIELDS,
        **FORMAT_FIELDS,
        **DIAGNOSTIC_FIELDS,
    },
    id_column="row_id",
    indexed=("permit_number", "legacy_permit_number", *POINT_COLUMNS.values()),
)
MOVEMENT_LINES_DATASET = "well_permit_moves"
EXPORT_DATASET = "well_permit_audit_export"


def build_audit_rows(source: Source, old_rules: bool = False) -> DataFrame:
    """Build the well permit rows with both coordinate pairs projected, validated and compared.

    A new pair that is only missing its format code is salvaged by inferring the format. With
    ``old_rules``, UTM pairs are never salvaged, matching the legacy behaviour.
    """
    return build_permit_rows(source, partial(_with_pair_statuses, old_rules=old_rules))


def _with_pair_statuses(rows: DataFrame, old_rules: bool) -> DataFrame:
    new_pair = records.current_coord_pair()
    old_pair = records.application_coord_pair()
    inferred_format = new_pair.inferred_format()
    if old_rules:
        inferred_format = F.when(inferred_format == UTM, INVALID).otherwise(
            inferred_format
        )
    rows = rows.withColumn("diag_coord_code_salvage", inferred_format)

    # Declared and inferred formats are mutually exclusive, so one projection covers both cases.
    inferred_format = F.col("diag_coord_code_salvage")
    resolved_pair = replace(
        new_pair, format=F.coalesce(new_pair.format, inferred_format)
    )
    rows = with_point(
        rows, resolved_pair, "found", degrees=("found_longitude", "found_latitude")
    )
    rows = with_point(
        rows,
        old_pair,
        POINT_COLUMNS["old"],
        degrees=("diag_longitude_old", "diag_latitude_old"),
    )
    has_format = new_pair.format.isNotNull()
    is_salvage_candidate = inferred_format.isNotNull()
    location_columns = {
        POINT_COLUMNS["new"]: F.when(has_format, F.col("found")),
        POINT_COLUMNS["salvage"]: F.when(is_salvage_candidate, F.col("found")),
    }
    for axis in ("longitude", "latitude"):
        location_columns[axis] = location_columns[f"diag_{axis}"] = F.when(
            has_format, F.col(f"found_{axis}")
        )
        location_columns[f"diag_{axis}_salvage"] = F.when(
            is_salvage_candidate, F.col(f"found_{axis}")
        )
    for columns in (
        location_columns,
        _pair_status_columns(new_pair, ""),
        _pair_status_columns(old_pair, "_old"),
        _diagnostic_columns(),
    ):
        rows = with_expensive_columns(rows, columns)
    return rows


def _pair_status_columns(pair: Pair, suffix: str) -> dict[str, Column]:
    columns = {
        "raw_longitude": pair.x,
        "raw_latitude": pair.y,
        "coord_code": pair.format,
        "status_coord_code": pair.format_status(),
        "status_longitude": pair.ordinate_status("x"),
        "status_latitude": pair.ordinate_status("y"),
    }
    return {f"diag_{name}{suffix}": column for name, column in columns.items()}


def _diagnostic_columns() -> dict[str, Column]:
    new_point, old_point, salvaged_point = map(F.col, POINT_COLUMNS.values())
    inferred_format = F.col("diag_coord_code_salvage")
    return {
        **{
            f"diag_status_ll{suffix}": pair_status(
                F.col(f"diag_status_longitude{suffix}"),
                F.col(f"diag_status_latitude{suffix}"),
            )
            for suffix in _STORED_SUFFIXES
        },
        "diag_status_shape": shape_status(new_point),
        "diag_status_shape_old": shape_status(old_point),
        "diag_status_shape_salvage": F.when(
            inferred_format.isNotNull(), shape_status(salvaged_point)
        ),
        "diag_status_coord_code_salvage": first_matching_label(
            {INVALID: inferred_format == INVALID, VALID: inferred_format.isNotNull()}
        ),
        "diag_status_move": move_status(old_point, new_point),
        "diag_move_distance": move_distance(old_point, new_point),
        "diag_move_bearing": move_bearing(old_point, new_point),
    }


def publish_audit(source: Source, store: Store, old_rules: bool = False) -> DataFrame:
    """Rebuild and publish the audit table and its index, failing if ``row_id`` is not unique."""
    source.check(WELL_PERMITS_REFRESH.tables)
    with store.publish(AUDIT_LAYER.name) as release:
        audit = write_layer(release, AUDIT_LAYER, build_audit_rows(source, old_rules))
        steps = partial(require_key, audit, "row_id"), partial(
            write_index, release, AUDIT_LAYER, audit
        )
        map_concurrently(source.spark, lambda step: step(), steps)
    return audit


def get_or_publish_audit(
    spark: SparkSession, source: SourceLike, store: Store
) -> DataFrame:
    """Return the stored audit table, publishing it if missing, so all consumers share row IDs."""
    release = store.current(AUDIT_LAYER.name)
    if release is None:
        return publish_audit(open_source(spark, source), store)
    return read_layer(release, AUDIT_LAYER)


def attribute_view(audit: DataFrame) -> DataFrame:
    """Return the audit table without its geometry columns."""
    return audit.drop(*POINT_COLUMNS.values())


def shape_view(audit: DataFrame, view_name: str) -> DataFrame:
    """Keep only the new, old or salvage point, as ``shape``; map clients allow one geometry column."""
    other_point_columns = [
        column for view, column in POINT_COLUMNS.items() if view != view_name
    ]
    return audit.drop(*other_point_columns).withColumnRenamed(
        POINT_COLUMNS[view_name], "shape"
    )


def register_audit_views(audit: DataFrame) -> None:
    """Register the new, old, salvage, attributes and endpoints temp views as ``well_permit_audit_*``."""
    views = {name: shape_view(audit, name) for name in POINT_COLUMNS}
    views |= {
        "attributes": attribute_view(audit),
        "endpoints": get_movement_endpoints(audit),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(f"{AUDIT_LAYER.name}_{name}")


def well_permit_diagnostics(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    old_rules: bool = False,
) -> DataFrame:
    """Publish the coordinate audit of all well permits, and return its points and diagnostics."""
    audit = publish_audit(open_source(spark, source), Store(spark, target), old_rules)
    register_audit_views(audit)
    ordinate_exprs = [
        f"{point}.{axis} AS {axis}{suffix}"
        for point, suffix in zip(POINT_COLUMNS.values(), _ALL_SUFFIXES)
        for axis in "xy"
    ]
    return audit.selectExpr(
        "row_id",
        "permit_number",
        "stn_id",
        *ordinate_exprs,
        *FORMAT_FIELDS,
        *DIAGNOSTIC_FIELDS,
    )


def diagnostic_shape_views(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Register the audit's new, old and salvage map views, and return the union of their points."""
    audit = get_or_publish_audit(spark, source, Store(spark, target))
    register_audit_views(audit)
    return union_all(
        shape_view(audit, name).selectExpr(
            f"'{name}' AS view_name",
            "row_id",
            "permit_number",
            "stn_id",
            "shape.x",
            "shape.y",
        )
        for name in POINT_COLUMNS
    )


def diagnostic_attribute_export(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Publish the audit without geometry for reporting tools, and return its coordinates."""
    store = Store(spark, target)
    audit = get_or_publish_audit(spark, source, store)
    with store.publish(EXPORT_DATASET) as release:
        export = release.write(EXPORT_DATASET, attribute_view(audit))
    format_columns = ["diag_coord_code", "diag_coord_code_old"]
    return export.select(
        "row_id",
        "permit_number",
        "stn_id",
        *format_columns,
        *RAW_ORDINATE_FIELDS,
        *DEGREE_FIELDS,
    )


def get_movement_endpoints(audit: DataFrame) -> DataFrame:
    """Return ``row_id`` and the old and new coordinates of every audit row whose point moved."""
    return audit.filter(F.col("diag_status_move") == MOVED).selectExpr(
        "row_id",
        "diag_shape_old.x AS x_old",
        "diag_shape_old.y AS y_old",
        "shape.x AS x_new",
        "shape.y AS y_new",
    )


def diagnostic_move_endpoints(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Return the endpoints of every move in the audit, for tools that draw lines from XY columns."""
    return get_movement_endpoints(
        get_or_publish_audit(spark, source, Store(spark, target))
    )


def build_movement_lines(endpoints: DataFrame) -> DataFrame:
    """Convert endpoints to a two-vertex line, ``shape``, from the old point to the new point."""
    vertices = [
        F.struct(F.col(f"x_{endpoint}").alias("x"), F.col(f"y_{endpoint}").alias("y"))
        for endpoint in ("old", "new")
    ]
    return endpoints.select("row_id", F.array(*vertices).alias("shape"))


def movement_lines_layer(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Publish a line for every moved well permit, with all attributes of its audit row."""
    store = Store(spark, target)
    audit = get_or_publish_audit(spark, source, store)
    attributes = attribute_view(audit).filter(F.col("diag_status_move") == MOVED)
    lines = append_attributes(
        build_movement_lines(get_movement_endpoints(audit)), attributes, "row_id"
    )
    with store.publish(MOVEMENT_LINES_DATASET) as release:
        layer = release.write(MOVEMENT_LINES_DATASET, lines)
    return layer.selectExpr(
        "row_id",
        "permit_number",
        "stn_id",
        "related_permit_2",
        "completion_date",
        "well_county",
        "diag_coord_code",
        "diag_coord_code_old",
        "shape[0].x AS x_old",
        "shape[0].y AS y_old",
        "shape[1].x AS x_new",
        "shape[1].y AS y_new",
        "diag_move_distance",
        "diag_move_bearing",
    )
