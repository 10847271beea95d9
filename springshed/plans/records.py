"""Base datasets shared across jobs: located stations, ERP sites and active well permits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from springshed import district
from springshed.functions.coordinates import Pair
from springshed.operators.codes import decode_codes, exclude_labels
from springshed.operators.joins import join_skewed, union_all
from springshed.operators.locate import with_point
from springshed.operators.polygons import PolygonIndex
from springshed.sources.reader import Source

# Spatial index cell sizes in metres, for county-sized areas and for field-sized land projects.
AREA_CELL_M = 4000.0
LAND_CELL_M = 250.0


def current_coord_pair() -> Pair:
    """Return the coordinate pair of a site, application or station.

    Expects rows from :func:`read_with_coord_format`.
    """
    return Pair.of("long_no", "lat_no")


def original_coord_pair() -> Pair:
    """Return the coordinate pair originally recorded for a station."""
    return Pair.of("org_long_no", "org_lat_no")


def site_coord_pair() -> Pair:
    """Return a site's coordinate pair, defaulting to DMS when the format is missing."""
    return current_coord_pair().assuming(district.DMS)


def inventory_coord_pair() -> Pair:
    """Return an inventory well's coordinate pair, which has no format label and is always DMS."""
    return Pair(F.col("longitude"), F.col("latitude"), F.lit(None)).assuming(
        district.DMS
    )


def application_coord_pair() -> Pair:
    """Return the old (application) coordinate pair for rows from :func:`get_active_permits`.

    The new (station) pair is :func:`current_coord_pair`.
    """
    return Pair.of("old_long_no", "old_lat_no", "old_format")


def with_labels(source: Source, df: DataFrame, **code_columns: str) -> DataFrame:
    """Add a label column for each ``output_column=code_column`` keyword argument."""
    return decode_codes(df, source.lookup("code_dict"), labels=code_columns)


def with_aliases(source: Source, df: DataFrame, **code_columns: str) -> DataFrame:
    """Add an alias column for each ``output_column=code_column`` keyword argument."""
    return decode_codes(df, source.lookup("code_dict"), aliases=code_columns)


def with_county(
    source: Source, df: DataFrame, county_id_col: str, output_col: str
) -> DataFrame:
    """Look up the area name for ``county_id_col`` and add it as ``output_col``."""
    area_names = source.lookup("areas").selectExpr(
        f"area_id AS {county_id_col}", f"area_nm AS {output_col}"
    )
    return df.join(area_names, county_id_col, "left")


def read_with_coord_format(source: Source, table: str) -> DataFrame:
    """Read a table with coordinates and add their ``format`` label."""
    return with_labels(source, source.table(table), format="crdnt_cd")


def get_station_points(source: Source, pair: Pair | None = None) -> DataFrame:
    """Return all stations with a ``shape`` built from ``pair`` (default: current coordinates)."""
    return with_point(
        read_with_coord_format(source, "stations"), pair or current_coord_pair()
    )


def get_located_stations(source: Source, pair: Pair | None = None) -> DataFrame:
    """Return the rows of :func:`get_station_points` that have a point."""
    pair = pair or current_coord_pair()
    return with_point(
        read_with_coord_format(source, "stations").filter(pair.has_point()), pair
    )


def get_located_sites(source: Source, sites: DataFrame) -> DataFrame:
    """Return ``site_id``, ``cur_id`` and ``shape`` for the site rows that have a point."""
    pair = site_coord_pair()
    labelled_sites = with_labels(source, sites, format="crdnt_cd")
    return with_point(labelled_sites.filter(pair.has_point()), pair).select(
        "site_id", "cur_id", "shape"
    )


def get_erp_projects(source: Source) -> DataFrame:
    """Return environmental resource permit projects with ``rule_code`` and ``rule_description``."""
    rules = source.lookup("code_dict").selectExpr(
        "tp_id AS fac_rule_id",
        "tp_dsc AS rule_code",
        "alias_tp_dsc AS rule_description",
    )
    rules = rules.filter(F.col("rule_code").isin(*district.ERP_RULES))
    return source.table("projects").join(rules, "fac_rule_id")


def filter_basin_reviewable(df: DataFrame) -> DataFrame:
    """Keep rows whose ``rule_description`` is non-null and is neither an exemption nor forestry."""
    return df.filter(
        ~F.col("rule_description").isin(*district.RULES_EXEMPT_FROM_BASIN_REVIEW)
    )


def get_well_applications(source: Source) -> DataFrame:
    """Return all projects under the well construction rule, regardless of status."""
    return source.table("projects").filter(
        F.col("fac_rule_id") == district.WELL_RULE_ID
    )


def get_active_applications(source: Source) -> DataFrame:
    """Return well applications with a timeline, known not to be rescinded, denied or withdrawn."""
    codes = source.lookup("code_dict")
    with_timeline_df = get_well_applications(source).filter(
        F.col("timeline").isNotNull()
    )
    active_stage_df = exclude_labels(
        with_timeline_df, codes, "proj_stg_cd", district.TERMINATED_STAGES
    )
    return exclude_labels(
        active_stage_df, codes, "proj_rcmmd_cd", district.TERMINATED_RECOMMENDATIONS
    )


def get_representative_stations(source: Source) -> DataFrame:
    """Return the lowest ``stn_id`` per ``cur_id``, even if that station has no valid point."""
    project_stations = source.table("proj_stations").filter("stn_id IS NOT NULL")
    return project_stations.groupBy("cur_id").agg(F.min("stn_id").alias("stn_id"))


def with_old_coord_pair(source: Source, applications: DataFrame) -> DataFrame:
    """Rename application coordinates to ``old_*`` to avoid collisions when joining stations."""
    renamed_df = applications.withColumnsRenamed(
        {"long_no": "old_long_no", "lat_no": "old_lat_no"}
    )
    return with_labels(source, renamed_df, old_format="crdnt_cd").drop("crdnt_cd")


def get_active_permits(source: Source) -> DataFrame:
    """Return one row per active well permit: application, station and both coordinate formats."""
    applications = with_old_coord_pair(source, get_active_applications(source))
    permits = applications.join(get_representative_stations(source), "cur_id")
    return join_skewed(permits, read_with_coord_format(source, "stations"), ["stn_id"])


def get_permit_points(source: Source) -> DataFrame:
    """Return active well permits with ``new`` and ``old`` points, either of which may be null."""
    return with_point(
        with_point(get_active_permits(source), current_coord_pair(), "new"),
        application_coord_pair(),
        "old",
    )


def get_areas_by_kind(source: Source, kind: str) -> DataFrame:
    return source.table("areas", F.col("kind") == kind)


def get_polygon_layers(source: Source) -> dict[str, DataFrame]:
    """Return the land project, management area and river basin layers, keyed by layer name.

    The first column of each layer is its ID.
    """
    return {
        "land": source.table("land_projects"),
        "wma": source.table("wma_areas"),
        "basin": get_areas_by_kind(source, "basin"),
    }


def get_layer_shapes(source: Source) -> DataFrame:
    """Union all :func:`get_polygon_layers` into ``layer``, ``shape_id`` and ``shape`` columns."""
    return union_all(
        df.selectExpr(f"'{layer}' AS layer", f"{df.columns[0]} AS shape_id", "shape")
        for layer, df in get_polygon_layers(source).items()
    )


def build_area_index(source: Source, kind: str) -> PolygonIndex:
    """Index the ``basin`` or ``county`` areas for point-in-polygon lookups of ``area_id``."""
    return PolygonIndex.build(
        get_areas_by_kind(source, kind), ["area_id"], AREA_CELL_M
    ).stored()
