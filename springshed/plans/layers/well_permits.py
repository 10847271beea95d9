"""The layer of well construction permits that were not rescinded, denied or withdrawn."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.functions.cleansing import flag_label, station_method
from springshed.operators.joins import union_all
from springshed.operators.locate import with_point
from springshed.plans import records
from springshed.plans.layers.publishing import RefreshSpec, read_layer, with_xy_columns
from springshed.plans.layers.specs import WELL_PERMITS
from springshed.sources.reader import (
    FilteredSource,
    Source,
    SourceLike,
    explode_struct_array,
)
from springshed.sources.scratch import materialize
from springshed.sources.store import Store

# Application columns copied to the layer unchanged, mapped to their layer field names.
APPLICATION_FIELDS = {
    "full_app_no": "permit_number",
    "lgcy_app_no": "legacy_permit_number",
    "offcl_id": "official_id",
    "ownr_frst_nm": "owner_first",
    "ownr_last_nm": "owner_last",
    "prmry_csng_dmtr_qty": "diameter",
    "est_well_dpth_qty": "appl_well_depth",
    "est_csng_dpth_qty": "appl_casing_depth",
    "top_opn_intrvl_dpth_val": "open_hole_from",
    "btm_opn_intrvl_dpth_val": "open_hole_to",
    "top_scrn_intrvl_dpth_val": "screen_from",
    "btm_scrn_intrvl_dpth_val": "screen_to",
    "loc_frst_addr_txt": "well_street",
    "loc_scnd_addr_txt": "well_street_2",
    "loc_city_nm": "well_city",
    "prcl_id": "parcel_id",
    "dep_lic_no": "contractor_license",
    "cntrctr_nm": "contractor_name",
}

# Layer fields that hold a code's label, mapped to the application's code column.
APPLICATION_LABELS = {
    "job_type": "app_tp_cd",
    "well_use": "well_use_cd",
    "grout_line": "grout_ln_tp_cd",
    "construction_method": "well_constr_mthd_cd",
}


def build_permit_rows(
    source: Source, add_points: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join the layer's sources into one row per active permit, related entry and completion report.

    ``add_points`` runs while the rows are still narrow and have just the two stored coordinate
    pairs. The many application attributes are joined last, so they are shuffled at most once.
    """
    related_columns = {
        "related_permit_1": F.try_element_at("numbers", "rltd_cur_id"),
        "related_permit_2": F.col("rltd_txt"),
        "cu_permit": F.try_element_at("numbers", "cup_cur_id"),
    }

    def build_part_rows(part: FilteredSource) -> DataFrame:
        join_fn = _join_bucketed if part.is_bucketed else _join_with_shuffle
        permits, rows = join_fn(part.source)
        rows = rows.join(_referenced_permit_numbers(source, permits), "cur_id", "left")
        rows = (
            explode_struct_array(rows, "related")
            .withColumns(related_columns)
            .drop("numbers")
        )
        return _with_application_fields(part.source, add_points(rows))

    return union_all(
        map(build_part_rows, source.parts("projects", "proj_stations", "cmplnc_items"))
    )


def _join_with_shuffle(source: Source) -> tuple[DataFrame, DataFrame]:
    """Return narrow, materialized active permits, and those rows joined to reports and stations."""
    reports = _completion_reports(source)
    permits = materialize(
        _applications(source).join(_min_station_per_permit(source, reports), "cur_id")
    )
    # Spark can split skewed partitions on either side of an inner join, in case one permit has
    # most of the reports.
    with_reports = permits.filter("reported").join(reports, ["cur_id", "stn_id"])
    rows = union_all([with_reports, permits.filter("NOT reported")], fill=True).drop(
        "reported"
    )
    return permits, rows.join(_stations(source), "stn_id")


def _join_bucketed(source: Source) -> tuple[DataFrame, DataFrame]:
    """Like ``_join_with_shuffle``, for bucketed tables with no skewed project.

    Stored rows stay in their buckets. Only id pairs are shuffled to the station buckets, and the
    matched station columns are shuffled back.
    """
    permits = _applications(source).join(
        records.get_representative_stations(source), "cur_id"
    )
    station_keys = permits.select("cur_id", "stn_id")
    stations = union_all(
        station_keys.filter(part.condition)
        .join(_stations(part.source), "stn_id")
        .drop("stn_id")
        for part in source.parts("stations")
    )
    key_renames = {"cur_id": "report_cur_id", "stn_id": "report_stn_id"}
    reports = _completion_reports(source).withColumnsRenamed(key_renames)
    # Use BETWEEN because a second equality would make Spark shuffle both sides on the two keys.
    join_condition = F.expr(
        "cur_id = report_cur_id AND stn_id BETWEEN report_stn_id AND report_stn_id"
    )
    rows = permits.join(reports, join_condition, "left").drop(*key_renames.values())
    return permits, rows.join(stations, "cur_id")


def _applications(source: Source) -> DataFrame:
    return records.with_old_coord_pair(
        source, records.get_active_applications(source)
    ).select(
        "cur_id", "cup_cur_id", "related", "old_long_no", "old_lat_no", "old_format"
    )


def _min_station_per_permit(source: Source, reports: DataFrame) -> DataFrame:
    """Return the lowest linked ``stn_id`` per ``cur_id``, flagged ``reported`` if it has a report."""
    links = source.table("proj_stations").selectExpr(
        "cur_id", "stn_id", "false AS is_report"
    )
    pairs = links.union(reports.selectExpr("cur_id", "stn_id", "true")).dropna()
    pairs = pairs.groupBy("cur_id", "stn_id").agg(
        F.bool_and("is_report").alias("unlinked"),
        F.bool_or("is_report").alias("reported"),
    )
    min_station_aggs = F.min("stn_id").alias("stn_id"), F.min_by(
        "reported", "stn_id"
    ).alias("reported")
    return pairs.filter("NOT unlinked").groupBy("cur_id").agg(*min_station_aggs)


def _referenced_permit_numbers(source: Source, permits: DataFrame) -> DataFrame:
    """Build ``numbers``, a map of project id to permit number, for permits with known references.

    Most references are null. The inner join filters those out before the shuffle.
    """
    referenced_ids = F.array_append(
        F.coalesce("related.rltd_cur_id", F.array()), F.col("cup_cur_id")
    )
    references = permits.select(
        "cur_id", F.explode(F.array_distinct(referenced_ids)).alias("other_id")
    )
    permit_numbers = source.table("projects").selectExpr(
        "cur_id AS other_id", "full_app_no"
    )
    map_entries = F.collect_list(F.struct("other_id", "full_app_no"))
    grouped = references.join(permit_numbers, "other_id").groupBy("cur_id")
    return grouped.agg(F.map_from_entries(map_entries).alias("numbers"))


def _completion_reports(source: Source) -> DataFrame:
    return source.table("cmplnc_items").selectExpr(
        "cur_id",
        "stn_id",
        "cmplt_dt AS completion_date",
        "totl_well_dpth_qty AS wcr_well_depth",
        "csd_dpth_qty AS wcr_casing_depth",
    )


def _stations(source: Source) -> DataFrame:
    stations = records.read_with_coord_format(source, "stations")
    stations = records.with_labels(source, stations, method="mthd_dtrmn_cd")
    return records.with_county(source, stations, "cnty_id", "well_county").select(
        "stn_id",
        "long_no",
        "lat_no",
        "format",
        "well_county",
        station_method(F.col("method")).alias("location_method"),
        F.col("fl_unq_well_id").alias("fluwid"),
        F.col("twnshp_id").alias("township"),
        F.col("rng_id").alias("range"),
        F.col("sect_id").alias("section"),
    )


def _with_application_fields(source: Source, rows: DataFrame) -> DataFrame:
    """Join the layer's application fields to each row on ``cur_id``."""
    applications = records.with_labels(
        source, records.get_active_applications(source), **APPLICATION_LABELS
    )
    applications = records.with_aliases(source, applications, status="proj_stg_cd")
    derived_columns = {
        "issue_date": F.col("timeline.dcsn_dt"),
        "expiration_date": F.col("timeline.expir_dt"),
        "exemption": flag_label(F.col("exmpt_cd"), when_null="No"),
        "arc": flag_label(F.col("arc_cd"), when_null="No"),
        "wrca": flag_label(F.col("wrca_cd")),
        "w62_524": flag_label(F.col("delin_cd")),
    }
    alias_exprs = [
        f"{column} AS {field}" for column, field in APPLICATION_FIELDS.items()
    ]
    application_fields = applications.withColumns(derived_columns).selectExpr(
        "cur_id", "status", *APPLICATION_LABELS, *derived_columns, *alias_exprs
    )
    return rows.join(application_fields, "cur_id")


def well_permit_rows(source: Source, old_rules: bool = False) -> DataFrame:
    """Build the layer's rows, with each station's current point and its coordinates in degrees."""
    coord_pair = records.current_coord_pair()

    def add_points(rows: DataFrame) -> DataFrame:
        filtered = (
            rows.filter(coord_pair.old_rule_loss().isNull()) if old_rules else rows
        )
        return with_point(filtered, coord_pair, degrees=("longitude", "latitude"))

    return build_permit_rows(source, add_points)


WELL_PERMITS_REFRESH = RefreshSpec(
    WELL_PERMITS,
    ("projects", "proj_stations", "stations", "cmplnc_items", "code_dict", "areas"),
    well_permit_rows,
)


def well_permits_refresh(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    strict: bool = False,
    old_rules: bool = False,
    min_point_percent: float = 0.0,
) -> DataFrame:
    """Rebuild and publish the layer of active well permits, and return its rows."""
    store = Store(spark, target)
    release = WELL_PERMITS_REFRESH.run(
        spark, source, store, strict, old_rules, min_point_percent
    )
    return with_xy_columns(read_layer(release, WELL_PERMITS), WELL_PERMITS)
