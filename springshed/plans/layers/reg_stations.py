"""The regulated stations layer: each well, pump or gauge with its permits and allocations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.district import LAST_MIGRATED_PROJECT_ID
from springshed.functions.cleansing import flag_label, station_method
from springshed.operators.codes import filter_by_labels
from springshed.operators.joins import join_skewed
from springshed.operators.permit_numbers import with_permit_parts
from springshed.plans import records
from springshed.plans.allocations.averages import (
    USE_CODE_COLUMNS,
    WITHDRAWAL_KEY,
    average_allocations,
)
from springshed.plans.layers.publishing import RefreshSpec, read_layer, with_xy_columns
from springshed.plans.layers.specs import REG_STATION
from springshed.sources.reader import Source, SourceLike, explode_struct_array
from springshed.sources.store import Store

# The party role published as the owner, and the source type published as null.
OWNER_ROLE = "Applicant"
HIDDEN_SOURCE_TYPE = "Unconfined Aquifer"

# Layer fields mapped to the station-use reporting flags they are decoded from.
REPORTING_FLAGS = {
    "pumping_report": "en50_cd",
    "wq_mi": "wtr_qual_mi_cd",
    "wq_lp": "wtr_qual_lp_cd",
    "wl_gw": "wtr_lvl_gw_cd",
}


def reg_station_rows(source: Source, old_rules: bool = False) -> DataFrame:
    """Build one row per distinct station, permit, applicant and water use, at the original point.

    Rows are deduplicated before the station attributes are joined. The intake diameter applies only
    to pumps, so each use is emitted with and without it, then filtered by station type after the join.
    """
    uses = _station_uses(source).join(_applicants(source), "cur_id")
    uses = uses.join(_allocations(source), list(WITHDRAWAL_KEY), "left")
    intake_variants = (
        "inline(array(struct(intake, true), struct(double(NULL) AS intake, false)))"
    )
    uses = uses.selectExpr("*", f"{intake_variants} AS (shown_intake, for_pump)")
    uses = uses.drop("cur_id", "site_id", "proj_wtr_srce_id", "intake")
    distinct_uses = uses.groupBy(uses.columns[:-1]).agg(
        F.bool_or("for_pump").alias("for_pump")
    )

    station_type = F.col("station_type")
    intake = F.col("shown_intake")
    rows = join_skewed(distinct_uses, _stations(source, old_rules), ["stn_id"])
    rows = rows.filter(
        F.when(station_type == "Pump", F.col("for_pump")).otherwise(intake.isNull())
    )
    diameter = F.when(station_type == "Pump", intake).when(
        station_type == "Well", F.col("casing")
    )
    rows = rows.withColumn("diameter", diameter).withColumnRenamed(
        "stn_id", "station_id"
    )
    return with_permit_parts(rows, "project_number")


def _station_uses(source: Source) -> DataFrame:
    uses = records.with_labels(
        source,
        source.table("proj_stations"),
        source_type="srce_tp_cd",
        monitoring_well_type="mon_well_tp_cd",
        meter_type="acct_mthd_tp_cd",
    )
    return uses.select(
        "cur_id",
        *WITHDRAWAL_KEY,
        "monitoring_well_type",
        "meter_type",
        F.nullif("source_type", F.lit(HIDDEN_SOURCE_TYPE)).alias("water_source_type"),
        F.col("srce_nm").alias("water_source_name"),
        F.col("pmp_intk_dmtr").alias("intake"),
        F.col("pmp_max_cap_qty").alias("pump_rate"),
        F.col("well_prmt_no").alias("wps_permit"),
        *(
            flag_label(F.col(flag)).alias(name)
            for name, flag in REPORTING_FLAGS.items()
        ),
    )


def _allocations(source: Source) -> DataFrame:
    level_columns = {
        f"water_use_level_{level}": code
        for level, code in enumerate(USE_CODE_COLUMNS, start=1)
    }
    averages = records.with_labels(source, average_allocations(source), **level_columns)
    return averages.select(*WITHDRAWAL_KEY, *level_columns, "station_allocation_gpd")


def _applicants(source: Source) -> DataFrame:
    projects = records.with_labels(
        source,
        source.table("projects"),
        project_primary_use="proj_use_tp_cd",
        project_secondary_use="proj_use_sub_1_tp_cd",
    )
    projects = records.with_aliases(
        source, projects, application_status="proj_stg_cd"
    ).selectExpr(
        "cur_id",
        "application_status",
        "project_primary_use",
        "project_secondary_use",
        "parties",
        "full_app_no AS project_number",
        "lgcy_app_no AS legacy_permit_number",
        f"IF(cur_id <= {LAST_MIGRATED_PROJECT_ID}, cur_id, NULL) AS legacy_apnum",
        "prmt_wtr_alloc_qty AS project_allocation_gpd",
        "new_wtr_alloc_qty AS project_allocation_monthly",
        "timeline.expir_dt AS expiration_date",
    )
    renames = {
        "bsns_nm": "owner_company_name",
        "frst_nm": "owner_first_name",
        "last_nm": "owner_last_name",
    }
    parties = explode_struct_array(projects, "parties").withColumnsRenamed(renames)
    applicants = filter_by_labels(
        parties, source.lookup("code_dict"), "prty_role_tp_cd", [OWNER_ROLE]
    )
    return applicants.drop("prty_role_tp_cd")


def _stations(source: Source, old_rules: bool) -> DataFrame:
    coord_pair = records.original_coord_pair()
    stations = records.with_labels(
        source,
        records.get_station_points(source, coord_pair),
        station_type="stn_tp_cd",
        station_status="stn_stts_cd",
        method="mthd_dtrmn_cd",
    )
    if old_rules:
        stations = stations.filter(coord_pair.old_rule_loss().isNull())
    return records.with_county(source, stations, "cnty_id", "station_county").select(
        "stn_id",
        "inv_id",
        "shape",
        "station_type",
        "station_status",
        "station_county",
        station_method(F.col("method")).alias("location_method"),
        F.col("fl_unq_well_id").alias("fluwid"),
        F.col("stn_nm").alias("station_name"),
        F.col("pnt_loc_dsc").alias("station_location"),
        F.col("nomnl_csng_dmtr_qty").alias("casing"),
        F.col("totl_well_csng_dpth_qty").alias("casing_depth"),
        F.col("cur_well_dpth_qty").alias("well_depth"),
    )


REG_STATION_REFRESH = RefreshSpec(
    REG_STATION,
    ("stations", "proj_stations", "projects", "allocations", "code_dict", "areas"),
    reg_station_rows,
)


def reg_stations_refresh(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    strict: bool = False,
    old_rules: bool = False,
    min_point_percent: float = 0.0,
) -> DataFrame:
    """Rebuild and publish the regulated stations layer, and return its rows."""
    store = Store(spark, target)
    release = REG_STATION_REFRESH.run(
        spark, source, store, strict, old_rules, min_point_percent
    )
    return with_xy_columns(read_layer(release, REG_STATION), REG_STATION)
