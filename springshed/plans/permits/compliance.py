"""Check that permit holders and contractors submit their required reports on time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.functions.cleansing import all_matching_labels, nullify_implausible_date
from springshed.operators.codes import filter_by_labels
from springshed.operators.joins import join_skewed
from springshed.plans import records
from springshed.sources.reader import SourceLike, open_source

# Stage labels of compliance items that are pending review.
PENDING_STAGES = ("Open", "Under Review")

# Flag a reported well depth that differs from the application's estimate by more than this fraction.
DEPTH_TOLERANCE = 0.25


def _to_plausible_date(column: str) -> Column:
    return nullify_implausible_date(F.col(column)).cast("date")


def completion_report_findings(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check well completion reports for work outside the permit period and implausible depths."""
    source = open_source(spark, source)
    reports = source.table("cmplnc_items").filter("stn_id IS NOT NULL")
    depth = F.col("totl_well_dpth_qty")
    estimate = F.col("est_well_dpth_qty")
    exceeds_tolerance = F.abs(depth - estimate) > DEPTH_TOLERANCE * estimate
    finding_conditions = {
        "before issue": _to_plausible_date("cmplt_dt")
        < _to_plausible_date("timeline.dcsn_dt"),
        "after expiry": _to_plausible_date("cmplt_dt")
        > _to_plausible_date("timeline.expir_dt"),
        "casing below well": F.col("csd_dpth_qty") > depth,
        "depth off estimate": (estimate > 0) & exceeds_tolerance,
    }
    finding = F.explode(all_matching_labels(finding_conditions)).alias("finding")
    joined = join_skewed(reports, records.get_well_applications(source), ["cur_id"])
    return joined.select("cmplnc_item_id", "cur_id", "stn_id", finding).distinct()


def compliance_backlog(
    spark: SparkSession, source: SourceLike, *, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Build an aging report of compliance reviews overdue on a given date, by county and item type."""
    source = open_source(spark, source)
    pending = filter_by_labels(
        source.table("cmplnc_items"),
        source.lookup("code_dict"),
        "item_stg_cd",
        PENDING_STAGES,
    )
    overdue = pending.withColumn(
        "age", F.datediff(F.lit(as_of), _to_plausible_date("revw_due_dt"))
    )
    overdue = records.with_labels(
        source, overdue.filter("age > 0"), item_type="cmplnc_item_tp_cd"
    )
    projects = records.with_county(
        source, source.table("projects"), "prmry_cnty_id", "county"
    )
    age = F.col("age")
    return (
        overdue.join(projects, "cur_id")
        .groupBy("county", "item_type", "cmplnc_item_id")
        .agg(F.max(age).alias("age"))
        .groupBy("county", "item_type")
        .agg(
            F.count("*").alias("overdue"),
            F.count_if(age <= 90).alias("within_90_days"),
            F.count_if(age > 365).alias("over_a_year"),
            F.max(age).alias("max_age_days"),
        )
    )


def contractor_scorecard(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report each contractor's located and completed permit counts and median days to completion."""
    source = open_source(spark, source)
    well_key = ["cur_id", "stn_id"]
    completions = (
        source.table("cmplnc_items")
        .groupBy(well_key)
        .agg(F.min("cmplt_dt").alias("done"))
    )
    days_to_complete = F.datediff(
        F.col("done").cast("date"), _to_plausible_date("timeline.dcsn_dt")
    )
    return (
        records.get_active_permits(source)
        .filter("dep_lic_no IS NOT NULL")
        .join(completions, well_key, "left")
        .groupBy("dep_lic_no")
        .agg(
            F.min("cntrctr_nm").alias("contractor_name"),
            F.count("*").alias("permits"),
            F.count(records.current_coord_pair().route()).alias("located"),
            F.count("done").alias("completed"),
            # The exact median keeps one counter per distinct value; the date range bounds their number.
            F.median(days_to_complete).alias("median_days"),
        )
    )
