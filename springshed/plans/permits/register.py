"""Data quality checks and aggregate reports for the permit register."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from springshed.functions.cleansing import first_matching_label, is_plausible_date
from springshed.operators import permit_numbers
from springshed.operators.conform import any_exceeds_width
from springshed.operators.integrity import require_no_violations
from springshed.operators.joins import join_skewed
from springshed.plans import records
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.scratch import materialize


def permit_number_pieces(
    spark: SparkSession, source: SourceLike, *, strict: bool = False
) -> DataFrame:
    """Split each permit number into its four parts, flagging malformed and duplicate numbers.

    A part that exceeds its field width is set to null, or raises an error if ``strict`` is set.
    """
    projects = (
        open_source(spark, source).table("projects").select("cur_id", "full_app_no")
    )
    permit_number = F.col("full_app_no")
    part_columns = permit_numbers.PERMIT_PARTS
    too_long = any_exceeds_width(
        dict.fromkeys(part_columns, permit_numbers.PERMIT_PART_WIDTH)
    )
    if strict:
        parts_df = permit_numbers.with_raw_permit_parts(projects, "full_app_no")
        require_no_violations(
            parts_df.filter(too_long), "permit numbers have pieces that are too long"
        )
    duplicate_counts = projects.groupBy("full_app_no").count().filter("count > 1")
    projects_with_counts = join_skewed(
        projects, duplicate_counts, ["full_app_no"], "left"
    )
    parts_df = permit_numbers.with_raw_permit_parts(
        projects_with_counts, "full_app_no"
    ).withColumn("too_long", too_long)
    error_conditions = {
        "missing": permit_number.isNull(),
        "too long": F.col("too_long"),
        "incomplete": F.concat(*part_columns).isNull(),
    }
    return permit_numbers.nullify_invalid_parts(parts_df).select(
        "cur_id",
        *part_columns,
        first_matching_label(error_conditions, default="ok").alias("status"),
        F.when(permit_number.isNotNull(), F.coalesce("count", F.lit(1))).alias(
            "shared_by"
        ),
    )


def permit_date_defects(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List dates that the site layer would set to null, and expiry dates before the decision."""
    source = open_source(spark, source)
    timeline_dates = source.table("projects").selectExpr(
        "cur_id AS record_id",
        """stack(2, 'dcsn_dt', timeline.dcsn_dt, NULL,
                    'expir_dt', timeline.expir_dt, timeline.dcsn_dt) AS (field, value, decided)""",
    )
    review_dates = source.table("cmplnc_items").selectExpr(
        "cmplnc_item_id AS record_id", "'revw_due_dt' AS field", "revw_due_dt AS value"
    )
    value = F.col("value")
    defect = first_matching_label(
        {
            "before year 100": ~is_plausible_date(value),
            "expires before decision": value < F.col("decided"),
        }
    )
    # Casting formats the value as stored, whereas ``date_format`` applies the session time zone.
    value_text = F.substring_index(value.cast("string"), ".", 1)
    return (
        timeline_dates.unionByName(review_dates, allowMissingColumns=True)
        .filter(defect.isNotNull())
        .select(
            "field", "record_id", value_text.alias("value_text"), defect.alias("defect")
        )
        .distinct()
    )


def active_permits_by_month(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count active, issued and expiring permits by rule and month.

    Permits are aggregated by issue month and expiry month, and the active count is derived from a
    running sum of those totals. This avoids exploding each permit into one row per month.
    """
    source = open_source(spark, source)
    decision_date = F.col("timeline.dcsn_dt")
    expiry_date = F.col("timeline.expir_dt")
    valid_projects = source.table("projects").filter(
        is_plausible_date(decision_date) & (expiry_date >= decision_date)
    )
    monthly_changes = (
        records.with_labels(source, valid_projects, rule_code="fac_rule_id")
        .withColumns(
            {"first": _month_index(decision_date), "last": _month_index(expiry_date)}
        )
        .selectExpr(
            "rule_code",
            "stack(2, first, 1, 0, last, 0, 1) AS (changed, issued, expiring)",
        )
        .groupBy("rule_code", "changed")
        .agg(F.sum("issued").alias("issued"), F.sum("expiring").alias("expiring"))
    )
    rule_window = Window.partitionBy("rule_code").orderBy("changed")
    running_total = F.sum(F.col("issued") - F.col("expiring")).over(rule_window)
    fill_end_month = F.when(running_total > 0, F.lead("changed").over(rule_window) - 1)
    return (
        monthly_changes.withColumns(
            {"carried": running_total, "until": F.coalesce(fill_end_month, "changed")}
        )
        .withColumn("month", F.explode(F.sequence("changed", "until")))
        .selectExpr(
            "rule_code",
            "make_date(int(month DIV 12), month % 12 + 1, 1) AS month_start",
            "carried + IF(month = changed, expiring, 0) AS active",
            "IF(month = changed, issued, 0) AS issued",
            "IF(month = changed, expiring, 0) AS expiring",
        )
    )


def _month_index(date_col: Column) -> Column:
    return F.year(date_col) * 12 + F.month(date_col) - 1


def erp_fanout_forecast(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each project's join fan-out in the site layer without running the full join."""
    source = open_source(spark, source)

    def count_rows_per_project(table: str, alias: str) -> DataFrame:
        return source.table(table).groupBy("cur_id").agg(F.count("*").alias(alias))

    counts = (
        records.get_erp_projects(source)
        .select(
            "cur_id",
            F.array_size("parties.prty_role_tp_cd").cast("bigint").alias("parties"),
        )
        .join(count_rows_per_project("proj_sites", "site_rows"), "cur_id")
        .join(count_rows_per_project("cmplnc_items", "items"), "cur_id", "left")
    )
    forecast = materialize(
        counts.selectExpr(
            "cur_id",
            "site_rows",
            "zeroifnull(parties) AS party_entries",
            "zeroifnull(items) AS item_rows",
            "site_rows * greatest(parties, 1) * greatest(items, 1) AS joined_rows",
        )
    )
    total_rows = forecast.select(F.sum(F.col("joined_rows").cast("double"))).scalar()
    return forecast.withColumn("share", F.col("joined_rows") / total_rows)
