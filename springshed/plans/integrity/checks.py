"""Key and foreign key constraints on the source tables, and the jobs that validate them."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.operators.integrity import (
    find_key_violations,
    find_orphans,
    require_no_violations,
)
from springshed.operators.joins import union_all
from springshed.operators.statistics import find_heavy_hitters
from springshed.plans.lineage.catalog import NAME_COLUMNS
from springshed.sources.reader import Source, SourceLike, open_source
from springshed.sources.schemas import FLAG_COLUMNS, PERMIT_SYSTEM_TABLES
from springshed.sources.store import Store


class KeyConstraint(NamedTuple):
    table: str
    columns: tuple[str, ...]
    primary: bool
    ignoring_case: tuple[str, ...] = ()


KEY_CONSTRAINTS = {
    "column_names": KeyConstraint(
        "catalog_columns",
        ("tier", *NAME_COLUMNS),
        primary=False,
        ignoring_case=NAME_COLUMNS,
    ),
    "link_ends": KeyConstraint("catalog_links", ("from_id", "to_id"), primary=True),
    "inventory_id": KeyConstraint("well_inv", ("inv_id",), primary=True),
}

# Maps each parent column to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "catalog_columns.id": ("catalog_links.from_id", "catalog_links.to_id"),
    "projects.cur_id": (
        "proj_sites.cur_id",
        "proj_stations.cur_id",
        "cmplnc_items.cur_id",
        "projects.cup_cur_id",
        "projects.related.rltd_cur_id",
    ),
    "stations.stn_id": (
        "proj_stations.stn_id",
        "cmplnc_items.stn_id",
        "allocations.stn_id",
    ),
    "well_inv.inv_id": ("stations.inv_id",),
}

# Join and grouping keys that are known to be skewed.
SKEW_MONITORED_KEYS = (
    "allocations.site_id",
    "cmplnc_items.cur_id",
    "proj_stations.cur_id",
    "projects.dep_lic_no",
)


def read_column_values(source: Source, path: str) -> DataFrame:
    """Read ``table.column``, or explode ``table.array.field``, into a ``value`` column."""
    table, _, column = path.partition(".")
    value = F.explode(column) if "." in column else F.col(column)
    return source.stored(table).select(value.alias("value"))


def load_if_valid(
    source: Source,
    tables: Iterable[str],
    violations: DataFrame,
    target: str,
    dataset: str,
) -> None:
    """Publish copies of source tables, or raise on violations and leave the target unchanged."""
    require_no_violations(violations, f"{dataset} was not loaded because of violations")
    with Store(source.spark, target).publish(dataset) as release:
        release.write_all({name: source.stored(name) for name in tables})


def key_violations(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Find duplicate keys and nulls in primary keys.

    If ``target`` is given, the validated tables are published there as ``key_checked`` when there
    are no violations; otherwise the job fails.
    """
    source = open_source(spark, source)

    def check_constraint(name: str, constraint: KeyConstraint) -> DataFrame:
        uppercased_cols = {
            column: F.upper(column) for column in constraint.ignoring_case
        }
        df = source.table(constraint.table).withColumns(uppercased_cols)
        key_parts = F.array(
            *(F.col(column).cast("string") for column in constraint.columns)
        )
        return find_key_violations(
            df, constraint.columns, primary=constraint.primary
        ).select(
            F.lit(name).alias("check_name"),
            F.array_join(key_parts, "|", null_replacement="").alias("key_text"),
            "violation",
            "row_count",
        )

    violations = union_all(
        check_constraint(name, constraint)
        for name, constraint in KEY_CONSTRAINTS.items()
    )
    if target:
        tables = [constraint.table for constraint in KEY_CONSTRAINTS.values()]
        load_if_valid(source, tables, violations, target, "key_checked")
    return violations


def orphan_references(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Find foreign key values with no parent row, which inner joins would silently drop.

    If ``target`` is given, the validated tables are published there as ``reference_checked`` when
    there are no violations; otherwise the job fails.
    """
    source = open_source(spark, source)

    def check_foreign_keys(parent: str, children: Iterable[str]) -> DataFrame:
        references = union_all(
            read_column_values(source, child).selectExpr(
                f"'{child}' AS check_name", "value"
            )
            for child in children
        )
        return find_orphans(
            references, "value", read_column_values(source, parent), "value"
        )

    orphans = union_all(
        check_foreign_keys(parent, children)
        for parent, children in FOREIGN_KEYS.items()
    )
    violations = orphans.selectExpr("check_name", "value AS missing_id", "row_count")
    if target:
        paths = [
            path
            for parent, children in FOREIGN_KEYS.items()
            for path in (parent, *children)
        ]
        tables = {path.partition(".")[0] for path in paths}
        load_if_valid(source, tables, violations, target, "reference_checked")
    return violations


def undecodable_codes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count unknown or unlabelled codes, which would decode to null in the layers."""
    source = open_source(spark, source)
    tables = [
        (name, source.stored(name))
        for name in PERMIT_SYSTEM_TABLES
        if name != "code_dict"
    ]
    role_codes = F.explode("parties.prty_role_tp_cd").alias("prty_role_tp_cd")
    tables.append(("projects", source.stored("projects").select(role_codes)))
    codes = union_all(
        df.unpivot(
            F.lit(name).alias("table_name"), _code_columns(df), "column_name", "code"
        )
        for name, df in tables
    )
    code_dict = source.lookup("code_dict").selectExpr(
        "tp_id AS code", "tp_dsc", "true AS known"
    )
    return (
        codes.join(code_dict, "code", "left")
        .filter("code IS NOT NULL AND tp_dsc IS NULL")
        .withColumn(
            "problem", F.when(F.col("known"), "no label").otherwise("unknown code")
        )
        .groupBy("table_name", "column_name", "code", "problem")
        .agg(F.count("*").alias("row_count"))
    )


def _code_columns(df: DataFrame) -> list[str]:
    code_cols = [
        name for name in df.columns if name.endswith("_cd") or name == "fac_rule_id"
    ]
    return [name for name in code_cols if name not in FLAG_COLUMNS]


def approx_heavy_keys(
    spark: SparkSession, source: SourceLike, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among the site, project and contractor keys to detect data skew."""
    source = open_source(spark, source)
    return union_all(
        find_heavy_hitters(read_column_values(source, path), "value", share).selectExpr(
            f"'{path}' AS key_name", "value AS key_value", "row_count", "total_rows"
        )
        for path in SKEW_MONITORED_KEYS
    )
