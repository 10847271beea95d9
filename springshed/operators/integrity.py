"""Key, referential integrity and domain checks that report violations so they can be fixed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from springshed.errors import DataError
from springshed.functions.cleansing import first_matching_label


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise a :class:`DataError` with a few examples if there are any violations."""
    examples = violations.take(3)
    if examples:
        raise DataError(f"{message}, for example {[row.asDict() for row in examples]}")


def find_key_violations(
    rows: DataFrame, key: Sequence[str], *, primary: bool
) -> DataFrame:
    """Find duplicate keys and, for a primary key, keys containing a null. Nulls compare as equal.

    Returns the key, the ``violation`` (null or repeated) and the ``row_count``.
    """
    has_null = F.array_contains(F.array(*map(F.isnull, key)), True)
    violation = first_matching_label(
        {"null": F.lit(primary) & has_null, "repeated": F.col("row_count") > 1}
    )
    return (
        rows.groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .select(*key, violation.alias("violation"), "row_count")
        .dropna(subset=["violation"])
    )


def require_key(rows: DataFrame, key: str) -> None:
    """Raise a :class:`DataError` unless a column's values are all non-null and unique.

    Integer keys are aggregated into 64-bit bitmaps of adjacent values, so consecutive ids shuffle
    only 1/64 as many rows.
    """
    if isinstance(rows.schema[key].dataType, IntegralType):
        n_distinct = F.bit_count(F.bit_or(F.expr(f"shiftleft(1L, int(`{key}` & 63))")))
        buckets = rows.groupBy(F.shiftright(key, 6))
        if (
            buckets.agg(n_distinct.eqNullSafe(F.count("*")).alias("fits"))
            .filter("NOT fits")
            .isEmpty()
        ):
            return
    require_no_violations(
        find_key_violations(rows, [key], primary=True), f"{key} is not a key"
    )


def find_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame, key: str
) -> DataFrame:
    """Find non-null ``foreign_key`` values with no matching ``key`` in ``parents``.

    Child rows are grouped by all their columns, with a ``row_count``, before the anti join.
    """
    counts = (
        children.dropna(subset=[foreign_key])
        .groupBy(*children.columns)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.join(
        parents.select(F.col(key).alias(foreign_key)).distinct(),
        foreign_key,
        "left_anti",
    )


def find_domain_violations(
    rows: DataFrame,
    key: str,
    field_domains: Mapping[str, str],
    allowed_values: DataFrame,
) -> DataFrame:
    """Find non-null values that have no exact match in their field's domain.

    ``field_domains`` maps fields to domain names. ``allowed_values`` has the columns ``domain_nm``
    and ``value``.
    """
    field_structs = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("value"),
            F.lit(domain).alias("domain_nm"),
        )
        for field, domain in field_domains.items()
    ]
    return (
        rows.select(key, F.inline(F.array(*field_structs)))
        .dropna(subset=["value"])
        .join(allowed_values, ["domain_nm", "value"], "left_anti")
        .select(key, "field", "value", "domain_nm")
    )


def with_matching_subtypes(
    rows: DataFrame, field: str, domains: Mapping[int, str], allowed_values: DataFrame
) -> DataFrame:
    """Add ``subtypes``: the codes in ``domains`` whose domain allows the row's ``field`` value."""
    codes = [
        F.when(F.col("domain_nm") == domain, code) for code, domain in domains.items()
    ]
    subtypes_by_value = (
        allowed_values.select(
            F.col("value").alias(field), F.explode(F.array(*codes)).alias("subtype")
        )
        .groupBy(field)
        .agg(F.collect_set("subtype").alias("subtypes"))
    )
    joined = rows.join(subtypes_by_value, field, "left")
    return joined.withColumn("subtypes", F.coalesce("subtypes", F.array()))


def append_attributes(rows: DataFrame, attributes: DataFrame, key: str) -> DataFrame:
    """Left join ``attributes`` on ``key``, which must be non-null and unique to prevent fan-out."""
    require_key(attributes, key)
    return rows.join(attributes, key, "left")
