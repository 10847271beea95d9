"""Splitting permit numbers such as ``IND-073-12345-2``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column names for the hyphen-delimited parts of a permit number, and the maximum length of each part.
PERMIT_PARTS = (
    "permit_type",
    "county_fips",
    "official_permit_number",
    "sequence_number",
)
PERMIT_PART_WIDTH = 8


def with_raw_permit_parts(df: DataFrame, permit_col: str) -> DataFrame:
    """Add the four permit part columns without validating their length.

    Each of the first three parts is null unless followed by a hyphen. The last part is everything
    after the third hyphen, or the entire permit number if it has fewer than three hyphens.
    """
    parts = F.col("_parts")
    last_index = len(PERMIT_PARTS) - 1
    part_exprs = [
        F.when(F.size(parts) > index + 1, F.get(parts, index))
        for index in range(last_index)
    ]
    part_exprs.append(F.coalesce(F.get(parts, last_index), permit_col))
    split_df = df.withColumn("_parts", F.split(permit_col, "-", len(PERMIT_PARTS)))
    return split_df.withColumns(dict(zip(PERMIT_PARTS, part_exprs))).drop("_parts")


def has_oversized_part(permit_col: str) -> Column:
    """Return whether any part from :func:`with_raw_permit_parts` is too long, or null for null input."""
    length_quantifier = f"{{0,{PERMIT_PART_WIDTH}}}+"
    prefix_pattern = f"[^-]{length_quantifier}-" * (len(PERMIT_PARTS) - 1)
    return ~F.col(permit_col).rlike(
        rf"(?s)^(?:{prefix_pattern})?.{length_quantifier}\z"
    )


def nullify_invalid_parts(df: DataFrame) -> DataFrame:
    """Replace empty and oversized permit parts with null."""
    return df.withColumns(
        {
            name: F.when(F.length(name).between(1, PERMIT_PART_WIDTH), F.col(name))
            for name in PERMIT_PARTS
        }
    )


def with_permit_parts(df: DataFrame, permit_col: str) -> DataFrame:
    """Add the four permit part columns as they appear in the layers, with invalid parts set to null."""
    return nullify_invalid_parts(with_raw_permit_parts(df, permit_col))
