"""Lookups of coded columns in the code dictionary (``tp_id``, ``tp_dsc``, ``alias_tp_dsc``)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decode_codes(
    df: DataFrame,
    dictionary: DataFrame,
    labels: Mapping[str, str] | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add label and alias columns, each specified as ``{new column: code column}``.

    Unknown codes decode to null. All label joins reuse one broadcast of the dictionary, as do all
    alias joins.
    """
    for text_col, column_map in (("tp_dsc", labels), ("alias_tp_dsc", aliases)):
        for output_col, code_col in (column_map or {}).items():
            lookup_df = dictionary.selectExpr(
                f"tp_id AS `{code_col}`", f"{text_col} AS `{output_col}`"
            )
            df = df.join(lookup_df, code_col, "left")
    return df


def filter_by_labels(
    df: DataFrame, dictionary: DataFrame, code_col: str, labels: Sequence[str]
) -> DataFrame:
    """Keep rows whose code maps to one of ``labels``."""
    return _filter_by_codes(df, dictionary, code_col, F.col("tp_dsc").isin(*labels))


def exclude_labels(
    df: DataFrame, dictionary: DataFrame, code_col: str, labels: Sequence[str]
) -> DataFrame:
    """Drop rows whose code maps to one of ``labels``. Rows with no label are also dropped."""
    return _filter_by_codes(df, dictionary, code_col, ~F.col("tp_dsc").isin(*labels))


def _filter_by_codes(
    df: DataFrame, dictionary: DataFrame, code_col: str, condition: Column
) -> DataFrame:
    return df.join(
        dictionary.filter(condition).selectExpr(f"tp_id AS `{code_col}`"),
        code_col,
        "left_semi",
    )
