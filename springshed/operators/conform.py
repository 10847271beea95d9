"""Layer definitions and helpers for conforming DataFrames to their schemas."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from springshed.errors import SchemaError

POINT_TYPE = StructType().add("x", "double").add("y", "double").add("srid", "integer")


@dataclass(frozen=True)
class Layer:
    """Definition of a published table: its ordered fields, id column and lookup keys.

    The table is sorted by the first of its ``lookup_keys``. ``indexed`` lists additional searchable
    text or point fields, which are written to a companion index table.

    ``VarcharType`` fields are stored as strings. Over-length values are reported, not truncated.
    """

    name: str
    fields: Mapping[str, DataType]
    id_column: str = "objectid"
    lookup_keys: tuple[str, ...] = ()
    indexed: tuple[str, ...] = ()

    @property
    def stored_fields(self) -> list[StructField]:
        return [
            StructField(name, StringType() if isinstance(dtype, VarcharType) else dtype)
            for name, dtype in self.fields.items()
        ]

    @property
    def schema(self) -> str:
        """The stored schema as a DDL string, with the id column first."""
        columns = [
            f"`{field.name}` {field.dataType.simpleString()}"
            for field in self.stored_fields
        ]
        return ", ".join([f"{self.id_column} bigint", *columns])

    @property
    def attributes(self) -> list[str]:
        """The names of the non-geometry fields."""
        return [name for name, dtype in self.fields.items() if dtype != POINT_TYPE]

    @property
    def widths(self) -> dict[str, int]:
        return {
            name: dtype.length
            for name, dtype in self.fields.items()
            if isinstance(dtype, VarcharType)
        }


def conform_to_schema(df: DataFrame, layer: Layer) -> DataFrame:
    """Select and cast the layer's fields in order, rounding fractional values for integer fields."""
    source_types = {field.name: field.dataType for field in df.schema}
    if missing := [name for name in layer.fields if name not in source_types]:
        raise SchemaError(f"rows for {layer.name} lack {', '.join(missing)}")

    def build_cast_expr(field: StructField) -> str:
        expr, dtype = f"`{field.name}`", field.dataType
        if isinstance(source_types[field.name], FractionalType) and isinstance(
            dtype, IntegralType
        ):
            expr = f"round({expr})"
        return f"CAST({expr} AS {dtype.simpleString()}) AS `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, layer.stored_fields))


def any_exceeds_width(widths: Mapping[str, int]) -> Column:
    """Return whether any text column exceeds its maximum width. The result is never null."""
    conditions = [f"length(`{name}`) > {width}" for name, width in widths.items()]
    return F.expr(" OR ".join(conditions) or "false").eqNullSafe(True)


def find_width_violations(
    df: DataFrame, key: str, widths: Mapping[str, int]
) -> DataFrame:
    """Return the key, ``field``, ``value``, ``value_length`` and ``width`` of each over-length value."""
    struct_exprs = ", ".join(
        f"named_struct('field', '{name}', 'value', `{name}`, 'width', {width})"
        for name, width in widths.items()
    )
    # Avoid a filter here: with this many columns, the optimizer would infer a constraint for every
    # combination of their aliases.
    candidates = F.when(any_exceeds_width(widths), F.expr(f"array({struct_exprs})"))
    return (
        df.select(key, F.inline(candidates))
        .selectExpr(key, "field", "value", "length(value) AS value_length", "width")
        .filter("value_length > width")
    )


def apply_field_map(df: DataFrame, field_map: Sequence[tuple[str, str]]) -> DataFrame:
    """Select and rename columns from (old, new) pairs, failing fast if the mapping is invalid."""
    if missing := [old for old, _ in field_map if old not in df.columns]:
        raise SchemaError(f"the field map names missing fields: {', '.join(missing)}")
    target_counts = Counter(new.lower() for _, new in field_map)
    if duplicates := [new for new, count in target_counts.items() if count > 1]:
        raise SchemaError(f"the field map fills a field twice: {', '.join(duplicates)}")
    return df.selectExpr(*(f"`{old}` AS `{new}`" for old, new in field_map))
