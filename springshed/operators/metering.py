"""Collect a layer's row metrics during the write to avoid a second scan."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from springshed.operators.conform import Layer
from springshed.operators.locate import with_expensive_columns
from springshed.operators.permit_numbers import has_oversized_part


class LayerMetrics(NamedTuple):
    """Row counts for a layer: all rows, rows with a point, and rows with oversized text."""

    row_count: int
    with_point: int
    too_wide: int


def has_oversized_permit_part(layer: Layer) -> Column:
    """Return whether a row of the layer has a permit number with an oversized part."""
    return (
        has_oversized_part("project_number")
        if "project_number" in layer.fields
        else F.lit(False)
    )


class WriteMetricsCollector:
    """Collects the metrics of a single write."""

    def __init__(self, layer: Layer):
        self._layer = layer
        # Each text field has a bit that flags oversized values. Beyond 63 fields, bits are shared.
        self._bits = {
            name: 1 << (index % 63) for index, name in enumerate(layer.widths)
        }
        counts = F.count(F.lit(1)), F.count("shape"), F.count_if("_too_wide")
        self._counts = [
            count.alias(name) for name, count in zip(LayerMetrics._fields, counts)
        ]
        self._observation = Observation()

    def attach(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df``.

        Write the result directly: upstream of a shuffle, a retried task would be counted twice.
        """
        oversized_mask = F.bit_or("_wide_fields").alias("wide_fields")
        observed = self._tested(df).observe(
            self._observation, *self._counts, oversized_mask
        )
        return observed.drop("_wide_fields", "_too_wide")

    def figures(self) -> LayerMetrics:
        """Return the metrics observed during the write."""
        metrics = self._observation.get
        return LayerMetrics(*(metrics[name] for name in LayerMetrics._fields))

    def fitting_fields(self) -> list[str]:
        """Return the text fields that had no oversized values during the write."""
        oversized_mask = self._observation.get["wide_fields"] or 0
        return [name for name, bit in self._bits.items() if not oversized_mask & bit]

    def scan(self, df: DataFrame) -> LayerMetrics:
        """Compute the same metrics by scanning a layer that was written without a collector."""
        return LayerMetrics(*self._tested(df).agg(*self._counts).first())

    def _tested(self, df: DataFrame) -> DataFrame:
        """Add the width checks as columns, since large expressions are slow in an observation."""
        bit_exprs = (
            f"IF(length(`{name}`) > {width}, {self._bits[name]}L, 0L)"
            for name, width in self._layer.widths.items()
        )
        flagged = with_expensive_columns(
            df, {"_wide_fields": F.expr(" | ".join(bit_exprs) or "0L")}
        )
        too_wide = (F.col("_wide_fields") != 0) | has_oversized_permit_part(self._layer)
        return flagged.withColumn("_too_wide", too_wide)
