"""Shared layer refresh steps: check sources, write rows, collect metrics, validate and publish."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from springshed.errors import ReleaseBlockedError
from springshed.operators.conform import (
    Layer,
    any_exceeds_width,
    conform_to_schema,
    find_width_violations,
)
from springshed.operators.ids import assign_sparse_ids
from springshed.operators.integrity import require_no_violations
from springshed.operators.metering import (
    LayerMetrics,
    WriteMetricsCollector,
    has_oversized_permit_part,
)
from springshed.operators.permit_numbers import PERMIT_PARTS, with_raw_permit_parts
from springshed.plans.layers.search import write_index
from springshed.session import map_concurrently
from springshed.sources.layout import (
    DATA_SKIPPING_OPTIONS,
    lookup_write_options,
    range_partition_and_sort,
)
from springshed.sources.reader import Source, SourceLike, open_source
from springshed.sources.store import Release, Store

# Run ID of an empty placeholder layer, created so that readers can resolve it.
PLACEHOLDER_RUN = "created"


def write_layer(
    release: Release,
    layer: Layer,
    rows: DataFrame,
    first_id: int = 1,
    meter: WriteMetricsCollector | None = None,
) -> DataFrame:
    """Conform rows to the layer schema, sort by its first lookup key if any, assign IDs and write."""
    rows = conform_to_schema(rows, layer)
    options = DATA_SKIPPING_OPTIONS if layer.indexed else {}
    if layer.lookup_keys:
        rows = range_partition_and_sort(rows, layer.lookup_keys[:1])
        options = lookup_write_options(layer.lookup_keys)
    rows = assign_sparse_ids(rows, layer.id_column, first_id)
    return release.write(layer.name, meter.attach(rows) if meter else rows, options)


def write_layer_with_metrics(
    release: Release, layer: Layer, rows: DataFrame
) -> DataFrame:
    """Like :func:`write_layer`, but also record the write metrics in the release metadata."""
    collector = WriteMetricsCollector(layer)
    stored = write_layer(release, layer, rows, meter=collector)
    release.note(f"{layer.name}_figures", collector.figures()._asdict())
    release.note(f"{layer.name}_fitting_fields", collector.fitting_fields())
    return stored


def get_layer_metrics(release: Release, layer: Layer) -> LayerMetrics:
    """Return a layer's recorded metrics, falling back to a scan if none were recorded."""
    recorded = release.noted(f"{layer.name}_figures")
    return (
        LayerMetrics(**recorded)
        if recorded
        else WriteMetricsCollector(layer).scan(read_layer(release, layer))
    )


def read_layer(release: Release, layer: Layer) -> DataFrame:
    return release.read(layer.name, layer.schema)


def with_xy_columns(rows: DataFrame, layer: Layer) -> DataFrame:
    """Flatten a point layer's ``shape`` struct into ``x`` and ``y`` columns."""
    return rows.selectExpr(layer.id_column, "shape.x", "shape.y", *layer.attributes)


def build_width_report(rows: DataFrame, layer: Layer, key: str) -> DataFrame:
    """Return a layer's width violations, including permit number parts that were stored as null."""
    if "project_number" in layer.fields:
        rows = with_raw_permit_parts(rows, "project_number")
    return find_width_violations(rows, key, layer.widths)


def write_width_report(release: Release, layer: Layer, strict: bool) -> None:
    """Write the ``<layer>_too_wide`` table; with ``strict``, raise if there are any violations.

    The layer is rescanned only if its metrics report violations, and the scan skips fields that
    the write metrics show to be within their width.
    """
    stored = read_layer(release, layer)
    if get_layer_metrics(release, layer).too_wide:
        skipped_fields = set(release.noted(f"{layer.name}_fitting_fields") or ())
        # Oversized parts are stored as null, so they must be parsed from the permit number again.
        skipped_fields -= {"project_number", *PERMIT_PARTS}
        fields_to_check = {
            name: dtype
            for name, dtype in layer.fields.items()
            if name not in skipped_fields
        }
        pruned_layer = replace(layer, fields=fields_to_check)
        oversized_rows = stored.filter(
            any_exceeds_width(pruned_layer.widths) | has_oversized_permit_part(layer)
        )
        report = build_width_report(oversized_rows, pruned_layer, layer.id_column)
        if strict:
            require_no_violations(
                report, f"{layer.name} has text that is wider than its field"
            )
    else:
        report = build_width_report(stored.limit(0), layer, layer.id_column)
    release.write(f"{layer.name}_too_wide", report)


@dataclass(frozen=True)
class PointCountGuard:
    """Blocks a release whose point count is below ``min_percent`` of the current release's."""

    store: Store
    dataset: str
    min_percent: float

    def judge(self, draft: Release, layer: Layer) -> None:
        baseline = self.store.current(self.dataset) if self.min_percent > 0 else None
        if baseline is None or layer.name not in baseline.tables():
            return
        old_count, new_count = (
            get_layer_metrics(release, layer).with_point
            for release in (baseline, draft)
        )
        if 100 * new_count < Fraction(str(self.min_percent)) * old_count:
            raise ReleaseBlockedError(
                f"{layer.name} has {new_count} points, under {self.min_percent:g}% of the {old_count} "
                f"in release {baseline.number}"
            )


@dataclass(frozen=True)
class RefreshSpec:
    """Defines a layer refresh: the layer, its source tables, row builder and derived layers.

    ``rows`` takes a source and a flag for whether to drop the rows the legacy refresh rules lost.
    """

    layer: Layer
    tables: tuple[str, ...]
    rows: Callable[[Source, bool], DataFrame]
    derived: Sequence[tuple[Layer, Callable[[DataFrame], DataFrame]]] = ()

    @property
    def layers(self) -> list[Layer]:
        return [self.layer, *(layer for layer, _ in self.derived)]

    @property
    def report_table(self) -> str:
        return f"{self.layer.name}_too_wide"

    def published(self, source: Source, store: Store) -> DataFrame:
        """Read the published layer, building it first if it is missing or only a placeholder."""
        release = store.current(self.layer.name)
        if release is None or release.run_id == PLACEHOLDER_RUN:
            release = self.run(store.spark, source, store)
        return read_layer(release, self.layer)

    def run(
        self,
        spark: SparkSession,
        source: SourceLike,
        store: Store,
        strict: bool = False,
        old_rules: bool = False,
        min_point_percent: float = 0.0,
    ) -> Release:
        """Replace the published layers. Any error propagates and leaves the old ones in place."""
        source = open_source(spark, source)
        source.check(self.tables)
        guard = PointCountGuard(store, self.layer.name, min_point_percent)
        with store.publish(self.layer.name) as release:
            self.write(release, source, strict, old_rules, guard)
        return release

    def write(
        self,
        release: Release,
        source: Source,
        strict: bool,
        old_rules: bool,
        guard: PointCountGuard,
    ) -> None:
        """Write the layer once, then build its report, index and derived layers from the stored rows."""
        stored = write_layer_with_metrics(
            release, self.layer, self.rows(source, old_rules)
        )
        write_tasks = [partial(write_width_report, release, self.layer, strict)]
        if strict:
            write_tasks.pop()()
        if self.layer.indexed:
            write_tasks.append(partial(write_index, release, self.layer, stored))
        for layer, transform in self.derived:
            write_tasks.append(partial(write_layer, release, layer, transform(stored)))
        map_concurrently(source.spark, lambda task: task(), write_tasks)
        guard.judge(release, self.layer)
