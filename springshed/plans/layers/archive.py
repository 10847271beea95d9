"""History tables for published layers: every version of each record, plus a change log."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.errors import DataError, SchemaError
from springshed.operators.joins import union_all
from springshed.operators.versions import (
    RELEASE_COLUMN,
    as_of,
    build_change_log,
    extend_versions,
    build_row_set_changes,
    build_row_set_versions,
)
from springshed.session import create_empty_df, map_concurrently
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.store import Release, Store, to_safe_folder_name

_PAST_VERSIONS_SCHEMA = """
    layer string, record_id bigint, version_no int, valid_from int, valid_to int,
    ended_by string, row_count bigint, changed_fields array<string>
"""


@dataclass(frozen=True)
class HistoryTable:
    """The ``<layer>_history`` dataset, with records identified by the ``key`` columns.

    It contains a ``versions`` table (see :mod:`springshed.operators.versions`) and a ``changes``
    table. The dataset is self-contained, so the layer's old releases can safely be expired.
    """

    store: Store
    layer: str
    key: Sequence[str]

    @property
    def dataset(self) -> str:
        return f"{self.layer}_history"

    def releases(self) -> list[int]:
        """Return the release numbers archived so far."""
        current = self.store.current(self.dataset)
        return current.noted("releases") if current else []

    def versions(self) -> DataFrame:
        return self.store.read(self.dataset, "versions")

    def changes(self) -> DataFrame:
        return self.store.read(self.dataset, "changes")

    def as_of(self, release_no: int) -> DataFrame:
        """Return the layer's rows as of the given release."""
        return as_of(self._rows(), release_no)

    def add(self, df: DataFrame, release_numbers: Sequence[int]) -> None:
        """Atomically archive the given releases from ``df``, which must have a ``release`` column.

        Releases that are already archived are skipped. New ones must be later than all of them.
        """
        archived_numbers = self.releases()
        if not (new_numbers := sorted(set(release_numbers) - set(archived_numbers))):
            return
        if archived_numbers and new_numbers[0] < archived_numbers[-1]:
            raise DataError(
                f"release {new_numbers[0]} comes too late: {self.dataset} has {archived_numbers[-1]}"
            )
        signature = [type(self).__name__, *sorted(self.key)]
        if (
            archived_numbers
            and (stored_signature := self.store.require(self.dataset).noted("kept_as"))
            != signature
        ):
            raise SchemaError(
                f"{self.dataset} is kept as {stored_signature}, not as {signature}"
            )
        history_df = self._rows() if archived_numbers else None
        with self.store.publish(self.dataset) as release:
            self._write(
                release,
                history_df,
                df.filter(F.col(RELEASE_COLUMN).isin(new_numbers)),
                new_numbers,
            )
            release.note("releases", archived_numbers + new_numbers)
            release.note("kept_as", signature)

    def catch_up(
        self, dataset: str | None = None, ignore: Sequence[str] = ("objectid",)
    ) -> None:
        """Archive the layer's published releases that are not yet in the history.

        The layer is read from ``dataset``, which defaults to the layer name. Columns in ``ignore``
        are not archived, because ids regenerated on each refresh would mark every row as changed.
        """
        archived_numbers = self.releases()
        new_releases = [
            release
            for release in self.store.releases(dataset or self.layer)
            if release.number not in archived_numbers
        ]
        release_dfs = [
            release.read(self.layer).withColumn(RELEASE_COLUMN, F.lit(release.number))
            for release in new_releases
        ]
        if release_dfs:
            self.add(
                union_all(release_dfs).drop(*ignore),
                [release.number for release in new_releases],
            )

    def _rows(self) -> DataFrame:
        return self.versions()

    def _write(
        self,
        release: Release,
        history_df: DataFrame | None,
        df: DataFrame,
        new_numbers: Sequence[int],
    ) -> None:
        versions_df = release.write(
            "versions", extend_versions(history_df, df, self.key, new_numbers)
        )
        release.write("changes", build_change_log(versions_df, self.key))


class RowSetHistoryTable(HistoryTable):
    """History table for a layer with multiple rows per record, such as one row per site and party.

    Each row is stored once per validity interval, independently of the record's other rows.
    ``versions`` tracks when each record changed, and ``changes`` lists added and removed values.
    """

    def _rows(self) -> DataFrame:
        return self.store.read(self.dataset, "rows")

    def _write(
        self,
        release: Release,
        history_df: DataFrame | None,
        df: DataFrame,
        new_numbers: Sequence[int],
    ) -> None:
        data_columns = df.drop(RELEASE_COLUMN).columns
        df = release.write(
            "rows", extend_versions(history_df, df, data_columns, new_numbers)
        )
        changes_df = release.write("changes", build_row_set_changes(df, self.key))
        release.write("versions", build_row_set_versions(df, changes_df, self.key))


def archive_layer(
    spark: SparkSession,
    target: str,
    *,
    layer: str,
    key: Sequence[str],
    dataset: str | None = None,
    ignore: Sequence[str] = ("objectid",),
    several_rows: bool = False,
) -> DataFrame:
    """Add a published layer's new releases to its history and return the full change log.

    The ``key`` columns identify a record, and the ``ignore`` columns are excluded. Pass ``dataset``
    if the layer is published as part of another dataset, as subsets are. Records with multiple
    distinct rows in one release are rejected unless ``several_rows`` is set.
    """
    history = (RowSetHistoryTable if several_rows else HistoryTable)(
        Store(spark, target), layer, key
    )
    history.catch_up(dataset, ignore)
    return history.changes()


def layer_release_history(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Archive the past releases of each point layer and return all record versions.

    Points are compared exactly, so any release can be reconstructed losslessly. Rows with a null
    record id are treated as one record. Releases already archived in the target are skipped.
    """
    source = open_source(spark, source)
    store = Store(spark, target)
    source.check(["layer_releases"])
    releases_df = source.table("layer_releases").dropna(subset=["layer", "release_no"])
    releases_by_layer = dict(
        releases_df.groupBy("layer").agg(F.collect_set("release_no")).collect()
    )

    def archive_releases(layer: str) -> DataFrame:
        layer_df = releases_df.filter(F.col("layer") == layer).withColumnRenamed(
            "release_no", RELEASE_COLUMN
        )
        history = get_release_history(store, layer)
        history.add(layer_df.drop("layer", "objectid"), releases_by_layer[layer])
        return history.versions().withColumn("layer", F.lit(layer))

    version_dfs = map_concurrently(spark, archive_releases, releases_by_layer)
    versions_df = union_all(
        [create_empty_df(spark, _PAST_VERSIONS_SCHEMA), *version_dfs]
    )
    return versions_df.withColumn("changed_fields", F.array_join("changed_fields", ","))


def get_release_history(store: Store, layer: str) -> RowSetHistoryTable:
    """Return the history table that :func:`layer_release_history` maintains for a layer."""
    return RowSetHistoryTable(
        store, f"past_{to_safe_folder_name(layer)}", ["record_id"]
    )
