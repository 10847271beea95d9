"""Helpers for reading corpus tables and materializing intermediate tables in shared storage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.sources.files import ManagedFolder
from springshed.sources.scratch import create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last and all rows with a null id.

    The duplicate check reads only the ids, which avoids shuffling the texts when ids are unique.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    packed = docs_with_id.select("doc_id", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    deduplicated = packed.groupBy("doc_id").agg(max_row).select("row.*")
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def prevent_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a stored table that grows with the corpus is never broadcast.

    Spark would otherwise use the compressed file size, which does not bound the in-memory size.
    """
    return table.hint("merge")


def unpack_row_with_fields(df: DataFrame, **fields: Column) -> DataFrame:
    """Expand the ``row`` struct of the caller's original columns, adding or replacing fields."""
    row = F.col("row")
    for name, value in fields.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` refer to it."""
    return F.transform(F.array(value), func)[0]


def merge_spans(spans: Column) -> Column:
    """Sort an array of ``start``, ``end`` structs and merge overlapping or adjacent spans."""

    def merge_sorted(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    endpoints = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return bind_once(endpoints, merge_sorted)


class Workspace:
    """Context manager for intermediate tables that survive executor loss and are deleted on exit.

    A table's shuffle files are released as soon as it is written, so an operator's peak disk usage
    is that of its largest step rather than the sum over all steps.
    """

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, ManagedFolder]] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.drop(*(table for table, _ in self._tables))

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return a DataFrame that reads the written table."""
        folder = create_scratch_folder(df.sparkSession)
        table = _write_and_read(df, folder)
        self._tables.append((table, folder))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete stored tables that will not be read again."""
        for table in tables:
            index = [stored is table for stored, _ in self._tables].index(True)
            self._tables.pop(index)[1].discard()


def store_result(df: DataFrame) -> DataFrame:
    """Like :meth:`Workspace.store`, but retain the table because the operator's result reads it."""
    return _write_and_read(df, create_scratch_folder(df.sparkSession))


def _write_and_read(df: DataFrame, folder: ManagedFolder) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(folder.path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
