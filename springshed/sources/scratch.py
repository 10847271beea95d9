"""Materialize intermediate tables in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from springshed.errors import SpringshedError
from springshed.sources.files import Location, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A table is broadcast only if both its Parquet size and its in-memory size are within these limits.
BROADCAST_LIMIT_BYTES = 8 * 2**20
BROADCAST_LIMIT_DECODED_BYTES = 32 * 2**20

# Hash table overhead per row, excluding the row itself.
_ENTRY_BYTES = 48

_open_scopes: list[list[ManagedFolder]] = []


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a scratch folder that is accessible to all executors."""
    folder = ManagedFolder(Location(spark, _get_shared_folder(spark)), "springshed")
    if _open_scopes:
        _open_scopes[-1].append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this process created while the block ran.

    Job results are lazy and may read scratch tables, so consume them inside the block.
    """
    _open_scopes.append([])
    try:
        yield
    finally:
        for folder in _open_scopes.pop():
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder and read it back, so that it is computed only once.

    This truncates the lineage and, unlike a checkpoint, gives the optimizer accurate size
    statistics.
    """
    return _parquet_round_trip(rows, create_scratch_folder(rows.sparkSession))


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join, with a broadcast hint if it is small enough."""
    folder = create_scratch_folder(rows.sparkSession)
    return broadcast_if_small(_parquet_round_trip(rows, folder), folder)


class IterationState:
    """Materialized state of an iterative job. Only the latest version is retained."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the next version, then delete the previous one, which it may depend on."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession
        )
        materialized_df = _parquet_round_trip(rows, self._folder)
        if previous_folder is not None:
            previous_folder.discard()
        return materialized_df


def broadcast_if_small(table: DataFrame, location: Location) -> DataFrame:
    """Hint a broadcast join if a stored table is within the limits, else a sort-merge join.

    Spark's automatic choice uses file size, which underestimates tables that compress well.
    """
    if location.size() <= BROADCAST_LIMIT_BYTES:
        row_bytes = _ENTRY_BYTES + _estimate_decoded_bytes(F.struct("*"), table.schema)
        # Cap the scan: this many rows exceed the limit regardless of their contents.
        capped_df = table.coalesce(1).limit(
            BROADCAST_LIMIT_DECODED_BYTES // _ENTRY_BYTES
        )
        if (
            capped_df.agg(F.sum(row_bytes)).first()[0] or 0
        ) <= BROADCAST_LIMIT_DECODED_BYTES:
            return F.broadcast(table)
    return table.hint("merge")


def _estimate_decoded_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in Spark's in-memory row format, in bytes."""
    if isinstance(kind, StructType):
        data_bytes = sum(
            _estimate_decoded_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        data_bytes = F.aggregate(
            value,
            F.lit(0.0),
            lambda acc, x: acc + _estimate_decoded_bytes(x, kind.elementType),
        )
    elif isinstance(kind, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    else:
        return F.lit(8)
    return 16 + F.coalesce(data_bytes, F.lit(0))


def _parquet_round_trip(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise SpringshedError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="springshed-"))
    return sc.getCheckpointDir()
