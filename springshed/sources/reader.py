"""Read source tables with their declared schemas from a folder, a snapshot or a database."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from springshed.errors import PublishError, SchemaError, SpringshedError
from springshed.session import map_concurrently
from springshed.sources.buckets import BucketedTable, read_bucketed
from springshed.sources.files import Location
from springshed.sources.ranges import KeyRange, compute_key_ranges
from springshed.sources.schemas import PERMIT_SYSTEM_TABLES, SCHEMAS
from springshed.sources.scratch import broadcast_if_small, materialize_lookup
from springshed.sources.store import Store

# The dataset under which a store records its complete snapshots.
SNAPSHOT_RUN_ID = "snapshot"

# Lookup tables up to this size on disk are broadcast without estimating their decoded size.
_SMALL_TABLE_BYTES = 2**18


def blanks_as_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace empty strings and NaN with null in the given top-level columns (default: all)."""
    target_columns = set(df.columns if columns is None else columns)
    templates = {
        "string": "nullif({0}, '') AS {0}",
        "double": "nanvl({0}, NULL) AS {0}",
    }
    return df.selectExpr(
        *(
            (templates.get(dtype, "{0}") if name in target_columns else "{0}").format(
                f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def explode_struct_array(df: DataFrame, column: str) -> DataFrame:
    """Explode an array of structs into one row per element and one column per field.

    A null or empty array yields a single row with null fields.
    """
    fields = df.schema[column].dataType.elementType.names
    return blanks_as_null(df.select("*", F.inline_outer(column)).drop(column), fields)


class FilteredSource(NamedTuple):
    """A ``source`` with some tables restricted to the rows whose key satisfies ``condition``."""

    source: "Source"
    condition: Column
    is_bucketed: bool


class Source(ABC):
    """Base class for providers of source tables.

    Each table is opened once, so its files are listed once and every step sees the same files.
    Reopen the source to pick up later changes.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: dict[str, DataFrame] = {}
        self._lookups: dict[str, DataFrame] = {}

    @abstractmethod
    def stored(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without cleaning its values."""

    @abstractmethod
    def found_schema(self, name: str) -> StructType:
        """Return a table's actual schema, substituting the declared types where compatible."""

    @abstractmethod
    def state(self, names: Sequence[str]) -> str:
        """Return a fingerprint that identifies this source and changes when any table does."""

    def table(self, name: str, where: Column | None = None) -> DataFrame:
        """Read a table, replacing empty strings and NaN with null.

        ``where`` is applied to the raw values so that it can be pushed down to the scan. The
        cleaning blocks predicate pushdown for later filters on string or double columns.
        """
        if name not in self._tables:
            self._tables[name] = self.stored(name)
        raw_df = self._tables[name]
        return blanks_as_null(raw_df if where is None else raw_df.filter(where))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a streaming DataFrame, cleaned like :meth:`table`."""
        raise SpringshedError(f"{name} can only be streamed from a folder")

    def lookup(self, name: str) -> DataFrame:
        """Read a lookup table, with a broadcast hint if it is small enough."""
        if name not in self._lookups:
            self._lookups[name] = self._read_lookup(name)
        return self._lookups[name]

    def bucketed(self, name: str) -> BucketedTable | None:
        """Return the bucketed table, or None if the table is not bucketed."""
        return None

    def parts(self, *names: str) -> list[FilteredSource]:
        """Split co-bucketed tables into a bucketed part and an overflow part for skewed keys.

        Joining on the bucket key within each part and unioning the results gives the complete
        join. Tables that do not share a bucket layout are returned as a single part.
        """
        tables = {name: self.bucketed(name) for name in names}
        layout, *other_layouts = {table and table.layout for table in tables.values()}
        if other_layouts or layout is None:
            return [FilteredSource(self, F.lit(True), False)]
        buckets, overflow = copy(self), copy(self)
        buckets._tables = self._tables | {
            name: table.buckets for name, table in tables.items()
        }
        overflow._tables = self._tables | {
            name: table.overflow for name, table in tables.items()
        }
        skewed = (
            [FilteredSource(overflow, ~layout.is_bucketed(), False)]
            if layout.heavy
            else []
        )
        return [FilteredSource(buckets, layout.is_bucketed(), True), *skewed]

    def ranges(self, name: str, count: int) -> list[KeyRange]:
        """Split a table into at most ``count`` key ranges with roughly equal row counts."""
        df = self.stored(name)
        columns = _integer_columns(name)
        return compute_key_ranges(
            lambda sql: self.spark.sql(sql, t=df).collect(), "{t}", columns, count
        )

    def check(self, names: Iterable[str]) -> None:
        """Raise SchemaError for unreadable tables, missing columns or type mismatches."""
        problems_by_table = map_concurrently(
            self.spark, self._schema_problems, sorted(set(names))
        )
        problems = [
            problem
            for table_problems in problems_by_table
            for problem in table_problems
        ]
        if problems:
            raise SchemaError("; ".join(problems))

    def _read_lookup(self, name: str) -> DataFrame:
        return materialize_lookup(self.table(name))

    def _schema_problems(self, name: str) -> list[str]:
        try:
            actual_types = _column_type_names(self.found_schema(name))
        except AnalysisException as error:
            return [f"{name} cannot be read: {error.getCondition()}"]
        except Py4JJavaError as error:
            return [f"{name} cannot be read: {error.java_exception.getMessage()}"]
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')} but should be {declared}"
            for column, declared in _column_type_names(
                StructType.fromDDL(SCHEMAS[name])
            ).items()
            if actual_types.get(column) != declared
        ]


class FolderSource(Source):
    """A folder with one Parquet file or folder per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.root = Location(spark, path)

    def location(self, name: str) -> Location:
        return self.root / f"{name}.parquet"

    def stored(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name).path)

    def found_schema(self, name: str) -> StructType:
        return self.spark.read.parquet(self.location(name).path).schema

    def state(self, names: Sequence[str]) -> str:
        paths = [self.location(name).path for name in names]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return str(files_df.agg(digest).first()[0])

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        location = self.location(name)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        path = (
            f"{self.root.path}/{{{location.name}}}"
            if location.is_file()
            else location.path
        )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return blanks_as_null(
            reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
        )

    def _read_lookup(self, name: str) -> DataFrame:
        # Lookup tables are maintained by hand and do not grow with the data volume.
        is_small = self.location(name).size() <= _SMALL_TABLE_BYTES
        df = self.table(name)
        return (
            F.broadcast(df) if is_small else broadcast_if_small(df, self.location(name))
        )


class SnapshotSource(FolderSource):
    """The latest complete snapshot in a folder, or the one ``versions_back`` before it.

    Snapshots that are still being copied are ignored.
    """

    def __init__(self, spark: SparkSession, path: str, versions_back: int = 0):
        super().__init__(spark, path)
        self.store = Store(spark, path)
        snapshots = self.store.releases(SNAPSHOT_RUN_ID)
        if not snapshots:
            raise PublishError(f"{path} holds no complete snapshot")
        if not 0 <= versions_back < len(snapshots):
            raise PublishError(
                f"snapshots in {path} go {len(snapshots) - 1} back, not {versions_back}"
            )
        self.run_id = snapshots[-1 - versions_back].run_id

    def location(self, name: str) -> Location:
        for release in reversed(self.store.releases(name)):
            if release.run_id == self.run_id:
                return release.folder / name
        raise SchemaError(f"{name} is not part of the snapshot in {self.root.path}")

    def bucketed(self, name: str) -> BucketedTable | None:
        return read_bucketed(self.location(name), SCHEMAS[name])


class DatabaseSource(Source):
    """A JDBC database that stores structs and arrays as JSON strings.

    Each table is read in parallel, with one connection per range of its leading key. The ranges
    have roughly equal row counts; a skewed key that exceeds one range is split on later columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        super().__init__(spark)
        self.options = {"url": url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        self.options.update(options or {})
        self.connections = connections

    def stored(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[name])
        url = self.options["url"]
        predicates = [
            key_range.condition for key_range in self.ranges(name, self.connections)
        ]
        df = self.spark.read.jdbc(
            url, name, predicates=predicates, properties=self.options
        )
        return df.select(
            *(_decode_db_column(field.name, field.dataType) for field in schema)
        )

    def ranges(self, name: str, count: int) -> list[KeyRange]:
        columns = self._quoted(name, _integer_columns(name))
        return compute_key_ranges(
            lambda sql: self._load(f"({sql}) t").collect(), name, columns, count
        )

    def found_schema(self, name: str) -> StructType:
        declared_types = {
            field.name: field.dataType for field in StructType.fromDDL(SCHEMAS[name])
        }
        schema = StructType()
        for field in self._load(name).schema:
            actual = field.dataType
            declared = declared_types.get(field.name.lower())
            schema.add(
                field.name,
                declared if _is_compatible_db_type(actual, declared) else actual,
            )
        return schema

    def state(self, names: Sequence[str]) -> str:
        """Return a fingerprint built from the URL and each table's key bounds and row count.

        Databases have no standard change tracking, so in-place updates are not detected.
        """
        return str([self.options["url"], *map(self._key_figures, names)])

    def _key_figures(self, name: str) -> list[int]:
        """Return the leading key's min and max and the row count, computed in the database."""
        (column,) = self._quoted(name, StructType.fromDDL(SCHEMAS[name]).names[:1])
        aggregates = (
            f"MIN({column}) AS lowest, MAX({column}) AS highest, COUNT(*) AS total"
        )
        stats = self._load(f"(SELECT {aggregates} FROM {name}) t").first()
        return [int(value or 0) for value in stats]

    def _quoted(self, name: str, columns: Sequence[str]) -> list[str]:
        """Return the column names in the database's casing, quoted for its JDBC dialect."""
        db_names = {column.lower(): column for column in self._load(name).columns}
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        quote = dialects.get(self.options["url"]).quoteIdentifier
        return [quote(db_names.get(column, column)) for column in columns]

    def _load(self, name: str) -> DataFrame:
        return self.spark.read.load(format="jdbc", dbtable=name, **self.options)


class CombinedSource(Source):
    """Reads permit system tables from one source and district tables from another."""

    def __init__(self, permit_system: Source, district: Source):
        super().__init__(permit_system.spark)
        self.permit_system = permit_system
        self.district = district

    def stored(self, name: str) -> DataFrame:
        return self._holder(name).stored(name)

    def found_schema(self, name: str) -> StructType:
        return self._holder(name).found_schema(name)

    def state(self, names: Sequence[str]) -> str:
        return str([self._holder(name).state([name]) for name in names])

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        return self._holder(name).stream(name, files_per_batch)

    def bucketed(self, name: str) -> BucketedTable | None:
        return self._holder(name).bucketed(name)

    def ranges(self, name: str, count: int) -> list[KeyRange]:
        return self._holder(name).ranges(name, count)

    def _read_lookup(self, name: str) -> DataFrame:
        return self._holder(name).lookup(name)

    def _holder(self, name: str) -> Source:
        return self.permit_system if name in PERMIT_SYSTEM_TABLES else self.district


SourceLike = Source | str


def open_source(spark: SparkSession, location: SourceLike) -> Source:
    """Open a source from a JDBC URL, a snapshot folder or a folder of Parquet tables."""
    if isinstance(location, Source):
        return location
    if str(location).startswith("jdbc:"):
        return DatabaseSource(spark, location)
    if (Location(spark, location) / SNAPSHOT_RUN_ID).exists():
        return SnapshotSource(spark, location)
    return FolderSource(spark, location)


def _integer_columns(name: str) -> list[str]:
    schema = StructType.fromDDL(SCHEMAS[name])
    return [field.name for field in schema if isinstance(field.dataType, IntegralType)]


def _column_type_names(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def _is_nested(data_type: DataType | None) -> bool:
    return isinstance(data_type, (ArrayType, StructType))


def _is_compatible_db_type(actual: DataType, declared: DataType | None) -> bool:
    """Return whether ``actual`` is the usual database substitute for the declared Spark type."""
    if isinstance(actual, DecimalType):
        return isinstance(declared, NumericType)
    if actual.simpleString() == "int":
        return declared is not None and declared.simpleString() in (
            "smallint",
            "bigint",
        )
    return isinstance(actual, StringType) and _is_nested(declared)


def _decode_db_column(name: str, data_type: DataType) -> Column:
    if _is_nested(data_type):
        return F.from_json(name, data_type, {"mode": "FAILFAST"}).alias(name)
    return F.col(name).cast(data_type).alias(name)
