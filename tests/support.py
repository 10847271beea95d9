"""Helpers for building small source tables and for comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from springshed.jobs import Job, equivalent_sql, build_records_query
from springshed.sources.schemas import SCHEMAS

GENERATED_ID_COLUMNS = {
    "objectid",
    "row_id",
    "catalog_id",
    "old_catalog_id",
    "from_catalog_id",
    "to_catalog_id",
}

# Absolute tolerances for float comparisons. The geodesic SQL uses different series expansions than
# the job. Where a line is nearly tangent to a ring, rounding errors in its projected endpoints shift
# the intersection by micrometres. Rounding errors in an intersection, multiplied by the edge length,
# change areas by square millimetres.
DEFAULT_TOLERANCE = 1e-7
JOB_TOLERANCES = dict.fromkeys(
    (
        "geodesic_move_lines",
        "move_basin_crossings",
        "county_line_extracts",
        "land_footprints",
        "land_overlap_ground",
        "land_latest_ground",
        "land_outside_management",
    ),
    1e-5,
)


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source table as Parquet and return the folder. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def make_rings(*rings: Sequence[tuple[float, float]]) -> list[list[dict]]:
    return [[{"x": x, "y": y} for x, y in ring] for ring in rings]


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_records(folder: str, query: str) -> list[tuple]:
    return to_sorted_tuples(run_sql(folder, build_records_query(query)))


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first and float columns compared last."""
    table = _as_arrow(table)
    column_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )

    def sort_key(row: tuple) -> list:
        values = (
            round(row[i], 3) if isinstance(row[i], float) else row[i]
            for i in column_order
        )
        return [(value is not None, value) for value in values]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: pa.Table | DataFrame,
    expected: pa.Table | DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
) -> None:
    """Assert that both tables have the same multiset of rows, comparing floats within tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _values_match(*values, tolerance)
            for values in zip(actual_row, expected_row)
        )
        assert all(matches), f"got {actual_row}\nbut expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows but expected {len(expected)}"


def assert_matches_sql(result: pa.Table | DataFrame, job: Job, folder: str) -> None:
    """Assert that the result's schema and rows match the job's SQL, ignoring generated IDs."""
    expected, actual = run_sql(folder, equivalent_sql(job)), _as_arrow(result)
    ignored_columns = GENERATED_ID_COLUMNS - set(expected.column_names)
    actual = actual.select(
        [name for name in actual.column_names if name not in ignored_columns]
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(
        actual, expected, JOB_TOLERANCES.get(job.__name__, DEFAULT_TOLERANCE)
    )


def _as_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-13, abs_tol=tolerance)
    return actual == expected


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows scanned. The query must read one table and have no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
