"""Test every job against its equivalent SQL on typical, dirty and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from springshed.jobs import JOBS, equivalent_sql
from tests.support import GENERATED_ID_COLUMNS, assert_matches_sql, run_sql

DATASET_VARIANTS = ("medium", "rough", "empty")

# Physical operators that indicate an all-pairs join or a row-at-a-time Python UDF.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Generated IDs are unique within each combination of these columns.
ID_SCOPE_COLUMNS = (
    "layer",
    "view_name",
    "area_id",
    "search",
    "window_id",
    "from_catalog_id",
    "to_catalog_id",
)


def assert_scalable(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def guarded_writes():
    """Apply the same plan scalability check to every Parquet write as to job results."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def check_job(spark, name: str, folder: str) -> None:
    job = JOBS[name]
    result_df = job(spark, folder)
    assert_scalable(result_df)
    result_table = result_df.toArrow()
    if sql := equivalent_sql(job):
        assert_matches_sql(result_table, job, folder)
        sql_columns = run_sql(folder, f"DESCRIBE {sql}")["column_name"].to_pylist()
        for id_column in GENERATED_ID_COLUMNS & set(result_table.column_names) - set(
            sql_columns
        ):
            key_columns = [
                column
                for column in {id_column, *ID_SCOPE_COLUMNS}
                if column in result_table.column_names
            ]
            ids = result_table.select(key_columns).drop_null()
            assert ids.group_by(key_columns).aggregate([]).num_rows == ids.num_rows


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected batch job checks concurrently, since each mostly waits on query planning."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.originalname == "test_job_result"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(
            check_job, spark, name, request.getfixturevalue(tables)
        )
        for name, tables in selected_cases
        if not name.startswith("stream_")
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", DATASET_VARIANTS)
@pytest.mark.parametrize(
    "name", sorted(JOBS, key=lambda name: not name.startswith("stream_"))
)
def test_job_result(request, spark, checks, name, tables):
    if (name, tables) in checks:
        checks[name, tables].result()
    else:
        check_job(spark, name, request.getfixturevalue(tables))
