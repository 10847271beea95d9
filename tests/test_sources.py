"""Tests for reading sources, publishing releases and managing scratch tables."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from springshed.errors import PublishError, SchemaError, SpringshedError
from springshed.plans.layers.snapshot import source_snapshot_extract
from springshed.session import create_empty_df
from springshed.sources.reader import (
    DatabaseSource,
    FolderSource,
    open_source,
)
from springshed.sources.schemas import SCHEMAS
from springshed.sources.scratch import materialize, create_scratch_folder, scratch_scope
from springshed.sources.store import Store
from tests.support import to_sorted_tuples


def publish_numbers(store: Store, count: int) -> None:
    with store.publish("numbers") as release:
        release.write("numbers", store.spark.range(count))


def test_failed_write_keeps_previous_release_and_leaves_no_orphan_files(spark, target):
    store = Store(spark, target)
    publish_numbers(store, 3)
    paths_before = set(Path(target).rglob("*"))
    with pytest.raises(OSError), store.publish("numbers") as release:
        release.write("numbers", spark.range(50))
        assert store.read("numbers").count() == 3
        raise OSError("disk full")
    assert set(Path(target).rglob("*")) == paths_before


def test_interrupted_write_is_not_visible_and_does_not_block_next_publish(
    spark, target
):
    store = Store(spark, target)
    publish_numbers(store, 3)
    old_release_df = store.read("numbers")
    with pytest.raises(KeyboardInterrupt), store.publish("numbers") as release:
        release.write("numbers", spark.range(50))
        raise KeyboardInterrupt
    assert store.read("numbers").count() == 3
    publish_numbers(store, 7)
    assert (old_release_df.count(), store.read("numbers").count()) == (3, 7)


def test_concurrent_publish_rejects_later_commit(spark, target):
    store = Store(spark, target)
    with pytest.raises(PublishError), store.publish("numbers"):
        publish_numbers(store, 2)
    assert store.read("numbers").count() == 2


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope():
        inner_path = materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        assert Path(inner_path).exists()
    assert not Path(inner_path).exists()
    assert outer_df.count() == 2


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    with pytest.raises(SpringshedError, match="spark.checkpoint.dir"):
        create_scratch_folder(make_cluster_session({}))


def test_all_schema_errors_are_reported_at_once(spark, small, tmp_path):
    sites = pq.read_table(f"{small}/proj_sites.parquet").drop_columns("loc_dsc")
    sites = sites.set_column(0, "site_id", sites["site_id"].cast(pa.string()))
    pq.write_table(sites, tmp_path / "proj_sites.parquet")
    with pytest.raises(SchemaError) as exc_info:
        open_source(spark, str(tmp_path)).check(["proj_sites", "stations"])
    for message in (
        "site_id is string",
        "loc_dsc is missing",
        "stations cannot be read",
    ):
        assert message in str(exc_info.value)


class FlakySource(FolderSource):
    """A source that records table reads and raises ConnectionError for unavailable tables."""

    def __init__(self, spark, path, unavailable=()):
        super().__init__(spark, path)
        self.unavailable, self.read = unavailable, []

    def stored(self, name):
        if name in self.unavailable:
            raise ConnectionError(name)
        self.read.append(name)
        return super().stored(name)


def test_jdbc_read_partitions_by_key_range_and_parses_nested_columns(
    spark, tmp_path, monkeypatch
):
    # Derby ships with Spark and runs embedded and in memory, without opening a port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "engine.log")
    )
    url = "jdbc:derby:memory:permits;create=true"
    schema = "cur_id bigint, proj_nm string, timeline struct<dcsn_dt: timestamp_ntz>"
    monkeypatch.setitem(SCHEMAS, "projects", schema)
    timeline = json.dumps({"dcsn_dt": "0018-02-27T13:45:00"})
    input_df = spark.range(40).selectExpr(
        "CAST(nullif(id, 7) AS decimal(20)) AS cur_id",
        "'' AS proj_nm",
        f"'{timeline}' AS timeline",
    )
    input_df.coalesce(1).write.jdbc(url, "projects")

    source = open_source(spark, url)
    source.check(["projects"])
    projects_df = source.table("projects")
    assert projects_df.rdd.getNumPartitions() == 16
    decision_time = datetime(18, 2, 27, 13, 45)
    expected = [(key, None, decision_time) for key in (None, *range(7), *range(8, 40))]
    assert (
        to_sorted_tuples(projects_df.select("cur_id", "proj_nm", "timeline.dcsn_dt"))
        == expected
    )

    state = source.state(["projects"])
    input_df.limit(1).write.jdbc(url, "projects", mode="append")
    assert source.state(["projects"]) != state

    monkeypatch.setitem(SCHEMAS, "projects", "cur_id bigint, proj_nm double")
    with pytest.raises(SchemaError, match="proj_nm is string.*stations cannot be read"):
        source.check(["projects", "stations"])


def test_jdbc_read_splits_skewed_key_across_connections(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "engine.log")
    )
    url = "jdbc:derby:memory:skewed;create=true"
    key_exprs = "IF(id % 3 = 0, 5, id * id * id) AS cur_id", "nullif(id, 3) AS stn_id"
    empty_df = create_empty_df(spark, SCHEMAS["proj_stations"])
    links_df = empty_df.unionByName(
        spark.range(3000).selectExpr(*key_exprs), allowMissingColumns=True
    )
    links_df.coalesce(1).write.jdbc(url, "proj_stations")

    result_df = DatabaseSource(spark, url, connections=10).table("proj_stations")
    sizes = [
        size for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 10 and max(sizes) <= 1.25 * 300
    assert to_sorted_tuples(result_df.select("cur_id", "stn_id")) == to_sorted_tuples(
        links_df.select("cur_id", "stn_id")
    )
