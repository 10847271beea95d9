"""Streams give the batch answer, however their files arrive and wherever they are stopped."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from springshed.errors import PublishError
from springshed.session import STATE_STORE_SETTING
from springshed.sources.files import Location
from springshed.sources.layout import prune_by_key_ranges
from springshed.sources.schemas import SCHEMAS
from springshed.sources.store import Store
from springshed.streaming import (
    allocations,
    completions,
    points,
    project_stations,
    runner,
)
from tests.support import (
    assert_matches_sql,
    read_rows,
    count_scanned_rows,
    settings,
    to_sorted_tuples,
)

STREAMED_TABLES = {
    points.stream_well_inventory_layer: ["well_inv"],
    points.stream_coordinate_quality: ["stations"],
    points.stream_basin_alerts: ["proj_sites"],
    completions.stream_latest_completion: ["cmplnc_items"],
    completions.stream_monthly_completions: ["cmplnc_items"],
    allocations.stream_site_allocation_totals: ["allocations"],
    project_stations.stream_project_station: ["proj_stations", "stations"],
}
NUM_BATCHES = 3


def write_input_batch(tables: list[str], origin: str, inbox: Path, part: int) -> None:
    for name in tables:
        rows = pq.read_table(f"{origin}/{name}.parquet")
        (inbox / f"{name}.parquet").mkdir(exist_ok=True)
        share = rows.take(list(range(part, rows.num_rows, NUM_BATCHES)))
        pq.write_table(share, inbox / f"{name}.parquet" / f"part-{part}.parquet")


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_a_stream_survives_stops_on_either_side_of_publishing(
    spark, rough, tmp_path, target, monkeypatch, job
):
    streamed = STREAMED_TABLES[job]
    create = Location.create
    for name in SCHEMAS.keys() - streamed:
        (tmp_path / f"{name}.parquet").symlink_to(f"{rough}/{name}.parquet")
    monkeypatch.setattr(runner, "BATCHES_PER_SNAPSHOT", 2)

    def stop_before(marker: Location) -> None:
        if marker.name.startswith("0000000002"):
            raise OSError("stopped")
        create(marker)

    def stop_after(marker: Location) -> None:
        create(marker)
        raise OSError("stopped")

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        write_input_batch(streamed, rough, tmp_path, part=0)
        write_input_batch(streamed, rough, tmp_path, part=1)
        for stop in (stop_before, stop_after):
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Location, "create", stop)
                job(spark, str(tmp_path), target, files_per_batch=1)
        write_input_batch(streamed, rough, tmp_path, part=2)
        result = job(spark, str(tmp_path), target).toArrow()

    assert_matches_sql(result, job, rough)
    if "objectid" in result.column_names:
        assert len(result["objectid"].unique()) == result.num_rows


def test_counted_and_quarantined_allocations_add_up(spark, rough, target):
    for _ in range(2):
        totals = allocations.stream_site_allocation_totals(spark, rough, target)
    counted = totals.groupBy().sum("row_count").first()[0]
    set_aside = allocations.QUARANTINE.read(Store(spark, target)).count()
    assert 0 < set_aside == len(read_rows(rough, "allocations")) - counted


def test_a_plain_session_gets_state_on_disk_and_outside_readers_a_merged_copy(
    spark, small, target
):
    job = completions.stream_monthly_completions
    dataset = completions.MONTHLY_COMPLETIONS.dataset
    with settings(spark, {STATE_STORE_SETTING: ""}):
        spark.conf.unset(STATE_STORE_SETTING)
        job(spark, small, target, merged_copy=True)
        assert spark.conf.get(STATE_STORE_SETTING, None) is None
    assert (
        "RocksDBStateStoreProvider"
        in Path(target, dataset, "_checkpoint/offsets/0").read_text()
    )
    assert_matches_sql(Store(spark, target).read(f"{dataset}_merged"), job, small)
    with pytest.raises(PublishError, match="batch by batch"):
        Store(spark, target).read(dataset, completions.MONTHLY_COMPLETIONS.name)


def test_a_few_keys_read_little_of_a_compacted_history(spark, target, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_SNAPSHOT", 2)
    store = Store(spark, target)
    table = project_stations.STATIONS
    for batch in range(7):
        with store.publish(table.dataset) as release:
            ids = spark.range(batch, 140_000, 7)
            table.add(
                store, release, ids.selectExpr("id AS stn_id", "0D AS x", "0D AS y")
            )
    history = table.read(store)
    assert len({Path(file).parent for file in history.inputFiles()}) == 3
    assert history.count() == history.distinct().count() == 140_000
    wanted = spark.range(5, 140_000, 50_000).toDF("stn_id")
    near = prune_by_key_ranges(history, wanted, "stn_id")
    assert to_sorted_tuples(
        near.join(wanted, "stn_id").select("stn_id")
    ) == to_sorted_tuples(wanted)
    assert count_scanned_rows(near) < 14_000
