"""Test write metrics and the guard that blocks releases whose point count drops too far."""

from itertools import product
from pathlib import Path

import pytest

from springshed.errors import PublishError, ReleaseBlockedError
from springshed.operators.conform import any_exceeds_width
from springshed.operators.metering import WriteMetricsCollector
from springshed.operators.permit_numbers import (
    PERMIT_PART_WIDTH,
    PERMIT_PARTS,
    has_oversized_part,
    with_raw_permit_parts,
)
from springshed.plans.layers import guarded
from springshed.plans.layers.all_layers import all_layers_refresh
from springshed.plans.layers.publishing import get_layer_metrics
from springshed.plans.layers.specs import WELL_INVENTORY
from springshed.plans.layers.well_inventory import well_inventory_refresh
from springshed.sources.store import Store
from tests.support import make_df, to_sorted_tuples, write_tables


def test_blocked_release_is_retained_but_not_used_as_baseline(spark, tmp_path, target):
    point_counts = {
        ("a", 1): 20,
        ("a", 3): 18,
        ("a", 4): 16,
        ("a", 6): 15,
        ("a", 7): 17,
    }
    point_counts |= {("../A", -1): 0, ("../A", 0): 0}
    rows = [
        (*release, n, None, 1.0, 2.0)
        for release in point_counts
        for n in range(point_counts[release])
    ]
    rows += [(*release, 0, 1, 1.0, float("nan")) for release in point_counts] + [
        ("", 1, 1, 1, 1.0, 1.0)
    ]
    source = write_tables(tmp_path / "source", layer_releases=rows)
    for _ in range(2):
        assert to_sorted_tuples(
            guarded.guarded_layer_publish(spark, source, target)
        ) == [
            ("../A", -1, 1, 0, None, "published", 1, 0),
            ("../A", 0, 1, 0, -1, "published", 1, 0),
            ("a", 1, 21, 20, None, "published", 21, 20),
            ("a", 3, 19, 18, 1, "published", 19, 18),
            ("a", 4, 17, 16, 3, "held", 19, 18),
            ("a", 6, 16, 15, 3, "held", 19, 18),
            ("a", 7, 18, 17, 3, "published", 18, 17),
        ]
    first_blocked, second_blocked = Store(spark, target).held(
        guarded.guarded_dataset_name("a")
    )
    assert first_blocked.read(guarded.POINTS_LAYER.name).count() == 17
    assert "15 points, under 90% of the 18" in second_blocked.noted("reason")
    assert len(list(Path(target).iterdir())) == 2


def test_refresh_checks_point_threshold_using_write_metrics(
    spark, tmp_path, target, monkeypatch
):
    def write_source(num_points: int) -> str:
        records = [{"longitude": 872511.0, "latitude": 302317.0}] * num_points
        return write_tables(
            tmp_path / str(num_points), well_inv=[*records, {"state_id": "x" * 999}]
        )

    monkeypatch.delattr(WriteMetricsCollector, "scan")
    store = Store(spark, target)
    layer_name = WELL_INVENTORY.name
    well_inventory_refresh(spark, write_source(1000), target, min_point_percent=99.9)
    assert get_layer_metrics(store.require(layer_name), WELL_INVENTORY) == (
        1001,
        1000,
        1,
    )
    with pytest.raises(ReleaseBlockedError):
        well_inventory_refresh(spark, write_source(998), target, min_point_percent=99.9)
    with pytest.raises(PublishError, match=f"failed for {layer_name}"):
        all_layers_refresh(
            spark,
            write_source(0),
            target,
            refreshes=[layer_name],
            min_point_percent=1.0,
        )
    assert sorted(
        get_layer_metrics(release, WELL_INVENTORY)[1]
        for release in store.held(layer_name)
    ) == [0, 998]
    assert store.read(layer_name).count() == 1001
    well_inventory_refresh(spark, write_source(999), target, min_point_percent=99.9)
    assert store.read(layer_name).count() == 1000


def test_oversized_permit_part_check_matches_width_report(spark):
    sample_parts = ["", "a\nb", "12345678", "123456789"]
    permit_numbers = [
        ("-".join(parts),)
        for count in range(1, 6)
        for parts in product(sample_parts, repeat=count)
    ]
    parts_df = with_raw_permit_parts(
        make_df(spark, "number string", permit_numbers), "number"
    )
    exceeds_width = any_exceeds_width(dict.fromkeys(PERMIT_PARTS, PERMIT_PART_WIDTH))
    assert (
        to_sorted_tuples(
            parts_df.filter(has_oversized_part("number") != exceeds_width).select(
                "number"
            )
        )
        == []
    )
