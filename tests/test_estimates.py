"""Tests that approximation, sampling and ML jobs stay within their error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from springshed.plans.allocations.totals import (
    approx_station_counts,
    estimate_station_counts,
)
from springshed.plans.coordinates.station_quality import approx_move_quantiles
from springshed.plans.fieldwork import depth_model, planning, use_model
from springshed.plans.records import get_well_applications
from springshed.sources.reader import open_source
from springshed.sources.store import Store
from tests.support import (
    make_df,
    query_records,
    read_rows,
    to_sorted_tuples,
    write_tables,
)

UTM = [{"tp_id": 1, "tp_dsc": "UTM"}]


def make_station(station_id: int, x_offset: float, depth: float | None = None) -> dict:
    position = {"crdnt_cd": 1, "long_no": 600000.0 + x_offset, "lat_no": 3400000.0}
    return {"stn_id": station_id, "cur_well_dpth_qty": depth, **position}


@pytest.mark.parametrize("tables", ["medium", "rough"])
def test_move_quantile_rank_error_is_within_half_a_percent(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    moves_sql = "SELECT *, sqrt((x - org_x) ^ 2 + (y - org_y) ^ 2) AS m FROM station WHERE m >= 0.001"
    per_method_sql = f"SELECT location_method, list(m) FROM ({moves_sql}) GROUP BY 1"
    exact = dict(query_records(source_dir, per_method_sql))
    estimates = approx_move_quantiles(spark, source_dir).collect()
    assert {row[0]: row.moved for row in estimates} == {
        key: len(m) for key, m in exact.items()
    }
    for method, count, *quantiles in estimates:
        distances = sorted(exact[method])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low = distances[max(math.floor((probability - 0.005) * count), 1) - 1]
            high = distances[min(math.ceil((probability + 0.005) * count), count) - 1]
            assert low - 0.001 <= estimate <= high + 0.001


@pytest.mark.parametrize("tables", ["medium", "rough"])
def test_station_counts_from_sketches(request, spark, tables, target):
    source_dir = request.getfixturevalue(tables)
    subquery = """(SELECT *, coalesce(tp_dsc, 'Unspecified') AS use FROM allocation
               LEFT JOIN code ON tp_id = use_lvl_1_tp_cd WHERE stn_id + alloc_yr IS NOT NULL)"""
    counts = "count(*), count(DISTINCT stn_id)"
    comparisons = {
        f"SELECT alloc_yr, use, {counts} FROM {subquery} GROUP BY CUBE (alloc_yr, use)": (
            approx_station_counts(spark, source_dir, target)
        ),
        f"SELECT use, {counts} FROM {subquery} WHERE alloc_yr // 10 = 201 GROUP BY ROLLUP (use)": (
            estimate_station_counts(spark, target, 2010, 2019)
        ),
    }
    for sql, estimates_df in comparisons.items():
        for estimate, exact in zip(
            to_sorted_tuples(estimates_df), query_records(source_dir, sql), strict=True
        ):
            assert estimate[:-1] == exact[:-1]
            assert estimate[-1] == pytest.approx(exact[-1], rel=0.05, abs=2)


def test_sample_is_stratified_unbiased_and_deterministic(spark, medium, tmp_path):
    strata = defaultdict(list)
    for *stratum, station_id in query_records(
        medium, "SELECT cnty_id, x NOTNULL, stn_id FROM station"
    ):
        strata[tuple(stratum)].append(station_id)
    sample = planning.field_check_sample(spark, medium).collect()
    assert Counter(row[1:3] for row in sample) == {
        key: min(len(s), 20) for key, s in strata.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(
        sum(map(len, strata.values()))
    )
    ranks = [
        (strata[row[1:3]].index(row.stn_id) + 0.5) / row.stratum_size for row in sample
    ]
    assert abs(np.mean(ranks) - 0.5) <= 1.5 / math.sqrt(len(sample))

    reversed_rows = {
        name: read_rows(medium, name)[::-1] for name in ("stations", "code_dict")
    }
    reversed_dir = write_tables(tmp_path, **reversed_rows)
    assert set(planning.field_check_sample(spark, reversed_dir).collect()) == set(
        sample
    )


@pytest.mark.parametrize("tables", ["medium", "rough"])
def test_zones_are_more_compact_than_uniform_grid(request, spark, tables, target):
    zones_pdf = planning.inspection_zones(
        spark, request.getfixturevalue(tables), target
    ).toPandas()
    points = zones_pdf[["x", "y"]].to_numpy()
    centroids = np.array(planning.load_centroids(spark, target))
    assert set(zones_pdf.zone) == set(range(1, 25))
    assert (
        zones_pdf[["centre_x", "centre_y"]].to_numpy() == centroids[zones_pdf.zone - 1]
    ).all()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == zones_pdf.zone).all()

    cells = np.minimum(
        (points - points.min(axis=0)) / np.ptp(points, axis=0) * (6, 4), (5, 3)
    )
    means = (
        zones_pdf.groupby(list(cells.astype(int).T))[["x", "y"]]
        .transform("mean")
        .to_numpy()
    )
    assert squared_distances.min(axis=1).sum() <= ((points - means) ** 2).sum()


@pytest.mark.parametrize(
    "places, apart, zones", [(1, 0, 1), (5, 1.2e-10, 5), (30, 0.01, 24)]
)
def test_uses_every_zone_given_enough_distinct_locations(
    spark, tmp_path, places, apart, zones
):
    offsets = [apart * i for i in range(places - 1)] + [300_000.0]
    stations = [
        make_station(station_id, offset)
        for station_id, offset in enumerate(offsets * 50)
    ]
    source_dir = write_tables(tmp_path, stations=stations, code_dict=UTM)
    zones_df = planning.inspection_zones(spark, source_dir)
    assert {row.zone for row in zones_df.collect()} == set(range(1, zones + 1))


def test_depth_model_beats_median_baseline_and_scores_new_stations(
    spark, medium, target
):
    scored_pdf = depth_model.well_depth_model(spark, medium, target).toPandas()
    assert (scored_pdf.predicted_depth > 0).all() and np.isfinite(
        scored_pdf.predicted_depth
    ).all()
    labelled_pdf = scored_pdf.dropna()
    mae = (labelled_pdf.actual_depth - labelled_pdf.predicted_depth).abs().mean()
    baseline_mae = (
        (labelled_pdf.actual_depth - labelled_pdf.actual_depth.median()).abs().mean()
    )
    assert mae <= 0.6 * baseline_mae
    metrics = Store(spark, target).read(depth_model.MODEL_DATASET, "evaluation").first()
    assert tuple(metrics) == pytest.approx(
        (len(labelled_pdf), mae, baseline_mae), rel=0.001
    )

    points_df = make_df(
        spark, "x double, y double", [(600000.0, 3400000.0), (0.0, 0.0)]
    )
    predictions = depth_model.score_new_stations(spark, target, points_df).collect()
    assert [20 < row.predicted_depth < 1000 for row in predictions] == [True, True]


def test_depth_model_has_no_target_leakage(spark, tmp_path):
    def predict_depth(
        name: str, own_depth: float | None, other_depth: float | None
    ) -> float | None:
        stations = [
            make_station(0, 0, own_depth),
            *(make_station(n, n, other_depth) for n in range(1, 20)),
        ]
        source_dir = write_tables(tmp_path / name, stations=stations, code_dict=UTM)
        return (
            depth_model.well_depth_model(spark, source_dir)
            .where("stn_id = 0")
            .first()[2]
        )

    assert predict_depth("shallow", 10.0, 300.0) == pytest.approx(
        predict_depth("deep", 9000.0, 300.0)
    )
    assert predict_depth("unlabelled", None, -5.0) is None


def test_use_model_beats_majority_class_baseline_and_scores_new_applications(
    spark, medium, target
):
    scored_pdf = use_model.well_use_model(spark, medium, target).toPandas()
    labelled_pdf = scored_pdf.dropna(subset="actual_use")
    assert scored_pdf.predicted_use.isin(labelled_pdf.actual_use).all()
    assert scored_pdf.confidence.between(0, 1).all()
    accuracy = (labelled_pdf.actual_use == labelled_pdf.predicted_use).mean()
    baseline_accuracy = labelled_pdf.actual_use.value_counts(normalize=True).max()
    assert accuracy >= baseline_accuracy + 0.25
    metrics = Store(spark, target).read(use_model.MODEL, "evaluation").first()
    assert tuple(metrics) == pytest.approx(
        (len(labelled_pdf), accuracy, baseline_accuracy)
    )

    applications_df = get_well_applications(open_source(spark, medium))
    rescored_df = use_model.score_new_applications(spark, target, applications_df)
    assert rescored_df.where("predicted_use IS NOT NULL").count() == len(scored_pdf)


def test_use_model_has_no_target_leakage(spark, tmp_path):
    use_codes = [
        {"tp_id": n, "domain_nm": "Well Use", "tp_dsc": f"use {n}"} for n in (1, 2)
    ]
    outlier = {
        "cur_id": 0,
        "fac_rule_id": 498,
        "well_use_cd": 2,
        "prmry_csng_dmtr_qty": 99.0,
    }
    others = [{"cur_id": n, "fac_rule_id": 498, "well_use_cd": 1} for n in range(1, 20)]
    for name, projects, expected in (
        ("among others", [outlier, *others], ("use 1", 1.0)),
        ("alone", [outlier], ("use 2", 0.0)),
        ("unlabelled", [outlier | {"well_use_cd": None}], (None, None)),
    ):
        source_dir = write_tables(
            tmp_path / name, projects=projects, code_dict=use_codes
        )
        assert (
            use_model.well_use_model(spark, source_dir).where("cur_id = 0").first()[2:]
            == expected
        )
