"""Predict well depth from location.

Depth follows the aquifer, so nearby wells are good predictors. The model is the mean log depth per
grid cell at several resolutions. From coarse to fine, each cell's mean is shrunk towards its parent
cell's estimate; the more observations a cell has, the less shrinkage is applied.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.plans import records
from springshed.plans.fieldwork.folds import (
    NEW_RECORD_FOLD,
    assign_fold,
    explode_training_folds,
)
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.scratch import broadcast_if_small
from springshed.sources.store import Store

MODEL_DATASET = "well_depth_model"

# Finest cell size in metres; each level's cell size is FINEST_CELL_M * 2**level. The first level
# covers the whole map with a single cell; the others use 64, 32, 16 and 4 km cells.
FINEST_CELL_M = 4000.0
LEVELS = (16, 4, 3, 2, 0)

# Pseudo-count: the weight of the parent cell's estimate, in number of observations.
PRIOR_COUNT = 2.0

# Prior depth estimate, in feet.
PRIOR_DEPTH_FT = 150.0


def _cell_columns(level: int | str) -> list[Column]:
    return [
        F.expr(f"shiftright(fine_{axis}, {level})").alias(f"cell_{axis}")
        for axis in "xy"
    ]


def _with_finest_cell(points: DataFrame) -> DataFrame:
    return points.withColumns(
        {f"fine_{a}": F.floor(F.col(a) / FINEST_CELL_M) for a in "xy"}
    )


def fit_depth_model(stations: DataFrame) -> DataFrame:
    """Fit the model on rows with ``x``, ``y``, ``fold`` and ``actual_depth``.

    The model's size is bounded by the map extent.
    """
    cell_stats = (
        _with_finest_cell(stations.filter(F.col("actual_depth") < math.inf))
        .groupBy("fold", "fine_x", "fine_y")
        .agg(
            F.count("*").alias("well_count"),
            F.sum(F.ln("actual_depth")).alias("log_sum"),
        )
    )
    return (
        explode_training_folds(cell_stats)
        .withColumn("level", F.explode(F.lit(list(LEVELS))))
        .groupBy("fold", "level", *_cell_columns("level"))
        .agg(F.sum("well_count").alias("well_count"), F.sum("log_sum").alias("log_sum"))
    )


def predict_depths(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_depth`` to rows with ``x``, ``y`` and ``fold``."""
    estimate = F.col("estimate")
    posterior = (F.col("log_sum") + PRIOR_COUNT * estimate) / (
        F.col("well_count") + PRIOR_COUNT
    )
    df = _with_finest_cell(points).withColumn(
        "estimate", F.lit(math.log(PRIOR_DEPTH_FT))
    )
    passthrough_cols = [*points.columns, "fine_x", "fine_y"]
    for level in LEVELS:
        df = (
            df.select("*", *_cell_columns(level))
            .join(
                model.filter(F.col("level") == level),
                ["fold", "cell_x", "cell_y"],
                "left",
            )
            .select(
                *passthrough_cols, F.coalesce(posterior, estimate).alias("estimate")
            )
        )
    return df.select(*points.columns, F.exp(estimate).alias("predicted_depth"))


def score_new_stations(
    spark: SparkSession, target: str, points: DataFrame
) -> DataFrame:
    """Add ``predicted_depth`` to rows with ``x`` and ``y``, using the published model."""
    model = Store(spark, target).read(MODEL_DATASET)
    return predict_depths(
        points.withColumn("fold", F.lit(NEW_RECORD_FOLD)), model
    ).drop("fold")


def well_depth_model(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Predict each located station's depth from nearby wells, for imputation and outlier detection.

    The model is published with its ``predictions`` and an ``evaluation`` table that compares their
    mean absolute error with a median baseline.
    """
    depth = F.col("cur_well_dpth_qty")
    stations = records.get_located_stations(open_source(spark, source)).select(
        "stn_id",
        "shape.x",
        "shape.y",
        assign_fold("stn_id").alias("fold"),
        F.when(depth > 0, depth).alias("actual_depth"),
    )
    with Store(spark, target).publish(MODEL_DATASET) as release:
        model = release.write(MODEL_DATASET, fit_depth_model(stations))
        scored = predict_depths(
            stations, broadcast_if_small(model, release.folder / MODEL_DATASET)
        )
        if model.isEmpty():
            scored = scored.withColumn("predicted_depth", F.lit(None).cast("double"))
        predictions = release.write(
            "predictions", scored.select("stn_id", "actual_depth", "predicted_depth")
        )
        release.write("evaluation", _evaluate_predictions(predictions))
    return predictions


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    actual = F.col("actual_depth")
    median = predictions.select(F.percentile_approx(actual, 0.5, 1000)).scalar()
    return predictions.withColumn("median", median).agg(
        F.count(actual).alias("labels"),
        F.avg(F.abs(actual - F.col("predicted_depth"))).alias("model_error_ft"),
        F.avg(F.abs(actual - F.col("median"))).alias("median_error_ft"),
    )
