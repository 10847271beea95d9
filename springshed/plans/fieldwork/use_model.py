"""Predict well use with a naive Bayes classifier over binned construction features.

A ``profile`` is an application's feature vector. Fitting and scoring run on the few distinct
profiles, so the applications themselves are only aggregated once and joined once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.operators.codes import decode_codes
from springshed.operators.joins import join_skewed
from springshed.plans import records
from springshed.plans.fieldwork.folds import (
    NEW_RECORD_FOLD,
    assign_fold,
    explode_training_folds,
)
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.scratch import materialize, materialize_lookup
from springshed.sources.store import Store

MODEL = "well_use_model"
USE_DOMAIN = "Well Use"

# Sentinel bin for null feature values.
MISSING_VALUE_BIN = -(2**31)

# Additive smoothing: the pseudo-count per bin, and the assumed number of bins per feature.
SMOOTHING = 0.5
TYPICAL_BINS = 10


def binned_features() -> Column:
    """Build an application's feature vector. Feature 0 is constant and encodes the class prior."""
    is_screened, is_open_hole = map(
        F.isnotnull, ("top_scrn_intrvl_dpth_val", "top_opn_intrvl_dpth_val")
    )
    features = [
        F.lit(0),
        F.floor(3 * F.log2("prmry_csng_dmtr_qty")),
        F.floor(F.log2("est_well_dpth_qty")),
        F.col("well_constr_mthd_cd"),
        F.isnotnull("cup_cur_id"),
        F.when(is_screened, 1).when(is_open_hole, 2),
    ]
    return F.array(
        *(
            F.coalesce(feature.cast("bigint"), F.lit(MISSING_VALUE_BIN))
            for feature in features
        )
    )


def fit_use_model(profile_counts: DataFrame) -> DataFrame:
    """Count training applications per ``fold``, ``use``, feature index (``detail``) and ``bin``."""
    features = profile_counts.filter("actual_use IS NOT NULL").selectExpr(
        "fold", "actual_use AS use", "count", "posexplode(profile) AS (detail, bin)"
    )
    grouped = explode_training_folds(features).groupBy("fold", "use", "detail", "bin")
    return grouped.agg(F.sum("count").alias("applications"))


def predict_uses(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``predicted_use`` and ``confidence`` per ``profile`` and ``fold`` with a model."""
    # Scores are relative to a zero-count bin, so only observed bins need to be joined.
    log_evidence = F.sum(F.log1p(F.col("applications") / SMOOTHING))
    class_count = F.max(F.when(F.col("detail") == 0, F.col("applications")))
    log_score = log_evidence - (F.size("profile") - 1) * F.ln(
        class_count + TYPICAL_BINS * SMOOTHING
    )
    return (
        profiles.select("fold", "profile")
        .distinct()
        .select("*", F.posexplode("profile").alias("detail", "bin"))
        .join(model, ["fold", "detail", "bin"])
        .groupBy("fold", "profile", "use")
        .agg(F.exp(log_score).alias("odds"))
        .groupBy("fold", "profile")
        .agg(
            F.max(F.struct("odds", "use"))["use"].alias("predicted_use"),
            (F.max("odds") / F.sum("odds")).alias("confidence"),
        )
    )


def score_new_applications(
    spark: SparkSession, target: str, applications: DataFrame
) -> DataFrame:
    """Add ``predicted_use`` and ``confidence`` to project rows, using the published model."""
    featurized = applications.withColumns(
        {"fold": F.lit(NEW_RECORD_FOLD), "profile": binned_features()}
    )
    predictions = predict_uses(featurized, Store(spark, target).read(MODEL))
    return join_skewed(featurized, predictions, ["fold", "profile"], "left").drop(
        "fold", "profile"
    )


def well_use_model(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Predict each well application's use from its construction features, to impute missing values.

    The model is published with an ``evaluation`` table that compares its out-of-fold accuracy with
    the majority-class baseline.
    """
    source = open_source(spark, source)
    use_codes = source.lookup("code_dict").filter(F.col("domain_nm") == USE_DOMAIN)
    applications = decode_codes(
        records.get_well_applications(source), use_codes, {"actual_use": "well_use_cd"}
    ).select(
        "cur_id",
        "actual_use",
        assign_fold("cur_id").alias("fold"),
        binned_features().alias("profile"),
    )
    profile_counts = materialize(
        applications.groupBy("fold", "profile", "actual_use").count()
    )

    with Store(spark, target).publish(MODEL) as release:
        model = release.write(MODEL, fit_use_model(profile_counts))
        predictions = materialize_lookup(predict_uses(profile_counts, model))
        release.write("evaluation", _evaluate_predictions(profile_counts, predictions))

    # If all labels fall in one fold, that fold has no model and needs a fallback prediction.
    fallback_use = model.select(F.min("use")).scalar()
    return applications.join(predictions, ["fold", "profile"], "left").select(
        "cur_id",
        "actual_use",
        F.coalesce("predicted_use", fallback_use).alias("predicted_use"),
        F.coalesce("confidence", F.when(fallback_use.isNotNull(), 0.0)).alias(
            "confidence"
        ),
    )


def _evaluate_predictions(
    profile_counts: DataFrame, predictions: DataFrame
) -> DataFrame:
    correct_count = F.when(
        F.col("actual_use") == F.col("predicted_use"), F.col("count")
    ).otherwise(0)
    class_counts = (
        profile_counts.filter("actual_use IS NOT NULL")
        .join(predictions, ["fold", "profile"], "left")
        .groupBy("actual_use")
        .agg(F.sum("count").alias("labelled"), F.sum(correct_count).alias("right"))
    )
    label_count = F.sum("labelled")
    return class_counts.agg(
        F.zeroifnull(label_count).alias("labels"),
        (F.sum("right") / label_count).alias("accuracy"),
        (F.max("labelled") / label_count).alias("commonest_share"),
    )
