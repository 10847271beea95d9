"""K-fold cross-fitting, so that no record is scored by a model trained on its label.

Both well models consist of additive statistics. One scan computes the sums per fold, and each
fold's model is the total over all other folds, so cross-fitting needs no more scans than one fit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5

# Fold used to score new records. It has no labelled records, so its model is trained on all folds.
NEW_RECORD_FOLD = -1


def assign_fold(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(NUM_FOLDS)).cast("int")


def explode_training_folds(fold_stats: DataFrame) -> DataFrame:
    """Replicate each row for every ``fold`` whose model trains on it, i.e. all but its own."""
    other_folds = F.array_remove(
        F.sequence(F.lit(NEW_RECORD_FOLD), F.lit(NUM_FOLDS - 1)), F.col("fold")
    )
    return fold_stats.withColumn("fold", F.explode(other_folds))
