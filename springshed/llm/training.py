"""Shared classifier training utilities: bounded sampling of labelled documents, and L-BFGS."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.operators.joins import union_all

_LBFGS_HISTORY_SIZE = 10


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string is ``fold`` mod ``n_folds``; false for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents per label as ``draw``, ``label``, ``weight``, ``text``.

    Sampling is deterministic: it takes the documents with the lowest ``draw``, a hash of the id.
    ``weight`` is the number of labelled documents that each sampled row represents. Labels other
    than 0 and 1 are ignored. Duplicate ids are collapsed to their maximum label and text.
    """
    valid_labels = labels.filter(F.col(column).cast("int").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max(F.col(column).cast("int")).alias("label"))
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    label_counts = dict(matched_labels.groupBy("label").count().collect())
    sampled_labels = union_all(
        matched_labels.filter(F.col("label") == label)
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
        .withColumn("weight", F.lit(max(label_counts.get(label, 0) / max_rows, 1.0)))
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    repartitioned = texts.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "draw"
    )
    return repartitioned.groupBy("draw", "label", "weight").agg(
        F.max("text").alias("text")
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_steps: int = 200,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a convex ``loss_fn``, which returns ``(loss, gradient)``, by L-BFGS from zero."""
    params = np.zeros(n_params)
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
            if np.abs(step).max() < 1e-12:
                return params
        if (grad_diff := trial[1] - gradient) @ step > 0:
            history.append((step, grad_diff))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= tolerance * max(abs(loss), 1):
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
