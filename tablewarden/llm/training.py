"""Bounded sampling of labelled documents and logistic regression, shared by the classifiers."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int | None = None,
) -> DataFrame:
    """Sample up to `max_documents` untruncated texts with their `doc_id` and a 0/1 `label`.

    Labels are read from the `label_col` column of `labels`. Each class is allocated half of
    `max_documents` and half of `max_bytes`. Sampling is based on a hash of `doc_id`, so it is
    independent of partitioning. Null IDs and other label values are dropped, null text is treated
    as empty, and conflicting labels resolve to 1.
    """
    valid_labels = _deduplicate_valid_labels(labels, label_col)
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    negative, positive = (
        valid_labels.where(col("label") == value)
        .orderBy(*sort_keys)
        .limit(max_documents // 2)
        for value in (0, 1)
    )
    sample = (
        documents.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(negative.unionByName(positive)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    if max_bytes is None:
        return sample
    size_bytes = octet_length("text")
    running_total = F.sum(size_bytes).over(
        Window.partitionBy("label").orderBy(*sort_keys)
    )
    with_running_total = sample.where(size_bytes <= max_bytes // 2).withColumn(
        "so_far", running_total
    )
    return with_running_total.where(col("so_far") <= max_bytes // 2).drop("so_far")


def count_labels(labels: DataFrame, label_col: str) -> np.ndarray:
    """Return the document counts for classes 0 and 1 of `label_col`."""
    label_counts = dict(
        _deduplicate_valid_labels(labels, label_col).groupBy("label").count().collect()
    )
    return np.array([label_counts.get(0, 0), label_counts.get(1, 0)])


def sample_weights(sample_labels: np.ndarray, label_counts: np.ndarray) -> np.ndarray:
    """Compute weights with mean 1 that restore the class proportions given by `count_labels`."""
    weights = (
        label_counts[sample_labels]
        / np.bincount(sample_labels, minlength=2)[sample_labels]
    )
    return weights * len(weights) / max(weights.sum(), 1)


def _deduplicate_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = int_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert `log_odds` to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 0.0,
    steps: int = 1000,
) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients that minimise the regularised weighted mean log loss.

    Uses accelerated proximal gradient descent, so `lasso` can set coefficients to exactly 0. A
    half-weight pseudo-observation per class at the feature mean keeps the result finite for any
    input.
    """
    feature_means = weights @ features / max(weights.sum(), 1)
    design = np.vstack([features - feature_means, np.zeros_like(feature_means)])
    design = np.column_stack([np.ones(len(design)), design])
    labels = np.append(labels, 0.5)
    weights = np.append(weights, 1) / (weights.sum() + 1)
    penalty_mask = np.arange(design.shape[1]) > 0
    step_size = 1 / (np.linalg.eigvalsh((design.T * weights) @ design)[-1] / 4 + ridge)

    params = lookahead = np.zeros(design.shape[1])
    for step in range(steps):
        residuals = weights * (sigmoid(design @ lookahead) - labels)
        updated = lookahead - step_size * (
            residuals @ design + ridge * penalty_mask * lookahead
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * lasso * penalty_mask, 0
        )
        params, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - params
        )
    return float(params[0] - feature_means @ params[1:]), params[1:]
