"""Shared training utilities: bounded sampling of labelled texts and a small logistic regression solver."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.expressions import sanitize_text
from cardsift.sources.scratch import materialize, scratch_scope

MAX_CLASSES = 500


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect a class-balanced sample of whole texts and their labels, capped at ``max_rows`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either are skipped, as are texts larger
    than a quarter of ``max_bytes``. Sampling is deterministic by id and independent of how the tables are
    partitioned. The sampled ids are broadcast to avoid shuffling the texts.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} classes")
    if not class_counts:
        return pa.array([], pa.string()), np.empty(0)

    # Estimate each row's rank in a random permutation of its class; taking the lowest ranks balances the classes.
    class_size = F.create_map(*(F.lit(value) for row in class_counts for value in row))[
        F.col("label")
    ]
    expected_rank = (
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52) * class_size
    )
    sampled_labels = (
        labels.withColumn("place", expected_rank)
        .orderBy("place", "doc_id", "label")
        .limit(max_rows)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("text", sanitize_text())
    )
    with scratch_scope():
        sample = materialize(texts.withColumn("bytes", F.octet_length("text"))).filter(
            F.col("bytes") * 4 <= max_bytes
        )
        sizes = (
            sample.select("place", "bytes")
            .orderBy("place")
            .limit(max_rows + 1)
            .collect()
        )
        row_limit = min(
            max_rows,
            np.searchsorted(
                np.cumsum([row.bytes for row in sizes]), max_bytes, "right"
            ),
        )
        if row_limit < len(sizes):
            sample = sample.filter(F.col("place") < sizes[row_limit].place)
        table = sample.toArrow().sort_by(
            [(name, "ascending") for name in ("place", "label", "text")]
        )
    return table["text"].combine_chunks(), table["label"].to_numpy()


def smoothed_positive_rate(labels: DataFrame) -> float:
    """Return the positive rate of the 0/1 labels, Laplace-smoothed so that it is never exactly 0 or 1."""
    n_positive, n_negative = labels.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    return (n_positive + 1) / (n_positive + n_negative + 2)


def population_weights(labels: np.ndarray, population_rate: float) -> np.ndarray:
    """Return sample weights that reweight a class-balanced sample to the population's positive rate."""
    observed_rate = labels.mean()
    return np.where(
        labels == 1,
        population_rate / observed_rate,
        (1 - population_rate) / (1 - observed_rate),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a ridge logistic regression with the damped Newton method.

    Returns the feature coefficients followed by the intercept. Targets may be soft labels.
    """
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-6)

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge @ candidate**2 / 2
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(100):
        p = sigmoid(design @ coefficients)
        hessian = (design.T * (weights * p * (1 - p))) @ design + np.diag(ridge)
        step = np.linalg.solve(
            hessian, design.T @ (weights * (p - targets)) + ridge * coefficients
        )
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-7:
            break
    return coefficients
