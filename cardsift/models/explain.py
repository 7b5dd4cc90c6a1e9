"""Explain fitted models in terms of their named features."""

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.models.fitted import FraudModel, RegressionModel
from cardsift.models.training import L2_STRENGTH

NUM_TOP_FEATURES = 12


def rank_features(model: FraudModel) -> list[tuple[str, float]]:
    """Return each feature with its coefficient (importance for trees), by descending magnitude, then by name."""
    named_weights = zip(model.encoding.slots, model.slot_weights, strict=True)
    return sorted(named_weights, key=lambda slot: (-abs(slot[1]), slot[0]))


def logistic_objective(model: RegressionModel, training: DataFrame) -> float:
    """Compute the training objective: weighted mean log loss plus the L2 penalty on standardised coefficients."""
    negative_margin = model.log_odds(training) * (1 - 2 * F.col("is_fraud"))
    loss = F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )
    weight = model.encoding.row_weight()
    totals = (
        model.encoding.encode(training)
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * loss).alias("loss"),
            Summarizer.metrics("mean", "normL2")
            .summary(F.col("features"), weight)
            .alias("slots"),
        )
        .first()
    )
    variances = (
        totals.slots.normL2.toArray() ** 2 / totals.weight
        - totals.slots.mean.toArray() ** 2
    )
    penalty = np.dot(np.square(model.coefficients), variances)
    return totals.loss / totals.weight + L2_STRENGTH / 2 * float(penalty)
