"""Model evaluation metrics: ROC AUC, PR AUC and calibration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.functions.exact import percent, ratio
from cardsift.operators.score_curve import (
    with_cumulative_totals,
    filter_labelled_scores,
    score_curve,
    point_aggregates,
)
from cardsift.operators.skew import broadcast_if_small

BINS_PER_LOG_ODDS = 256
ROC_TOLERANCE = 0.005
PR_TOLERANCE = 0.02


def _area_under_curve(height: Column) -> Column:
    """Integrate ``height`` over recall, weighting each curve point by its share of all frauds."""
    has_both_classes = F.col("all_frauds").between(1, F.col("scored") - 1)
    return ratio(
        F.sum(F.when(has_both_classes, F.col("frauds") * height)), F.max("all_frauds")
    )


def _genuine_count() -> Column:
    return F.col("txns") - F.col("frauds")


def _total_genuine_count() -> Column:
    return F.col("scored") - F.col("all_frauds")


def _auc_aggregates() -> list[Column]:
    """Build the AUC aggregates over curve points. Points without fraud add no area and may be omitted."""
    genuine_below = _total_genuine_count() - (F.col("flagged") - F.col("caught_fraud"))
    # Count concordant pairs as 2 and ties as 1, so integer arithmetic gives equally good models identical AUCs.
    doubled_concordance = (2 * genuine_below + _genuine_count()).cast("decimal(18,0)")
    precision = ratio(F.col("caught_fraud"), F.col("flagged"))
    prev_precision = ratio(
        F.col("caught_fraud") - F.col("frauds"), F.col("flagged") - F.col("txns")
    )
    pair_count = F.max(
        F.col("all_frauds").cast("decimal(18,0)") * _total_genuine_count()
    )
    return [
        F.max("scored").alias("scored"),
        F.max("all_frauds").alias("frauds"),
        ratio(F.sum(F.col("frauds") * doubled_concordance), 2 * pair_count).alias(
            "auc_roc"
        ),
        _area_under_curve(
            (precision + F.coalesce(prev_precision, precision)) / 2
        ).alias("auc_pr"),
    ]


def exact_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``scored``, ``frauds`` and the exact ``auc_roc`` and ``auc_pr`` for each group.

    ROC AUC gives tied pairs half credit; PR AUC uses the trapezoidal rule from recall 0. Both are
    null unless the group contains both classes.
    """
    return auc_from_curve(score_curve(scores, by, is_auc_point()), by)


def is_auc_point() -> Column:
    """Check whether a curve point is needed for AUC: it contains a fraud or is the last point."""
    return (F.col("frauds") > 0) | (F.col("flagged") == F.col("scored"))


def auc_from_curve(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``exact_auc`` metrics from a ``score_curve`` that includes all points matching ``is_auc_point``."""
    return curve.groupBy(*by).agg(*_auc_aggregates())


def with_best_model_flag(aucs: DataFrame) -> DataFrame:
    """Flag the ``model`` with the highest ``auc_roc`` as ``is_best``, breaking ties by ascending name."""
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("auc_roc"), "model"))
    return aucs.withColumn("is_best", (rank == 1) & F.col("auc_roc").isNotNull())


def approximate_auc(
    scores: DataFrame,
    by: Sequence[str],
    roc_tolerance: float = ROC_TOLERANCE,
    pr_tolerance: float = PR_TOLERANCE,
) -> DataFrame:
    """Approximate ``exact_auc`` within the given tolerances, usually in one scan with no sort.

    Probabilities are aggregated into narrow log-odds bins, which also bound the AUC error caused by
    the unknown order within each bin. Groups whose error bound exceeds a tolerance (for example,
    when scores are concentrated in a few bins) fall back to the exact computation.
    """
    labelled = filter_labelled_scores(scores)
    clipped_p = F.least(F.greatest("p", F.lit(1e-12)), F.lit(1 - 1e-12))
    bins = labelled.groupBy(
        *by,
        F.floor(F.log(clipped_p / (1 - clipped_p)) * BINS_PER_LOG_ODDS).alias("bin")
    ).agg(*point_aggregates(), (F.min("p") < F.max("p")).cast("int").alias("mixed"))

    caught_fraud = F.col("caught_fraud")
    flagged = F.col("flagged")
    frauds = F.col("frauds")
    max_precision = ratio(caught_fraud, flagged - _genuine_count())
    min_precision = F.coalesce(
        ratio(caught_fraud - frauds, flagged - frauds), max_precision
    )
    roc_error = _area_under_curve(
        F.col("mixed") * ratio(_genuine_count(), 2 * _total_genuine_count())
    )
    pr_error = _area_under_curve(F.col("mixed") * (max_precision - min_precision))
    exceeds_tolerance = F.coalesce(
        (roc_error > roc_tolerance) | (pr_error > pr_tolerance), F.lit(False)
    )
    estimates = broadcast_if_small(
        with_cumulative_totals(bins, by, "bin")
        .groupBy(*by)
        .agg(*_auc_aggregates(), exceeds_tolerance.alias("doubtful"))
    )

    accepted_estimates = estimates.filter("NOT doubtful").drop("doubtful")
    fallback_groups = estimates.filter("doubtful")
    if fallback_groups.isEmpty():
        return accepted_estimates
    return accepted_estimates.unionByName(
        exact_auc(labelled.join(fallback_groups, list(by), "left_semi"), by)
    )


def calibration(scores: DataFrame, by: Sequence[str], num_bands: int = 10) -> DataFrame:
    """Compute predicted and observed fraud rates and the Brier score per group and equal-width ``score_band``."""
    band = F.least(F.floor(F.col("p") * num_bands), F.lit(num_bands - 1)).cast("int")
    fraud_count = F.count_if(signals.is_fraud())
    return (
        filter_labelled_scores(scores)
        .groupBy(*by, band.alias("score_band"))
        .agg(
            F.count("*").alias("scored"),
            fraud_count.alias("frauds"),
            (100 * F.avg("p")).alias("predicted_pct"),
            percent(fraud_count, F.count("*")).alias("fraud_pct"),
            F.avg((F.col("p") - F.col("is_fraud")) ** 2).alias("brier_score"),
        )
    )
