"""Build and evaluate review queues: the highest-scoring transactions selected for analyst review."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.functions.exact import (
    ceil_percent,
    floor_percent,
    percent,
    rounded_percent,
)
from cardsift.operators.ordering import with_row_number
from cardsift.operators.score_curve import (
    CUMULATIVE_COLUMNS,
    TOTAL_COLUMNS,
    filter_labelled_scores,
    score_curve,
)
from cardsift.operators.skew import broadcast_if_small, coalesce_for_sketch
from cardsift.operators.tallies import roll_up_by_dimension

QUEUE_PERCENTS = (1, 5)
REVIEW_COST = 250
RECALL_TARGETS = tuple(range(10, 101, 10))
# Accuracy for percentile_approx; the relative rank error is 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def _explode_thresholds(
    curve: DataFrame, by: Sequence[str], output_col: str, targets: Column
) -> DataFrame:
    """Explode each curve point into one row per element of ``targets``, with its score as ``threshold``."""
    return curve.select(
        *by,
        F.explode(targets).alias(output_col),
        F.col("p").alias("threshold"),
        *CUMULATIVE_COLUMNS,
        *TOTAL_COLUMNS,
    )


def _is_queue_boundary(pct: Column | int) -> Column:
    cutoff_rank = F.least(floor_percent(F.col("scored"), pct) + 1, "scored")
    return cutoff_rank.between(F.col("flagged") - F.col("txns") + 1, F.col("flagged"))


def compute_queue_thresholds(
    scores: DataFrame, by: Sequence[str], percents: Sequence[int] = QUEUE_PERCENTS
) -> DataFrame:
    """Compute the exact threshold for each ``queue_pct``, with counts at or above it and group totals.

    The threshold is the ``100 - queue_pct`` score percentile. All rows tied at the threshold are flagged.
    """
    return thresholds_from_curve(
        score_curve(scores, by, is_queue_cutoff_point(percents)), by, percents
    )


def is_queue_cutoff_point(percents: Sequence[int] = QUEUE_PERCENTS) -> Column:
    """Check whether a curve point is the cutoff for any of the given queue percentages."""
    return reduce(or_, map(_is_queue_boundary, percents), F.lit(False))


def thresholds_from_curve(
    curve: DataFrame, by: Sequence[str], percents: Sequence[int] = QUEUE_PERCENTS
) -> DataFrame:
    """Extract queue thresholds from a ``score_curve`` that includes all points matching ``is_queue_cutoff_point``."""
    return _explode_thresholds(
        curve, by, "queue_pct", F.filter(F.lit(list(percents)), _is_queue_boundary)
    )


def queue_metrics(thresholds: DataFrame) -> DataFrame:
    """Compute recall, precision, lift and share of fraud amount caught from ``compute_queue_thresholds`` output."""
    caught_fraud = F.col("caught_fraud")
    flagged = F.col("flagged")
    # Multiplying two counts can overflow a long; decimal(28,0) leaves the quotient a scale of 10.
    lift_terms = [
        (count.cast("decimal(14,0)") * F.col(total_col).cast("decimal(14,0)")).cast(
            "decimal(28,0)"
        )
        for count, total_col in ((caught_fraud, "scored"), (flagged, "all_frauds"))
    ]
    return thresholds.withColumns(
        {
            "recall_pct": rounded_percent(caught_fraud, F.col("all_frauds"), 2),
            "precision_pct": rounded_percent(caught_fraud, flagged, 2),
            "lift": F.round(F.try_divide(*lift_terms), 1).cast("double"),
            "fraud_amount_caught_pct": rounded_percent(
                F.col("caught_amount"), F.col("all_fraud_amount"), 2
            ),
        }
    ).drop("caught_amount", *TOTAL_COLUMNS)


def confusion_counts(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return nonzero confusion matrix cells as ``(actual, predicted, txns)`` per ``compute_queue_thresholds`` row."""
    true_positives = F.col("caught_fraud")
    false_negatives = F.col("all_frauds") - true_positives
    confusion_matrix = {
        (1, 1): true_positives,
        (1, 0): false_negatives,
        (0, 1): F.col("flagged") - true_positives,
        (0, 0): F.col("scored") - F.col("flagged") - false_negatives,
    }
    cell_structs = (
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            count.alias("txns"),
        )
        for (actual, predicted), count in confusion_matrix.items()
    )
    return thresholds.select(*by, F.inline(F.array(*cell_structs))).filter(
        F.col("txns") > 0
    )


def queue_overlap(scores: DataFrame, pct: int = 1) -> DataFrame:
    """Count transactions and frauds by the exact set of models that rank them in the top ``pct`` percent.

    ``flagged_by`` holds the model names joined with ``+``. Each transaction is counted once, as fraud if
    any of its flagged rows is labelled as fraud. Rows with a null ID cannot be matched and are excluded.
    """
    thresholds = broadcast_if_small(
        compute_queue_thresholds(scores, ["model"], [pct]).select("model", "threshold")
    )
    flagged = (
        filter_labelled_scores(scores)
        .dropna(subset="transaction_id")
        .join(thresholds, "model")
        .filter("p >= threshold")
    )
    models_per_txn = flagged.groupBy("transaction_id").agg(
        F.sort_array(F.collect_set("model")).alias("names"),
        F.max("is_fraud").alias("is_fraud"),
    )
    return (
        models_per_txn.groupBy(
            F.array_join("names", "+").alias("flagged_by"),
            F.size("names").alias("models"),
        )
        .agg(F.count("*").alias("txns"), F.count_if(signals.is_fraud()).alias("frauds"))
        .withColumn("precision_pct", percent(F.col("frauds"), F.col("txns")))
    )


def queue_coverage(
    scores: DataFrame, dimensions: Mapping[str, Column], pct: int = 1
) -> DataFrame:
    """Compute recall per ``dimension`` and ``segment`` for a single global top ``pct`` percent queue."""
    threshold_row = (
        compute_queue_thresholds(scores, (), [pct]).select("threshold").first()
    )
    is_flagged = F.col("p") >= (threshold_row.threshold if threshold_row else None)
    measures = {
        "txns": F.lit(1),
        "frauds": F.col("is_fraud"),
        "flagged": signals.flag(is_flagged),
        "caught_fraud": signals.flag(is_flagged & signals.is_fraud()),
    }
    segments = roll_up_by_dimension(
        filter_labelled_scores(scores).withColumns(measures), dimensions, list(measures)
    )
    return segments.withColumn(
        "recall_pct", percent(F.col("caught_fraud"), F.col("frauds"))
    )


def queues_for_recall(
    scores: DataFrame, by: Sequence[str], targets: Sequence[int] = RECALL_TARGETS
) -> DataFrame:
    """Find the smallest queue per group that reaches each recall target (``target_pct``)."""
    caught_fraud = F.col("caught_fraud")
    flagged = F.col("flagged")

    def is_recall_cutoff(pct: Column) -> Column:
        return ceil_percent(F.col("all_frauds"), pct).between(
            caught_fraud - F.col("frauds") + 1, caught_fraud
        )

    matched_targets = F.filter(F.lit(list(targets)), is_recall_cutoff)
    return _explode_thresholds(
        score_curve(scores, by, F.size(matched_targets) > 0),
        by,
        "target_pct",
        matched_targets,
    ).select(
        *by,
        "target_pct",
        "threshold",
        flagged,
        caught_fraud,
        percent(flagged, F.col("scored")).alias("queue_share_pct"),
        percent(caught_fraud, flagged).alias("precision_pct"),
    )


def cost_curve(
    scores: DataFrame,
    by: Sequence[str],
    review_cost: int | float | Decimal = REVIEW_COST,
) -> DataFrame:
    """Compute savings net of review costs for each ``queue_pct`` from 1 to 100, alongside the optimal queue.

    Each reviewed fraud saves its amount, if positive. The optimum is chosen from every distinct score
    threshold and the empty queue. Ties are broken in favour of the smallest queue.
    """
    flagged = F.col("flagged")
    scored = F.col("scored")

    def first_pct_after_rank(rank: Column) -> Column:
        return F.call_function("div", 100 * rank + scored - 1, scored)

    # Map each point to the percentages it is the threshold for, plus a sentinel 0 used to find the optimal queue.
    min_pct = F.greatest(first_pct_after_rank(flagged - F.col("txns")), F.lit(1))
    max_pct = F.when(flagged == scored, 100).otherwise(
        first_pct_after_rank(flagged) - 1
    )
    queue_pcts = F.when(
        min_pct <= max_pct,
        F.array_append(F.sequence(min_pct, max_pct), F.lit(0).cast("long")),
    ).otherwise(F.lit([0]))
    net_saving = F.col("caught_amount") - flagged * Decimal(str(review_cost))
    queues = (
        score_curve(
            scores.withColumn("amount", F.greatest("amount", F.lit(0.0))),
            by,
            F.lit(True),
        )
        .select(
            *by,
            F.explode(queue_pcts).alias("queue_pct"),
            F.struct(net_saving.alias("net"), "p", *CUMULATIVE_COLUMNS).alias("queue"),
        )
        .groupBy(*by, "queue_pct")
        .agg(F.max("queue").alias("queue"))
        .withColumn(
            "best",
            F.max(F.when(F.col("queue.net") > 0, F.col("queue"))).over(
                Window.partitionBy(*by)
            ),
        )
    )
    return queues.filter(F.col("queue_pct") > 0).select(
        *by,
        F.col("queue_pct").cast("int"),
        F.col("queue.p").alias("threshold"),
        "queue.flagged",
        "queue.caught_fraud",
        F.col("queue.caught_amount").cast("double").alias("saved_amount"),
        F.col("queue.net").cast("double").alias("net_saving"),
        F.col("best.p").alias("best_threshold"),
        F.zeroifnull("best.flagged").alias("best_flagged"),
        F.zeroifnull("best.net").cast("double").alias("best_net_saving"),
    )


def approximate_queue_thresholds(
    scores: DataFrame, by: Sequence[str], percents: Sequence[int] = QUEUE_PERCENTS
) -> DataFrame:
    """Estimate queue thresholds with a quantile sketch and count flagged rows exactly, in two scans with no sort."""
    labelled = filter_labelled_scores(scores)
    quantiles = F.percentile_approx(
        "p", [1 - pct / 100 for pct in percents], SKETCH_ACCURACY
    )
    group_quantiles = (
        coalesce_for_sketch(labelled)
        .groupBy(*by)
        .agg(F.count("*").alias("scored"), quantiles.alias("thresholds"))
    )
    queue_thresholds = F.explode(
        F.map_from_arrays(F.lit(list(percents)), "thresholds")
    ).alias("queue_pct", "threshold")
    return (
        labelled.join(
            broadcast_if_small(group_quantiles.select(*by, "scored", queue_thresholds)),
            list(by),
        )
        .filter(F.col("p") >= F.col("threshold"))
        .groupBy(*by, "queue_pct", "scored", "threshold")
        .agg(
            F.count("*").alias("flagged"),
            F.count_if(signals.is_fraud()).alias("caught_fraud"),
        )
    )


def select_top_percent(scores: DataFrame, by: Sequence[str], pct: int = 1) -> DataFrame:
    """Select each group's top ``pct`` percent by score, rounded up, adding ``queue_rank`` and ``candidates``.

    Ties are broken by lowest ``transaction_id``. Rows are prefiltered with an approximate quantile that
    keeps one extra percentage point (ten times its rank error), so the result is still exact.
    """
    min_score = (
        F.percentile_approx("p", (99 - pct) / 100, 1000) if pct < 99 else F.min("p")
    )
    group_stats = (
        coalesce_for_sketch(scores)
        .groupBy(*by)
        .agg(F.count("*").alias("candidates"), min_score.alias("_floor"))
    )
    prefiltered = scores.join(broadcast_if_small(group_stats), list(by)).filter(
        F.col("p") >= F.col("_floor")
    )
    ranked = with_row_number(
        prefiltered.drop("_floor"), [F.desc("p"), "transaction_id"], "queue_rank", by
    )
    return ranked.filter(F.col("queue_rank") <= ceil_percent(F.col("candidates"), pct))
