"""Evaluate trained models on held-out data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.exact import percent
from cardsift.models.explain import NUM_TOP_FEATURES, rank_features
from cardsift.models.fitted import FraudModel
from cardsift.operators.queues import (
    confusion_counts,
    thresholds_from_curve,
    is_queue_cutoff_point,
    compute_queue_thresholds,
    queue_metrics,
)
from cardsift.operators.ranking import auc_from_curve, exact_auc, is_auc_point
from cardsift.operators.score_curve import score_curve
from cardsift.session import run_concurrently, local_frame
from cardsift.sources.scratch import materialize


def score_held_out(
    model: FraudModel, held_out: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return ``(model, p, is_fraud, amount, *extra_cols)``, materialized for reuse across evaluation passes."""
    return materialize(
        model.score(held_out).select(
            F.lit(model.name).alias("model"), "p", "is_fraud", "amount", *extra_cols
        )
    )


def compute_ranking_metrics(scores: DataFrame) -> dict:
    """Compute ``scored``, ``frauds``, ``auc_roc`` and ``auc_pr`` from one model's ``score_held_out`` output."""
    return _collect_auc_metrics(exact_auc(scores, ["model"]))


def _collect_auc_metrics(areas: DataFrame) -> dict:
    rows = areas.drop("model").collect()
    return (
        rows[0].asDict()
        if rows
        else {"scored": 0, "frauds": 0, "auc_roc": None, "auc_pr": None}
    )


def evaluate_model(model: FraudModel, held_out: DataFrame) -> dict:
    """Return ROC and PR AUC, review queue metrics with confusion counts, and the top features. All are exact."""
    curve = materialize(
        score_curve(
            score_held_out(model, held_out),
            ["model"],
            is_auc_point() | is_queue_cutoff_point(),
        )
    )
    areas = auc_from_curve(curve, ["model"])
    cuts = thresholds_from_curve(curve, ())
    auc_metrics, queues = run_concurrently(
        curve.sparkSession,
        [
            partial(_collect_auc_metrics, areas),
            partial(_collect_review_queue_metrics, cuts),
        ],
    )
    top_features = dict(rank_features(model)[:NUM_TOP_FEATURES])
    return {
        "model": model.name,
        **auc_metrics,
        "queues": queues,
        "leading_features": top_features,
    }


def _collect_review_queue_metrics(cuts: DataFrame) -> dict[str, dict]:
    cuts = local_frame(cuts.sparkSession, cuts.collect(), cuts.schema)
    queues = {
        row.queue_pct: row.asDict() | {"confusion": {}}
        for row in sorted(queue_metrics(cuts).collect())
    }
    for cell in confusion_counts(cuts, ["queue_pct"]).collect():
        queues[cell.queue_pct]["confusion"][
            f"actual{cell.actual}_predicted{cell.predicted}"
        ] = cell.txns
    return {f"top{pct}pct": queue for pct, queue in queues.items()}


def auc_and_top_recall(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``exact_auc`` and unrounded top-1% recall per group. Recall is null unless both classes are present."""
    recall = F.when(
        F.col("auc_roc").isNotNull(), percent(F.col("caught_fraud"), F.col("frauds"))
    )
    true_positives = compute_queue_thresholds(scores, group_cols, [1]).select(
        *group_cols, "caught_fraud"
    )
    return (
        exact_auc(scores, group_cols)
        .join(true_positives, list(group_cols))
        .withColumn("recall_top1pct", recall)
        .drop("caught_fraud")
    )
