"""Rule-based scoring jobs that use a fixed scorecard and require no training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.rule_score import rule_reasons, rule_score
from cardsift.models.features import held_out_rows
from cardsift.operators.queues import compute_queue_thresholds, queue_metrics
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_table

MAX_REASONS = 3


def rule_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard's fraud probability for each transaction."""
    return read_table(spark, data_dir, "card_txns").select(
        "transaction_id", rule_score().alias("risk_score")
    )


def rule_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three reasons for each transaction's score, with their log-odds contributions."""
    reasons_df = read_table(spark, data_dir, "card_txns").select(
        "transaction_id", rule_reasons().alias("reasons")
    )
    reason_cols = (
        F.get("reasons", index)[field].alias(f"{field}_{index + 1}")
        for index in range(MAX_REASONS)
        for field in ("reason", "log_odds")
    )
    return reasons_df.select("transaction_id", *reason_cols)


def rule_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the scorecard's review queues on the test period as a baseline for trained models.

    Scores are rounded to nine decimal places so that floating-point error does not break ties.
    """
    test_df = held_out_rows(read_table(spark, data_dir, "card_txns"))
    scores = materialize(
        test_df.select(F.round(rule_score(), 9).alias("p"), "is_fraud", "amount")
    )
    return queue_metrics(compute_queue_thresholds(scores, by=()))
