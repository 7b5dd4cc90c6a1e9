"""Resolve transaction corrections to their latest version and summarize their impact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.functions.exact import total
from cardsift.operators.skew import skew_join


def correction_version_key() -> Column:
    """Return the sort key for a transaction's corrections: batch timestamp, then correction id."""
    return F.struct("corrected_ts", "correction_id")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each transaction, dropping rows with a null transaction id."""
    latest = F.max_by(
        F.struct(*corrections.drop("transaction_id").columns), correction_version_key()
    )
    per_id = (
        corrections.dropna(subset="transaction_id")
        .groupBy("transaction_id")
        .agg(latest.alias("latest"))
    )
    return per_id.select("transaction_id", "latest.*")


def summarize_monthly_restatements(
    transactions: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return counts and fraud amounts per ``txn_month`` before and after corrections, plus rows added and removed."""
    latest_corrections = get_latest_corrections(corrections)
    replaced = latest_corrections.select(
        "transaction_id", F.lit(True).alias("replaced")
    )
    existing = skew_join(transactions, replaced, "transaction_id").withColumns(
        {"before": F.lit(True), "after": F.col("replaced").isNull()}
    )
    added = latest_corrections.withColumns(
        {"before": F.lit(False), "after": F.lit(True)}
    )

    def build_measures(state: str) -> list[Column]:
        return [
            F.count_if(state).alias(f"txns_{state}"),
            F.count_if(F.col(state) & signals.is_fraud()).alias(f"frauds_{state}"),
            total(F.when(F.col(state), signals.fraud_money()))
            .cast("double")
            .alias(f"fraud_amount_{state}"),
        ]

    return (
        existing.unionByName(added, allowMissingColumns=True)
        .groupBy(signals.txn_month().alias("txn_month"))
        .agg(
            *build_measures("before"),
            *build_measures("after"),
            F.count_if(~F.col("after")).alias("rows_removed"),
            F.count_if(~F.col("before")).alias("rows_added"),
        )
    )
