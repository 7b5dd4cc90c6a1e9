"""Jobs that derive card history features from the live payment feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.operators.history import HISTORY_INPUTS, with_card_history
from cardsift.schemas import TRANSACTION
from cardsift.sources.scratch import output_folder
from cardsift.sources.sinks import publish_table
from cardsift.sources.tables import read_table


def _load_feed_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_card_history(
        read_table(spark, data_dir, "auth_events").select(*HISTORY_INPUTS)
    )


def card_velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live payment with its card's payment count over the trailing 24 hours."""
    return _load_feed_with_history(spark, data_dir).select(
        "transaction_id", "card_id", "transaction_ts", "txn_count_24h"
    )


def card_minutes_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live payment with the card's previous payment id, the minutes elapsed and a rapid-repeat flag."""
    return _load_feed_with_history(spark, data_dir).select(
        "transaction_id",
        "card_id",
        "previous_id",
        "minutes_since_last_txn",
        signals.flag(signals.is_rapid_repeat()).alias("rapid_repeat"),
    )


def amount_vs_card_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each live payment's amount with the card's average over earlier payments only."""
    return _load_feed_with_history(spark, data_dir).select(
        "transaction_id", "card_id", "earlier_txns", "card_avg", "amount_vs_card_avg"
    )


def backfill_history(feed: DataFrame, out: str) -> DataFrame:
    """Write the feed to ``out/feed_transactions`` as a full transaction table partitioned by month, and return it."""
    month = signals.txn_month().alias("txn_month")
    transactions = with_card_history(feed.drop("received_ts")).select(
        *TRANSACTION.names, month
    )
    return publish_table(transactions, f"{out}/feed_transactions", "txn_month")


def history_features_backfill(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill a transaction table from the feed and summarize fraud by the derived signals."""
    transactions = backfill_history(
        read_table(spark, data_dir, "auth_events"), output_folder(spark, out)
    )
    group_cols = (
        signals.dimension(transactions, name)
        for name in ("is_international", "high_velocity", "rapid_repeat")
    )
    return transactions.groupBy(*group_cols).agg(
        F.count("*").alias("txns"),
        F.count_if(signals.is_fraud()).alias("fraud_txns"),
        F.max("txn_count_24h").alias("max_txn_24h"),
        F.avg("amount_vs_card_avg").alias("avg_ratio"),
    )
