"""Sessionize each card's payments into runs with gaps of less than five minutes.

A run consists of ``card_id, first_ts, last_ts`` and additive measures. Runs are mergeable, so the
same step builds them from payments and extends them with late-arriving data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.functions.clock import MICROS_PER_MINUTE, epoch_micros
from cardsift.functions.exact import to_money, total

_GAP_MICROS = signals.RAPID_REPEAT_MINUTES * MICROS_PER_MINUTE


def _aggregate_runs(runs: DataFrame, run_key: Column) -> DataFrame:
    return (
        runs.withColumn("_run", run_key)
        .groupBy("card_id", "_run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(
                total(name).alias(name)
                for name in ("txns", "fraud_txns", "total_amount")
            ),
        )
        .drop("_run")
    )


def build_partial_runs(events: DataFrame) -> DataFrame:
    """Pre-aggregate each card's payments into five-minute tumbling windows.

    Payments in the same window always belong to one run. This leaves at most 288 rows per card per
    day, so the per-card window partition in ``merge_runs`` is bounded by the date range.
    """
    single_txn_runs = events.dropna(subset=["card_id", "transaction_ts"]).select(
        "card_id",
        F.col("transaction_ts").alias("first_ts"),
        F.col("transaction_ts").alias("last_ts"),
        F.lit(1).alias("txns"),
        signals.flag(signals.is_fraud()).alias("fraud_txns"),
        to_money(F.col("amount")).alias("total_amount"),
    )
    start_micros = epoch_micros(F.col("first_ts"))
    return _aggregate_runs(
        single_txn_runs, start_micros - F.pmod(start_micros, F.lit(_GAP_MICROS))
    )


def merge_runs(partial_runs: DataFrame) -> DataFrame:
    """Merge a card's runs that overlap or are less than five minutes apart."""
    card_window = Window.partitionBy("card_id").orderBy("first_ts")
    prev_max_ts = F.max("last_ts").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = (
        epoch_micros(F.col("first_ts")) - epoch_micros(prev_max_ts) >= _GAP_MICROS
    )
    return _aggregate_runs(
        partial_runs.withColumn("_break", signals.flag(is_new_run)),
        F.sum("_break").over(card_window),
    )
