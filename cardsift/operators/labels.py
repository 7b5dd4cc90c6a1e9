"""Point-in-time fraud labels. Labels arrive weeks after the payment and can be revised."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.functions.clock import timestamp_ntz_literal
from cardsift.functions.exact import (
    is_valid_money,
    to_money,
    percent,
    rounded_ratio,
    total,
)
from cardsift.operators.skew import HOT_KEY_ROWS, skew_join
from cardsift.operators.timeline import with_prior_aggregates
from cardsift.sources.scratch import materialize


def filter_valid_labels(label_events: DataFrame) -> DataFrame:
    """Keep events with a non-null transaction id and a label of 0 or 1."""
    return label_events.filter(
        F.col("transaction_id").isNotNull() & signals.is_labelled()
    )


def latest_label() -> Column:
    """Aggregate a group to its latest label by timestamp, then label id, as a struct of those and ``is_fraud``."""
    return F.max(F.struct("labelled_ts", "label_id", "is_fraud"))


def labelled_as_of(
    transactions: DataFrame, label_events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return transactions before ``cutoff``, with ``is_fraud`` as known at that time, or null if not yet labelled."""
    known_labels = filter_valid_labels(label_events).filter(
        F.col("labelled_ts") < timestamp_ntz_literal(cutoff)
    )
    latest_labels = known_labels.groupBy("transaction_id").agg(
        latest_label().is_fraud.alias("is_fraud")
    )
    prior_txns = transactions.filter(
        F.col("transaction_ts") < timestamp_ntz_literal(cutoff)
    )
    return skew_join(prior_txns.drop("is_fraud"), latest_labels, "transaction_id")


def label_delays(
    transactions: DataFrame, label_events: DataFrame, maturity_pct: float = 95
) -> DataFrame:
    """Count transactions by final ``label`` and calendar days until it was first assigned, with cumulative shares.

    ``unfit_days`` is the delay within which ``maturity_pct`` percent of frauds are labelled. More recent days
    would underrepresent fraud in training data.
    """
    valid_txns = transactions.dropna(subset=["transaction_id", "transaction_ts"])
    first_dates = (
        F.min(F.when(F.col("is_fraud") == label, F.col("labelled_ts").cast("date")))
        for label in (0, 1)
    )
    final_label = latest_label().is_fraud
    per_id = filter_valid_labels(label_events).groupBy("transaction_id")
    resolved_labels = per_id.agg(
        final_label.alias("label"), F.array(*first_dates)[final_label].alias("on")
    )
    delay = F.when(
        F.col("label").isNotNull(), F.greatest(F.datediff("on", "made"), F.lit(0))
    )
    delays = (
        valid_txns.groupBy("transaction_id")
        .agg(F.min(signals.txn_date()).alias("made"))
        .join(resolved_labels, "transaction_id", "left")
        .groupBy("label", delay.alias("delay_days"))
        .agg(F.count("*").alias("txns"))
    )
    window = Window.partitionBy("label")
    txns = F.sum("txns")
    cumulative = delays.withColumns(
        {"known": txns.over(window.orderBy("delay_days")), "all": txns.over(window)}
    )
    is_mature = (F.col("label") == 1) & (
        100 * F.col("known") >= maturity_pct * F.col("all")
    )
    return cumulative.select(
        *delays.columns,
        F.when(F.col("label").isNotNull(), percent(F.col("known"), F.col("all"))).alias(
            "known_pct"
        ),
        F.min(F.when(is_mature, F.col("delay_days")))
        .over(Window.partitionBy())
        .alias("unfit_days"),
    )


def build_profiles_as_of(
    transactions: DataFrame, label_events: DataFrame, busy_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build a card profile for each transaction with a card and timestamp, using only data known strictly before it."""
    valid_txns = transactions.dropna(subset=["card_id", "transaction_ts"])
    payments = valid_txns.select(
        "transaction_id",
        "card_id",
        "transaction_ts",
        "txn_count_24h",
        F.lit(1).alias("txns"),
        to_money(F.col("amount")).alias("spent"),
        signals.flag(is_valid_money(F.col("amount"))).alias("amounts"),
    )
    events = payments.unionByName(
        _fraud_count_changes(valid_txns, label_events, busy_rows),
        allowMissingColumns=True,
    )
    aggregates = dict.fromkeys(["txns", "frauds", "spent", "amounts"], F.sum) | {
        "txn_count_24h": F.max
    }
    frauds = F.zeroifnull("earlier_frauds")
    return (
        with_prior_aggregates(
            events, "card_id", "transaction_ts", aggregates, busy_rows
        )
        .dropna(subset="txns")
        .select(
            "transaction_id",
            "card_id",
            "transaction_ts",
            F.zeroifnull("earlier_txns").alias("txns"),
            frauds.alias("fraud_txns"),
            rounded_ratio(F.col("earlier_spent"), F.col("earlier_amounts"), 2).alias(
                "avg_amount"
            ),
            F.col("earlier_txn_count_24h").alias("max_txn_24h"),
            signals.risk_flag(frauds).alias("risk_flag"),
        )
    )


def _fraud_count_changes(
    transactions: DataFrame, label_events: DataFrame, busy_rows: int
) -> DataFrame:
    """Return the deltas in each card's known fraud count as ``(card_id, transaction_ts, frauds)``.

    A transaction id contributes its running row count on the card times its current label. Only ids ever labelled
    as fraud are processed, and their rows are never joined many-to-many with their label events.
    """
    valid_labels = filter_valid_labels(label_events)
    fraud_ids = materialize(
        valid_labels.filter(signals.is_fraud()).select("transaction_id").distinct()
    )
    label_states = materialize(
        skew_join(valid_labels, fraud_ids, "transaction_id", "left_semi")
        .groupBy("transaction_id", F.col("labelled_ts").alias("transaction_ts"))
        .agg(latest_label().alias("verdict"))
    )
    label_deltas = (
        with_prior_aggregates(
            label_states,
            "transaction_id",
            "transaction_ts",
            {"verdict": F.max},
            busy_rows,
        )
        .withColumn(
            "flip", F.col("verdict.is_fraud") - F.zeroifnull("earlier_verdict.is_fraud")
        )
        .filter(F.col("flip") != 0)
        .select("transaction_id", "transaction_ts", "flip")
    )
    keys = ["transaction_id", "card_id"]
    txns = skew_join(
        transactions.select(*keys, "transaction_ts"),
        fraud_ids,
        "transaction_id",
        "left_semi",
    )
    txns = materialize(
        txns.groupBy(*keys, "transaction_ts").agg(F.count("*").alias("rows"))
    )
    events = materialize(
        txns.unionByName(
            materialize(txns.select(*keys).distinct()).join(
                materialize(label_deltas), "transaction_id"
            ),
            True,
        )
        .groupBy(F.to_json(F.array(*keys)).alias("use"), "card_id", "transaction_ts")
        .agg(total("rows").alias("rows"), total("flip").alias("flip"))
    )
    prior_count = F.zeroifnull("earlier_rows")
    prior_label = F.zeroifnull("earlier_flip")
    delta = (prior_count + F.col("rows")) * (
        prior_label + F.col("flip")
    ) - prior_count * prior_label
    history = with_prior_aggregates(
        events, "use", "transaction_ts", {"rows": F.sum, "flip": F.sum}, busy_rows
    )
    return materialize(
        history.select("card_id", "transaction_ts", delta.alias("frauds")).filter(
            F.col("frauds") != 0
        )
    )
