"""Data quality checks that report problems without modifying the data."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.schemas import CARD_PROFILE

# Allowed values from the data dictionary.
STATES = ("MH", "KA", "DL", "TN", "TG", "GJ", "WB", "UP", "RJ", "KL")
CHANNELS = ("POS", "Online", "ATM", "Contactless")
CATEGORIES = (
    "Grocery",
    "Fuel",
    "Restaurant",
    "Utilities",
    "Healthcare",
    "Apparel",
    "Travel",
    "Electronics",
    "Jewelry",
    "Gift Cards",
    "Entertainment",
    "Online Services",
)
AGE_RANGE = (18, 85)
RISK_FLAGS = ("LOW", "MEDIUM", "HIGH")


def _aggregate_metrics(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    aggregated = df.agg(*(expr.alias(name) for name, expr in metrics.items()))
    return aggregated.unpivot([], None, "metric", "metric_value")


def quality_metrics(transactions: DataFrame) -> DataFrame:
    """Count rows, nulls, non-positive amounts, invalid labels and duplicate IDs as ``(metric, metric_value)``.

    Duplicate IDs are counted in a separate aggregation so that only the ID column is shuffled.
    """
    null_counts = {
        f"null:{name}": F.count("*") - F.count(name) for name in transactions.columns
    }
    row_metrics = {
        "records": F.count("*"),
        **null_counts,
        "null_values": sum(null_counts.values()),
        "nonpositive_amounts": F.count_if(F.col("amount") <= 0),
        "invalid_labels": F.count_if(~signals.is_labelled()),
    }
    has_null_id = signals.flag(null_counts["null:transaction_id"] > 0)
    id_metrics = {
        "duplicate_ids": F.count("*") - F.count_distinct("transaction_id") - has_null_id
    }
    return _aggregate_metrics(transactions, row_metrics).unionByName(
        _aggregate_metrics(transactions, id_metrics)
    )


def _fingerprint(columns: Sequence[str]) -> list[Column]:
    """Compute a 128-bit row hash. Spark's hash skips nulls, so null indicators are hashed as well."""
    null_flags = [F.isnull(name) for name in columns]
    return [
        F.xxhash64(*columns, *null_flags),
        F.xxhash64(*null_flags, *reversed(columns)),
    ]


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Return duplicate transaction IDs with their row count and number of distinct versions.

    Versions are compared by row hash to avoid shuffling full rows.
    """
    version_keys = [
        "transaction_id",
        "transaction_ts",
        *_fingerprint(transactions.columns),
    ]
    return (
        transactions.groupBy(*version_keys)
        .agg(F.count("*").alias("copies"))
        .groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("transaction_ts").alias("first_ts"),
            F.max("transaction_ts").alias("last_ts"),
        )
        .filter(F.col("copies") > 1)
    )


def dictionary_rules() -> dict[str, Column]:
    """Return the data dictionary's validation rules. A rule evaluates to null if any input is null."""
    is_online = F.col("channel") == "Online"
    return {
        "customer_age": F.col("customer_age").between(*AGE_RANGE),
        "customer_state": F.col("customer_state").isin(*STATES),
        "merchant_category": F.col("merchant_category").isin(*CATEGORIES),
        "channel": F.col("channel").isin(*CHANNELS),
        "card_present": F.col("card_present").isin(0, 1),
        "is_international": F.col("is_international").isin(0, 1),
        "distance_from_home_km": F.col("distance_from_home_km") >= 0,
        "txn_count_24h": F.col("txn_count_24h") >= 1,
        "minutes_since_last_txn": F.col("minutes_since_last_txn") >= 1,
        "amount_vs_card_avg": F.col("amount_vs_card_avg") > 0,
        "presence_matches_channel": (F.col("card_present") == 0) == is_online,
    }


def profile_rules() -> dict[str, Column]:
    """Return validation rules for stored card profiles. A rule evaluates to null if it cannot be checked."""
    flag = F.col("risk_flag")
    fraud_count = F.col("fraud_txns")
    is_known_flag = flag.isin(*RISK_FLAGS)
    return {
        "all_cells_written": reduce(
            and_, (F.col(name).isNotNull() for name in CARD_PROFILE.names)
        ),
        "known_flag": is_known_flag,
        "flag_matches_frauds": F.when(
            is_known_flag & fraud_count.isNotNull(),
            flag == signals.risk_flag(fraud_count),
        ),
        "frauds_within_txns": fraud_count <= F.col("txns"),
        "positive_average": F.col("avg_amount") > 0,
    }


def count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count checked rows and violations for each rule in a single pass."""
    rule_results = (
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count(condition).alias("checked"),
            F.count_if(~condition).alias("violations"),
        )
        for name, condition in rules.items()
    )
    return df.agg(F.array(*rule_results).alias("verdicts")).select(F.inline("verdicts"))
