"""Lightweight metrics for routine monitoring of the transaction population."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.functions.clock import month_start
from cardsift.functions.exact import ratio, rounded_percent
from cardsift.operators.queues import SKETCH_ACCURACY
from cardsift.operators.skew import coalesce_for_sketch
from cardsift.operators.tallies import roll_up_by_dimension

DRIFT_FEATURES = (
    "merchant_category",
    "channel",
    "is_international",
    "txn_count_24h",
    "customer_age",
    "txn_hour",
    "amount_band",
)
SPREAD_FEATURES = (
    "amount",
    "distance_from_home_km",
    "txn_count_24h",
    "minutes_since_last_txn",
    "amount_vs_card_avg",
)
# A HyperLogLog sketch with 2**15 registers estimates a distinct count with a standard error under 0.6%.
DISTINCT_SKETCH_BITS = 15


def split_stats(
    transactions: DataFrame, test_from: int | datetime = signals.FIRST_TEST_MONTH
) -> DataFrame:
    """Return the size and fraud rate of the train and test splits, and the training class weight."""
    labelled = F.col("labelled")
    frauds = F.col("frauds")
    return (
        transactions.groupBy(signals.split_name(test_from).alias("split_name"))
        .agg(
            F.count("*").alias("txns"),
            F.count_if(signals.is_labelled()).alias("labelled"),
            F.count_if(signals.is_fraud()).alias("frauds"),
        )
        .withColumns(
            {
                "fraud_pct": rounded_percent(frauds, labelled),
                "fraud_weight": F.when(
                    F.col("split_name") == "train", ratio(labelled - frauds, frauds)
                ),
            }
        )
    )


def period_drift(
    transactions: DataFrame, features: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the train and test periods.

    Each distinct value, including null, is a bucket. Add-one smoothing prevents zero shares.
    """
    split_flags = {
        name: signals.flag(signals.split_name() == name) for name in ("train", "test")
    }
    df = transactions.dropna(subset="transaction_ts").withColumns(split_flags)
    buckets = roll_up_by_dimension(
        df,
        {name: signals.dimension(df, name) for name in features},
        measures=list(split_flags),
    )

    feature_window = Window.partitionBy("dimension")
    shares = {
        name: (F.col(name) + 1) / F.sum(F.col(name) + 1).over(feature_window)
        for name in split_flags
    }
    share_diff = F.col("test") - F.col("train")
    return (
        buckets.withColumns(shares)
        .groupBy(F.col("dimension").alias("feature"))
        .agg(
            F.count("*").alias("buckets"),
            F.sum(share_diff * F.log(F.col("test") / F.col("train"))).alias("psi"),
            F.max(F.abs(share_diff)).alias("max_shift"),
        )
    )


def monthly_card_estimates(transactions: DataFrame) -> DataFrame:
    """Estimate active, defrauded and cumulative distinct card counts per calendar month.

    Only one small sketch per month and task is shuffled; the running count merges the sketches.
    """
    # Hash the id because HLL sketches ignore empty strings.
    card_hash = F.xxhash64("card_id")
    monthly_sketches = (
        coalesce_for_sketch(transactions.dropna(subset=["card_id", "transaction_ts"]))
        .groupBy(month_start(F.col("transaction_ts")).alias("month_start"))
        .agg(
            F.count("*").alias("txns"),
            F.hll_sketch_agg(card_hash, DISTINCT_SKETCH_BITS).alias("active"),
            F.hll_sketch_agg(
                F.when(signals.is_fraud(), card_hash), DISTINCT_SKETCH_BITS
            ).alias("defrauded"),
        )
    )
    cumulative_sketch = F.hll_union_agg("active").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "txns",
        F.hll_sketch_estimate("active").alias("active_cards"),
        F.hll_sketch_estimate("defrauded").alias("defrauded_cards"),
        F.hll_sketch_estimate(cumulative_sketch).alias("cards_to_date"),
    )


def class_quantiles(
    transactions: DataFrame,
    features: Sequence[str] = SPREAD_FEATURES,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute approximate quantiles of numeric features, separately for fraudulent and legitimate payments."""

    def summarize_feature(name: str) -> Column:
        quantiles = F.percentile_approx(
            F.col(name).cast("double"),
            [pct / 100 for pct in percentiles],
            SKETCH_ACCURACY,
        )
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            quantiles.alias("values"),
        )

    per_quantile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values"))
    return (
        coalesce_for_sketch(transactions.filter(signals.is_labelled()))
        .groupBy("is_fraud")
        .agg(F.array(*map(summarize_feature, features)).alias("spreads"))
        .select("is_fraud", F.inline("spreads"))
        .select("*", per_quantile.alias("quantile_pct", "quantile_value"))
        .select("feature", "is_fraud", "quantile_pct", "value_count", "quantile_value")
    )
