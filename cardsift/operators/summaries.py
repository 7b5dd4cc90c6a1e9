"""Standard fraud summaries. Each takes additive measures (``tallies``) and returns rows sorted for publishing.

In every summary, ``fraud_txns`` is the sum of the stored labels and ``fraud_pct`` is their mean as a
percentage, so unlabelled rows count toward ``txns`` but are excluded from the rate.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsift.functions.exact import rounded_percent, rounded_ratio
from cardsift.operators.tallies import to_measures, roll_up
from cardsift.session import local_frame
from cardsift.sources.scratch import materialize

# Cardholder home states served by the issuer, grouped by sales region.
REGIONS = {
    "West": ("MH", "GJ", "RJ"),
    "South": ("KA", "TN", "TG", "KL"),
    "North": ("DL", "UP"),
    "East": ("WB",),
}
TREND_DAYS = 7


def _fraud_rates(tallies: DataFrame, *keys: str) -> DataFrame:
    return roll_up(tallies, *keys).select(
        *keys,
        "txns",
        "fraud_txns",
        rounded_percent(F.col("fraud_txns"), F.col("labels")).alias("fraud_pct"),
        F.zeroifnull("fraud_amount").cast("double").alias("fraud_amount"),
    )


def _fraud_rate_order(key: str) -> list[Column]:
    return [F.desc_nulls_last("fraud_pct"), F.asc_nulls_last(key)]


def by_category(tallies: DataFrame) -> DataFrame:
    """Summarize fraud by merchant category, highest fraud rate first."""
    return _fraud_rates(tallies, "merchant_category").orderBy(
        _fraud_rate_order("merchant_category")
    )


def by_channel(tallies: DataFrame) -> DataFrame:
    """Summarize fraud by payment channel, highest fraud rate first."""
    return _fraud_rates(tallies, "channel").orderBy(_fraud_rate_order("channel"))


def by_state(tallies: DataFrame) -> DataFrame:
    """Summarize fraud by cardholder home state, highest fraud rate first."""
    return _fraud_rates(tallies, "customer_state").orderBy(
        _fraud_rate_order("customer_state")
    )


def by_hour(tallies: DataFrame) -> DataFrame:
    """Summarize fraud by hour of day."""
    return _fraud_rates(tallies, "txn_hour").orderBy("txn_hour")


def by_amount_band(tallies: DataFrame) -> DataFrame:
    """Summarize fraud by transaction amount band."""
    return _fraud_rates(tallies, "amount_band").orderBy("amount_band")


def by_month(tallies: DataFrame) -> DataFrame:
    """Summarize fraud by calendar month across all years."""
    return _fraud_rates(tallies, "txn_month").orderBy("txn_month")


def by_age_group(tallies: DataFrame) -> DataFrame:
    """Summarize fraud by cardholder age group."""
    return _fraud_rates(tallies, "age_group").drop("fraud_amount").orderBy("age_group")


def state_regions(spark: SparkSession) -> DataFrame:
    """Build the ten-row ``(customer_state, region)`` lookup table."""
    rows = [(state, region) for region, states in REGIONS.items() for state in states]
    return local_frame(spark, rows, "customer_state string, region string")


def by_region(tallies: DataFrame) -> DataFrame:
    """Summarize fraud by region, highest fraud rate first. Unknown states are grouped under a null region."""
    state_totals = roll_up(tallies, "customer_state")
    with_region = state_totals.join(
        F.broadcast(state_regions(tallies.sparkSession)), "customer_state", "left"
    )
    return (
        _fraud_rates(with_region, "region")
        .drop("fraud_amount")
        .orderBy(_fraud_rate_order("region"))
    )


def top_categories_per_channel(tallies: DataFrame, top: int = 3) -> DataFrame:
    """Return the ``top`` categories per channel by rounded fraud rate, breaking ties by name."""
    channel_window = Window.partitionBy("channel").orderBy(
        _fraud_rate_order("merchant_category")
    )
    return (
        _fraud_rates(tallies, "channel", "merchant_category")
        .drop("fraud_txns", "fraud_amount")
        .withColumn("rank_in_channel", F.row_number().over(channel_window))
        .filter(F.col("rank_in_channel") <= top)
        .orderBy("channel", "rank_in_channel")
    )


def with_moving_average(daily_counts: DataFrame) -> DataFrame:
    """Add ``fraud_7d_avg`` to a DataFrame with one row per ``txn_date``. Missing days do not count as zero.

    An unpartitioned window is safe because its input is bounded by the number of dates, not data volume.
    """
    trailing_window = Window.orderBy(F.unix_date("txn_date")).rangeBetween(
        1 - TREND_DAYS, 0
    )
    moving_avg = rounded_ratio(
        F.sum("fraud_txns").over(trailing_window),
        F.count("fraud_txns").over(trailing_window),
        2,
    )
    return daily_counts.withColumn("fraud_7d_avg", moving_avg)


def by_day(tallies: DataFrame) -> DataFrame:
    """Compute daily counts with a seven-day moving average of the fraud count."""
    daily_counts = roll_up(tallies, "txn_date").select("txn_date", "txns", "fraud_txns")
    return with_moving_average(daily_counts).orderBy("txn_date")


def build_all_summaries(transactions: DataFrame) -> dict[str, DataFrame]:
    """Build all ten summaries, keyed by published name, using two column-pruned scans instead of ten."""
    tallies = to_measures(transactions)
    segment_keys = (
        "channel",
        "merchant_category",
        "customer_state",
        "amount_band",
        "age_group",
    )
    segment_totals = materialize(roll_up(tallies, *segment_keys))
    hourly_totals = materialize(roll_up(tallies, "txn_month", "txn_date", "txn_hour"))
    return {
        "category_summary": by_category(segment_totals),
        "channel_summary": by_channel(segment_totals),
        "state_summary": by_state(segment_totals),
        "region_summary": by_region(segment_totals),
        "amount_band_summary": by_amount_band(segment_totals),
        "age_summary": by_age_group(segment_totals),
        "channel_category_rank": top_categories_per_channel(segment_totals),
        "hour_summary": by_hour(hourly_totals),
        "daily_trend": by_day(hourly_totals),
        "month_summary": by_month(hourly_totals),
    }
