"""Standalone jobs for the standard summaries. Each publishes a CSV with a header and returns the result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import summaries
from cardsift.operators.tallies import to_measures
from cardsift.sources.scratch import output_folder
from cardsift.sources.sinks import publish
from cardsift.sources.tables import read_table


def _publish_summary(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    name: str,
    summary_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    measures = to_measures(read_table(spark, data_dir, "card_txns"))
    return publish(summary_fn(measures), f"{output_folder(spark, out)}/{name}")


def category_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Summarize fraud rate and losses by merchant category."""
    return _publish_summary(
        spark, data_dir, out, "category_summary", summaries.by_category
    )


def channel_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Summarize fraud count, rate and losses by payment channel."""
    return _publish_summary(
        spark, data_dir, out, "channel_summary", summaries.by_channel
    )


def state_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Summarize fraud count, rate and losses by the cardholder's home state."""
    return _publish_summary(spark, data_dir, out, "state_summary", summaries.by_state)


def hour_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Summarize fraud by hour of day."""
    return _publish_summary(spark, data_dir, out, "hour_summary", summaries.by_hour)


def amount_band_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Summarize fraud rate by transaction amount band."""
    return _publish_summary(
        spark, data_dir, out, "amount_band_summary", summaries.by_amount_band
    )


def month_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Summarize fraud by month of year."""
    return _publish_summary(spark, data_dir, out, "month_summary", summaries.by_month)


def age_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Summarize fraud rate by age group."""
    return _publish_summary(spark, data_dir, out, "age_summary", summaries.by_age_group)


def region_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Summarize fraud rate by region, looked up from the cardholder's state."""
    return _publish_summary(spark, data_dir, out, "region_summary", summaries.by_region)


def channel_category_rank(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rank the three riskiest merchant categories per channel."""
    return _publish_summary(
        spark,
        data_dir,
        out,
        "channel_category_rank",
        summaries.top_categories_per_channel,
    )


def daily_trend(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute daily fraud counts with a seven-day moving average."""
    return _publish_summary(spark, data_dir, out, "daily_trend", summaries.by_day)
