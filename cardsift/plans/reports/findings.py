"""Jobs that compute the fraud report tables from the transaction table."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import cleaning, insights, monitoring, screening
from cardsift.sources.tables import read_table


def overall_fraud_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall fraud KPIs, including fraudulent versus typical transaction amounts."""
    return insights.overall_kpis(read_table(spark, data_dir, "card_txns"))


def international_velocity_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate lift for international and high-velocity transactions."""
    return insights.signal_lift(read_table(spark, data_dir, "card_txns"))


def riskiest_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten merchants by fraud rate, among those with at least 150 transactions."""
    return insights.top_merchants(read_table(spark, data_dir, "card_txns"))


def merchant_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List merchants whose elevated fraud rate is statistically significant."""
    return insights.find_high_fraud_merchants(read_table(spark, data_dir, "card_txns"))


def night_vs_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nighttime and daytime fraud rates."""
    return insights.compare_night_and_day(read_table(spark, data_dir, "card_txns"))


def segment_share_and_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's share of fraud with its share of volume across seven dimensions."""
    return insights.segment_shares(read_table(spark, data_dir, "card_txns"))


def top_categories_pooled_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of fraud count and losses for the three riskiest categories."""
    return insights.top_category_cumulative_shares(
        read_table(spark, data_dir, "card_txns")
    )


def calendar_month_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of fraud rates across calendar months."""
    return insights.monthly_stability(read_table(spark, data_dir, "card_txns"))


def report_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's key findings: the riskiest category, channel, time of day and signal pair."""
    return insights.top_risk_segments(read_table(spark, data_dir, "card_txns"))


def action_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recommended screening rules, reporting transactions flagged and fraud detected per rule."""
    return screening.backtest_rules(read_table(spark, data_dir, "card_txns"))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active and defrauded cards per month, plus the cumulative distinct card count."""
    return monitoring.monthly_card_estimates(read_table(spark, data_dir, "card_txns"))


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each risk signal's median and upper quantiles between fraudulent and genuine transactions."""
    return monitoring.class_quantiles(read_table(spark, data_dir, "card_txns"))


def class_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three earliest genuine and two earliest fraudulent transactions as report examples."""
    return cleaning.get_earliest_per_class(
        read_table(spark, data_dir, "card_txns")
    ).select(
        "is_fraud",
        "rank_in_class",
        "transaction_id",
        "merchant_category",
        "channel",
        "amount",
        "distance_from_home_km",
        "txn_count_24h",
        "is_international",
    )
