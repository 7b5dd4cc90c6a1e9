"""Jobs for card risk profiles, risk class migration and linked fraud cases."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import profiles
from cardsift.operators.compromise import merchant_exposure
from cardsift.operators.linking import build_fraud_cases
from cardsift.sources.scratch import output_folder
from cardsift.sources.sinks import publish
from cardsift.sources.tables import read_table


def _recompute_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.build_card_profiles(read_table(spark, data_dir, "card_txns"))


def card_risk_profile(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Profile every card and publish the profiles as CSV that the card store can bulk load."""
    return publish(
        _recompute_profiles(spark, data_dir),
        f"{output_folder(spark, out)}/card_risk_profile",
    )


def card_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards by risk class: low, medium and high."""
    return profiles.risk_distribution(_recompute_profiles(spark, data_dir))


def fraud_by_stored_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored risk flags against subsequent fraud on each card."""
    return profiles.fraud_by_stored_flag(
        read_table(spark, data_dir, "card_txns"),
        read_table(spark, data_dir, "card_risk"),
    )


def card_risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards by risk class transition, from the stored to the recomputed profile."""
    return profiles.flag_migration(
        read_table(spark, data_dir, "card_risk"), _recompute_profiles(spark, data_dir)
    )


def fraud_linked_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group defrauded cards into cases, linked directly or transitively by a shared merchant and day."""
    return build_fraud_cases(read_table(spark, data_dir, "card_txns"))


def compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible points of compromise: merchants whose customers are often defrauded within a month."""
    return merchant_exposure(read_table(spark, data_dir, "card_txns"))
