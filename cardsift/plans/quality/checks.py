"""Data quality reports on the input tables, to be reviewed before any analysis."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import deliveries, quality
from cardsift.sources.tables import read_table


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls per column, non-positive amounts, invalid labels and duplicate ids."""
    return quality.quality_metrics(read_table(spark, data_dir, "card_txns"))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids; a single distinct version indicates exact duplicates rather than conflicting rows."""
    return quality.find_duplicate_ids(read_table(spark, data_dir, "card_txns"))


def dictionary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each data dictionary rule."""
    return quality.count_rule_violations(
        read_table(spark, data_dir, "card_txns"), quality.dictionary_rules()
    )


def card_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored profiles that are unreliable for screening: incomplete, manually edited or inconsistent."""
    return quality.count_rule_violations(
        read_table(spark, data_dir, "card_risk"), quality.profile_rules()
    )


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and duplicate lines in each source file."""
    return deliveries.count_duplicates_per_file(
        read_table(spark, data_dir, "txn_lines")
    )


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of live payments that were duplicated, arrived late or had an impossible timestamp."""
    return deliveries.summarize_feed_health(read_table(spark, data_dir, "auth_events"))
