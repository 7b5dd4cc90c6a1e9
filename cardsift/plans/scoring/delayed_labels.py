"""Point-in-time jobs that account for label arrival times to prevent data leakage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.clock import timestamp_ntz_literal
from cardsift.models.training import train_model
from cardsift.operators import labels
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_table

TRAINING_CUTOFF = datetime(2025, 10, 1)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "card_txns"), read_table(
        spark, data_dir, "label_events"
    )


def label_delay_report(
    spark: SparkSession, data_dir: str, settled_pct: float = 95
) -> DataFrame:
    """Report label delay in days, which determines how many recent days to exclude from training."""
    return labels.label_delays(*_read_inputs(spark, data_dir), settled_pct)


def card_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time card risk profile per transaction, which models can use without leakage."""
    return labels.build_profiles_as_of(*_read_inputs(spark, data_dir))


def train_as_of(
    transactions: DataFrame, label_events: DataFrame, cut: datetime
) -> DataFrame:
    """Fit a logistic regression on data known before the cutoff and score all transactions at or after it.

    Each row with a timestamp is returned as ``train``, ``unlabelled`` or ``test``. Labels from the
    transaction table are passed through only on test rows, for evaluation.
    """
    history_df = materialize(labels.labelled_as_of(transactions, label_events, cut))
    model = train_model(history_df.dropna(subset="is_fraud"))
    scored_df = model.score(
        transactions.filter(F.col("transaction_ts") >= timestamp_ntz_literal(cut))
    )
    split = (
        F.when(F.col("p").isNotNull(), "test")
        .when(F.col("is_fraud").isNull(), "unlabelled")
        .otherwise("train")
    )
    return history_df.unionByName(scored_df, allowMissingColumns=True).select(
        "transaction_id",
        "transaction_ts",
        split.alias("split_name"),
        F.col("is_fraud").alias("label"),
        "p",
    )


def as_of_training_job(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on the labels available as of the cutoff and score all transactions from then on."""
    return train_as_of(*_read_inputs(spark, data_dir), cut)
