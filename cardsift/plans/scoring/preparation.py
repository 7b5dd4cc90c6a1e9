"""Jobs that inspect model inputs: the time-based train/test split, feature drift and feature vectors."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.models.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    FeatureEncoding,
    category_counts,
    training_rows,
)
from cardsift.operators import monitoring
from cardsift.operators.ordering import with_row_number
from cardsift.session import local_frame
from cardsift.sources.tables import read_table


def time_split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sizes and fraud rates of the training and test periods, and the class weight."""
    return monitoring.split_stats(read_table(spark, data_dir, "card_txns"))


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test periods."""
    return monitoring.period_drift(read_table(spark, data_dir, "card_txns"))


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map feature vector indices to feature names, with training row counts for categorical values."""
    numeric_slots = [(slot, name, None) for slot, name in enumerate(NUMERIC_FEATURES)]
    counts = category_counts(training_rows(read_table(spark, data_dir, "card_txns")))
    sort_cols = [
        F.array_position(F.lit(list(CATEGORICAL_FEATURES)), F.col("dimension")),
        F.desc("rows"),
        "segment",
    ]
    categorical_slots = with_row_number(counts, sort_cols, "place").select(
        (F.col("place") + len(numeric_slots) - 1).cast("int"),
        F.concat_ws("=", "dimension", "segment"),
        "rows",
    )
    return local_frame(
        spark, numeric_slots, "slot int, feature string, train_rows bigint"
    ).union(categorical_slots)


def model_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and sample weight for each labelled training and test row."""
    transactions = read_table(spark, data_dir, "card_txns")
    encoding = FeatureEncoding.fit(training_rows(transactions))
    is_training_fraud = signals.is_fraud() & (signals.split_name() == "train")
    return encoding.encode(
        transactions.filter(signals.is_labelled()).dropna(subset="transaction_ts")
    ).select(
        "transaction_id",
        signals.split_name().alias("split_name"),
        "is_fraud",
        F.when(is_training_fraud, encoding.fraud_weight).otherwise(1.0).alias("weight"),
        vector_to_array("features").alias("features"),
    )
