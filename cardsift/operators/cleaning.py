"""Validate and deduplicate transactions, and profile their missing values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardsift.functions import signals
from cardsift.operators.skew import coalesce_for_sketch
from cardsift.schemas import TRANSACTION

REQUIRED_COLUMNS = ("transaction_id", "transaction_ts", "card_id", "amount", "is_fraud")
OPTIONAL_COLUMNS = tuple(
    name for name in TRANSACTION.names if name not in REQUIRED_COLUMNS
)
UNKNOWN_TEXT = "UNKNOWN"


def is_usable() -> Column:
    """Check that a row has a transaction ID, a timestamp, a card ID, a positive amount and a valid label."""
    has_key_fields = (
        F.col("transaction_id").isNotNull()
        & F.col("transaction_ts").isNotNull()
        & F.col("card_id").isNotNull()
    )
    return has_key_fields & (F.col("amount") > 0) & signals.is_labelled()


def _earliest_first_sort_keys() -> list[Column]:
    """Order by timestamp, then by the remaining columns in schema order, so that only identical rows tie."""
    return [
        F.asc_nulls_last(name)
        for name in dict.fromkeys(["transaction_ts", *TRANSACTION.names])
    ]


def deduplicate_by_id(transactions: DataFrame) -> DataFrame:
    """Keep the earliest row for each transaction ID.

    Spark applies the window group limit both before and after the shuffle, so each task shuffles
    only one row per ID, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(
        Window.partitionBy("transaction_id").orderBy(_earliest_first_sort_keys())
    )
    return (
        transactions.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def get_earliest_per_class(
    transactions: DataFrame, num_genuine: int = 3, num_frauds: int = 2
) -> DataFrame:
    """Return the earliest genuine and fraudulent rows, with their ``rank_in_class``.

    With only two classes, a top-k per class avoids a full sort. An initial timestamp-only scan
    finds a cutoff that lets the full scan skip all files and row groups that start later.
    """
    sort_keys = _earliest_first_sort_keys()
    timestamp = F.col("transaction_ts")

    def get_earliest(label: int, limit: int) -> DataFrame:
        class_df = transactions.filter(F.col("is_fraud") == label)
        earliest_timestamps = (
            class_df.select(timestamp).dropna().orderBy(timestamp).limit(limit)
        )
        num_rows, cutoff_ts = earliest_timestamps.agg(
            F.count("*"), F.max(timestamp).cast("string")
        ).first()
        if num_rows == limit:
            class_df = class_df.filter(timestamp <= cutoff_ts)
        return class_df.orderBy(sort_keys).limit(limit)

    rank = F.row_number().over(Window.partitionBy("is_fraud").orderBy(sort_keys))
    return (
        get_earliest(0, num_genuine)
        .unionByName(get_earliest(1, num_frauds))
        .withColumn("rank_in_class", rank)
    )


def profile_missing_values(transactions: DataFrame) -> DataFrame:
    """Return one row with ``rows`` and each optional column's null count (``gaps``) and imputation value (``fill``).

    Numeric columns use the approximate median, which is an observed value of the column.
    """

    def get_fill_value(name: str) -> Column:
        if TRANSACTION[name].dataType == StringType():
            return F.lit(UNKNOWN_TEXT)
        return F.zeroifnull(F.percentile_approx(name, 0.5, 1000))

    profile_exprs = (
        F.struct(
            (F.count("*") - F.count(name)).alias("gaps"),
            get_fill_value(name).alias("fill"),
        ).alias(name)
        for name in OPTIONAL_COLUMNS
    )
    return coalesce_for_sketch(transactions).agg(
        F.count("*").alias("rows"), *profile_exprs
    )
