"""Delivery quality metrics: duplicates in source files, and duplicates and latency in the live feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions.clock import seconds_between
from cardsift.operators.lines import filter_data_lines

LATE_AFTER_SECONDS = 3600
TIMELINESS_CLASSES = ("on_time", "late", "early", "no_time")


def delay_seconds() -> Column:
    """Return the seconds from a payment's event time to its arrival at the gateway."""
    return seconds_between(F.col("transaction_ts"), F.col("received_ts")).cast("double")


def classify_timeliness(delay: Column) -> Column:
    """Map a delay in seconds to one of the ``TIMELINESS_CLASSES``."""
    return (
        F.when(delay.isNull(), "no_time")
        .when(delay < 0, "early")
        .when(delay > LATE_AFTER_SECONDS, "late")
        .otherwise("on_time")
    )


def summarize_feed_health(feed: DataFrame) -> DataFrame:
    """Return distinct payment, duplicate and timeliness counts, and the maximum delay, per ``received_date``."""
    delay = F.col("delay")
    payments = feed.groupBy("transaction_id", "transaction_ts", "received_ts").agg(
        F.count("*").alias("copies")
    )
    return (
        payments.withColumn("delay", delay_seconds())
        .groupBy(F.col("received_ts").cast("date").alias("received_date"))
        .agg(
            F.count("*").alias("payments"),
            F.sum(F.col("copies") - 1).alias("surplus_copies"),
            *(
                F.count_if(classify_timeliness(delay) == name).alias(name)
                for name in TIMELINESS_CLASSES
            ),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def count_duplicates_per_file(lines: DataFrame) -> DataFrame:
    """Count each file's new data lines, duplicates within the file, and duplicates from earlier files.

    Files are ordered by name. Lines are compared by SHA-256 hash to avoid shuffling their text.
    """
    line_hashes = filter_data_lines(lines).select(
        "file_name", F.unhex(F.sha2("line", 256)).alias("content")
    )
    file_counts = line_hashes.groupBy("file_name").agg(
        F.count("*").alias("data_lines"),
        F.count_distinct("content").alias("distinct_lines"),
    )
    first_occurrences = line_hashes.groupBy("content").agg(
        F.min("file_name").alias("file_name")
    )
    new_line_counts = first_occurrences.groupBy("file_name").agg(
        F.count("*").alias("originals")
    )
    new_lines = F.zeroifnull("originals")
    return file_counts.join(new_line_counts, "file_name", "left").select(
        "file_name",
        "data_lines",
        new_lines.alias("new_lines"),
        (F.col("data_lines") - F.col("distinct_lines")).alias("repeated_in_file"),
        (F.col("distinct_lines") - new_lines).alias("sent_before"),
    )
