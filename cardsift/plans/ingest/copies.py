"""Full copies of the transactions: Parquet for downstream jobs and time-ordered CSV for data exchange."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.operators.ordering import (
    sort_with_salt,
    positions_to_row_numbers,
    with_partition_positions,
)
from cardsift.schemas import TRANSACTION
from cardsift.session import cached, shuffle_partitions
from cardsift.sources.scratch import output_folder
from cardsift.sources.sinks import (
    rebalance_for_write,
    publish_table,
    require_source_outside_output,
    write_csv,
)
from cardsift.sources.tables import read_table

PROCESSED_COLUMNS = (
    "txn_hour",
    "txn_month",
    "txn_dow",
    "txn_date",
    "is_night",
    "high_velocity",
    "rapid_repeat",
    "amount_band",
)
# Spark pads part file numbers to five digits; beyond that the file names would sort out of order.
MAX_ORDERED_FILES = 100_000


def write_processed_copy(
    transactions: DataFrame, path: str, few_files: bool = False
) -> DataFrame:
    """Write all rows with their derived columns as Parquet partitioned by month; return the written table.

    Each task writes one file per month in its input. ``few_files`` shuffles first, which reduces the file count
    when the input is poorly clustered by time.
    """
    require_source_outside_output(transactions, path)
    processed_df = transactions.withColumns(
        {name: signals.DERIVED_COLUMNS[name]() for name in PROCESSED_COLUMNS}
    )
    return publish_table(
        rebalance_for_write(processed_df, "txn_month") if few_files else processed_df,
        path,
        "txn_month",
    )


def processed_copy_write(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the processed copy, partitioned by month to allow partition pruning, and read it back."""
    return write_processed_copy(
        read_table(spark, data_dir, "card_txns"),
        f"{output_folder(spark, out)}/processed",
    )


def _sort_by_time(transactions: DataFrame, path: str) -> DataFrame:
    require_source_outside_output(transactions, path)
    num_files = min(shuffle_partitions(transactions.sparkSession), MAX_ORDERED_FILES)
    sort_order = [
        F.asc_nulls_last("transaction_ts"),
        F.asc_nulls_last("transaction_id"),
    ]
    return sort_with_salt(
        transactions.select(*TRANSACTION.names), sort_order, num_files
    )


def export_in_time_order(transactions: DataFrame, out: str) -> None:
    """Write CSV files with headers to ``out/export``, sorted by timestamp and id when read in file name order."""
    write_csv(_sort_by_time(transactions, f"{out}/export"), f"{out}/export")


def time_ordered_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export all transactions globally sorted by time; return the ``row_no`` of each.

    The rows are sorted once, and row numbers are derived from the sizes of the exported partitions.
    """
    path = f"{output_folder(spark, out)}/export"
    sort_keys = ["transaction_ts", "transaction_id"]
    with cached(
        _sort_by_time(read_table(spark, data_dir, "card_txns"), path)
    ) as sorted_df:
        write_csv(sorted_df, path)
        numbered_df = positions_to_row_numbers(
            with_partition_positions(
                sorted_df.select(*sort_keys), F.spark_partition_id()
            ),
            "row_no",
        )
    return numbered_df.select("row_no", *sort_keys)
