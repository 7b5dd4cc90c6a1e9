"""A month-partitioned transaction table that supports upserts of late-arriving labels and corrected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from cardsift.functions import signals
from cardsift.operators.corrections import (
    correction_version_key,
    get_latest_corrections,
    summarize_monthly_restatements,
)
from cardsift.operators.skew import find_hot_keys, skew_join
from cardsift.schemas import TRANSACTION, schema_of
from cardsift.sources.scratch import materialize, output_folder, scratch_scope
from cardsift.sources.sinks import write_table
from cardsift.sources.tables import read_table
from cardsift.sources.versioned import VersionedTable, distinct_values

_STORED_SCHEMA = schema_of(
    TRANSACTION,
    txn_month=IntegerType(),
    correction_id=LongType(),
    corrected_ts=TimestampNTZType(),
)


class CorrectableTable:
    """Transactions partitioned by month. Each corrected row records the correction that produced it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _STORED_SCHEMA, "txn_month")

    def create_if_absent(self, transactions: DataFrame) -> None:
        """Initialize the table with the given transactions if it does not exist."""
        if not self.table.exists:
            null_correction_cols = {
                "correction_id": F.lit(None),
                "corrected_ts": F.lit(None),
            }
            self.table.replace(
                transactions.withColumns(
                    {"txn_month": signals.txn_month(), **null_correction_cols}
                )
            )

    def read(self) -> DataFrame:
        """Return all rows with their month and correction id (null if uncorrected)."""
        return self.table.read().drop("corrected_ts")

    def merge(self, corrections: DataFrame, quarantine_dir: str) -> list[int | None]:
        """Upsert the latest correction per transaction id, replacing all its rows; return the rewritten months.

        Only partitions that lose or gain a row are rewritten, all in a single commit.
        Corrections with a null transaction id overwrite ``quarantine_dir/rejected_corrections``.
        """
        write_table(
            corrections.filter(F.col("transaction_id").isNull()),
            f"{quarantine_dir}/rejected_corrections",
        )
        with scratch_scope():
            updates_df = materialize(self._newer_than_stored(corrections))
            updated_ids_df = updates_df.select("transaction_id")
            hot_keys = find_hot_keys(self.table.read(), "transaction_id")
            outdated_df = skew_join(
                self.table.read(),
                updated_ids_df,
                "transaction_id",
                "left_semi",
                hot_keys,
            )
            affected_months = distinct_values(
                outdated_df.unionByName(updates_df), "txn_month"
            )
            if affected_months:
                unchanged_df = skew_join(
                    self.table.read(affected_months),
                    updated_ids_df,
                    "transaction_id",
                    "left_anti",
                    hot_keys,
                )
                self.table.replace(
                    unchanged_df.unionByName(updates_df), affected_months
                )
        return affected_months

    def _newer_than_stored(self, corrections: DataFrame) -> DataFrame:
        """Return the latest correction per id, unless the same or a newer version has already been applied."""
        corrected_df = self.table.read().filter(F.col("correction_id").isNotNull())
        applied_versions_df = corrected_df.select(
            "transaction_id", correction_version_key().alias("applied")
        )
        return (
            get_latest_corrections(corrections)
            .join(applied_versions_df, "transaction_id", "left")
            .filter(
                F.col("applied").isNull()
                | (correction_version_key() > F.col("applied"))
            )
            .drop("applied")
            .withColumn("txn_month", signals.txn_month())
        )


def corrections_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge late-arriving labels, corrected rows and missing transactions into the table and return it."""
    out = output_folder(spark, out)
    target = CorrectableTable(spark, f"{out}/corrected_transactions")
    target.create_if_absent(read_table(spark, data_dir, "card_txns"))
    target.merge(read_table(spark, data_dir, "txn_corrections"), out)
    return target.read()


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the corrections would restate each month's reported fraud, without writing anything."""
    return summarize_monthly_restatements(
        read_table(spark, data_dir, "card_txns"),
        read_table(spark, data_dir, "txn_corrections"),
    )
