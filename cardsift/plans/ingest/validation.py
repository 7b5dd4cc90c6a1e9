"""Jobs that validate raw CSV lines against the declared transaction schema."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators.lines import (
    filter_data_lines,
    profile_column_types,
    route_lines,
)
from cardsift.schemas import TRANSACTION
from cardsift.sources.scratch import output_folder
from cardsift.sources.sinks import publish_table
from cardsift.sources.tables import read_table


def ingest_lines(lines: DataFrame, out: str) -> DataFrame:
    """Load valid lines into a typed table and quarantine the rest with their raw text and reject reason.

    The ``validated/outcome=accepted`` and ``validated/outcome=quarantined`` partitions are overwritten
    together in one pass without a shuffle. All data lines are read back from the output and returned.
    """
    validated_df = publish_table(
        route_lines(filter_data_lines(lines), TRANSACTION),
        f"{out}/validated",
        "outcome",
    )
    return validated_df.select(
        "file_name", "line_no", "reject_reason", *TRANSACTION.names
    )


def csv_validated_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse the raw CSV lines; return each with its typed values or its reject reason."""
    return ingest_lines(
        read_table(spark, data_dir, "txn_lines"), output_folder(spark, out)
    )


def csv_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type mismatches against the declared schema, per source file and column."""
    return profile_column_types(read_table(spark, data_dir, "txn_lines"), TRANSACTION)
