"""Jobs that clean the transaction table for analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.operators.cleaning import (
    OPTIONAL_COLUMNS,
    deduplicate_by_id,
    profile_missing_values,
    is_usable,
)
from cardsift.session import cached
from cardsift.sources import filesystem
from cardsift.sources.scratch import output_folder
from cardsift.sources.sinks import publish_table, require_source_outside_output
from cardsift.sources.tables import read_table


def clean(transactions: DataFrame, out: str) -> DataFrame:
    """Drop invalid rows, deduplicate by id keeping the earliest row, and impute the remaining nulls.

    The table is written to ``out/clean_transactions`` and returned. ``out/cleaning_log.json`` records
    the counts of dropped rows, removed duplicates and imputed values, along with the fill values used.
    """
    path = f"{out}/clean_transactions"
    require_source_outside_output(transactions, path)
    counts = transactions.agg(
        F.count("*").alias("read"), F.count_if(is_usable()).alias("usable")
    ).first()
    with cached(deduplicate_by_id(transactions.filter(is_usable()))) as deduplicated_df:
        null_profile = profile_missing_values(deduplicated_df).first()
        fill_values = {name: null_profile[name].fill for name in OPTIONAL_COLUMNS}
        cleaned_df = publish_table(deduplicated_df.fillna(fill_values), path)

    cleaning_log = {
        "rows_read": counts.read,
        "rows_dropped": counts.read - counts.usable,
        "duplicates_removed": counts.usable - null_profile.rows,
        "rows_written": null_profile.rows,
        "values_filled": {name: null_profile[name].gaps for name in OPTIONAL_COLUMNS},
        "fill_values": fill_values,
    }
    filesystem.write_json(
        transactions.sparkSession, f"{out}/cleaning_log.json", cleaning_log
    )
    return cleaned_df


def clean_transactions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Clean the transaction table: the result has one row per id and no nulls."""
    return clean(read_table(spark, data_dir, "card_txns"), output_folder(spark, out))
