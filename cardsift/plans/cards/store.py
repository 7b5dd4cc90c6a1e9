"""The card store: one risk profile per card, with key lookups and atomic updates."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, TimestampNTZType

from cardsift.functions.signals import flag
from cardsift.operators import profiles
from cardsift.operators.lines import validate_lines, filter_non_blank_lines
from cardsift.schemas import CARD_PROFILE, FILE_LINE, schema_of
from cardsift.sources.scratch import output_folder
from cardsift.sources.sinks import read_result, write_table
from cardsift.sources.tables import read_table
from cardsift.sources.versioned import KeyedStore

log = logging.getLogger(__name__)

# Each stored profile also records whether it came from a bulk load and which put last updated each cell.
_CELL_VERSIONS = {
    f"{cell}_version": schema_of(put_ts=TimestampNTZType(), put_id=LongType())
    for cell in profiles.CELLS
}
_STORED_SCHEMA = schema_of(CARD_PROFILE, loaded=BooleanType(), **_CELL_VERSIONS)


class CardStore(KeyedStore):
    """Card profiles keyed by ``card_id``. The first write creates the store.

    Writes are atomic and idempotent: an interrupted write leaves the previous version readable and is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        super().__init__(spark, path, _STORED_SCHEMA, buckets)

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "CardStore":
        """Open a store for reading. Raise if it is missing, so a mistyped path is not treated as an empty store."""
        store = cls(spark, path)
        if not store.table.exists:
            raise FileNotFoundError(f"no card store at {path}")
        return store

    def create_if_absent(self, initial_profiles: DataFrame) -> None:
        """Initialize the store with the given profiles if it does not exist."""
        if not self.table.exists:
            self.overwrite(
                initial_profiles.withColumns(
                    dict.fromkeys(["loaded", *_CELL_VERSIONS], F.lit(None))
                )
            )

    def first(self, limit: int) -> DataFrame:
        """Return the first ``limit`` cards ordered by ``card_id``."""
        return self.read().orderBy("card_id").limit(limit)

    def flagged(self, risk_flag: str) -> DataFrame:
        """Return the cards whose flag exactly matches ``risk_flag``."""
        return self.read().filter(F.col("risk_flag") == risk_flag)

    def describe(self) -> DataFrame:
        """Return one row with the store's card count, cell names, version, bucket count and applied periods."""
        return self.read().agg(
            F.count("*").alias("cards"),
            F.lit(list(profiles.CELLS)).alias("cells"),
            F.lit(self.table.version).alias("version"),
            F.lit(self.buckets).alias("buckets"),
            F.lit(self.table.notes.get("periods", []))
            .cast("array<string>")
            .alias("periods"),
        )

    def bulk_load(self, lines: DataFrame, quarantine_dir: str) -> None:
        """Upsert full profiles from CSV lines, keeping the last valid line for each card.

        Headers and blank lines are skipped. Other invalid lines overwrite ``quarantine_dir/rejected_profiles``.
        """
        reject_reason = F.coalesce(
            "reject_reason", F.when(F.col("card_id").isNull(), "empty_key")
        )
        validated_df = validate_lines(
            filter_non_blank_lines(lines), CARD_PROFILE
        ).withColumn("reject_reason", reject_reason)
        rejected_df = validated_df.filter(F.col("reject_reason") != "header")
        write_table(
            rejected_df.select(*FILE_LINE.names, "reject_reason"),
            f"{quarantine_dir}/rejected_profiles",
        )
        accepted_df = validated_df.filter(F.col("reject_reason").isNull())
        self.upsert(
            profiles.get_latest_profiles(accepted_df), profiles.replace_profiles
        )

    def load_published(self, path: str) -> None:
        """Upsert full profiles from the quoted CSV that this library publishes.

        The profile for transactions with a null ``card_id`` has no key and is skipped.
        """
        published_df = read_result(self.table.spark, path, CARD_PROFILE).withColumns(
            {
                "file_name": F.col("_metadata.file_path"),
                "line_no": F.monotonically_increasing_id(),
            }
        )
        self.upsert(
            profiles.get_latest_profiles(published_df.dropna(subset="card_id")),
            profiles.replace_profiles,
        )

    def apply_puts(self, puts: DataFrame, quarantine_dir: str) -> None:
        """Apply single-cell updates, keeping the latest version of each cell, including across calls.

        Puts with an unknown cell or an invalid value overwrite ``quarantine_dir/rejected_puts``.
        """
        validated_df = puts.withColumn("reject_reason", profiles.put_reject_reason())
        write_table(
            validated_df.dropna(subset="reject_reason"),
            f"{quarantine_dir}/rejected_puts",
        )
        self.upsert(
            profiles.get_latest_puts(
                validated_df.filter(F.col("reject_reason").isNull())
            ),
            profiles.write_cells,
        )

    def refresh(self, transactions: DataFrame, period: str | None = None) -> bool:
        """Merge a period's transactions into the profiles; return False if the period was already applied.

        An unnamed period is identified by a content fingerprint that is independent of location and row order.
        """
        period = period or _content_fingerprint(transactions)
        applied_periods = self.table.notes.get("periods", [])
        if period in applied_periods:
            log.info("the period %s is in the store already and was skipped", period)
            return False
        activity_df = profiles.aggregate_card_activity(
            transactions.dropna(subset="card_id")
        )
        self.upsert(
            activity_df, profiles.add_activity, periods=[*applied_periods, period]
        )
        return True


def _content_fingerprint(df: DataFrame) -> str:
    """Return the row count and an order-independent hash. Spark's hash skips nulls, so null flags are hashed too."""
    row_hash = F.xxhash64(*df.columns, *(F.col(name).isNull() for name in df.columns))
    row_count, digest = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))
    ).first()
    return f"{row_count} rows {int(digest or 0) % (1 << 64):016x}"


def _open_store(spark: SparkSession, data_dir: str, out: str) -> CardStore:
    store = CardStore(spark, f"{out}/card_store")
    store.create_if_absent(read_table(spark, data_dir, "card_risk"))
    return store


def card_store_bulk_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Bulk load the exported profile files; return all stored profiles, flagging those that were loaded."""
    out = output_folder(spark, out)
    store = _open_store(spark, data_dir, out)
    store.bulk_load(read_table(spark, data_dir, "card_risk_lines"), out)
    return store.read().select(
        *CARD_PROFILE.names, F.col("loaded").isNotNull().alias("loaded")
    )


def card_store_apply_puts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the single-cell updates; return all stored profiles with the number of cells written per card."""
    out = output_folder(spark, out)
    store = _open_store(spark, data_dir, out)
    store.apply_puts(read_table(spark, data_dir, "card_risk_puts"), out)
    cells_written = sum(
        flag(F.col(version_col).isNotNull()) for version_col in _CELL_VERSIONS
    )
    return store.read().select(
        *CARD_PROFILE.names, cells_written.alias("cells_written")
    )


def card_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Idempotently merge the transaction table into the stored profiles and return them.

    ``period`` defaults to a content fingerprint of the transactions.
    """
    store = _open_store(spark, data_dir, output_folder(spark, out))
    store.refresh(read_table(spark, data_dir, "card_txns"), period)
    return store.read().select(*CARD_PROFILE.names)


def card_store_reads(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    card_id: str = "C200000001",
    limit: int = 5,
    risk_flag: str = "HIGH",
) -> DataFrame:
    """Return the union of a key lookup, a first-N scan and a flag filter, with the store's row count on each row."""
    store = _open_store(spark, data_dir, output_folder(spark, out))
    results = [store.get(card_id), store.first(limit), store.flagged(risk_flag)]
    named_results = zip(["get", "first", risk_flag.lower()], results)
    labelled_dfs = (
        df.select(F.lit(name).alias("request"), *CARD_PROFILE.names)
        for name, df in named_results
    )
    return reduce(DataFrame.unionByName, labelled_dfs).withColumn(
        "store_rows", store.read().agg(F.count("*")).scalar()
    )
