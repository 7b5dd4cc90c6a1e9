"""Build and update card risk profiles, and compare them with stored profiles.

Transactions are always aggregated to one row per card before being joined to the profile store,
so high-volume cards do not skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions.exact import (
    is_valid_money,
    to_money,
    rounded_percent,
    rounded_ratio,
)
from cardsift.functions.parsing import parse_field
from cardsift.functions.signals import risk_flag
from cardsift.operators.tallies import to_measures, roll_up
from cardsift.schemas import CARD_PROFILE

CELLS = tuple(CARD_PROFILE.names[1:])
CELL_PREFIX = "profile:"
ABSENT = "ABSENT"


def aggregate_card_activity(transactions: DataFrame) -> DataFrame:
    """Compute the per-card aggregates used to build or update a profile."""
    return transactions.groupBy("card_id").agg(
        F.count("*").alias("txns"),
        F.sum("is_fraud").alias("fraud_txns"),
        F.sum(to_money(F.col("amount"))).alias("spent"),
        F.count_if(is_valid_money(F.col("amount"))).alias("amounts"),
        F.max("txn_count_24h").alias("max_txn_24h"),
    )


def build_card_profiles(transactions: DataFrame) -> DataFrame:
    """Build a risk profile for each card. Rows with a null ``card_id`` share one profile."""
    return aggregate_card_activity(transactions).select(
        "card_id",
        "txns",
        "fraud_txns",
        rounded_ratio(F.col("spent"), F.col("amounts"), 2).alias("avg_amount"),
        "max_txn_24h",
        risk_flag(F.col("fraud_txns")).alias("risk_flag"),
    )


def risk_distribution(profiles: DataFrame) -> DataFrame:
    """Count cards per risk flag and add the total card count to each row."""
    flag_counts = profiles.groupBy("risk_flag").agg(F.count("*").alias("cards"))
    return flag_counts.withColumn(
        "distinct_cards", F.sum("cards").over(Window.partitionBy())
    )


def fraud_by_stored_flag(transactions: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute card counts, volume and fraud rate by presence in the store and stored risk flag."""
    stored_flags = stored.select("card_id", "risk_flag", F.lit(True).alias("found"))
    return (
        roll_up(to_measures(transactions), "card_id")
        .join(stored_flags, "card_id", "left")
        .groupBy(F.col("found").isNotNull().alias("in_store"), "risk_flag")
        .agg(
            F.count("card_id").alias("cards"),
            F.sum("txns").alias("txns"),
            F.sum("fraud_txns").alias("fraud_txns"),
            rounded_percent(F.sum("fraud_txns"), F.sum("labels")).alias("fraud_pct"),
        )
    )


def flag_migration(old_profiles: DataFrame, new_profiles: DataFrame) -> DataFrame:
    """Count cards by old and new risk flag, using ``ABSENT`` where a card is missing from one side."""

    def select_flags(profiles: DataFrame, side: str) -> DataFrame:
        return profiles.dropna(subset="card_id").select(
            "card_id", F.struct("risk_flag").alias(side)
        )

    def flag_or_absent(side: str) -> Column:
        return (
            F.when(F.col(side).isNull(), ABSENT)
            .otherwise(F.col(side).risk_flag)
            .alias(f"{side}_flag")
        )

    joined = select_flags(old_profiles, "old").join(
        select_flags(new_profiles, "new"), "card_id", "full"
    )
    return joined.groupBy(flag_or_absent("old"), flag_or_absent("new")).agg(
        F.count("*").alias("cards")
    )


def _join_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Full outer join stored profiles to their changes, nesting the change columns in the ``new`` struct."""
    nested_changes = changes.select(
        "card_id", F.struct(*changes.drop("card_id").columns).alias("new")
    )
    return stored.join(nested_changes, "card_id", "full")


def _update_changed_cards(cards: DataFrame, updates: dict[str, Column]) -> DataFrame:
    """Apply column updates to cards that have a change, leaving other cards as stored."""
    is_changed = F.col("new").isNotNull()
    updated_columns = {
        name: F.when(is_changed, value).otherwise(F.col(name))
        for name, value in updates.items()
    }
    return cards.withColumns(updated_columns).drop("new")


def add_activity(stored: DataFrame, activity: DataFrame) -> DataFrame:
    """Merge a new period's ``aggregate_card_activity`` output into the stored profiles.

    The stored average amount is weighted by the card's stored transaction count.
    """
    fraud_count = F.zeroifnull("fraud_txns") + F.zeroifnull("new.fraud_txns")
    stored_weight = F.zeroifnull(F.when(F.col("avg_amount").isNotNull(), F.col("txns")))
    total_spent = F.zeroifnull(
        to_money(F.col("avg_amount"))
    ) * stored_weight + F.zeroifnull("new.spent")
    return _update_changed_cards(
        _join_changes(stored, activity),
        {
            "txns": F.zeroifnull("txns") + F.col("new.txns"),
            "fraud_txns": fraud_count,
            "avg_amount": rounded_ratio(
                total_spent, stored_weight + F.col("new.amounts"), 2
            ),
            "max_txn_24h": F.greatest("max_txn_24h", "new.max_txn_24h"),
            "risk_flag": risk_flag(fraud_count),
        },
    )


def get_latest_profiles(parsed_lines: DataFrame) -> DataFrame:
    """Return the latest parsed profile for each card, determined by file name and line number."""
    latest = F.max(F.struct("file_name", "line_no", *CELLS)).alias("last")
    return (
        parsed_lines.groupBy("card_id")
        .agg(latest)
        .select("card_id", *(f"last.{cell}" for cell in CELLS))
    )


def replace_profiles(stored: DataFrame, profiles: DataFrame) -> DataFrame:
    """Upsert whole profiles and mark the affected cards as ``loaded``."""
    updates = {cell: F.col("new")[cell] for cell in CELLS}
    return _update_changed_cards(
        _join_changes(stored, profiles), updates | {"loaded": F.lit(True)}
    )


def _put_value(cell: str) -> Column:
    """Parse a put's value for ``cell``. Return null if it targets another cell or the value is invalid."""
    return F.when(
        F.col("cell") == CELL_PREFIX + cell,
        parse_field(F.col("cell_value"), CARD_PROFILE[cell].dataType),
    )


def put_reject_reason() -> Column:
    """Return the rejection reason for a put, or null if it is valid."""
    is_parseable = F.coalesce(
        *(F.when(_put_value(cell).isNotNull(), True) for cell in CELLS)
    )
    return (
        F.when(
            ~F.col("cell").isin([CELL_PREFIX + cell for cell in CELLS]), "unknown_cell"
        )
        .when(F.col("cell_value") == "", "empty")
        .when(is_parseable.isNull(), "malformed")
    )


def get_latest_puts(valid_puts: DataFrame) -> DataFrame:
    """Return one row per card with the ``(version, value)`` of the latest put for each cell."""

    def latest_put(cell: str) -> Column:
        put = F.struct(
            F.struct("put_ts", "put_id").alias("version"),
            _put_value(cell).alias("value"),
        )
        return F.max(F.when(F.col("cell") == CELL_PREFIX + cell, put)).alias(cell)

    return valid_puts.groupBy("card_id").agg(*map(latest_put, CELLS))


def write_cells(stored: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert cells from ``get_latest_puts``, keeping the newest version regardless of arrival order."""
    updates = {}
    for cell in CELLS:
        put = F.col("new")[cell]
        stored_version = F.col(f"{cell}_version")
        is_newer = put.isNotNull() & (
            stored_version.isNull() | (put["version"] > stored_version)
        )
        updates[cell] = F.when(is_newer, put["value"]).otherwise(F.col(cell))
        updates[f"{cell}_version"] = F.greatest(put["version"], stored_version)
    return _update_changed_cards(_join_changes(stored, puts), updates)
