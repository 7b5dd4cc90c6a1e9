"""Business definitions for transactions: labels, periods, risk signals and reporting bands."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions.clock import timestamp_ntz_literal
from cardsift.functions.exact import to_money

NIGHT_HOURS = (23, 0, 1, 2, 3, 4)
HIGH_VELOCITY_TXNS = 5
RAPID_REPEAT_MINUTES = 5
FIRST_TEST_MONTH = 10

# Exclusive upper bounds of the reporting bands, mapped to their labels.
AMOUNT_BANDS = {
    500: "1. <500",
    2000: "2. 500-1999",
    5000: "3. 2000-4999",
    10000: "4. 5000-9999",
}
TOP_AMOUNT_BAND = "5. 10000+"
AGE_GROUPS = {25: "18-24", 35: "25-34", 50: "35-49", 65: "50-64"}
TOP_AGE_GROUP = "65+"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def bucketize(
    value: Column, labels_by_upper_bound: Mapping[float, str], default: str
) -> Column:
    """Return the label of the lowest bound above the value, or ``default`` if there is none or the value is null."""
    cases = [
        F.when(value < bound, labels_by_upper_bound[bound])
        for bound in sorted(labels_by_upper_bound)
    ]
    return F.coalesce(*cases, F.lit(default))


def is_fraud() -> Column:
    """Check whether the row is labelled as fraud."""
    return F.col("is_fraud") == 1


def is_labelled() -> Column:
    """Check whether the row has a valid label (0 or 1)."""
    return F.col("is_fraud").isin(0, 1)


def fraud_money() -> Column:
    """Return the amount as an exact decimal for fraudulent rows, and null otherwise."""
    return F.when(is_fraud(), to_money(F.col("amount")))


def txn_hour() -> Column:
    """Return the transaction hour, 0 to 23."""
    return F.hour("transaction_ts")


def txn_month() -> Column:
    """Return the transaction month, 1 to 12, regardless of year."""
    return F.month("transaction_ts")


def txn_date() -> Column:
    """Return the transaction date."""
    return F.col("transaction_ts").cast("date")


def is_night() -> Column:
    """Check whether the transaction occurred between 23:00 (inclusive) and 05:00 (exclusive)."""
    return txn_hour().isin(*NIGHT_HOURS)


def is_high_velocity() -> Column:
    """Check whether the card was used at least five times in the last 24 hours."""
    return F.col("txn_count_24h") >= HIGH_VELOCITY_TXNS


def is_rapid_repeat() -> Column:
    """Check whether the card's previous transaction was less than five minutes earlier."""
    return F.col("minutes_since_last_txn") < RAPID_REPEAT_MINUTES


def velocity_flag() -> Column:
    """Return the velocity signal as a report label. A null count maps to ``NORMAL``."""
    return F.when(is_high_velocity(), "HIGH_VELOCITY").otherwise("NORMAL")


def amount_band() -> Column:
    """Return the transaction's amount band. A null amount maps to the highest band."""
    return bucketize(F.col("amount"), AMOUNT_BANDS, TOP_AMOUNT_BAND)


def age_group() -> Column:
    """Return the cardholder's age group. A null age maps to the oldest group."""
    return bucketize(F.col("customer_age"), AGE_GROUPS, TOP_AGE_GROUP)


def risk_flag(fraud_txns: Column) -> Column:
    """Return a card's risk level based on its number of fraudulent transactions."""
    return (
        F.when(fraud_txns >= 2, "HIGH").when(fraud_txns == 1, "MEDIUM").otherwise("LOW")
    )


def in_test_period(
    test_from: int | datetime = FIRST_TEST_MONTH, month_col: Column | None = None
) -> Column:
    """Check whether the transaction is at or after ``test_from``, a month number (in any year) or a timestamp.

    Pass a timestamp if the data spans several years. Pass a stored month as ``month_col`` for partition pruning.
    """
    if isinstance(test_from, datetime):
        return F.col("transaction_ts") >= timestamp_ntz_literal(test_from)
    return (txn_month() if month_col is None else month_col) >= test_from


def split_name(test_from: int | datetime = FIRST_TEST_MONTH) -> Column:
    """Return ``train`` before the test period, ``test`` within it and ``none`` for a null timestamp."""
    is_test = in_test_period(test_from)
    return F.when(is_test, "test").when(~is_test, "train").otherwise("none")


# Expression builders for the derived transaction columns, keyed by column name.
DERIVED_COLUMNS: dict[str, Callable[[], Column]] = {
    "txn_hour": txn_hour,
    "txn_month": txn_month,
    "txn_dow": lambda: F.dayofweek("transaction_ts"),
    "txn_date": txn_date,
    "is_night": lambda: flag(is_night()),
    "high_velocity": lambda: flag(is_high_velocity()),
    "rapid_repeat": lambda: flag(is_rapid_repeat()),
    "log_amount": lambda: F.log1p("amount"),
    "amount_band": amount_band,
    "age_group": age_group,
    "velocity_flag": velocity_flag,
}


def dimension(df: DataFrame, name: str) -> Column:
    """Return the named column if ``df`` has it, otherwise its ``DERIVED_COLUMNS`` expression.

    A stored derived column, such as a month partition column, is therefore read instead of recomputed.
    """
    return F.col(name) if name in df.columns else DERIVED_COLUMNS[name]().alias(name)
