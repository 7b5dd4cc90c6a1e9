"""Deterministic arithmetic that does not depend on row order or partitioning.

Amounts arrive as doubles with at most two decimal places. Floating-point sums vary with row order
and round ties inconsistently, so monetary values are converted to decimals first.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(30, 2)
MONEY_SUM = DecimalType(38, 2)
_NUMERATOR_TYPE = DecimalType(24, 2)
# Below this many rupees, a double has enough precision to round to the correct whole number of paise.
_WHOLE_PAISE_LIMIT = 1e13


def to_money(amount: Column) -> Column:
    """Convert an amount to an exact decimal. Magnitudes of 10^28 or more are invalid and become null.

    Spark casts a double to a decimal via a string. Converting via integer paise is several times faster.
    """
    paise = F.rint(amount * 100).cast("long")
    return F.when(
        F.abs(amount) < _WHOLE_PAISE_LIMIT, paise * Decimal("0.01")
    ).otherwise(amount.try_cast(MONEY))


def is_valid_money(amount: Column) -> Column:
    """Check whether the amount is in range for ``to_money``. This is cheaper than converting it."""
    return F.abs(amount) < 10.0 ** (MONEY.precision - MONEY.scale)


def total(value: Column | str) -> Column:
    """Sum a group's values, returning 0 instead of null when there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if the denominator is zero."""
    return ratio(numerator * 100, denominator)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide counts or amounts, rounding ties away from zero. Return null if the denominator is zero.

    Narrowing the numerator first lets Spark keep sixteen decimal places when dividing by a count; a full-precision
    sum would get only six and be rounded twice. A numerator that overflows falls back to floating-point division.
    """
    exact = F.round(
        F.try_divide(numerator.try_cast(_NUMERATOR_TYPE), denominator), scale
    ).cast("double")
    return F.coalesce(exact, F.round(ratio(numerator, denominator), scale))


def rounded_percent(numerator: Column, denominator: Column, scale: int = 3) -> Column:
    """Return a percentage with the same rounding as ``rounded_ratio``."""
    return rounded_ratio(numerator * 100, denominator, scale)


def floor_percent(count: Column, pct: Column | int) -> Column:
    """Return ``pct`` percent of a count, rounded down using integer arithmetic."""
    return F.call_function("div", count * pct, F.lit(100))


def ceil_percent(count: Column, pct: Column | int) -> Column:
    """Return ``pct`` percent of a count, rounded up using integer arithmetic."""
    return F.call_function("div", count * pct + 99, F.lit(100))
