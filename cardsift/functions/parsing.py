"""Strict parsing of text fields.

Spark's casts are lenient: they accept ``NaN``, ``12d`` or a bare year. All raw text readers
use this module instead, so they apply the same definition of a malformed value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Accepted format for each type. Spark itself writes very large and small doubles in scientific notation.
_TYPE_PATTERNS = {
    IntegerType(): r"-?\d+",
    LongType(): r"-?\d+",
    DoubleType(): r"-?\d+(?:\.\d+(?:E-?\d+)?)?",
    TimestampNTZType(): r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a text field as ``data_type``, returning null if it is missing, empty or malformed."""
    if data_type == StringType():
        return F.when(text != "", text)
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    if data_type == DoubleType():
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)


def parse_field_sql(text: str, data_type: DataType) -> str:
    """Build the SQL equivalent of ``parse_field`` for views stored in the catalog."""
    if data_type == StringType():
        return f"nullif({text}, '')"
    value = f"try_cast({text} AS {data_type.simpleString()})"
    finite_check = (
        f" AND abs({value}) < double('inf')" if data_type == DoubleType() else ""
    )
    return rf"CASE WHEN {text} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z'{finite_check} THEN {value} END"
