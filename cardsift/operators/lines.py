"""Parse and validate raw text lines into typed rows.

Input files are plain CSV: a line is split at every comma, nothing is quoted or trimmed, and an
empty field is null. Each function takes a DataFrame with a ``line`` column.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
)

from cardsift.functions.parsing import is_blank, parse_field

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# Candidate types for inference, narrowest first. The fallback is string.
_TYPE_NAMES = {
    IntegerType(): "int",
    DoubleType(): "double",
    TimestampNTZType(): "timestamp",
}
# The inferred field types that each column type accepts.
_COMPATIBLE_TYPES = {
    "int": ["int"],
    "double": ["int", "double"],
    "timestamp": ["timestamp"],
}


def filter_non_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines."""
    return lines.filter(~is_blank(F.col("line")))


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and the first line of each file."""
    return filter_non_blank_lines(lines.filter(F.col("line_no") > 1))


def _pushdown_barrier(value: Column) -> Column:
    """Wrap a value in a generator so that predicate pushdown does not inline its expression into later filters."""
    return F.explode(F.array(value))


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", _pushdown_barrier(F.split("line", ",")))


def _field(position: int) -> Column:
    return F.get("_fields", position)


def _with_typed_columns(lines: DataFrame, schema: StructType) -> DataFrame:
    values = {
        field.name: parse_field(_field(position), field.dataType)
        for position, field in enumerate(schema)
    }
    return _with_fields(lines).withColumns(values)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line permissively and add the columns of ``schema``.

    Missing and malformed fields are null and extra fields are ignored. Columns that the caller
    does not use are never parsed.
    """
    return _with_typed_columns(lines, schema).drop("_fields")


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines as ``parse_lines`` does and add a ``reject_reason``, which is null for valid lines.

    The reason is the first match among ``header``, ``field_count`` and ``malformed``.
    """
    parse_failures = [
        (_field(position) != "") & F.col(field.name).isNull()
        for position, field in enumerate(schema)
        if field.dataType != StringType()
    ]
    reason = (
        F.when(_field(0) == schema.names[0], "header")
        .when(F.size("_fields") != len(schema), "field_count")
        .when(reduce(or_, parse_failures, F.lit(False)), "malformed")
    )
    return (
        _with_typed_columns(lines, schema)
        .withColumn("reject_reason", _pushdown_barrier(reason))
        .drop("_fields")
    )


def route_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add an ``outcome`` partition column so that the table and the quarantine can be written in one pass.

    An ``ACCEPTED`` line keeps only its typed values, a ``QUARANTINED`` one only its raw text and reject reason.
    """
    is_valid = F.col("reject_reason").isNull()
    return validate_lines(lines, schema).withColumns(
        {
            **{name: F.when(is_valid, F.col(name)) for name in schema.names},
            "line": F.when(~is_valid, F.col("line")),
            "outcome": F.when(is_valid, ACCEPTED).otherwise(QUARANTINED),
        }
    )


def profile_column_types(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the declared type, narrowest inferred type and malformed count per file and column.

    Headers and lines with the wrong number of fields are excluded, since their fields cannot be
    matched to columns.
    """
    text = F.col("text")
    field_type = F.col("field_type")
    type_matches = [
        F.when(parse_field(text, dtype).isNotNull(), name)
        for dtype, name in _TYPE_NAMES.items()
    ]
    counts = (
        _with_fields(lines)
        .filter((F.size("_fields") == len(schema)) & (_field(0) != schema.names[0]))
        .select("file_name", F.posexplode("_fields").alias("position", "text"))
        .withColumn(
            "field_type", F.when(text != "", F.coalesce(*type_matches, F.lit("string")))
        )
        .groupBy("file_name", "position")
        .agg(
            F.count(field_type).alias("filled"),
            *(
                F.count_if(~field_type.isin(types)).alias(f"not_{name}")
                for name, types in _COMPATIBLE_TYPES.items()
            ),
        )
    )
    mismatch_counts = {name: F.col(f"not_{name}") for name in _COMPATIBLE_TYPES}
    declared_type = F.lit(
        [_TYPE_NAMES.get(field.dataType, "string") for field in schema]
    )[F.col("position")]
    candidate_types = [
        F.when((F.col("filled") > 0) & (count == 0), name)
        for name, count in mismatch_counts.items()
    ]
    malformed_counts = [
        F.when(declared_type == name, count) for name, count in mismatch_counts.items()
    ]
    return counts.select(
        "file_name",
        F.lit(schema.names)[F.col("position")].alias("column_name"),
        declared_type.alias("declared_type"),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        "filled",
        F.coalesce(*malformed_counts, F.lit(0)).alias("malformed"),
    )
