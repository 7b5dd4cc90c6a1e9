"""CSV readers that use explicit schemas.

Delivered files are unquoted: each line ends in LF or CRLF and is split on every comma. The raw zone
contains only files in this format, and every job reads it as text.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType, StringType, StructType

from cardsift.functions.parsing import parse_field
from cardsift.operators.lines import filter_non_blank_lines, parse_lines
from cardsift.operators.ordering import (
    positions_to_row_numbers,
    with_partition_positions,
)
from cardsift.schemas import FILE_LINE, TRANSACTION, schema_of
from cardsift.sources import filesystem
from cardsift.sources.versioned import VersionedTable

TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# Other CSV sources may be quoted. Validate the header so that reordered columns are not silently misread.
QUOTED_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "recursiveFileLookup": True,
}
SOURCE_FORMATS = ("csv", "parquet", "orc", "table", "corrected")

# The marker file that identifies a raw zone, and the partition column for the lines after a file's header.
ZONE_MARKER = "_raw_zone.json"
REST = "rest"


def to_string_schema(schema: StructType) -> StructType:
    """Return the schema with every column typed as a string."""
    return schema_of(**dict.fromkeys(schema.names, StringType()))


def cast_to_schema(text_columns: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the schema's types. Malformed values become null."""
    return text_columns.select(
        *(parse_field(F.col(f.name), f.dataType).alias(f.name) for f in schema)
    )


def infer_source_format(source: str) -> str:
    """Infer Parquet or ORC from the source's suffix, defaulting to CSV."""
    suffix = source.rstrip("/").rpartition(".")[2]
    return suffix if suffix in ("parquet", "orc") else "csv"


def is_raw_zone(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder is a raw zone or one of its ``file_name`` partitions."""
    zone_root = re.sub("/file_name=[^/]*/?$", "", folder)
    return filesystem.exists(spark, f"{zone_root}/{ZONE_MARKER}")


def read_transactions(
    spark: SparkSession, source: str, source_format: str | None = None
) -> DataFrame:
    """Read the 16 transaction columns from a source.

    Supports a raw zone, CSV with a header, Parquet, ORC, a catalog table or a corrected table.
    """
    source_format = source_format or infer_source_format(source)
    if source_format == "csv" and is_raw_zone(spark, source):
        return parse_lines(read_data_lines(spark, source), TRANSACTION).select(
            *TRANSACTION.names
        )
    if source_format == "csv":
        return cast_to_schema(
            spark.read.options(**QUOTED_CSV_OPTIONS).csv(
                source, schema=to_string_schema(TRANSACTION)
            ),
            TRANSACTION,
        )
    if source_format == "table":
        transactions = spark.table(source)
    elif source_format == "corrected":
        corrected_table = VersionedTable(
            spark, source, schema_of(TRANSACTION, txn_month=IntegerType()), "txn_month"
        )
        if not corrected_table.exists:
            raise FileNotFoundError(f"no corrected table at {source}")
        transactions = corrected_table.read()
    else:
        transactions = spark.read.load(source, source_format)
    return transactions.select(
        *(F.col(field.name).cast(field.dataType) for field in TRANSACTION)
    )


def is_continuation_sql(path_col: str = "_metadata.file_path") -> str:
    """Return a SQL predicate matching raw zone part files that contain the lines after the header."""
    return f"startswith(substring_index({path_col}, '/', -2), '{REST}=')"


def landed_file_name(path_col: str = "_metadata.file_path") -> Column:
    """Extract the original file name from a raw zone path.

    The name is decoded twice because Spark escapes it in the partition folder and again in the URI.
    """
    continuation_suffix = F.when(
        F.expr(is_continuation_sql(path_col)), F.substring_index(path_col, "/", -3)
    )
    folder = F.substring_index(
        continuation_suffix.otherwise(F.substring_index(path_col, "/", -2)), "/", 1
    )
    return _percent_decode(_percent_decode(F.substring_index(folder, "=", -1)))


def source_file_name(spark: SparkSession, source: str) -> Column:
    """Return ``landed_file_name`` for landed files, otherwise the path relative to the source, e.g. ``mon/day.csv``."""
    base_depth = len(
        [
            segment
            for segment in filesystem.qualify_path(spark, source).split("/")
            if segment
        ]
    )
    base_depth -= filesystem.is_file(spark, source)
    path = F.col("_metadata.file_path")
    relative_path = _percent_decode(
        F.regexp_replace(path, f"^(?:[^/]+/+){{{base_depth}}}", "")
    )
    return F.when(path.contains("/file_name="), landed_file_name()).otherwise(
        relative_path
    )


def read_text_files(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    file_name: Column,
) -> DataFrame:
    """Read text files as ``(file_name, block, is_first, value)``.

    ``block`` is the offset of the line's input split, and ``value`` keeps any trailing carriage return.
    Spark's text reader does not number lines, but it yields them in order. A line is therefore the first
    in its file if the previous row is from a different split and its own split starts the file.
    """

    def flag_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_split = None
        for batch in filter(len, batches):
            splits = batch["split"].to_numpy()
            is_split_start = np.append(
                splits[0] != previous_split, splits[1:] != splits[:-1]
            )
            previous_split = splits[-1]
            yield batch.set_column(
                2,
                "is_first",
                pa.array(is_split_start & (batch["block"].to_numpy() == 0)),
            )

    # A stream may have been started on a folder that only later became a raw zone.
    block = F.col("_metadata.file_block_start") + F.expr(is_continuation_sql()).cast(
        "long"
    )
    lines = reader.options(**TEXT_READ_OPTIONS).text(paths)
    lines = lines.select(
        file_name, block, F.xxhash64("_metadata.file_path", block), "value"
    )
    output_schema = "file_name string, block bigint, is_first boolean, value string"
    return lines.toDF("file_name", "block", "split", "value").mapInArrow(
        flag_first_lines, output_schema
    )


def read_data_lines(
    spark: SparkSession, source: str, reader: DataStreamReader | None = None
) -> DataFrame:
    """Read ``(file_name, line)``, skipping headers and blank lines. Pass ``reader`` for a streaming read."""
    reader = reader or spark.read
    if is_raw_zone(spark, source):
        data_lines = (
            reader.options(**TEXT_READ_OPTIONS)
            .text(source)
            .filter(is_continuation_sql())
        )
        return filter_non_blank_lines(
            data_lines.select(landed_file_name().alias("file_name"), line_text())
        )
    data_lines = read_text_files(
        reader, source, source_file_name(spark, source)
    ).filter(~F.col("is_first"))
    return filter_non_blank_lines(data_lines.select("file_name", line_text()))


def line_text() -> Column:
    """Return the ``value`` column as ``line``, stripping the carriage return left by a CRLF ending."""
    return F.rtrim("value", F.lit("\r")).alias("line")


def require_source_exists(spark: SparkSession, source: str) -> None:
    """Raise ``FileNotFoundError`` if the source path does not exist."""
    if not filesystem.exists(spark, source):
        raise FileNotFoundError(f"no delivery at {source}")


def read_unnumbered_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read ``(file_name, line)`` from text files, or from a Parquet table of lines, which also has ``line_no``."""
    require_source_exists(spark, source)
    if infer_source_format(source) == "parquet":
        return spark.read.schema(FILE_LINE).parquet(source)
    raw_lines = spark.read.options(**TEXT_READ_OPTIONS).text(source)
    return raw_lines.select(
        source_file_name(spark, source).alias("file_name"), line_text()
    )


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read ``(file_name, line_no, line)``. Line numbers continue across the parts of a landed file."""
    lines = read_unnumbered_lines(spark, source)
    if "line_no" in lines.columns:
        return lines
    positioned = with_partition_positions(
        lines, F.struct("_metadata.file_path", "_metadata.file_block_start")
    )
    return positions_to_row_numbers(positioned, "line_no", by=["file_name"]).select(
        *FILE_LINE.names
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
