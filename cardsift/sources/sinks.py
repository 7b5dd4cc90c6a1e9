"""Result writers: CSV for users and external systems, partitioned Parquet for downstream jobs."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsift.sources import filesystem

_CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# By default Spark also reads a quoted empty string as null. With a null marker that never occurs
# in the results, only an unquoted empty field is read as null.
_UNUSED_NULL_MARKER = "\ufffenull\ufffe"


def require_source_outside_output(source: DataFrame, path: str) -> None:
    """Refuse a destination that holds the source itself, which Spark would clear before reading it."""
    spark = source.sparkSession
    if not filesystem.exists(spark, path):
        return
    (file,) = source.select(F.input_file_name()).first() or [""]
    if file and filesystem.qualify_path(spark, unquote(file)).startswith(
        f"{filesystem.qualify_path(spark, path)}/"
    ):
        raise FileExistsError(f"{path} holds the source, so it cannot take the output")


def write_csv(frame: DataFrame, path: str, header: bool = True) -> None:
    """Write a DataFrame as CSV, preserving row order and overwriting existing output.

    Whitespace is preserved, null is written as an empty field and the empty string as ``""``. A small
    sorted result produces one file; a large one produces multiple part files, ordered by name.
    """
    frame.write.options(**_CSV_DIALECT).csv(
        path,
        mode="overwrite",
        header=header,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_result(
    spark: SparkSession, path: str, schema: str | StructType, header: bool = True
) -> DataFrame:
    """Read CSV output written by ``write_csv``."""
    return spark.read.options(**_CSV_DIALECT).csv(
        path,
        schema=schema,
        header=header,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
    )


def publish(frame: DataFrame, path: str, header: bool = True) -> DataFrame:
    """Write a result as CSV and read it back, so that downstream actions do not recompute it."""
    write_csv(frame, path, header)
    return read_result(frame.sparkSession, path, frame.schema, header)


def rebalance_for_write(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance rows so that a small partition is written as one file and a large one is split across tasks."""
    return frame.hint("rebalance", *partition_by)


def write_table(
    frame: DataFrame,
    path: str,
    *partition_by: str,
    keep_others: bool = False,
    **options: str,
) -> None:
    """Overwrite a Parquet table, using dynamic partition overwrite if ``keep_others`` is set.

    There is no shuffle: each task writes one file per table partition in its data. This is fine for a
    dozen monthly partitions. For many partitions, such as daily ones, call ``rebalance_for_write`` first.
    """
    overwrite_mode = "dynamic" if keep_others else "static"
    frame.write.options(partitionOverwriteMode=overwrite_mode, **options).parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )


def publish_table(
    frame: DataFrame, path: str, *partition_by: str, keep_others: bool = False
) -> DataFrame:
    """Write a table with ``write_table`` and read it back in the input's column order."""
    write_table(frame, path, *partition_by, keep_others=keep_others)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )
