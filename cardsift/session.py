"""SparkSession setup and helpers for concurrent actions, caching and local DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds its own classes, so all jobs can share one class loader and its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Cache all of a job's generated classes so that a stream does not recompile them for each micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(app_name: str = "cardsift") -> SparkSession:
    """Get or create the SparkSession. Master, memory and parallelism are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This uses the cores that would sit idle during an action's last few tasks. The threads inherit
    the caller's scratch scope and job group, so cancelling the group also cancels their jobs.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and scans it without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
