"""Distributed sorting and row numbering for groups of any size.

A window function sends each group to one task. These operators instead split the ordered rows into slices
of similar size, process the slices in parallel, and carry one small summary per slice forward.
The ``by`` columns must not be null.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.operators.skew import broadcast_if_small
from cardsift.sources.scratch import materialize


def sort_with_salt(
    df: DataFrame, order: Sequence[Column | str], slices: int | None = None
) -> DataFrame:
    """Sort rows globally, salting the sort key so that a hot key is spread over several tasks.

    The salt is the row's source partition id, which is stable across task retries.
    """
    salted = df.withColumn("_origin", F.spark_partition_id())
    partitioning = [slices, *order] if slices else order
    return (
        salted.repartitionByRange(*partitioning, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order)
    )


def with_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
    keep: Callable[[DataFrame], DataFrame] = broadcast_if_small,
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group, sorted by ``order``."""
    positioned = with_partition_positions(
        sort_with_salt(df, [*by, *order]), F.spark_partition_id()
    )
    return positions_to_row_numbers(positioned, output_col, by, keep)


def with_partition_positions(df: DataFrame, slice_key: Column) -> DataFrame:
    """Add each row's slice and position in read order, for ``positions_to_row_numbers``.

    ``slice_key`` orders a group's slices. Each slice must be contiguous within a single partition.
    """
    return df.withColumns(
        {"_slice": slice_key, "_position": F.monotonically_increasing_id()}
    )


def positions_to_row_numbers(
    positioned: DataFrame,
    output_col: str,
    by: Sequence[str] = (),
    keep: Callable[[DataFrame], DataFrame] = broadcast_if_small,
) -> DataFrame:
    """Convert recorded positions to consecutive row numbers per group, without shuffling the rows.

    ``keep`` prepares the per-slice offsets for the join back to the rows, for example by broadcasting them.
    """
    materialized = materialize(positioned)
    slices = materialized.groupBy(*by, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_slice"))
    offsets = slices.select(
        *by, "_slice", (running_count - F.col("_last")).alias("_shift")
    )
    return (
        materialized.join(keep(offsets), [*by, "_slice"])
        .withColumn(output_col, F.col("_position") + F.col("_shift"))
        .drop("_slice", "_position", "_shift")
    )


def with_band(
    df: DataFrame, value: Column, edges: Iterable[float], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the bin index of a non-null value: the number of distinct edges at or below it."""
    # Adding zero normalizes -0.0 to 0.0, which Bucketizer's binary search would treat as different values.
    splits = sorted({edge + 0.0 for edge in edges})
    if not splits:
        return df.withColumn(output_col, F.lit(0))
    bucketizer = Bucketizer(
        splits=[float("-inf"), *splits, float("inf")],
        inputCol="_value",
        outputCol="_bucket",
    )
    banded = bucketizer.transform(df.withColumn("_value", value + 0.0))
    return banded.select(*df.columns, F.col("_bucket").cast("int").alias(output_col))
