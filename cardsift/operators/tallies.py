"""Additive fraud measures, from which every summary is rolled up.

Rollups operate on rows of dimensions and ``MEASURES``. Because the measures are additive, a summary
can be computed from transaction-level rows or from a shared pre-aggregated table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import signals

# Row count; non-null label count; sum of labels as stored; exact total amount of rows labelled 1.
MEASURES = ("txns", "labels", "fraud_txns", "fraud_amount")


def to_measures(transactions: DataFrame) -> DataFrame:
    """Add the ``MEASURES`` columns to each transaction."""
    return transactions.withColumns(
        {
            "txns": F.lit(1),
            "labels": signals.flag(F.col("is_fraud").isNotNull()),
            "fraud_txns": F.col("is_fraud"),
            "fraud_amount": signals.fraud_money(),
        }
    )


def _sum_measures(measures: Sequence[str]) -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in measures]


def roll_up(
    df: DataFrame, *keys: Column | str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum the measures grouped by ``keys``, which may name derived columns. Null keys form their own groups."""
    group_cols = [
        signals.dimension(df, key) if isinstance(key, str) else key for key in keys
    ]
    return df.groupBy(*group_cols).agg(*_sum_measures(measures))


def roll_up_by_dimension(
    df: DataFrame, dimensions: Mapping[str, Column], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum the measures by each dimension separately, in a single scan and shuffle.

    The result is keyed by ``dimension, segment``, where the segment is the dimension's value cast to string.
    """
    names = list(dimensions)
    dimension = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in names))
    segment = F.coalesce(*(F.col(name).cast("string") for name in names))
    return (
        df.select(
            *(column.alias(name) for name, column in dimensions.items()), *measures
        )
        .groupingSets([[name] for name in names], *names)
        .agg(dimension.alias("dimension"), *_sum_measures(measures))
        .select("dimension", segment.alias("segment"), *measures)
    )
