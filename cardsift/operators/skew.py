"""Helpers for handling data skew in joins, shuffles and sketch aggregations."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.sources.scratch import materialize

HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key exactly at the hot key threshold.
HOT_KEY_SAMPLE_HITS = 100

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 << 20

MAX_SKETCHES_PER_GROUP = 10_000


def find_hot_keys(rows: DataFrame, key: str, busy_rows: int = HOT_KEY_ROWS) -> dict:
    """Return estimated row counts for keys, including null, whose estimate exceeds ``busy_rows``.

    Counts come from a small sample of the key column to minimize the shuffle. Only the ``MAX_HOT_KEYS``
    largest keys are returned; any key dropped by this limit holds under 0.01% of the rows.
    Hot key detection only selects between two exact execution strategies and never affects results.
    """
    fraction = min(HOT_KEY_SAMPLE_HITS / busy_rows, 1.0)
    key_counts = (
        rows.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg((F.count("*") / fraction).alias("_rows"))
    )
    return dict(
        key_counts.filter(F.col("_rows") > busy_rows)
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    busy: Collection | None = None,
) -> DataFrame:
    """Join skewed rows to a lookup table of any size with at most one row per join key.

    Hot keys use a broadcast join against their lookup rows (at most ``MAX_HOT_KEYS``) to avoid a shuffle.
    All other keys use a regular join. Pass known hot keys as ``busy`` to skip detection.
    """
    if busy is None:
        busy = find_hot_keys(rows, key)
    if not busy:
        return rows.join(lookup, key, how)
    is_hot_key = F.col(key).isin([value for value in busy if value is not None])
    is_hot_or_null = F.col(key).isNull() | is_hot_key
    broadcast_joined = rows.filter(is_hot_or_null).join(
        F.broadcast(lookup.filter(is_hot_key)), key, how
    )
    return (
        rows.filter(~is_hot_or_null)
        .join(lookup, key, how)
        .unionByName(broadcast_joined)
    )


def repartition_with_salt(
    rows: DataFrame, key: str, partitions: int, busy_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Hash partition rows by ``key``, salting hot and null keys with the source partition ID."""
    is_hot_or_null = (
        F.col(key).isin(list(find_hot_keys(rows, key, busy_rows))) | F.col(key).isNull()
    )
    return rows.repartition(
        partitions, key, F.when(is_hot_or_null, F.spark_partition_id())
    )


def broadcast_if_small(
    summary: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Materialize a narrow per-group summary for a join back to its source.

    The summary is broadcast if it fits within both limits. Otherwise it is written to scratch storage,
    which lets adaptive query execution split skewed partitions in the shuffle join.
    """
    arrow_table = summary.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > max_bytes:
        return materialize(summary)
    return F.broadcast(
        summary.sparkSession.createDataFrame(arrow_table, summary.schema)
    )


def coalesce_for_sketch(rows: DataFrame) -> DataFrame:
    """Cap the partition count before a quantile or distinct-count sketch, without a shuffle.

    Each input partition produces one sketch of up to 1 MB per group, and a single task merges a group's
    sketches. Coalescing keeps the cost of that merge bounded as the table grows.
    """
    return rows.coalesce(MAX_SKETCHES_PER_GROUP)
