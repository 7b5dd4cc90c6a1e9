"""Skew-tolerant running aggregates over each key's earlier rows."""

from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions.clock import epoch_micros
from cardsift.operators.history import MAX_BUCKETS, MIN_BUCKETS, SAMPLES_PER_BUCKET
from cardsift.operators.ordering import with_band
from cardsift.operators.skew import HOT_KEY_ROWS, find_hot_keys

_MIN_TIME_SENTINEL = -(1 << 62)


def with_prior_aggregates(
    df: DataFrame,
    key: str,
    time_col: str,
    aggs: Mapping[str, Callable[[str], Column]],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``earlier_<name>`` for each of ``aggs``: the sum, min or max over the key's strictly earlier rows.

    The key and timestamp must not be null. Rows are shuffled once. Hot keys are split into time buckets, each seeded
    with a carry-in row that aggregates all earlier buckets. Rows with the same timestamp are excluded from each
    other's window frames, so a timestamp that would fill several buckets can safely be salted. Bucket boundaries
    come from a sample and never affect results.
    """
    timed_df = df.withColumn("_at", epoch_micros(F.col(time_col)))
    partition_cols = [key]
    if hot_keys := find_hot_keys(df, key, hot_key_rows):
        is_hot = F.col(key).isin(list(hot_keys))
        num_buckets = min(
            MIN_BUCKETS * max(hot_keys.values()) / hot_key_rows, MAX_BUCKETS
        )
        sample_df = timed_df.filter(is_hot).sample(
            min(num_buckets * SAMPLES_PER_BUCKET / sum(hot_keys.values()), 1.0), seed=0
        )
        boundaries = Counter(
            sorted(row[0] for row in sample_df.select("_at").collect())[
                ::SAMPLES_PER_BUCKET
            ]
        )
        # Bucketing compares doubles, which can distinguish adjacent microseconds only within this range.
        hot_timestamps = [
            ts for ts, count in boundaries.items() if count > 1 and abs(ts) < 1 << 52
        ]
        salt = F.pmod(
            F.xxhash64(*df.columns, F.spark_partition_id()),
            F.lit(max(boundaries.values(), default=1)),
        )
        timed_df = with_band(
            timed_df,
            F.col("_at"),
            [*boundaries, *(ts + 1 for ts in hot_timestamps)],
            "_band",
        ).withColumns(
            {
                "_band": F.when(is_hot, F.col("_band")),
                "_share": F.when(is_hot & F.col("_at").isin(hot_timestamps), salt),
            }
        )
        partition_cols = [key, "_band", "_share"]
        buckets = timed_df.filter(is_hot).groupBy(key, "_band")
        bucket_aggs = (agg_fn(name).alias(name) for name, agg_fn in aggs.items())
        buckets = buckets.agg(F.count("_share").alias("_dealt"), *bucket_aggs)
        prior_buckets_window = (
            Window.partitionBy(key)
            .orderBy("_band")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        salts = F.when(
            F.col("_dealt") > 0,
            F.sequence(F.lit(0), F.lit(max(boundaries.values(), default=1) - 1)),
        )
        carry_in_df = (
            buckets.withColumns(
                {
                    name: agg_fn(name).over(prior_buckets_window)
                    for name, agg_fn in aggs.items()
                }
            )
            .withColumn("_share", F.explode_outer(salts))
            .select(*partition_cols, *aggs, F.lit(_MIN_TIME_SENTINEL).alias("_at"))
        )
        timed_df = timed_df.unionByName(carry_in_df, allowMissingColumns=True)

    prior_rows_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_aggs = (
        agg_fn(name).over(prior_rows_window).alias(f"earlier_{name}")
        for name, agg_fn in aggs.items()
    )
    return timed_df.select(*df.columns, *prior_aggs).dropna(subset=time_col)
