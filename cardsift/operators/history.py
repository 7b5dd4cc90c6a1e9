"""Point-in-time card history features for each payment.

For nearly every card, history is computed with a single window partitioned by card.
A hot card, with too many rows for one task, is split into *buckets* by time of day: one bucket might hold
its payments from 09:00 to 09:10 of every day. The same window then runs on each bucket in parallel.

The window misses the other buckets, but their contribution is constant for all payments in one
bucket and day. For any payment made on Tuesday in that bucket, the last 24 hours include all of
Monday's later buckets and all of Tuesday's earlier ones. These totals are therefore computed once, from a
small table of daily bucket aggregates, and inserted as a *carry-in* row before the day's payments.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardsift.functions.clock import MICROS_PER_DAY, MICROS_PER_MINUTE, epoch_micros
from cardsift.functions.exact import to_money, ratio
from cardsift.functions.signals import flag
from cardsift.operators.ordering import with_band
from cardsift.operators.skew import HOT_KEY_ROWS, find_hot_keys

HISTORY_INPUTS = ("transaction_id", "card_id", "transaction_ts", "amount")

# A card at the hot key threshold gets this many buckets; larger cards get proportionally more.
MIN_BUCKETS = 16
MAX_BUCKETS = 10_000
SAMPLES_PER_BUCKET = 8

_BUCKET_KEYS = ("card_id", "_band", "_id_range")


def with_card_history(feed: DataFrame, busy_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Deduplicate a feed and add the card's history as of each payment.

    The feed must have the ``HISTORY_INPUTS`` columns and may contain exact duplicates. Adds:

    - ``txn_count_24h``: the card's payment count over the 24 hours up to and including this timestamp;
    - ``previous_id`` and ``minutes_since_last_txn``: the previous payment, by timestamp and id;
    - ``earlier_txns`` and ``card_avg``: count and mean of strictly earlier positive amounts;
    - ``amount_vs_card_avg``: this amount divided by that mean.

    A payment with a null card or timestamp has no history and contributes to none. Cards with up to about
    ``busy_rows`` rows need one shuffle, which also deduplicates them; hot cards need two.
    """
    payments = feed.withColumn("_at", epoch_micros(F.col("transaction_ts")))
    is_valid = F.col("card_id").isNotNull() & F.col("transaction_ts").isNotNull()
    valid_txns = payments.filter(is_valid)
    hot_keys = find_hot_keys(valid_txns, "card_id", busy_rows)
    is_hot = F.col("card_id").isin(list(hot_keys))

    events = _compute_history(
        _with_history_contributions(
            valid_txns.filter(~is_hot).repartition("card_id").distinct()
        ),
        "card_id",
    )
    if hot_keys:
        num_buckets = min(MIN_BUCKETS * max(hot_keys.values()) / busy_rows, MAX_BUCKETS)
        bucketed = _with_buckets(
            valid_txns.filter(is_hot),
            probe_share=num_buckets * SAMPLES_PER_BUCKET / sum(hot_keys.values()),
        )
        events = events.unionByName(
            _compute_history_across_buckets(
                _with_history_contributions(bucketed.distinct())
            ).select(*events.columns)
        )
    events = events.unionByName(
        payments.filter(~is_valid).distinct(), allowMissingColumns=True
    )

    card_avg = ratio(F.col("_spent"), F.col("_spends"))
    return events.select(
        *feed.columns,
        F.col("_txns").cast("int").alias("txn_count_24h"),
        F.col("_latest.transaction_id").alias("previous_id"),
        ((F.col("_at") - F.col("_latest._at")) / MICROS_PER_MINUTE).alias(
            "minutes_since_last_txn"
        ),
        F.zeroifnull("_spends").alias("earlier_txns"),
        card_avg.alias("card_avg"),
        ratio(F.col("amount"), card_avg).alias("amount_vs_card_avg"),
    )


def _with_history_contributions(payments: DataFrame) -> DataFrame:
    """Add each payment's contribution to its card's history aggregates."""
    is_spend = F.col("amount") > 0
    return payments.withColumns(
        {
            "_txns": F.lit(1),
            "_spends": flag(is_spend),
            "_spent": F.when(is_spend, to_money(F.col("amount"))),
            "_latest": F.struct("_at", "transaction_id"),
        }
    )


def _history_aggregates(window: WindowSpec) -> dict[str, Column]:
    """Return the rolling 24-hour payment count, and the count and sum of strictly earlier positive amounts."""

    def running_sum(name: str, offset: int) -> Column:
        return F.zeroifnull(
            F.sum(name).over(
                window.orderBy("_at").rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    # Subtract running sums: Spark recomputes a sliding frame per row, but updates an expanding one incrementally.
    return {
        "_txns": running_sum("_txns", 0) - running_sum("_txns", -MICROS_PER_DAY - 1),
        "_spends": running_sum("_spends", -1),
        "_spent": running_sum("_spent", -1),
    }


def _compute_history(contributions: DataFrame, *keys: str) -> DataFrame:
    """Replace each row's contribution with its history over the window partitioned by ``keys``."""
    window = Window.partitionBy(*keys)
    previous = F.lag("_latest").over(window.orderBy("_at", "transaction_id"))
    return contributions.withColumn("_latest", previous).withColumns(
        _history_aggregates(window)
    )


def _time_of_day() -> Column:
    return F.pmod("_at", F.lit(MICROS_PER_DAY))


def _with_buckets(payments: DataFrame, probe_share: float) -> DataFrame:
    """Assign buckets of similar size. Boundaries come from a sample and never affect results.

    A time of day with enough rows to fill several buckets gets its own band, split further by id range.
    """
    sample = payments.dropna(subset="transaction_id").sample(
        min(probe_share, 1.0), seed=0
    )
    bounds = sorted(sample.select(_time_of_day(), "transaction_id").collect())[
        ::SAMPLES_PER_BUCKET
    ]
    time_counts = Counter(time for time, _ in bounds)
    hot_times = [time for time, count in time_counts.items() if count > 1]
    id_bounds = F.lit(
        sorted({first_id for time, first_id in bounds if time_counts[time] > 1})
    ).cast("array<string>")
    id_range = F.size(
        F.filter(id_bounds, lambda first_id: first_id <= F.col("transaction_id"))
    )
    banded = with_band(
        payments,
        _time_of_day(),
        [*time_counts, *(time + 1 for time in hot_times)],
        "_band",
    )
    return banded.withColumn(
        "_id_range", F.when(_time_of_day().isin(hot_times), id_range)
    )


def _build_carry_in_rows(contributions: DataFrame) -> DataFrame:
    """Build one carry-in row per bucket and day, with the other buckets' totals and the previous payment.

    A card has at most one such row per bucket and day, so the date range bounds the size of these windows.
    """
    card_window = Window.partitionBy("card_id")
    bucket_window = Window.partitionBy(*_BUCKET_KEYS)
    card_aggs = _history_aggregates(card_window)
    bucket_aggs = _history_aggregates(bucket_window)
    # Replacing the time of day with the band puts a bucket's consecutive days exactly 24 hours apart.
    daily_totals = contributions.groupBy(
        *_BUCKET_KEYS, (F.col("_at") - _time_of_day() + F.col("_band")).alias("_slot")
    ).agg(
        *(F.sum(name).alias(name) for name in card_aggs),
        F.max("_latest").alias("_latest"),
        F.min("_at").alias("_first"),
    )
    return daily_totals.withColumnRenamed("_slot", "_at").select(
        *_BUCKET_KEYS,
        F.lag("_latest").over(card_window.orderBy("_at", "_id_range")).alias("_latest"),
        *(
            (card_aggs[name] - bucket_aggs[name]).alias(f"{name}_elsewhere")
            for name in card_aggs
        ),
        F.col("_first").alias("_at"),
    )


def _compute_history_across_buckets(contributions: DataFrame) -> DataFrame:
    """Apply ``_compute_history`` to cards split across buckets. Carry-in rows have a null id, so they sort first."""
    bucket_window = Window.partitionBy(*_BUCKET_KEYS)
    running_window = bucket_window.orderBy("_at", "transaction_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    carry_cols = {name: f"{name}_elsewhere" for name in ("_txns", "_spends", "_spent")}
    with_carry_in = contributions.unionByName(
        _build_carry_in_rows(contributions), allowMissingColumns=True
    ).withColumns(
        {
            carry_col: F.last(carry_col, ignorenulls=True).over(running_window)
            for carry_col in carry_cols.values()
        }
    )
    return (
        _compute_history(with_carry_in, *_BUCKET_KEYS)
        .withColumns(
            {
                name: F.col(name) + F.col(carry_col)
                for name, carry_col in carry_cols.items()
            }
        )
        .filter(F.col("transaction_ts").isNotNull())
    )
