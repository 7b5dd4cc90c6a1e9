"""Check that card history is identical whether a card's rows are in one partition or split across several."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardsift.operators.history import HISTORY_INPUTS, with_card_history
from tests.support import assert_same_rows, make_df, get_physical_plan, settings

NOON = datetime(2026, 1, 12, 12)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
HISTORY_COLUMNS = (
    "txn_count_24h",
    "previous_id",
    "minutes_since_last_txn",
    "earlier_txns",
    "card_avg",
    "amount_vs_card_avg",
)


def payments(timestamps, card_id="C1", amounts=(10.0, 25.5, -4.0, None)):
    return [
        {
            "transaction_id": f"{card_id}-{n}",
            "card_id": card_id,
            "transaction_ts": ts,
            "amount": amounts[n % len(amounts)],
        }
        for n, ts in enumerate(timestamps)
    ]


def compute_card_history(spark, rows, **options):
    events_df = make_df(spark, rows, "auth_events").select(*HISTORY_INPUTS)
    return with_card_history(events_df, **options).select(
        "transaction_id", *HISTORY_COLUMNS
    )


def compute_expected_history(rows):
    events = [
        tuple(row[name] for name in HISTORY_INPUTS)
        for row in {r["transaction_id"]: r for r in rows}.values()
    ]
    for txn_id, card_id, txn_ts, amount in events:
        if card_id is None or txn_ts is None:
            yield txn_id, None, None, None, 0, None, None
            continue
        card_events = [
            (ts, other_id, amt)
            for other_id, other_card_id, ts, amt in events
            if other_card_id == card_id and ts is not None
        ]
        count_24h = sum(txn_ts - DAY <= ts <= txn_ts for ts, _, _ in card_events)
        previous = max(
            (
                (ts, other_id)
                for ts, other_id, _ in card_events
                if (ts, other_id) < (txn_ts, txn_id)
            ),
            default=None,
        )
        gap_minutes = (
            (txn_ts - previous[0]) / timedelta(minutes=1) if previous else None
        )
        prior_amounts = [
            amt
            for ts, _, amt in card_events
            if ts < txn_ts and amt is not None and amt > 0
        ]
        card_avg = sum(prior_amounts) / len(prior_amounts) if prior_amounts else None
        amount_ratio = amount / card_avg if card_avg and amount is not None else None
        yield txn_id, count_24h, previous and previous[1], gap_minutes, len(
            prior_amounts
        ), card_avg, amount_ratio


def test_24h_window_bounds_are_inclusive(spark):
    rows = payments(
        [NOON - DAY - MICROSECOND, NOON - DAY, NOON, NOON, NOON + MICROSECOND],
        amounts=[10.0, 20.0, 60.0, 30.0, 15.0],
    )
    assert_same_rows(
        compute_card_history(spark, rows).select(
            "transaction_id", "txn_count_24h", "previous_id", "earlier_txns", "card_avg"
        ),
        [
            ("C1-0", 1, None, 0, None),
            ("C1-1", 2, "C1-0", 1, 10.0),
            ("C1-2", 3, "C1-1", 2, 15.0),
            ("C1-3", 3, "C1-2", 2, 15.0),
            ("C1-4", 3, "C1-3", 4, 30.0),
        ],
    )


@pytest.mark.parametrize("busy_rows", [1, 100, 1_000_000])
def test_history_matches_brute_force_for_any_skew_threshold(spark, awkward, busy_rows):
    rows = awkward["auth_events"]
    assert_same_rows(
        compute_card_history(spark, rows, busy_rows=busy_rows),
        compute_expected_history(rows),
    )


TIMESTAMP_GENERATORS = {
    "spread over days": lambda rng: NOON + timedelta(minutes=rng.randrange(6000)),
    "around midnight": lambda rng: datetime(2026, 1, 12)
    + rng.randrange(4) * DAY
    + rng.randrange(-30, 30) * MICROSECOND,
    "inside one second": lambda rng: NOON + rng.randrange(10**6) * MICROSECOND,
    "at one instant": lambda rng: NOON,
    "at one time of day": lambda rng: NOON
    + rng.randrange(4) * DAY
    + rng.choice([-1, 1] + [0] * 8) * MICROSECOND,
    "before 1970": lambda rng: datetime(1969, 12, 30)
    + timedelta(minutes=rng.randrange(6000)),
}


@pytest.mark.parametrize("spell", TIMESTAMP_GENERATORS)
def test_skewed_card_history_is_exact_and_split_across_partitions(spark, spell):
    rng = random.Random(5)
    rows = payments([TIMESTAMP_GENERATORS[spell](rng) for _ in range(900)])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = (
            compute_card_history(spark, rows + rows[:50], busy_rows=200)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_same_rows([row[:-1] for row in result], compute_expected_history(rows))
    partition_ids = [row.task for row in result]
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 3


def test_heavily_repeated_transaction_is_deduplicated(spark):
    rows = payments([NOON, NOON + MICROSECOND])
    assert_same_rows(
        compute_card_history(spark, rows[:1] * 500 + rows, busy_rows=100),
        compute_expected_history(rows),
    )


def test_non_skewed_cards_are_shuffled_once(spark):
    plan = get_physical_plan(compute_card_history(spark, payments([NOON, NOON + DAY])))
    assert plan.count("Exchange hashpartitioning(card_id") == 1
