"""Tests that a compromised merchant is detected and background fraud causes no false positives."""

import random
from datetime import datetime, timedelta
from math import comb, log10

from pyspark.sql import functions as F

from cardsift.functions.confidence import binomial_tail_neg_log10
from cardsift.operators.compromise import merchant_exposure
from cardsift.session import local_frame
from tests.support import make_df, make_txn


def test_binomial_tail_neg_log10_is_tight_lower_bound(spark):
    cases = [
        (successes, trials, rate)
        for trials in (20, 200)
        for rate in (0.001, 0.02)
        for successes in (10, 15, 20)
    ]
    df = local_frame(
        spark,
        [*cases, (0, 20, 0.0), (1, 50, 0.02), (20, 20, 1.0)],
        "k long, n long, rate double",
    )
    estimates = [
        row[0]
        for row in df.select(
            binomial_tail_neg_log10(F.col("k"), F.col("n"), F.col("rate"))
        ).collect()
    ]
    for (successes, n, rate), estimate in zip(cases, estimates):
        exact = -log10(
            sum(
                comb(n, k) * rate**k * (1 - rate) ** (n - k)
                for k in range(successes, n + 1)
            )
        )
        assert exact - 0.03 <= estimate <= exact + 1e-9
    assert estimates[-3:] == [0, 0, 0]


def test_flags_only_compromised_merchant(spark):
    def find_suspect_merchants(compromise_rate):
        rng, rows = random.Random(4), []
        for card in range(3000):
            visits = [
                (
                    f"M{rng.randrange(400)}",
                    datetime(2025, 1, 1) + timedelta(rng.randrange(90)),
                )
                for _ in range(6)
            ]
            rows += [
                make_txn(card_id=f"C{card}", merchant_id=merchant, transaction_ts=ts)
                for merchant, ts in visits
            ]
            fraud_times = [
                ts + timedelta(3)
                for merchant, ts in visits
                if merchant == "M7" and rng.random() < compromise_rate
            ]
            fraud_times += [datetime(2025, 1, 1, 9) + timedelta(rng.randrange(120))] * (
                rng.random() < 0.08
            )
            rows += [
                make_txn(card_id=f"C{card}", transaction_ts=ts, is_fraud=1)
                for ts in fraud_times
            ]
        return [
            row.merchant_id
            for row in merchant_exposure(make_df(spark, rows))
            .filter("is_suspect")
            .collect()
        ]

    assert (find_suspect_merchants(0), find_suspect_merchants(0.3)) == ([], ["M7"])
