"""Tests that compare job output with hand-calculated values to catch bugs shared by a job and its SQL definition.

The inputs cover ties, nulls and division by zero. All rows and malformed lines are synthetic test data.
"""

from datetime import date, datetime, timedelta
from math import exp, log

import pytest

from cardsift.jobs import JOBS
from cardsift.schemas import CARD_PROFILE, LABEL_EVENT
from tests.support import (
    HEADER,
    make_csv_line,
    make_file_lines,
    run_in_parallel,
    make_txn,
    write_tables,
)


def make_timestamp(day, hour=12):
    return datetime(2025, 3, day, hour)


def make_txns(count, frauds, **overrides):
    return [
        make_txn(**overrides, is_fraud=int(index < frauds)) for index in range(count)
    ]


def scores(model, *rows):
    return [
        dict(zip(("transaction_id", "p", "is_fraud", "amount"), row), model=model)
        for row in rows
    ]


def make_card_profiles(*rows):
    return [dict(zip(CARD_PROFILE.names, row)) for row in rows]


def label_events(*rows):
    return [
        dict(zip(LABEL_EVENT.names, (event_id, *row)))
        for event_id, row in enumerate(rows)
    ]


def sigmoid(z):
    return 1 / (1 + exp(-z))


OCTOBER_NIGHT = datetime(2025, 10, 1, 23)
HIGH_RISK_FIELDS = dict(
    merchant_category="Jewelry",
    channel="Online",
    card_present=0,
    is_international=1,
    txn_count_24h=5,
)
NEXT_YEAR_FIELDS = dict(
    card_id="C3",
    merchant_id="M3",
    merchant_category="Fuel",
    transaction_ts=datetime(2026, 3, 1, 12),
)
# 500 rows, including 40 fraudulent transactions totalling 180,300 rupees.
FULL_YEAR_TABLES = {
    "card_txns": [
        *make_txns(300, 3),
        *make_txns(
            150,
            30,
            **HIGH_RISK_FIELDS,
            card_id="C2",
            merchant_id="M2",
            transaction_ts=OCTOBER_NIGHT,
            amount=6000.0,
        ),
        *make_txns(49, 7, **NEXT_YEAR_FIELDS, amount=None),
        {},
    ],
    "card_risk": make_card_profiles(
        ("C1", 9, 0, 5.0, 1, "LOW"),
        ("C2", 1, 2, 0.0, None, "high"),
        ("C9", 4, 1, None, 1, "HIGH"),
    ),
}
NO_FRAUD_TABLES = {"card_txns": [make_txn(amount=1.0), make_txn(amount=-1.0)]}
TIED_MERCHANT_TABLES = {
    "card_txns": [
        *(
            row
            for merchant in ("MC", None, "MA")
            for row in make_txns(150, 3, merchant_id=merchant)
        ),
        *make_txns(300, 6, merchant_id="MB"),
        *make_txns(149, 149, merchant_id="small"),
        *[make_txn(merchant_id="unlabelled", is_fraud=None)] * 150,
    ]
}
SMALL_TABLES = {
    "card_txns": [
        make_txn(transaction_id="T2", transaction_ts=make_timestamp(1)),
        make_txn(transaction_id="T2", transaction_ts=make_timestamp(1)),
        make_txn(
            transaction_id="T1", transaction_ts=make_timestamp(1), customer_age=86
        ),
        make_txn(
            transaction_id="T1",
            transaction_ts=make_timestamp(5),
            customer_age=18,
            channel="Online",
        ),
        make_txn(
            transaction_id=None,
            transaction_ts=None,
            customer_age=None,
            channel="pos",
            is_fraud=1,
        ),
        make_txn(
            transaction_id=None,
            transaction_ts=None,
            customer_age=17,
            channel=None,
            is_fraud=2,
        ),
    ]
}
INVALID_LABEL_LINE = make_csv_line(channel="ATM", customer_age=40.5, is_fraud=2)
MISSING_ID_LINE = make_csv_line(
    channel="Online", customer_age="N/A", transaction_id=None
)
RAW_LINE_TABLES = {
    "txn_lines": [
        *make_file_lines(
            "a.csv", [HEADER, make_csv_line(), make_csv_line(), " ", INVALID_LABEL_LINE]
        ),
        *make_file_lines("b.csv", [HEADER, make_csv_line(), HEADER, MISSING_ID_LINE]),
    ]
}
SCORE_LOG_TABLES = {
    "score_log": [
        *scores(
            "a",
            ("T1", 0.9, 1, 1000.0),
            ("T2", 0.5, 1, 500.0),
            ("T3", 0.5, 0, 9.0),
            ("T4", 0.1, 1, -5.0),
        ),
        *scores("a", ("T5", None, 1, 1.0), ("T6", 0.99, 2, 1.0)),
        *scores("b", ("T1", 1.0, 0, 7.0), ("T2", 1.0, 0, None)),
    ]
}
SCORECARD_TABLES = {
    "card_txns": [
        {"transaction_id": "blank"},
        make_txn(
            **HIGH_RISK_FIELDS,
            transaction_id="risky",
            transaction_ts=OCTOBER_NIGHT,
            is_fraud=1,
        )
        | {"amount": 1000.0, "distance_from_home_km": 900.0},
        make_txn(
            transaction_id="plain",
            transaction_ts=datetime(2025, 10, 1, 9),
            amount=0.0,
            distance_from_home_km=0.0,
        ),
    ]
}
EXPECTED_HIGH_RISK_SCORE = sigmoid(
    -8.3 + 0.9 + 0.9 + 0.45 * log(2) + 3 + 1.4 + 1.1 + 1.2
)
# T1 is labelled fraud on the 3rd and non-fraud on the 6th. T2 has conflicting labels on the 4th; the higher event ID wins.
LABELLED_TABLES = {
    "card_txns": [
        *[make_txn(transaction_id="T1", transaction_ts=make_timestamp(1), amount=0.01)]
        * 2,
        make_txn(
            transaction_id="T2",
            transaction_ts=make_timestamp(3),
            amount=None,
            txn_count_24h=7,
        ),
        make_txn(transaction_id="T3", transaction_ts=make_timestamp(5), amount=0.02),
        make_txn(transaction_id=None, transaction_ts=make_timestamp(5), amount=0.02),
        make_txn(transaction_id="T4", transaction_ts=make_timestamp(7)),
    ],
    "label_events": label_events(
        ("T1", make_timestamp(3), 1),
        ("T1", make_timestamp(6), 0),
        ("T2", make_timestamp(4), 0),
        ("T2", make_timestamp(4), 1),
        ("T3", make_timestamp(2), 0),
        ("T4", make_timestamp(8), 2),
        ("T9", make_timestamp(9), 1),
        (None, make_timestamp(1), 1),
    ),
}
AUTH_EVENT_TABLES = {
    "auth_events": [
        make_txn(
            transaction_id=f"E{delay}",
            received_ts=make_timestamp(2),
            transaction_ts=delay and make_timestamp(2) - timedelta(seconds=delay),
        )
        for delay in (3600, 3600, 3601, -1, None)
    ]
}
CORRECTION_TABLES = {
    "card_txns": [make_txn(), make_txn(), make_txn(transaction_id="T2", is_fraud=1)],
    "txn_corrections": [
        make_txn(
            correction_id=correction_id,
            corrected_ts=make_timestamp(9),
            transaction_ts=OCTOBER_NIGHT,
            amount=amount,
            is_fraud=1,
        )
        for correction_id, amount in enumerate([1.0, 7.5])
    ],
}

# Each example is (job name, input tables, columns to select with an optional " | <filter>" suffix, expected rows).
EXAMPLES = [
    (
        "overall_fraud_kpis",
        FULL_YEAR_TABLES,
        "*",
        [(500, 40, 8.0, 180_300.0, 2066.67, 4507.5, 4507.5 / 2066.67)],
    ),
    ("overall_fraud_kpis", NO_FRAUD_TABLES, "*", [(2, 0, 0.0, 0.0, 0.0, None, None)]),
    (
        "international_velocity_lift",
        FULL_YEAR_TABLES,
        "*",
        [
            (0, "NORMAL", 349, 10, 2.865, 125 / 349, 1.0),
            (1, "HIGH_VELOCITY", 150, 30, 20.0, 2.5, 6.98),
            (None, "NORMAL", 1, None, None, None, None),
        ],
    ),
    (
        "international_velocity_lift",
        NO_FRAUD_TABLES,
        "lift times_baseline",
        [(None, None)],
    ),
    (
        "riskiest_merchants",
        TIED_MERCHANT_TABLES,
        "merchant_rank merchant_id fraud_pct",
        [
            (1, "MB", 2.0),
            (2, "MA", 2.0),
            (3, "MC", 2.0),
            (4, None, 2.0),
            (5, "unlabelled", None),
        ],
    ),
    (
        "merchant_watchlist",
        FULL_YEAR_TABLES,
        "*",
        [("M2", 150, 30, 20.0, 14.38399, 4000 / 499)],
    ),
    (
        "segment_share_and_lift",
        FULL_YEAR_TABLES,
        "segment txn_share_pct fraud_share_pct amount_share_pct lift | dimension = 'txn_month'",
        [
            ("3", 69.8, 25.0, 100 / 601, 25 / 69.8),
            ("10", 30.0, 75.0, 60_000 / 601, 2.5),
            (None, 0.2, 0.0, 0.0, 0.0),
        ],
    ),
    (
        "segment_share_and_lift",
        NO_FRAUD_TABLES,
        "txn_share_pct amount_share_pct lift",
        [(100.0, None, None)] * 7,
    ),
    (
        "top_categories_pooled_share",
        FULL_YEAR_TABLES,
        "*",
        [
            (1, "Jewelry", 30.0, 75.0, 60_000 / 601),
            (2, "Fuel", 39.8, 92.5, 60_000 / 601),
            (3, "Grocery", 99.8, 100.0, 100.0),
        ],
    ),
    (
        "calendar_month_stability",
        FULL_YEAR_TABLES,
        "month_start fraud_pct min_fraud_pct max_fraud_pct",
        [
            (date(2025, 3, 1), 1.0, 1.0, 20.0),
            (date(2025, 10, 1), 20.0, 1.0, 20.0),
            (date(2026, 3, 1), 14.286, 1.0, 20.0),
        ],
    ),
    (
        "report_findings",
        FULL_YEAR_TABLES,
        "segment txns fraud_pct lift",
        [
            (segment, 150, 20.0, 2.5)
            for segment in ("Jewelry", "Online/0", "night", "1/HIGH_VELOCITY")
        ],
    ),
    ("report_findings", NO_FRAUD_TABLES, "*", []),
    (
        "action_rule_backtest",
        FULL_YEAR_TABLES,
        "flagged caught_amount precision_pct recall_pct",
        [(150, 1.8e5, 20.0, 75.0)] * 5,
    ),
    (
        "action_rule_backtest",
        NO_FRAUD_TABLES,
        "flagged caught_amount precision_pct recall_pct",
        [(0, 0.0, None, None)] * 5,
    ),
    (
        "class_sample",
        SMALL_TABLES,
        "is_fraud rank_in_class transaction_id",
        [(0, 1, "T1"), (0, 2, "T2"), (0, 3, "T2"), (1, 1, None)],
    ),
    (
        "duplicate_id_report",
        SMALL_TABLES,
        "*",
        [
            ("T1", 2, 2, make_timestamp(1), make_timestamp(5)),
            ("T2", 2, 1, make_timestamp(1), make_timestamp(1)),
            (None, 2, 2, None, None),
        ],
    ),
    (
        "dictionary_violations",
        SMALL_TABLES,
        "* | violations > 0",
        [("customer_age", 5, 2), ("channel", 5, 1), ("presence_matches_channel", 5, 1)],
    ),
    (
        "csv_schema_check",
        RAW_LINE_TABLES,
        "file_name inferred_type filled malformed | column_name = 'customer_age'",
        [("a.csv", "double", 3, 1), ("b.csv", "string", 2, 1)],
    ),
    (
        "channel_result_diff",
        RAW_LINE_TABLES,
        "*",
        [
            ("POS", 3, 0, 3, 0, "equal"),
            ("ATM", 1, 2, 1, 0, "different"),
            ("Online", 1, 0, None, None, "only_a"),
            ("channel", 1, None, None, None, "only_a"),
        ],
    ),
    (
        "redelivered_lines",
        RAW_LINE_TABLES,
        "*",
        [("a.csv", 3, 2, 1, 0), ("b.csv", 3, 2, 0, 1)],
    ),
    (
        "fraud_by_stored_risk_flag",
        FULL_YEAR_TABLES,
        "*",
        [
            (True, "LOW", 1, 300, 3, 1.0),
            (True, "high", 1, 150, 30, 20.0),
            (False, None, 1, 50, 7, 14.286),
        ],
    ),
    (
        "card_risk_migration",
        FULL_YEAR_TABLES,
        "*",
        [
            ("LOW", "HIGH", 1),
            ("high", "HIGH", 1),
            ("ABSENT", "HIGH", 1),
            ("HIGH", "ABSENT", 1),
        ],
    ),
    (
        "card_store_audit",
        FULL_YEAR_TABLES,
        "*",
        [
            ("all_cells_written", 3, 2),
            ("known_flag", 3, 1),
            ("flag_matches_frauds", 2, 1),
            ("frauds_within_txns", 3, 1),
            ("positive_average", 2, 1),
        ],
    ),
    (
        "train_test_drift",
        FULL_YEAR_TABLES,
        "buckets psi max_shift | feature = 'channel'",
        [(2, (151 / 152 - 1 / 351) * log(151 * 350), 151 / 152 - 1 / 351)],
    ),
    (
        "queue_size_for_recall",
        SCORE_LOG_TABLES,
        "* | target_pct IN (30, 40, 70)",
        [
            ("a", 30, 0.9, 1, 1, 25.0, 100.0),
            ("a", 40, 0.5, 3, 2, 75.0, 200 / 3),
            ("a", 70, 0.1, 4, 3, 100.0, 75.0),
        ],
    ),
    (
        "review_cost_curve",
        SCORE_LOG_TABLES,
        "queue_pct threshold net_saving best_threshold best_flagged | model = 'a' AND queue_pct IN (24, 25, 74, 75)",
        [
            (24, 0.9, 750.0, 0.9, 1),
            (25, 0.5, 750.0, 0.9, 1),
            (74, 0.5, 750.0, 0.9, 1),
            (75, 0.1, 500.0, 0.9, 1),
        ],
    ),
    (
        "review_cost_curve",
        SCORE_LOG_TABLES,
        "net_saving best_threshold best_net_saving | model = 'b'",
        [(-500.0, None, 0.0)] * 100,
    ),
    (
        "score_calibration",
        SCORE_LOG_TABLES,
        "* | scored = 2",
        [("a", 5, 2, 1, 50.0, 50.0, 0.25), ("b", 9, 2, 0, 100.0, 0.0, 1.0)],
    ),
    (
        "model_queue_overlap",
        SCORE_LOG_TABLES,
        "*",
        [("a+b", 2, 1, 1, 100.0), ("b", 1, 1, 0, 0.0)],
    ),
    (
        "rule_risk_score",
        SCORECARD_TABLES,
        "*",
        [
            ("blank", sigmoid(-8.3)),
            ("risky", EXPECTED_HIGH_RISK_SCORE),
            ("plain", sigmoid(-8.9)),
        ],
    ),
    (
        "rule_score_backtest",
        SCORECARD_TABLES,
        "*",
        [
            (pct, EXPECTED_HIGH_RISK_SCORE, 1, 1, 100.0, 100.0, 2.0, 100.0)
            for pct in (1, 5)
        ],
    ),
    (
        "rule_score_reasons",
        SCORECARD_TABLES,
        "*",
        [
            ("risky", "distance", 3.0, "international", 1.4, "category", 1.2),
            ("blank", *[None] * 6),
            ("plain", *[None] * 6),
        ],
    ),
    (
        "feed_delivery_report",
        AUTH_EVENT_TABLES,
        "*",
        [(date(2025, 3, 2), 4, 1, 1, 1, 1, 1, 3601.0)],
    ),
    (
        "correction_impact",
        CORRECTION_TABLES,
        "*",
        [(3, 3, 1, 100.0, 1, 1, 100.0, 2, 0), (10, 0, 0, 0.0, 1, 1, 7.5, 0, 1)],
    ),
    (
        "label_delay_report",
        LABELLED_TABLES,
        "*",
        [
            (0, 0, 1, 50.0, 1),
            (0, 5, 1, 100.0, 1),
            (1, 1, 1, 100.0, 1),
            (None, None, 1, None, 1),
        ],
    ),
    (
        "card_profile_as_of",
        LABELLED_TABLES,
        "transaction_id txns fraud_txns avg_amount max_txn_24h risk_flag",
        [
            *[("T1", 0, 0, None, None, "LOW")] * 2,
            ("T2", 2, 0, 0.01, 1, "LOW"),
            ("T3", 3, 3, 0.01, 7, "HIGH"),
            (None, 3, 3, 0.01, 7, "HIGH"),
            ("T4", 5, 1, 0.02, 7, "MEDIUM"),
        ],
    ),
    (
        "stream_label_matching",
        LABELLED_TABLES,
        "transaction_id label status",
        [
            *[("T1", 0, "labelled")] * 2,
            ("T2", 1, "labelled"),
            ("T3", 0, "labelled"),
            ("T4", None, "waiting"),
            (None, None, "waiting"),
            ("T9", 1, "orphan"),
        ],
    ),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_example(index):
        job_name, tables, query_spec, _ = EXAMPLES[index]
        columns, _, condition = query_spec.partition(" | ")
        result_df = JOBS[job_name](spark, write_tables(root / str(index), **tables))
        return result_df.filter(condition or "true").select(*columns.split()).collect()

    return run_in_parallel(run_example, range(len(EXAMPLES)))


@pytest.mark.parametrize(
    "number", range(len(EXAMPLES)), ids=[example[0] for example in EXAMPLES]
)
def test_job_matches_hand_calculated_values(results, number):
    def get_non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual_and_expected = results[number].result(), EXAMPLES[number][3]
    actual, expected = (
        sorted(map(tuple, rows), key=get_non_float_sort_key)
        for rows in actual_and_expected
    )
    assert actual == [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
