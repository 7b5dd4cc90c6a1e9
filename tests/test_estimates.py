"""Check that sketch-based jobs match brute-force results within their documented error bounds."""

import random
from collections import defaultdict

import pytest

from cardsift.operators.monitoring import SPREAD_FEATURES
from cardsift.operators.ranking import approximate_auc
from cardsift.plans.reports.findings import (
    approx_distinct_cards,
    approx_signal_quantiles,
)
from cardsift.plans.scoring.logged import approx_monthly_auc, approx_queue_thresholds
from tests.measures import auc_pr, auc_roc, is_near_quantile
from tests.support import make_df, get_physical_plan, read_table_rows


def group_rows_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def month_of(row):
    return row["transaction_ts"].date().replace(day=1)


def get_labelled_scores(tables):
    return [
        row
        for row in read_table_rows(tables, "score_log")
        if row["p"] is not None and row["is_fraud"] in (0, 1)
    ]


def test_distinct_card_estimates(spark, tables):
    rows = [
        row
        for row in read_table_rows(tables, "card_txns")
        if None not in (row["card_id"], row["transaction_ts"])
    ]
    rows_by_month = group_rows_by(rows, month_of)
    estimates = sorted(approx_distinct_cards(spark, tables).collect())
    assert [estimate.month_start for estimate in estimates] == sorted(rows_by_month)

    seen = set()
    for estimate in estimates:
        month_rows = rows_by_month[estimate.month_start]
        active = {row["card_id"] for row in month_rows}
        defrauded = {row["card_id"] for row in month_rows if row["is_fraud"] == 1}
        seen |= active
        assert estimate.txns == len(month_rows)
        for name, cards in {
            "active_cards": active,
            "defrauded_cards": defrauded,
            "cards_to_date": seen,
        }.items():
            assert estimate[name] == (
                pytest.approx(len(cards), rel=0.05, abs=2) if cards else 0
            )


def test_signal_quantiles(spark, tables):
    rows_by_label = group_rows_by(
        read_table_rows(tables, "card_txns"), lambda row: row["is_fraud"]
    )
    values = {
        (feature, label): [
            row[feature] for row in rows_by_label[label] if row[feature] is not None
        ]
        for feature in SPREAD_FEATURES
        for label in (0, 1)
    }
    quantiles = approx_signal_quantiles(spark, tables).collect()
    expected_keys = [
        (*key, pct) for key in values if values[key] for pct in (50, 95, 99)
    ]
    assert sorted(row[:3] for row in quantiles) == sorted(expected_keys)
    for row in quantiles:
        non_null_values = values[row.feature, row.is_fraud]
        assert row.value_count == len(non_null_values)
        assert is_near_quantile(row.quantile_value, non_null_values, row.quantile_pct)


def test_queue_thresholds_are_within_tolerance_and_counts_are_exact(spark, tables):
    rows_by_model = group_rows_by(get_labelled_scores(tables), lambda row: row["model"])
    queues = approx_queue_thresholds(spark, tables).collect()
    assert sorted(queue[:2] for queue in queues) == sorted(
        (model, pct) for model in rows_by_model for pct in (1, 5)
    )
    for queue in queues:
        rows = rows_by_model[queue.model]
        labels = [row["is_fraud"] for row in rows if row["p"] >= queue.threshold]
        assert is_near_quantile(
            queue.threshold, [row["p"] for row in rows], 100 - queue.queue_pct
        )
        assert (queue.scored, queue.flagged, queue.caught_fraud) == (
            len(rows),
            len(labels),
            sum(labels),
        )


def test_monthly_auc(spark, tables):
    timestamped_rows = [
        row for row in get_labelled_scores(tables) if row["transaction_ts"]
    ]
    rows_by_model_month = group_rows_by(
        timestamped_rows, lambda row: (row["model"], month_of(row))
    )
    estimates = approx_monthly_auc(spark, tables).collect()
    assert sorted(estimate[:2] for estimate in estimates) == sorted(rows_by_model_month)
    for estimate in estimates:
        scored = [
            (row["p"], row["is_fraud"])
            for row in rows_by_model_month[estimate.model, estimate.month_start]
        ]
        assert (estimate.scored, estimate.frauds) == (
            len(scored),
            sum(label for _, label in scored),
        )
        assert estimate.auc_roc == pytest.approx(auc_roc(scored), abs=0.005)
        assert estimate.auc_pr == pytest.approx(auc_pr(scored), abs=0.02)


@pytest.mark.parametrize(("spread", "falls_back"), [(0.5, False), (1e-9, True)])
def test_auc_falls_back_to_sort_only_when_scores_share_one_bin(
    spark, spread, falls_back
):
    rng = random.Random(4)
    risks = [rng.random() for _ in range(2000)]
    scored = [(0.4 + risk * spread, int(rng.random() < risk**3)) for risk in risks]
    rows = [{"model": "m", "p": p, "is_fraud": label} for p, label in scored]
    estimates_df = approximate_auc(make_df(spark, rows, "score_log"), ["model"])
    assert ("Sort" in get_physical_plan(estimates_df)) == falls_back
    assert estimates_df.first().auc_roc == pytest.approx(auc_roc(scored), abs=0.005)
