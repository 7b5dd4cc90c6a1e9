"""Tests for point-in-time correctness: no future data leaks into card profiles, models or multi-year splits."""

from datetime import datetime

import pytest

from cardsift.definitions import get_sql_definition
from cardsift.jobs import JOBS
from cardsift.models.features import held_out_rows, training_rows
from cardsift.operators.labels import build_profiles_as_of
from cardsift.plans.scoring.delayed_labels import (
    TRAINING_CUTOFF,
    as_of_training_job,
    train_as_of,
)
from cardsift.sources.tables import read_table
from tests.measures import auc_roc
from tests.support import assert_matches_sql, assert_same_rows, make_df, make_txn


def test_as_of_profiles_match_sql_when_skewed_keys_are_split(spark, awkward_dir):
    inputs = (
        read_table(spark, awkward_dir, name) for name in ("card_txns", "label_events")
    )
    assert_matches_sql(
        build_profiles_as_of(*inputs, busy_rows=20),
        get_sql_definition(JOBS["card_profile_as_of"]),
        awkward_dir,
    )


def test_time_split_keeps_training_rows_before_test_rows(spark):
    months = [
        datetime(year, month, 1) for year in (2025, 2026) for month in range(1, 13)
    ]
    df = make_df(spark, [make_txn(transaction_ts=ts) for ts in [*months, None]])
    splits = training_rows(df, months[17]), held_out_rows(df, months[17])
    train_timestamps, test_timestamps = (
        [row.transaction_ts for row in split_df.collect()] for split_df in splits
    )
    assert (sorted(train_timestamps), sorted(test_timestamps)) == (
        months[:17],
        months[17:],
    )


def test_training_uses_only_labels_known_before_cutoff(spark, awkward):
    events = sorted(
        awkward["label_events"],
        key=lambda event: (event["labelled_ts"], event["label_id"]),
    )
    eligible_events = [
        event
        for event in events
        if event["is_fraud"] in (0, 1) and event["labelled_ts"] < TRAINING_CUTOFF
    ]
    known_labels = {
        event["transaction_id"]: event["is_fraud"] for event in eligible_events
    }
    known_labels.pop(None)

    def build_expected_row(row):
        label = known_labels.get(row["transaction_id"])
        split_and_label = ("unlabelled" if label is None else "train", label)
        is_test = row["transaction_ts"] >= TRAINING_CUTOFF
        return (
            row["transaction_id"],
            row["transaction_ts"],
            *(("test", row["is_fraud"]) if is_test else split_and_label),
        )

    def run_training(rows):
        return train_as_of(
            make_df(spark, rows),
            make_df(spark, events, "label_events"),
            TRAINING_CUTOFF,
        ).collect()

    result = run_training(awkward["card_txns"])
    masked_result = run_training(
        [row | {"is_fraud": None} for row in awkward["card_txns"]]
    )
    timestamped_txns = [row for row in awkward["card_txns"] if row["transaction_ts"]]
    assert_same_rows(
        [row[:4] for row in result], map(build_expected_row, timestamped_txns)
    )
    assert sorted(row.p or -1 for row in result) == pytest.approx(
        sorted(row.p or -1 for row in masked_result), abs=1e-6
    )


def test_as_of_model_meets_auc_threshold_on_test_split(spark, data_dir):
    test_df = as_of_training_job(spark, data_dir).filter(
        "split_name = 'test' AND label IN (0, 1)"
    )
    assert auc_roc(test_df.select("p", "label").collect()) >= 0.7
