"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from cardsift.jobs import JOBS
from cardsift.operators import summaries
from cardsift.operators.cleaning import deduplicate_by_id
from cardsift.operators.tallies import to_measures
from cardsift.sources.tables import read_table
from tests.support import get_physical_plan

SCANNED_COLUMNS = {
    "riskiest_merchants": ["merchant_id", "is_fraud"],
    "night_vs_day": ["transaction_ts", "is_fraud"],
    "overall_fraud_kpis": ["amount", "is_fraud"],
    "card_risk_distribution": ["card_id", "is_fraud"],
    "approx_distinct_cards": ["transaction_ts", "card_id", "is_fraud"],
    "international_velocity_lift": ["txn_count_24h", "is_international", "is_fraud"],
    "score_calibration": ["model", "p", "is_fraud"],
}


@pytest.fixture(scope="module")
def transactions(spark, small_dir):
    return read_table(spark, small_dir, "card_txns")


@pytest.fixture(scope="module")
def plan(spark, small_dir):
    return lambda name: get_physical_plan(JOBS[name](spark, small_dir))


@pytest.mark.parametrize("name", SCANNED_COLUMNS)
def test_report_uses_single_scan_with_column_pruning(plan, name):
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan(name))
    assert re.findall(r"(\w+):", read_schema) == SCANNED_COLUMNS[name]


@pytest.mark.parametrize(
    "name", ["segment_share_and_lift", "report_findings", "train_test_drift"]
)
def test_multiple_dimensions_share_one_scan(plan, name):
    assert plan(name).count("FileScan") == 1


def test_top_merchants_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan("riskiest_merchants")


def test_class_sample_pushes_down_timestamp_filter(plan):
    assert "LessThanOrEqual(transaction_ts" in plan("class_sample")


@pytest.mark.parametrize("name", ["rule_risk_score", "logistic_regression_scores"])
def test_linear_scoring_avoids_shuffles_and_udfs(plan, name):
    assert not re.search("Exchange|UDF|Python", plan(name))


def test_region_summary_aggregates_by_state_before_broadcast_join(transactions):
    join_subplan = get_physical_plan(
        summaries.by_region(to_measures(transactions))
    ).partition("BroadcastHashJoin")[2]
    assert "HashAggregate(keys=[customer_state" in join_subplan


def test_deduplication_applies_partial_window_group_limit_before_shuffle(transactions):
    pre_shuffle_plan = get_physical_plan(deduplicate_by_id(transactions)).partition(
        "Exchange"
    )[2]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_export_is_sorted_once(spark, small_dir, monkeypatch):
    df_class, calls = type(spark.range(0)), []
    original_repartition = df_class.repartitionByRange
    monkeypatch.setattr(
        df_class,
        "repartitionByRange",
        lambda *args: calls.append(1) or original_repartition(*args),
    )
    assert (
        "rangepartitioning"
        not in get_physical_plan(JOBS["time_ordered_export"](spark, small_dir))
        and len(calls) == 1
    )


def test_exact_auc_shuffles_by_band_once(plan):
    exchanges = re.findall(
        r"Exchange hashpartitioning\(([^)]*)\)", plan("score_auc_exact")
    )
    assert [re.findall(r"(\w+)#", keys) for keys in exchanges if "band" in keys] == [
        ["model", "band"]
    ]
