"""Tests for report output files: sort order, layout, overwrite behaviour and reconciliation."""

import json
from datetime import date, datetime

import pytest

from cardsift.jobs import JOBS
from cardsift.operators.summaries import build_all_summaries
from cardsift.plans.ingest.copies import processed_copy_write, time_ordered_export
from cardsift.plans.quality.reconciliation import reconcile, reconcile_results
from cardsift.plans.reports.sql_suite import (
    STANDARD_QUERIES,
    run_standard_queries,
    sql_suite_job,
)
from cardsift.plans.scoring.logged import publish_daily_queues
from cardsift.schemas import TRANSACTION
from cardsift.session import local_frame
from cardsift.sources.delimited import read_transactions
from cardsift.sources.sinks import publish, write_csv
from cardsift.sources.tables import read_table
from tests.awkward import EDGE_CASE_STRINGS, CSV_UNSAFE_STRINGS
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    make_df,
    get_physical_plan,
    run_in_parallel,
    make_txn,
    write_tables,
)


def riskiest_first(row):
    return -float(row["fraud_pct"] or "-inf")


SUMMARY_ORDER = {
    "category_summary": riskiest_first,
    "channel_summary": riskiest_first,
    "state_summary": riskiest_first,
    "region_summary": riskiest_first,
    "amount_band_summary": lambda row: row["amount_band"],
    "age_summary": lambda row: row["age_group"],
    "hour_summary": lambda row: int(row["txn_hour"] or -1),
    "month_summary": lambda row: int(row["txn_month"] or -1),
    "daily_trend": lambda row: row["txn_date"],
    "channel_category_rank": lambda row: row["channel"],
}


@pytest.fixture(scope="module")
def published(spark, small_dir, data_dir, tmp_path_factory):
    """Publish each summary twice to the same directory, using different input tables."""
    output_dir = tmp_path_factory.mktemp("summaries")

    def publish_twice(name):
        JOBS[name](spark, data_dir, str(output_dir))
        return JOBS[name](spark, small_dir, str(output_dir)).collect()

    return output_dir, run_in_parallel(publish_twice, SUMMARY_ORDER)


@pytest.mark.parametrize("name", SUMMARY_ORDER)
def test_summary_overwrites_output_with_single_sorted_csv(published, name):
    output_dir, futures = published
    csv_rows = read_csv_rows(output_dir / name)
    returned_rows = futures[name].result()
    assert len(list((output_dir / name).glob("*.csv"))) == 1
    assert (list(csv_rows[0]), len(csv_rows)) == (
        list(returned_rows[0].asDict()),
        len(returned_rows),
    )
    assert csv_rows == sorted(csv_rows, key=SUMMARY_ORDER[name])


def test_shared_scan_summaries_match_individual_jobs(spark, small_dir, published):
    _, futures = published
    summaries = build_all_summaries(read_table(spark, small_dir, "card_txns"))
    for name, future in run_in_parallel(
        lambda name: summaries[name].collect(), SUMMARY_ORDER
    ).items():
        assert_same_rows(future.result(), futures[name].result())


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = list(enumerate([None, *EDGE_CASE_STRINGS, *CSV_UNSAFE_STRINGS]))
    assert_same_rows(
        publish(local_frame(spark, rows, "n int, text string"), str(tmp_path / "out")),
        rows,
    )


def test_processed_copy_supports_partition_and_column_pruning(spark, small_dir):
    march_df = (
        processed_copy_write(spark, small_dir).filter("txn_month = 3").select("amount")
    )
    plan = get_physical_plan(march_df)
    assert (
        "= 3)]" in plan.partition("PartitionFilters")[2]
        and "ReadSchema: struct<amount:double>" in plan
    )


@pytest.fixture(scope="module")
def export(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("export")
    return (
        output_dir / "export",
        time_ordered_export(spark, small_dir, str(output_dir))
        .orderBy("row_no")
        .collect(),
    )


def test_export_files_sorted_by_name_match_row_number_order(spark, small_dir, export):
    export_dir, numbered_rows = export
    csv_rows = read_csv_rows(export_dir)
    assert (
        len(list(export_dir.glob("*.csv"))) > 1
        and list(csv_rows[0]) == TRANSACTION.names
    )
    written_keys = [(row["transaction_ts"], row["transaction_id"]) for row in csv_rows]
    assert written_keys == [
        (str(row.transaction_ts or ""), row.transaction_id or "")
        for row in numbered_rows
    ]
    source_df = read_table(spark, small_dir, "card_txns").replace("", None)
    assert_same_rows(read_transactions(spark, str(export_dir)), source_df)


def test_sql_suite_on_csv_matches_table_results_and_writes_sorted_files(
    spark, small_dir, export, tmp_path
):
    csv_result_df = run_standard_queries(spark, str(export[0]), str(tmp_path))
    has_no_text_key = "query_name NOT IN ('Q2', 'Q3', 'Q8')"
    assert_same_rows(
        csv_result_df.filter(has_no_text_key),
        sql_suite_job(spark, small_dir).filter(has_no_text_key),
    )
    query_to_summary = {
        "Q4": "hour_summary",
        "Q5": "amount_band_summary",
        "Q6": "month_summary",
    }
    for name in STANDARD_QUERIES:
        rows = read_csv_rows(tmp_path / name)
        assert rows and rows == sorted(
            rows, key=SUMMARY_ORDER.get(query_to_summary.get(name), riskiest_first)
        )


def test_daily_queues_overwrite_only_matching_date_partitions(spark, tmp_path):
    def publish_queues(*day_id_pairs):
        score_fields = {"model": "m", "p": 0.5}
        rows = [
            make_txn(
                transaction_id=txn_id,
                transaction_ts=datetime(2024, 10, day),
                **score_fields
            )
            for day, txn_id in day_id_pairs
        ]
        return publish_daily_queues(make_df(spark, rows, "score_log"), str(tmp_path))

    publish_queues((1, "T1"), (2, "T2"))
    queues_df = publish_queues((2, "T3")).select("txn_date", "transaction_id")
    assert_same_rows(queues_df, [(date(2024, 10, 1), "T1"), (date(2024, 10, 2), "T3")])


def test_reconciliation_passes_valid_results_and_detects_mismatch(spark, tmp_path):
    rows = [
        make_txn(),
        make_txn(channel="ATM", is_fraud=1),
        make_txn(channel=None, transaction_ts=datetime(2025, 11, 1)),
    ]
    data_dir = write_tables(tmp_path / "data", card_txns=rows)
    results_dir = tmp_path / "results"

    def read_status():
        return json.loads((results_dir / "reconciliation.json").read_text())

    assert [
        row.ok for row in reconcile_results(spark, data_dir, str(results_dir)).collect()
    ] == [True] * 9
    assert read_status() == {"status": "passed", "failed_checks": []}
    recount_rows = read_csv_rows(
        results_dir / "channel_recount",
        ["channel", "txns", "fraud_txns", "fraud_amount"],
    )
    assert [(row["channel"], row["fraud_amount"]) for row in recount_rows] == [
        ("ATM", "100.0"),
        ("", ""),
        ("POS", ""),
    ]

    incorrect_summary_rows = [("POS", 1, 1), ("ATM", 1, 0), (None, 1, 0)]
    schema = "channel string, txns long, fraud_txns long"
    write_csv(
        local_frame(spark, incorrect_summary_rows, schema),
        str(results_dir / "channel_summary"),
    )
    assert reconcile(make_df(spark, rows), str(results_dir)).count() == 9
    assert read_status() == {"status": "failed", "failed_checks": ["V6", "V9"]}
