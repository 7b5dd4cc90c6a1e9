"""End-to-end tests for the CLI workflows described in the README."""

import json
from datetime import datetime

import pytest

from cardsift.cli import main
from cardsift.jobs import JOBS
from cardsift.operators.quality import dictionary_rules, count_rule_violations
from cardsift.sources.delimited import read_transactions
from cardsift.sources.sample_data import sample_transactions
from tests.support import (
    PROFILE_HEADER,
    assert_same_rows,
    read_csv_rows,
    make_txn,
    write_files,
    write_rows,
)

ROWS = 3000


def cardsift(*args):
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    sample_dir = tmp_path_factory.mktemp("cli")
    assert cardsift("sample", sample_dir, "--rows", ROWS) == 0
    return sample_dir / "transactions"


@pytest.fixture
def feed(tmp_path):
    rows = [
        make_txn(transaction_id=f"T{i % 3}", received_ts=datetime(2025, 3, 4, 12, 1))
        for i in range(4)
    ]
    write_rows(tmp_path / "feed" / "0.parquet", "auth_events", rows)
    return tmp_path / "feed"


@pytest.fixture
def store(spark, tmp_path):
    csv_dir = write_files(
        tmp_path / "profiles",
        {"p.csv": [PROFILE_HEADER, "C1,4,2,10.0,3,HIGH", "C2,1,0,5.0,1,LOW"]},
    )
    assert (
        cardsift("store-load", csv_dir, tmp_path / "store", tmp_path / "rejected") == 0
    )
    return tmp_path / "store"


def test_sample_data_is_deterministic_and_passes_data_dictionary_rules(spark, delivery):
    sample_df = read_transactions(spark, str(delivery))
    assert_same_rows(sample_df, sample_transactions(spark, ROWS))
    assert {
        row[1:]
        for row in count_rule_violations(sample_df, dictionary_rules()).collect()
    } == {(ROWS, 0)}


def test_land_analyze_and_reconcile_end_to_end(delivery, tmp_path, capsys):
    results_dir = tmp_path / "results"
    assert cardsift("land", delivery, tmp_path, "--analyze") == 0
    assert json.loads((results_dir / "metrics.json").read_text())["records"] == ROWS
    for command in ("questions", "recount", "reconcile"):
        assert cardsift(command, delivery, results_dir) == 0

    single_file = next(delivery.glob("*.csv"))
    assert cardsift("reconcile", single_file, results_dir) == 1
    assert "V1, that the SQL total counts every row" in capsys.readouterr().err


def test_analyze_splits_at_cutoff_and_writes_loadable_profiles(
    delivery, tmp_path, capsys
):
    options = ["--test-from", "2025-07-15", "--max-tree-rows", 500, "--few-files"]
    assert cardsift("analyze", delivery, tmp_path, *options) == 0
    metrics = json.loads((tmp_path / "results" / "metrics.json").read_text())
    holdout_count = sum(
        row["transaction_ts"] >= "2025-07-15" for row in read_csv_rows(delivery)
    )
    assert {
        metrics["split"]["test"]["txns"],
        *(model["scored"] for model in metrics["models"]),
    } == {holdout_count}
    assert len(list((tmp_path / "processed").rglob("*.parquet"))) == 12

    profiles_dir = tmp_path / "results" / "card_risk_profile"
    store_dir = tmp_path / "store"
    assert [
        cardsift("store-load", profiles_dir, store_dir, tmp_path, "--quoted"),
        cardsift("store-read", store_dir),
    ] == [0, 0]
    assert f" {metrics['distinct_cards']}|" in capsys.readouterr().out


def test_custom_sql_runs_on_warehouse_table(delivery, tmp_path):
    sql_dir = write_files(
        tmp_path / "sql",
        {"volume.sql": ["-- How many?", "SELECT count(*) AS n FROM transactions;"]},
    )
    assert cardsift("warehouse", delivery, "from_cli") == 0
    assert (
        cardsift(
            "sql",
            "from_cli.transactions",
            sql_dir,
            tmp_path / "answers",
            "--format",
            "table",
        )
        == 0
    )
    assert read_csv_rows(tmp_path / "answers" / "volume") == [{"n": str(ROWS)}]


def test_validated_rows_are_cleaned_and_exported(delivery, tmp_path):
    assert cardsift("validate", delivery, tmp_path) == 0
    assert (
        cardsift(
            "clean",
            tmp_path / "validated" / "outcome=accepted",
            tmp_path,
            "--format",
            "parquet",
        )
        == 0
    )
    assert (
        cardsift(
            "export", tmp_path / "clean_transactions", tmp_path, "--format", "parquet"
        )
        == 0
    )
    assert read_csv_rows(tmp_path / "export") == read_csv_rows(delivery)
    assert {"validated", "clean_transactions"} < {
        path.name for path in tmp_path.iterdir()
    }


def test_corrections_merge_is_idempotent_and_result_can_be_exported(
    delivery, tmp_path, capsys
):
    corrections_path = tmp_path / "corrections.parquet"
    write_rows(
        corrections_path,
        "txn_corrections",
        [make_txn(correction_id=1, corrected_ts=datetime(2026, 1, 5))],
    )
    for expected_months in ("[3]", "[]"):
        assert (
            cardsift(
                "correct",
                delivery,
                corrections_path,
                tmp_path / "table",
                tmp_path / "rejected",
            )
            == 0
        )
        assert f"months rewritten: {expected_months}" in capsys.readouterr().out
    assert (
        cardsift("export", tmp_path / "table", tmp_path, "--format", "corrected") == 0
    )
    assert len(read_csv_rows(tmp_path / "export")) == ROWS + 1


@pytest.mark.parametrize(
    ("command", "output"),
    [("analyze", "processed"), ("clean", "clean_transactions"), ("export", "export")],
)
def test_command_refuses_to_overwrite_its_source(
    spark, tmp_path, capsys, command, output
):
    source_dir = tmp_path / "100% mine" / output
    write_rows(source_dir / "rows.parquet", "card_txns", [make_txn()])
    assert cardsift(command, source_dir, source_dir.parent, "--format", "parquet") == 1
    assert (
        "holds the source" in capsys.readouterr().err
        and (source_dir / "rows.parquet").exists()
    )


def test_store_put_refresh_and_read_commands(store, tmp_path, capsys):
    put = {
        "put_id": 1,
        "put_ts": datetime(2025, 1, 1),
        "card_id": "C1",
        "cell": "profile:txns",
        "cell_value": "77",
    }
    write_rows(tmp_path / "puts.parquet", "card_risk_puts", [put])
    write_rows(tmp_path / "march.parquet", "card_txns", [make_txn()])
    assert (
        cardsift("store-put", tmp_path / "puts.parquet", store, tmp_path / "rejected")
        == 0
    )
    assert cardsift("store-refresh", tmp_path / "march.parquet", "March", store) == 0
    read_cases = {
        ("--card", "C1"): " 78|",
        ("--flag", "LOW"): "C2|",
        ("--first", 1): "C1|",
        (): "[March]",
    }
    for options, expected_output in read_cases.items():
        capsys.readouterr()
        assert cardsift("store-read", store, *options) == 0
        assert expected_output in capsys.readouterr().out


def test_backfill_scoring_and_streaming_commands(
    spark, delivery, feed, store, tmp_path
):
    model_dir = tmp_path / "model"
    write_rows(tmp_path / "inbox" / "0.parquet", "card_txns", [make_txn()] * 3)
    write_rows(
        tmp_path / "labels" / "0.parquet",
        "label_events",
        [make_txn(label_id=1, labelled_ts=datetime(2025, 4, 1))],
    )
    assert [cardsift("release", delivery, model_dir) for _ in range(2)] == [0, 1]
    commands = {
        "feed_transactions": ["backfill", feed, tmp_path],
        "event_scores": ["score", feed, model_dir, tmp_path],
        "landed/events": ["stream", "landing", feed, tmp_path / "landed"],
        "enriched/events": ["stream-lookup", feed, store, tmp_path / "enriched"],
        "live/scores": [
            "stream-scores",
            tmp_path / "inbox",
            model_dir,
            store,
            tmp_path / "live",
        ],
        "matched/labelled": [
            "stream-labels",
            tmp_path / "inbox",
            tmp_path / "labels",
            tmp_path / "matched",
        ],
    }
    for output, args in commands.items():
        assert cardsift(*args) == 0
        assert spark.read.parquet(str(tmp_path / output)).count() == 3


def test_stream_files_ingests_all_rows(spark, delivery, tmp_path):
    assert cardsift("stream-files", delivery, tmp_path) == 0
    assert spark.read.parquet(str(tmp_path / "lines")).count() == ROWS


def test_run_writes_job_result_to_output_dir(spark, small_dir, tmp_path):
    for job in ("night_vs_day", "hour_summary"):
        assert cardsift("run", job, small_dir, "--out", tmp_path) == 0
    assert spark.read.parquet(str(tmp_path / "night_vs_day")).count() == 1
    assert len(read_csv_rows(tmp_path / "hour_summary")) >= 24


def test_run_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cardsift("run", "--help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__.splitlines()[0] in help_text
        for name, job in JOBS.items()
    )


@pytest.mark.parametrize(
    "command",
    [["land", "{0}", "{0}"], ["analyze", "{0}", "{0}"], ["store-read", "{0}"]],
    ids=str,
)
def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys, command):
    assert cardsift(*(arg.format(tmp_path / "absent") for arg in command)) == 1
    assert "absent" in capsys.readouterr().err
