"""Tests that card store writes are atomic and idempotent, and that reads prune unneeded buckets."""

from datetime import datetime

import pytest

from cardsift.definitions import get_sql_definition
from cardsift.jobs import JOBS
from cardsift.plans.cards.risk import card_risk_profile
from cardsift.plans.cards.store import CardStore, card_profile_refresh, card_store_reads
from cardsift.schemas import CARD_PROFILE
from cardsift.sources import filesystem, versioned
from tests.support import (
    PROFILE_HEADER,
    Stop,
    assert_matches_sql,
    assert_same_rows,
    make_file_lines,
    make_df,
    stop,
    make_txn,
    write_tables,
)

CARDS = [(f"C{i}", 2, 0, 50.0, 1, "LOW") for i in range(40)]


@pytest.fixture
def store(spark, tmp_path):
    store = CardStore(spark, str(tmp_path / "store"), buckets=4)
    store.create_if_absent(
        make_df(
            spark, [dict(zip(CARD_PROFILE.names, card)) for card in CARDS], "card_risk"
        )
    )
    return store


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def reopen_store(store):
    return CardStore(store.table.spark, store.table.path)


def profiles(df):
    return df.select(*CARD_PROFILE.names)


def puts(spark, *updates):
    rows = [
        {
            "put_id": day,
            "put_ts": datetime(2025, 1, day),
            "card_id": "C1",
            "cell": cell,
            "cell_value": value,
        }
        for day, cell, value in updates
    ]
    return make_df(spark, rows, "card_risk_puts")


@pytest.mark.parametrize(
    "name", ["card_store_bulk_load", "card_store_apply_puts", "card_profile_refresh"]
)
def test_store_job_is_idempotent(spark, awkward_dir, tmp_path, name):
    JOBS[name](spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, str(tmp_path)),
        get_sql_definition(JOBS[name]),
        awkward_dir,
    )


def test_point_lookup_reads_single_file(store):
    result_df = reopen_store(store).get("C7")
    assert_same_rows(profiles(result_df), [CARDS[7]])
    assert (len(result_df.inputFiles()), len(store.read().inputFiles())) == (1, 4)
    assert store.get("c7").isEmpty()


def test_upsert_rewrites_only_affected_bucket(spark, store, quarantine):
    files_before = set(store.read().inputFiles())
    store.apply_puts(puts(spark, (1, "profile:txns", "9")), quarantine)
    files_after = set(store.read().inputFiles())
    assert (len(files_before & files_after), len(files_after)) == (3, 4)


def test_overwrite_can_increase_bucket_count(store):
    store.overwrite(store.read(), buckets=6)
    assert len(reopen_store(store).read().inputFiles()) == 6
    assert_same_rows(profiles(reopen_store(store).get("C7")), [CARDS[7]])


def test_store_adds_buckets_when_row_limit_is_exceeded(
    spark, store, quarantine, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_BUCKET_ROWS", 5)
    store.apply_puts(puts(spark, (1, "profile:txns", "9")), quarantine)
    resized_store = reopen_store(store)
    assert resized_store.buckets > 4
    assert_same_rows(
        profiles(resized_store.read()), [CARDS[0], ("C1", 9, *CARDS[1][2:]), *CARDS[2:]]
    )
    assert_same_rows(profiles(resized_store.get("C7")), [CARDS[7]])


def test_late_arriving_put_does_not_overwrite_newer_value(spark, store, quarantine):
    store.apply_puts(puts(spark, (5, "profile:txns", "9")), quarantine)
    reopen_store(store).apply_puts(
        puts(spark, (4, "profile:txns", "8"), (3, "profile:risk_flag", "HIGH")),
        quarantine,
    )
    assert_same_rows(
        profiles(reopen_store(store).get("C1")), [("C1", 9, 0, 50.0, 1, "HIGH")]
    )


def test_invalid_puts_are_quarantined_with_reject_reason(spark, store, quarantine):
    invalid_df = puts(
        spark,
        (1, "notes:text", "x"),
        (2, "profile:txns", ""),
        (3, "profile:txns", "1.5"),
    )
    store.apply_puts(invalid_df, quarantine)
    rejected_df = spark.read.parquet(f"{quarantine}/rejected_puts").select(
        "put_id", "reject_reason"
    )
    assert_same_rows(rejected_df, [(1, "unknown_cell"), (2, "empty"), (3, "malformed")])
    assert_same_rows(profiles(store.read()), CARDS)


def test_rejected_lines_are_quarantined_with_file_and_line_number(
    spark, store, quarantine
):
    # The malformed lines are synthetic test data.
    lines = [
        PROFILE_HEADER,
        "C1,1,1",
        "",
        ",1,1,1.0,1,LOW",
        PROFILE_HEADER,
        "C1,many,1,1.0,1,LOW",
    ]
    store.bulk_load(
        make_df(spark, make_file_lines("p.csv", lines), "card_risk_lines"), quarantine
    )
    reasons_by_line = {2: "field_count", 4: "empty_key", 6: "malformed"}
    rejected_df = spark.read.parquet(f"{quarantine}/rejected_profiles")
    assert_same_rows(
        rejected_df,
        [("p.csv", n, lines[n - 1], reason) for n, reason in reasons_by_line.items()],
    )


def test_interrupted_write_leaves_store_unchanged_and_can_be_retried(
    spark, store, monkeypatch
):
    period_df = make_df(spark, [make_txn(is_fraud=1, amount=200.0)])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(filesystem, "commit_json", stop)
        store.refresh(period_df, "March")
    assert_same_rows(profiles(reopen_store(store).read()), CARDS)
    assert [reopen_store(store).refresh(period_df, "March") for _ in range(2)] == [
        True,
        False,
    ]
    assert_same_rows(
        profiles(reopen_store(store).get("C1")), [("C1", 3, 1, 100.0, 1, "MEDIUM")]
    )


def test_conflicting_concurrent_write_is_rejected(spark, store):
    stale_writer = reopen_store(store)
    store.refresh(make_df(spark, [make_txn()]), "March")
    with pytest.raises(FileExistsError):
        stale_writer.refresh(make_df(spark, [make_txn(), make_txn()]), "April")
    assert reopen_store(store).get("C1").first().txns == 3


def test_unnamed_periods_are_deduplicated_by_content(spark, tmp_path):
    def refresh_and_count_txns(rows, path_suffix=""):
        data_dir = write_tables(tmp_path / "tables", card_txns=rows, card_risk=[])
        return (
            card_profile_refresh(spark, data_dir + path_suffix, str(tmp_path / "out"))
            .first()
            .txns
        )

    march = [make_txn(), make_txn(amount=5.0)]
    april = [make_txn(), make_txn(amount=6.0)]
    run_args = [(march,), (march[::-1], "/"), (april,), (april,), (march,)]
    assert [refresh_and_count_txns(*args) for args in run_args] == [2, 2, 4, 4, 4]


def test_published_profiles_round_trip_with_edge_case_keys(
    spark, awkward_dir, tmp_path
):
    published_df = card_risk_profile(spark, awkward_dir, str(tmp_path))
    store = CardStore(spark, str(tmp_path / "store"))
    store.load_published(str(tmp_path / "card_risk_profile"))
    assert_same_rows(profiles(store.read()), published_df.dropna(subset="card_id"))
    assert not store.get("").isEmpty()


def test_risk_flag_does_not_overwrite_request_with_same_name(spark, awkward_dir):
    assert (
        card_store_reads(spark, awkward_dir, limit=2, risk_flag="FIRST")
        .filter("request = 'first'")
        .count()
        == 2
    )


def test_store_reads_accept_custom_card_id_limit_and_risk_flag(
    spark, awkward, awkward_dir
):
    flags_by_card = {row["card_id"]: row["risk_flag"] for row in awkward["card_risk"]}
    result_df = card_store_reads(
        spark, awkward_dir, card_id=max(flags_by_card), limit=2, risk_flag="LOW"
    )
    expected = [
        ("get", max(flags_by_card)),
        *(("first", card_id) for card_id in sorted(flags_by_card)[:2]),
    ]
    expected += [
        ("low", card_id) for card_id, flag in flags_by_card.items() if flag == "LOW"
    ]
    assert_same_rows(result_df.select("request", "card_id"), expected)
