"""Streaming results do not depend on arrival order, batching or restarts."""

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardsift.definitions import get_sql_definition
from cardsift.jobs import JOBS
from cardsift.models.features import training_rows
from cardsift.schemas import LABEL_EVENT, TRANSACTION
from cardsift.sources.tables import read_table
from cardsift.streaming import alerts, events, files, labels, scoring, totals
from cardsift.streaming.job import read_parquet_stream
from cardsift.streaming.logs import MAX_PUSHED_KEYS, BatchLog
from tests.support import (
    HEADER,
    Stop,
    assert_matches_sql,
    assert_same_rows,
    make_csv_line,
    run_in_parallel,
    stop,
    make_txn,
    write_files,
    write_rows,
)

MIDNIGHT = datetime(2026, 2, 1)
FEED_JOBS = {
    "stream_event_landing": events.EventLanding,
    "stream_profile_lookup": events.ProfileLookup,
    "stream_hourly_fraud_rates": totals.HourlyRates,
    "stream_daily_trend": totals.DailyTrend,
    "stream_card_profiles": totals.LiveCardProfiles,
    "stream_velocity_alerts": alerts.VelocityAlerts,
    "stream_rapid_repeat_bursts": alerts.RapidRepeatBursts,
}


def inject_failure_before_update(job):
    job.process = stop
    return job


def inject_failure_before_checkpoint(job):
    process = job.process
    job.process = lambda batch, batch_id: stop(process(batch, batch_id))
    return job


@pytest.fixture(scope="module")
def interrupted_runs(spark, awkward, awkward_dir, tmp_path_factory):
    """Each job gets the shuffled feed in four batches and is killed at two different points on the way."""
    root = tmp_path_factory.mktemp("streams")
    rows = awkward["auth_events"]
    profiles = read_table(spark, awkward_dir, "card_risk")

    def run(name):
        def restarted():
            inputs = [profiles] if name == "stream_profile_lookup" else []
            return FEED_JOBS[name](spark, str(root / name / "out"), *inputs)

        def feed(*parts):
            for part in parts:
                write_rows(
                    root / name / "feed" / f"{part}.parquet",
                    "auth_events",
                    rows[part::4],
                )
            return read_parquet_stream(
                spark, str(root / name / "feed"), files_per_batch=1
            )

        restarted().catch_up(feed(0))
        with pytest.raises(StreamingQueryException, match=Stop.__name__):
            inject_failure_before_update(restarted()).catch_up(feed(1))
        with pytest.raises(StreamingQueryException, match=Stop.__name__):
            inject_failure_before_checkpoint(restarted()).catch_up(feed(2))
        return restarted().catch_up(feed(3)).toArrow()

    return run_in_parallel(run, FEED_JOBS)


@pytest.mark.parametrize("name", FEED_JOBS)
def test_an_interrupted_stream_ends_with_the_batch_result(
    interrupted_runs, awkward_dir, name
):
    assert_matches_sql(
        interrupted_runs[name].result(), get_sql_definition(JOBS[name]), awkward_dir
    )


def test_payments_and_labels_meet_in_any_order_across_restarts(
    spark, awkward, awkward_dir, tmp_path
):
    def arrived(**parts):
        for table in ("card_txns", "label_events"):
            (tmp_path / table).mkdir(exist_ok=True)
        for table, part in parts.items():
            write_rows(
                tmp_path / table / f"{part}.parquet", table, awkward[table][part::3]
            )
        payments = read_parquet_stream(spark, str(tmp_path / "card_txns"), TRANSACTION)
        return labels.union_payments_and_labels(
            payments,
            read_parquet_stream(spark, str(tmp_path / "label_events"), LABEL_EVENT),
        )

    def restarted():
        return labels.LabelMatching(spark, str(tmp_path / "out"))

    restarted().catch_up(arrived(label_events=0))
    with pytest.raises(StreamingQueryException, match=Stop.__name__):
        inject_failure_before_checkpoint(restarted()).catch_up(
            arrived(card_txns=0, label_events=1)
        )
    restarted().catch_up(arrived(card_txns=1))
    result = restarted().catch_up(arrived(card_txns=2, label_events=2))
    assert_matches_sql(
        result, get_sql_definition(JOBS["stream_label_matching"]), awkward_dir
    )


def test_a_small_batch_after_a_large_history_reads_and_writes_little(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def payment(number):
        made = MIDNIGHT + timedelta(minutes=number // 2000, hours=number % 3)
        return make_txn(
            transaction_id=f"T{number}",
            card_id=f"C{number % 2000}",
            transaction_ts=made,
            is_international=1,
        )

    looked_up, earlier = [], BatchLog.earlier

    def counting(log, *arguments):
        looked_up.append(earlier(log, *arguments).count())
        return earlier(log, *arguments)

    def run(name):
        feed = tmp_path / name / "feed"
        out = tmp_path / name / "out"
        inputs = (
            [read_table(spark, awkward_dir, "card_risk")]
            if name == "stream_profile_lookup"
            else []
        )
        for part, numbers in enumerate([range(20_000), range(19_998, 20_003)]):
            before = set(out.rglob("*.parquet"))
            write_rows(feed / f"{part}.parquet", "auth_events", map(payment, numbers))
            query = FEED_JOBS[name](spark, str(out), *inputs).start(
                read_parquet_stream(spark, str(feed))
            )
            query.awaitTermination()
        written = sum(
            pq.read_metadata(path).num_rows
            for path in set(out.rglob("*.parquet")) - before
        )
        return written, max(
            state.numRowsUpdated for state in query.lastProgress.stateOperators
        )

    monkeypatch.setattr(BatchLog, "earlier", counting)
    # Three payments are new. They fall on one day, and they create or raise 13 alerts.
    rows = dict.fromkeys(FEED_JOBS, 3) | {
        "stream_daily_trend": 1,
        "stream_velocity_alerts": 3 + 13,
    }
    for name, done in run_in_parallel(run, FEED_JOBS).items():
        assert done.result() == (rows[name], 3), name
    assert max(looked_up) == 30


def test_a_log_reads_only_the_pages_of_the_keys_asked_for(spark, tmp_path):
    rows = spark.range(1_000_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS card_id", "id % 2 AS day"
    )
    log = BatchLog(spark, str(tmp_path), rows.schema, "day", key="card_id")
    log.append(rows, 0)
    found = log.earlier(rows.limit(MAX_PUSHED_KEYS), 1)
    assert len(found.collect()) == MAX_PUSHED_KEYS
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    rows_read = scan.metrics().apply("numOutputRows").value()
    assert rows_read <= 200 * MAX_PUSHED_KEYS * len(found.inputFiles()) <= 400_000


def test_an_interrupted_scoring_stream_scores_each_row_once(
    spark, awkward, awkward_dir, tmp_path
):
    transactions = read_table(spark, awkward_dir, "card_txns")
    model_path = str(tmp_path / "model")
    scoring.release_model(training_rows(transactions), model_path)

    def restarted():
        profiles = read_table(spark, awkward_dir, "card_risk")
        return scoring.ModelScoring(spark, str(tmp_path / "out"), model_path, profiles)

    def feed(part):
        write_rows(
            tmp_path / "inbox" / f"{part}.parquet",
            "card_txns",
            awkward["card_txns"][part::2],
        )
        return read_parquet_stream(spark, str(tmp_path / "inbox"), TRANSACTION)

    with pytest.raises(StreamingQueryException, match=Stop.__name__):
        inject_failure_before_checkpoint(restarted()).catch_up(feed(0))
    job = restarted()
    streamed = job.catch_up(feed(1))
    in_batch = job.model.score(transactions)
    assert_same_rows(
        streamed.select("transaction_id", "p"), in_batch.select("transaction_id", "p")
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Send payments made so many minutes after midnight, and return what a restarted job then holds."""
    feed = tmp_path / "feed"

    def send(job_class, *minutes, **values):
        rows = [
            make_txn(
                transaction_id=f"T{m}",
                transaction_ts=MIDNIGHT + timedelta(minutes=m),
                **values,
            )
            for m in minutes
        ]
        write_rows(feed / f"{len(list(feed.glob('*')))}.parquet", "auth_events", rows)
        return job_class(spark, str(tmp_path / "out")).catch_up(
            read_parquet_stream(spark, str(feed))
        )

    return send


def test_a_late_payment_joins_two_bursts_across_midnight(deliver):
    assert [
        row.txns
        for row in deliver(alerts.RapidRepeatBursts, -7, -3, 2, 6, 11).collect()
    ] == [2, 2]
    joined = (
        "C1",
        MIDNIGHT - timedelta(minutes=7),
        MIDNIGHT + timedelta(minutes=6),
        5,
        0,
        500.0,
    )
    assert_same_rows(deliver(alerts.RapidRepeatBursts, -1, 2), [joined])


def test_a_late_payment_extends_a_burst_that_ends_days_later(deliver):
    three_days = range(0, 3 * 24 * 60, 4)
    deliver(alerts.RapidRepeatBursts, *three_days)
    assert [row.txns for row in deliver(alerts.RapidRepeatBursts, -2).collect()] == [
        len(three_days) + 1
    ]


def test_late_domestic_payments_create_and_then_raise_an_alert(deliver):
    assert deliver(alerts.VelocityAlerts, 60, is_international=1).isEmpty()
    for late, count in [((-10, -20, -30, -23 * 60), 5), ((-40, -23 * 60 - 1), 6)]:
        alerted = deliver(alerts.VelocityAlerts, *late)
        assert_same_rows(
            alerted.select("transaction_id", "txn_count_24h"), [("T60", count)]
        )


def test_a_running_job_keeps_its_table_current(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    job = totals.DailyTrend(spark, str(tmp_path / "out"))
    query = job.start(read_parquet_stream(spark, str(feed)), every="1 second")
    try:
        for day, is_fraud, averages in [(2, 0, [0.0]), (1, 1, [1.0, 0.5])]:
            payment = make_txn(
                transaction_id=f"T{day}",
                transaction_ts=datetime(2026, 2, day),
                is_fraud=is_fraud,
            )
            write_rows(tmp_path / f"{day}.parquet", "auth_events", [payment])
            (feed / f"{day}.parquet").hardlink_to(tmp_path / f"{day}.parquet")
            query.processAllAvailable()
            assert [
                row.fraud_7d_avg for row in job.result().orderBy("txn_date").collect()
            ] == averages
    finally:
        query.stop()


def test_files_are_loaded_once_across_restarts(spark, tmp_path):
    def restarted(arrivals):
        job = files.FileIngest(spark, str(tmp_path / "out"))
        job.catch_up(
            files.read_line_stream(
                spark, write_files(tmp_path / "inbox", arrivals), files_per_batch=1
            )
        )
        return job

    # The damaged lines are made up for the test.
    restarted(
        {
            "a 1.csv": [
                HEADER,
                make_csv_line(is_fraud=1),
                "  ",
                make_csv_line(amount="N/A"),
            ],
            "empty.csv": [HEADER],
        }
    )
    restarted(
        {
            "b.csv": [
                HEADER,
                make_csv_line(is_fraud=1),
                HEADER,
                make_csv_line(transaction_ts=None),
                "T9,cut",
                "\t",
            ]
        }
    )
    job = restarted({})
    assert_same_rows(
        job.result(), [("a 1.csv", 1, 1, 1, 100.0), ("b.csv", 2, 3, 1, 200.0)]
    )
    assert_same_rows(
        job.table().select("file_name", "txn_month"),
        [("a 1.csv", 3), ("b.csv", 3), ("b.csv", None)],
    )
    assert_same_rows(
        job.quarantine().select("line", "reject_reason"),
        [
            (make_csv_line(amount="N/A"), "malformed"),
            (HEADER, "header"),
            ("T9,cut", "field_count"),
            ("\t", "field_count"),
        ],
    )


def test_a_file_is_loaded_however_long_ago_it_was_written(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = files.FileIngest(spark, str(tmp_path / "out"))
    for name, written in [
        ("fresh.csv", MIDNIGHT),
        ("held_up.csv", MIDNIGHT - timedelta(days=400)),
    ]:
        write_files(inbox, {name: [HEADER, make_csv_line()]})
        os.utime(inbox / name, (written.timestamp(), written.timestamp()))
        job.catch_up(files.read_line_stream(spark, str(inbox)))
    assert job.table().count() == 2
