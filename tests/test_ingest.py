"""Tests for landing, validating, loading and correcting transactions, including reruns and interrupted runs.

The malformed lines in this module are synthetic.
"""

import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import DataFrameReader

from cardsift.plans.ingest.corrections import CorrectableTable
from cardsift.plans.ingest.landing import analyze_landed, land
from cardsift.plans.ingest.validation import ingest_lines
from cardsift.plans.ingest.warehouse import Warehouse, load_warehouse
from cardsift.plans.reports.sql_suite import run_standard_queries
from cardsift.sources import filesystem
from cardsift.sources.delimited import read_lines, read_transactions
from cardsift.sources.zones import LakeZones
from cardsift.streaming.files import FileIngest, read_line_stream
from tests.support import (
    HEADER,
    Stop,
    assert_same_rows,
    make_csv_line,
    read_csv_rows,
    make_file_lines,
    make_df,
    settings,
    stop,
    make_txn,
    write_files,
)

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
INPUT_FILES = {
    "long.csv": [
        HEADER,
        *(make_csv_line(transaction_id=f"T{number}") for number in range(200)),
    ],
    "rough +5%.csv": [
        HEADER,
        make_csv_line(channel='"Café '),
        "",
        "  ",
        HEADER,
        "T9,cut",
        "\t",
    ],
    "bare.csv": [HEADER],
}


@pytest.fixture
def inbox(tmp_path):
    write_files(tmp_path / "inbox", INPUT_FILES)
    return tmp_path / "inbox"


@pytest.fixture
def base(tmp_path):
    return tmp_path / "base"


def list_part_files(base, file_name):
    return sorted(
        (
            base
            / "raw"
            / f"file_name={file_name.replace('%', '%25').replace('/', '%2F')}"
        ).rglob("part-*")
    )


def read_landed_bytes(base, file_name):
    return b"".join(part.read_bytes() for part in list_part_files(base, file_name))


def get_expected_file_stats(inbox):
    row_counts = {
        name: sum(bool(line.strip(" ")) for line in lines[1:])
        for name, lines in INPUT_FILES.items()
    }
    return [
        (name, (inbox / name).stat().st_size, count, 16)
        for name, count in row_counts.items()
    ]


def test_landing_preserves_bytes_and_writes_listing(spark, inbox, base):
    assert_same_rows(land(spark, str(inbox), str(base)), get_expected_file_stats(inbox))
    for name in INPUT_FILES:
        assert read_landed_bytes(base, name) == (inbox / name).read_bytes()
    assert (base / "processed").is_dir() and (base / "results").is_dir()
    listing = [
        (row["zone"], int(row["size_bytes"])) for row in read_csv_rows(base / "listing")
    ]
    assert_same_rows(
        listing,
        [
            ("raw", part.stat().st_size)
            for name in INPUT_FILES
            for part in list_part_files(base, name)
        ],
    )
    assert [",".join(row) for row in read_csv_rows(base / "preview")] == [HEADER] * 5


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_concatenated_part_files_match_large_source_file(
    spark, tmp_path, base, line_end
):
    content = line_end.join(
        [HEADER, *(f"T{n},,,,,,,,,,,,,,,1" for n in range(120_000)), ""]
    ).encode()
    (tmp_path / "long.csv").write_bytes(content)
    zones = LakeZones(spark, str(base))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "250000"}):
        zones.land(str(tmp_path / "long.csv"))
    assert (
        len(list_part_files(base, "long.csv")) > 10
        and read_landed_bytes(base, "long.csv") == content
    )
    assert_same_rows(zones.inventory(), [("long.csv", len(content), 120_000, 16)])
    assert zones.read_transactions().filter("is_fraud = 1").count() == 120_000


def test_lines_table_lands_as_ordered_part_files(spark, inbox, base, tmp_path):
    rows = [
        row
        for name, lines in INPUT_FILES.items()
        for row in make_file_lines(name, lines)
    ]
    make_df(spark, rows[::-1], "txn_lines").write.parquet(
        str(tmp_path / "lines.parquet")
    )
    zones = LakeZones(spark, str(base))
    with settings(spark, SMALL_PARTITIONS_CONF):
        zones.land(str(tmp_path / "lines.parquet"), part_lines=15)
        assert_same_rows(zones.inventory(), get_expected_file_stats(inbox))
        assert_same_rows(read_lines(spark, zones.raw), [row.values() for row in rows])
    assert (
        len(list_part_files(base, "long.csv")) == 15
        and read_landed_bytes(base, "long.csv") == (inbox / "long.csv").read_bytes()
    )


def test_landing_parallelism_scales_with_lines_table_size(spark, base, tmp_path):
    lines = [HEADER, *(f"T{n},,,,,,,,,,,,,,,1" for n in range(599))]
    make_df(spark, make_file_lines("long.csv", lines), "txn_lines").write.parquet(
        str(tmp_path / "lines.parquet")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        LakeZones(spark, str(base)).land(str(tmp_path / "lines.parquet"), part_lines=20)
    parts_by_task = Counter(
        part.name.split("-")[1] for part in base.glob("raw/*/rest=*/part-*")
    )
    assert sum(parts_by_task.values()) == 31 and max(parts_by_task.values()) <= 5
    assert read_landed_bytes(base, "long.csv") == "\n".join([*lines, ""]).encode()


def test_raw_zone_readers_return_same_data_rows(spark, inbox, base):
    raw_dir = write_files(base / "raw", {})
    pre_landing_stream = read_line_stream(spark, raw_dir)
    inventory_df = land(spark, str(inbox), str(base))
    stream_stats = (
        FileIngest(spark, str(base / "streamed"))
        .catch_up(read_line_stream(spark, raw_dir))
        .collect()
    )
    assert_same_rows(
        FileIngest(spark, str(base / "early")).catch_up(pre_landing_stream),
        stream_stats,
    )
    assert read_transactions(spark, f"{raw_dir}/file_name=long.csv").count() == 200
    loaded_df = spark.table(
        load_warehouse(spark, raw_dir, "same_lines", str(base / "db")).monthly_table
    ).drop("txn_month")
    counts = [
        sum(row.data_rows for row in inventory_df.collect()),
        sum(row.accepted + row.rejected for row in stream_stats),
    ]
    assert [
        *counts,
        ingest_lines(read_lines(spark, raw_dir), str(base)).count(),
        loaded_df.count(),
    ] == [204] * 4
    assert_same_rows(read_transactions(spark, raw_dir), loaded_df)
    assert loaded_df.filter("channel = '\"Café ' AND is_fraud = 0").count() == 1


def test_incremental_landing_reads_only_new_file(spark, inbox, base, monkeypatch):
    zones = LakeZones(spark, str(base))
    read_paths = []
    original_text = DataFrameReader.text
    zones.land(str(inbox))

    def text_spy(reader, paths):
        read_paths.extend(original_text(reader, paths).inputFiles())
        return original_text(reader, paths)

    monkeypatch.setattr(DataFrameReader, "text", text_spy)
    assert (
        zones.land(write_files(inbox, {"fresh [1].csv": [HEADER, make_csv_line()]}))
        == 1
    )
    assert (
        zones.inventory().count() == 4
        and read_paths
        and all("fresh" in path for path in read_paths)
    )


def test_line_numbers_are_preserved_across_splits(spark, inbox):
    with settings(spark, SMALL_PARTITIONS_CONF):
        lines_df = read_lines(spark, str(inbox))
    assert_same_rows(
        lines_df,
        [
            row.values()
            for name, lines in INPUT_FILES.items()
            for row in make_file_lines(name, lines)
        ],
    )


def test_same_file_name_in_different_directories_does_not_collide(
    spark, tmp_path, base
):
    for folder, row_count in {"mon": 1, "tue": 2}.items():
        write_files(
            tmp_path / "week" / folder,
            {"day.csv": [HEADER, *[make_csv_line()] * row_count]},
        )
    inventory_df = land(spark, str(tmp_path / "week"), str(base))
    assert_same_rows(
        inventory_df.select("file_name", "data_rows"),
        [("mon/day.csv", 1), ("tue/day.csv", 2)],
    )
    assert (
        read_landed_bytes(base, "tue/day.csv")
        == (tmp_path / "week" / "tue" / "day.csv").read_bytes()
    )


def test_landed_files_are_skipped_unless_overwrite_is_set(spark, inbox, base):
    zones = LakeZones(spark, str(base))
    zones.land(str(inbox))
    write_files(
        inbox,
        {"long.csv": [HEADER, make_csv_line()], "new.csv": [HEADER, make_csv_line()]},
    )
    for overwrite, expected_count in [(False, 200), (True, 1)]:
        zones.land(str(inbox), overwrite)
        row_counts = dict(zones.inventory().select("file_name", "data_rows").collect())
        assert row_counts == {
            "long.csv": expected_count,
            "rough +5%.csv": 4,
            "bare.csv": 0,
            "new.csv": 1,
        }


def test_partially_landed_file_is_reprocessed(spark, inbox, base):
    write_files(
        base / "raw" / "file_name=long.csv",
        {"part-00000.txt": INPUT_FILES["long.csv"][:50]},
    )
    assert_same_rows(land(spark, str(inbox), str(base)), get_expected_file_stats(inbox))
    assert LakeZones(spark, str(base)).land(str(inbox)) == 0


def test_legacy_zone_layout_is_rejected(spark, inbox, base):
    write_files(
        base / "raw" / "file_name=old.csv",
        {"part-00000.txt": [HEADER, make_csv_line()]},
    )
    write_files(base / "receipts", {"_SUCCESS": []})
    with pytest.raises(FileExistsError, match="under a new base"):
        land(spark, str(inbox), str(base))


def test_missing_source_and_empty_zone_raise_clear_errors(spark, tmp_path, base):
    with pytest.raises(FileNotFoundError, match="no delivery"):
        land(spark, str(tmp_path / "absent"), str(base))
    with pytest.raises(FileNotFoundError, match="nothing has been landed"):
        analyze_landed(spark, str(base))


def test_source_with_reordered_columns_is_rejected(spark, tmp_path):
    reversed_header = ",".join(reversed(HEADER.split(",")))
    source_df = read_transactions(
        spark, write_files(tmp_path, {"a.csv": [reversed_header, make_csv_line()]})
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        source_df.collect()


def test_validation_splits_accepted_and_quarantined_rows_idempotently(
    spark, inbox, base
):
    lines_df = read_lines(spark, str(inbox / "rough +5%.csv"))
    for _ in range(2):
        ingest_lines(lines_df, str(base))
    accepted_df = spark.read.parquet(f"{base}/validated/outcome=accepted")
    quarantined_df = spark.read.parquet(f"{base}/validated/outcome=quarantined")
    assert_same_rows(
        accepted_df.select("line_no", "channel", "amount"), [(2, '"Café ', 100.0)]
    )
    assert_same_rows(
        quarantined_df.filter("file_name = 'rough +5%.csv'").select(
            "line_no", "line", "reject_reason"
        ),
        [(5, HEADER, "header"), (6, "T9,cut", "field_count"), (7, "\t", "field_count")],
    )


def make_txn_in_month(month, **overrides):
    return make_txn(transaction_ts=month and datetime(2025, month, 1), **overrides)


def test_load_overwrites_only_incoming_partitions_even_in_new_catalog(spark, tmp_path):
    def load_months(database, *months):
        lines = [
            HEADER,
            *(make_csv_line(**make_txn_in_month(month)) for month in months),
        ]
        raw_dir = write_files(tmp_path / f"raw {len(months)}", {"a.csv": lines})
        totals_df = load_warehouse(
            spark, raw_dir, database, str(tmp_path / "db")
        ).monthly_totals()
        return dict(totals_df.select("txn_month", "txns").collect())

    assert load_months("first_session", 1, 2, None) == {1: 1, 2: 1, None: 1}
    assert load_months("first_session", 2, 2) == {1: 1, 2: 2, None: 1}
    assert load_months("second_session", 3) == {1: 1, 2: 2, 3: 1, None: 1}


def test_dropping_external_table_preserves_files(spark, inbox):
    warehouse = Warehouse(spark, "short_lived")
    warehouse.declare_external(str(inbox))
    assert warehouse.description()["external"]["Type"] == "EXTERNAL"
    assert spark.table(warehouse.raw_view).count() == 204
    spark.sql(f"DROP TABLE {warehouse.external_table}")
    assert {path.name for path in inbox.iterdir()} == set(INPUT_FILES)


def test_standard_queries_run_on_raw_files_and_catalog_metadata_is_saved(
    spark, inbox, base
):
    LakeZones(spark, str(base)).land(str(inbox))
    warehouse = load_warehouse(
        spark, str(base / "raw"), "described", str(base / "db"), str(base / "catalogue")
    )
    relations = warehouse.raw_view, warehouse.monthly_table
    assert_same_rows(
        *(
            run_standard_queries(spark, name, str(base / name[-3:]), "table")
            for name in relations
        )
    )
    metadata = json.loads((base / "catalogue" / "tables.json").read_text())
    assert (
        len(metadata["partitions"]),
        metadata["raw"]["amount"],
        metadata["loaded"]["Provider"].lower(),
    ) == (2, "double", "orc")


@pytest.fixture
def target(spark, tmp_path):
    table = CorrectableTable(spark, str(tmp_path / "table"))
    table.create_if_absent(
        make_df(
            spark,
            [
                make_txn_in_month(month, transaction_id=f"T{month}")
                for month in (1, 2, 2, 3)
            ],
        )
    )
    return table


def merge_correction(target, correction_day, row):
    spark = target.table.spark
    correction = row | {
        "correction_id": correction_day,
        "corrected_ts": datetime(2026, 1, correction_day),
    }
    return target.merge(
        make_df(spark, [correction], "txn_corrections"), f"{target.table.path}-rejected"
    )


def test_correction_rewrites_only_affected_partitions(target):
    january_files = [
        path for path in target.read().inputFiles() if "txn_month=1/" in path
    ]
    assert sorted(
        merge_correction(target, 5, make_txn_in_month(3, transaction_id="T2"))
    ) == [2, 3]
    result_df = target.read().select("transaction_id", "txn_month", "correction_id")
    assert_same_rows(result_df, [("T1", 1, None), ("T2", 3, 5), ("T3", 3, None)])
    assert january_files and set(january_files) <= set(target.read().inputFiles())


def test_duplicate_stale_and_null_key_corrections_are_not_applied(spark, target):
    merge_correction(target, 5, make_txn_in_month(2, transaction_id="T2", is_fraud=1))
    assert (
        merge_correction(
            target, 5, make_txn_in_month(2, transaction_id="T2", is_fraud=1)
        )
        == []
    )
    assert merge_correction(target, 4, make_txn_in_month(7, transaction_id="T2")) == []
    assert merge_correction(target, 9, make_txn_in_month(7, transaction_id=None)) == []
    rejected_df = spark.read.parquet(
        f"{target.table.path}-rejected/rejected_corrections"
    )
    assert [row.correction_id for row in rejected_df.collect()] == [9]


def test_interrupted_merge_does_not_lose_or_duplicate_rows(spark, target, monkeypatch):
    original_rows = target.read().collect()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(filesystem, "commit_json", stop)
        merge_correction(target, 5, make_txn_in_month(None, transaction_id="T1"))
    reopened_table = CorrectableTable(spark, target.table.path)
    assert_same_rows(reopened_table.read(), original_rows)
    merge_correction(reopened_table, 5, make_txn_in_month(None, transaction_id="T1"))
    assert_same_rows(
        reopened_table.read().select("txn_month"), [(None,), (2,), (2,), (3,)]
    )
