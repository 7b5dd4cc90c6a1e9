"""Tests for transaction cleaning: row filtering, deduplication, null imputation and the audit log."""

import json

import pytest

from cardsift.operators.cleaning import OPTIONAL_COLUMNS
from cardsift.plans.quality.cleaning import clean, clean_transactions
from tests.support import assert_same_rows, make_df, read_table_rows, make_txn


def usable(rows):
    keyed_rows = [
        row
        for row in rows
        if None not in (row["transaction_id"], row["transaction_ts"], row["card_id"])
    ]
    return [
        row
        for row in keyed_rows
        if (row["amount"] or 0) > 0 and row["is_fraud"] in (0, 1)
    ]


def deduplicate_keep_earliest(rows):
    def sort_key(row):
        return row["transaction_ts"], [(value is None, value) for value in row.values()]

    return list(
        {
            row["transaction_id"]: row
            for row in sorted(rows, key=sort_key, reverse=True)
        }.values()
    )


@pytest.fixture(scope="module")
def cleaned(spark, tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("cleaned")
    cleaned_df = clean_transactions(spark, tables, str(output_dir))
    return cleaned_df, json.loads((output_dir / "cleaning_log.json").read_text())


def test_keeps_earliest_valid_row_per_id_and_fills_nulls(tables, cleaned):
    cleaned_df, log = cleaned
    deduped_rows = deduplicate_keep_earliest(
        usable(read_table_rows(tables, "card_txns"))
    )
    fill_values = log["fill_values"]
    assert None not in fill_values.values()
    assert_same_rows(
        cleaned_df,
        [
            [
                fill_values[name] if value is None else value
                for name, value in row.items()
            ]
            for row in deduped_rows
        ],
    )
    for name, fill_value in fill_values.items():
        values = [row[name] for row in deduped_rows if row[name] is not None]
        assert (
            isinstance(fill_value, str)
            or not values
            or min(values) <= fill_value <= max(values)
        )


def test_log_reports_row_and_fill_counts(tables, cleaned):
    _, log = cleaned
    rows = read_table_rows(tables, "card_txns")
    deduped_rows = deduplicate_keep_earliest(usable(rows))
    assert (log["rows_read"], log["rows_written"]) == (len(rows), len(deduped_rows))
    assert log["rows_dropped"] == len(rows) - len(usable(rows))
    assert log["duplicates_removed"] == len(usable(rows)) - len(deduped_rows)
    assert log["values_filled"] == {
        name: sum(row[name] is None for row in deduped_rows)
        for name in OPTIONAL_COLUMNS
    }


def test_cleaning_is_idempotent(cleaned, tmp_path):
    cleaned_df, _ = cleaned
    assert_same_rows(clean(cleaned_df, str(tmp_path)), cleaned_df)


def test_removed_rows_do_not_affect_fill_values(spark, tmp_path):
    rows = [
        make_txn(customer_age=30),
        *[make_txn(customer_age=80)] * 9,
        make_txn(transaction_id="T2", customer_age=None),
    ]
    assert_same_rows(
        clean(make_df(spark, rows), str(tmp_path)).select("customer_age"),
        [(30,), (30,)],
    )


def test_fills_columns_containing_only_nulls(spark, tmp_path):
    (row,) = clean(
        make_df(spark, [make_txn(**dict.fromkeys(OPTIONAL_COLUMNS))]), str(tmp_path)
    ).collect()
    assert None not in tuple(row)
