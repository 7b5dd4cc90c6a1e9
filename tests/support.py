"""Shared test helpers."""

import csv
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cardsift.schemas import CARD_PROFILE, TRANSACTION
from cardsift.session import local_frame
from cardsift.sources.tables import TABLE_SCHEMAS

HEADER = ",".join(TRANSACTION.names)
PROFILE_HEADER = ",".join(CARD_PROFILE.names)

# A typical valid transaction. All cards, merchants and transactions in the tests are synthetic.
DEFAULT_TXN = {
    "transaction_id": "T1",
    "transaction_ts": datetime(2025, 3, 4, 12, 0),
    "card_id": "C1",
    "customer_age": 40,
    "customer_state": "KA",
    "merchant_id": "M1",
    "merchant_category": "Grocery",
    "channel": "POS",
    "amount": 100.0,
    "card_present": 1,
    "distance_from_home_km": 2.5,
    "txn_count_24h": 1,
    "minutes_since_last_txn": 600.0,
    "is_international": 0,
    "amount_vs_card_avg": 1.0,
    "is_fraud": 0,
}


class Stop(Exception):
    """Raised to simulate the application being killed."""


def stop(*args, **kwargs):
    """Raise ``Stop``. Patch this over a function to abort the run at that call."""
    raise Stop


def make_txn(**overrides) -> dict:
    """Return the default transaction with the given fields overridden or added."""
    return DEFAULT_TXN | overrides


def make_csv_line(**overrides) -> str:
    """Return the default transaction, with any overrides, as a CSV line."""
    return ",".join(
        "" if value is None else str(value) for value in make_txn(**overrides).values()
    )


def make_file_lines(file_name: str, lines: Sequence[str]) -> list[dict]:
    """Return one row per line of a source file, with its file name and line number."""
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_df(
    spark: SparkSession, rows: Iterable[dict], table: str = "card_txns"
) -> DataFrame:
    """Build a DataFrame with an input table's schema. Missing fields are null."""
    schema = TABLE_SCHEMAS[table]
    return local_frame(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to a single Parquet file with an input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given input tables to a data directory and return its path."""
    for table, rows in tables.items():
        write_rows(folder / f"{table}.parquet", table, rows)
    return str(folder)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_files(folder: Path, files: dict[str, Sequence[str]]) -> str:
    """Write text files from a mapping of file name to lines and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_csv_rows(folder: Path, columns: Sequence[str] | None = None) -> list[dict]:
    """Read a directory's CSV files in name order without Spark. Pass ``columns`` if the files have no header."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file, columns)
    return rows


def run_in_parallel(func: Callable, names: Iterable[str]) -> dict[str, Future]:
    """Run ``func(name)`` in threads and return futures by name. Small jobs are planning-bound, so they overlap well."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, float(f"{value:.9e}"))
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-15)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the SQL query's output."""
    tables = (
        result.toArrow() if isinstance(result, DataFrame) else result,
        run_sql(sql, data_dir),
    )
    schemas = [
        [(field.name, str(field.type).partition("<")[0]) for field in table.schema]
        for table in tables
    ]
    assert schemas[0] == schemas[1], schemas
    assert_same_rows(*(zip(*table.to_pydict().values()) for table in tables))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
