"""Boundary-value tests for column expressions."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampNTZType

from cardsift.functions import clock, signals
from cardsift.functions.exact import MONEY, to_money, rounded_ratio
from cardsift.functions.parsing import parse_field, parse_field_sql
from cardsift.jobs import JOBS
from cardsift.session import local_frame
from tests.support import make_df, make_txn, write_tables


def make_timestamp(time_of_day):
    return datetime.fromisoformat(f"2025-03-09 {time_of_day}")


def evaluate(spark, expression, data_type, values):
    """Evaluate the expression for each value, supplied as input column ``x``."""
    return [
        row[0]
        for row in local_frame(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


BOUNDARY_CASES = {
    "amount_band": (
        "amount",
        {
            -5.0: "1. <500",
            499.99: "1. <500",
            500.0: "2. 500-1999",
            9999.99: "4. 5000-9999",
            None: "5. 10000+",
        },
    ),
    "age_group": (
        "customer_age",
        {17: "18-24", 24: "18-24", 25: "25-34", 64: "50-64", 65: "65+", None: "65+"},
    ),
    "is_night": (
        "transaction_ts",
        {
            make_timestamp("22:59:59"): 0,
            make_timestamp("23:00:00"): 1,
            make_timestamp("04:59:59"): 1,
            make_timestamp("05:00:00"): 0,
            None: 0,
        },
    ),
    "txn_dow": ("transaction_ts", {datetime(2025, 3, 8): 7, datetime(2025, 3, 9): 1}),
    "high_velocity": ("txn_count_24h", {4: 0, 5: 1, None: 0}),
    "rapid_repeat": ("minutes_since_last_txn", {4.9: 1, 5.0: 0, None: 0}),
    "log_amount": ("amount", {0.0: 0.0, -1.0: None, None: None}),
}


@pytest.mark.parametrize("name", BOUNDARY_CASES)
def test_derived_column_boundary_values(spark, name):
    column, expected = BOUNDARY_CASES[name]
    df = make_df(spark, [make_txn(**{column: value}) for value in expected])
    assert (
        dict(df.select(column, signals.DERIVED_COLUMNS[name]()).collect()) == expected
    )


def test_to_money_is_exact_across_magnitudes(spark):
    rng = random.Random(6)
    amounts = [
        Decimal(rng.randrange(-(10**digits), 10**digits)) / 100
        for digits in range(1, 16)
        for _ in range(200)
    ]
    amounts += [
        Decimal("9999999999999.99"),
        Decimal("1e13"),
        Decimal("-1e21"),
        Decimal("1e27"),
    ]
    assert (
        evaluate(spark, to_money(F.col("x")), "double", map(float, amounts)) == amounts
    )
    assert spark.range(1).select(to_money(F.lit(1.0))).schema[0].dataType == MONEY


def test_report_handles_extreme_amounts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        card_txns=[
            make_txn(amount=amount, is_fraud=1) for amount in (1e22, 3e22, 1e300)
        ],
    )
    report = JOBS["overall_fraud_kpis"](spark, data_dir).first()
    assert (report.total_txns, report.fraud_amount, report.avg_amount) == (
        3,
        4e22,
        2e22,
    )


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    halved = rounded_ratio(to_money(F.col("x")), F.lit(2), 2)
    assert evaluate(spark, halved, "double", [2.01, -2.01, 0.01, 1.15]) == [
        1.01,
        -1.01,
        0.01,
        0.58,
    ]


# The malformed inputs are synthetic.
CAST_CASES = {
    IntegerType(): {
        "-7": -7,
        "007": 7,
        "2147483648": None,
        "1.0": None,
        "४": None,
        "": None,
    },
    LongType(): {"2147483648": 2**31, "9" * 20: None},
    DoubleType(): {
        "3": 3.0,
        "-0.25": -0.25,
        "1.5E7": 1.5e7,
        "NaN": None,
        "12d": None,
        "9" * 400: None,
    },
    TimestampNTZType(): {
        "2025-03-09 02:30:00": make_timestamp("02:30:00"),
        "2025-02-30 10:00:00": None,
        "2025": None,
    },
}


@pytest.mark.parametrize("kind", CAST_CASES, ids=str)
def test_parse_field_casts_only_valid_input(spark, kind):
    for expression in (
        parse_field(F.col("x"), kind),
        F.expr(parse_field_sql("x", kind)),
    ):
        assert evaluate(spark, expression, "string", CAST_CASES[kind]) == list(
            CAST_CASES[kind].values()
        )


def test_timestamp_functions_ignore_daylight_saving(spark):
    dst_gap_ts = make_timestamp("02:30:00.000001")
    expression = F.struct(
        clock.truncate_to_hour(F.col("x")),
        clock.epoch_micros(F.col("x")) % clock.MICROS_PER_DAY,
    )
    expected = (make_timestamp("02:00:00"), 150 * clock.MICROS_PER_MINUTE + 1)
    assert evaluate(spark, expression, "timestamp_ntz", [dst_gap_ts]) == [expected]
