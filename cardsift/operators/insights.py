"""Fraud report metrics: rates, shares, lifts and rankings over transactions.

Unless stated otherwise, the fraud rate is the sum of the stored labels divided by the count of all
rows, labelled or not. Window functions here run only on aggregated rows, never on raw transactions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.functions.clock import month_start
from cardsift.functions.confidence import Z_95, wilson_lower_pct
from cardsift.functions.exact import (
    is_valid_money,
    to_money,
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
    total,
)
from cardsift.operators.tallies import to_measures, roll_up, roll_up_by_dimension

MIN_SEGMENT_TXNS = 150
SEGMENT_DIMENSIONS = (
    "merchant_category",
    "channel",
    "card_present",
    "customer_state",
    "txn_hour",
    "txn_month",
    "amount_band",
)


def _fraud_pct() -> Column:
    return rounded_percent(F.col("fraud_txns"), F.col("txns"))


def _fill_null_fraud_totals(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {name: F.zeroifnull(name) for name in ("fraud_txns", "fraud_amount")}
    )


def _rank_top_n(df: DataFrame, order: list[Column], n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows with their rank. Each task keeps only its local top ``n`` before the merge."""
    return (
        df.orderBy(order)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(order)))
    )


def overall_kpis(transactions: DataFrame) -> DataFrame:
    """Return one row with fraud totals, the fraud rate, and the average fraud amount versus the overall average."""
    totals = transactions.agg(
        F.count("*").alias("total_txns"),
        F.sum("is_fraud").alias("fraud_txns"),
        rounded_percent(F.sum("is_fraud"), F.count("*")).alias("fraud_pct"),
        total(signals.fraud_money()).cast("double").alias("fraud_amount"),
        rounded_ratio(
            F.sum(to_money(F.col("amount"))),
            F.count_if(is_valid_money(F.col("amount"))),
            2,
        ).alias("avg_amount"),
    )
    avg_fraud_amount = ratio(F.col("fraud_amount"), F.col("fraud_txns"))
    return totals.withColumns(
        {
            "avg_fraud_amount": avg_fraud_amount,
            "ticket_ratio": ratio(avg_fraud_amount, F.col("avg_amount")),
        }
    )


def signal_lift(transactions: DataFrame) -> DataFrame:
    """Compare the fraud rate by international use and velocity with the overall and normal-velocity domestic rates."""
    global_window = Window.partitionBy()
    rate = ratio(F.col("fraud_txns"), F.col("txns"))
    overall_rate = ratio(
        F.sum("fraud_txns").over(global_window), F.sum("txns").over(global_window)
    )
    is_baseline = (F.col("is_international") == 0) & (
        F.col("velocity_flag") == "NORMAL"
    )
    baseline_rate = F.max(F.when(is_baseline, rate)).over(global_window)
    return roll_up(
        to_measures(transactions), "is_international", "velocity_flag"
    ).select(
        "is_international",
        "velocity_flag",
        "txns",
        "fraud_txns",
        _fraud_pct().alias("fraud_pct"),
        ratio(rate, overall_rate).alias("lift"),
        ratio(rate, baseline_rate).alias("times_baseline"),
    )


def top_merchants(
    transactions: DataFrame, top_n: int = 10, min_txns: int = MIN_SEGMENT_TXNS
) -> DataFrame:
    """Return the top merchants by rounded fraud rate, among those with at least ``min_txns`` transactions."""
    merchants = (
        roll_up(to_measures(transactions), "merchant_id")
        .filter(F.col("txns") >= min_txns)
        .select("merchant_id", "txns", "fraud_txns", _fraud_pct().alias("fraud_pct"))
    )
    order = [F.desc("fraud_pct"), F.desc("fraud_txns"), F.asc_nulls_last("merchant_id")]
    return _rank_top_n(merchants, order, top_n, "merchant_rank").select(
        "merchant_rank", *merchants.columns
    )


def find_high_fraud_merchants(
    transactions: DataFrame, min_txns: int = MIN_SEGMENT_TXNS, z: float = Z_95
) -> DataFrame:
    """Return merchants whose fraud rate exceeds the overall rate even at its Wilson lower bound.

    Ranking by raw rate mostly surfaces sampling noise from low-volume merchants. Only rows with
    valid labels are used.
    """
    labelled = transactions.filter(signals.is_labelled())
    overall_pct = labelled.agg(percent(F.sum("is_fraud"), F.count("*"))).scalar()
    txns, frauds = F.col("txns"), F.col("fraud_txns")
    return (
        roll_up(to_measures(labelled.dropna(subset="merchant_id")), "merchant_id")
        .filter((txns >= min_txns) & (frauds > 0))
        .select(
            "merchant_id",
            txns,
            frauds,
            percent(frauds, txns).alias("fraud_pct"),
            wilson_lower_pct(frauds, txns, z).alias("lower_pct"),
            overall_pct.alias("overall_pct"),
        )
        .filter(F.col("lower_pct") > F.col("overall_pct"))
    )


def compare_night_and_day(transactions: DataFrame) -> DataFrame:
    """Return one row comparing night and day volumes and fraud rates. Null timestamps count as day."""
    is_night = signals.flag(signals.is_night()) == 1
    periods = transactions.agg(
        F.count_if(is_night).alias("night_txns"),
        F.count_if(~is_night).alias("day_txns"),
        percent(F.count_if(is_night), F.count("*")).alias("night_share_pct"),
        *(
            percent(
                total(F.when(in_period, F.col("is_fraud"))), F.count_if(in_period)
            ).alias(name)
            for name, in_period in {
                "night_fraud_pct": is_night,
                "day_fraud_pct": ~is_night,
            }.items()
        ),
    )
    return periods.withColumn(
        "night_ratio", ratio(F.col("night_fraud_pct"), F.col("day_fraud_pct"))
    )


def segment_shares(
    transactions: DataFrame, dimensions: tuple[str, ...] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Return each segment's lift and share of transactions, frauds and fraud amount within its dimension."""

    def share_pct(measure: str) -> Column:
        return percent(
            F.col(measure), F.sum(measure).over(Window.partitionBy("dimension"))
        )

    dimension_cols = {
        name: signals.dimension(transactions, name) for name in dimensions
    }
    segments = roll_up_by_dimension(to_measures(transactions), dimension_cols)
    return _fill_null_fraud_totals(segments).select(
        "dimension",
        "segment",
        "txns",
        "fraud_txns",
        F.col("fraud_amount").cast("double"),
        share_pct("txns").alias("txn_share_pct"),
        share_pct("fraud_txns").alias("fraud_share_pct"),
        share_pct("fraud_amount").alias("amount_share_pct"),
        ratio(share_pct("fraud_txns"), share_pct("txns")).alias("lift"),
    )


def top_category_cumulative_shares(
    transactions: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top categories by fraud rate, with cumulative shares of transactions, frauds and fraud amount."""
    share_cols = {
        "txns": "pooled_txn_pct",
        "fraud_txns": "pooled_fraud_pct",
        "fraud_amount": "pooled_amount_pct",
    }
    categories = _fill_null_fraud_totals(
        roll_up(to_measures(transactions), "merchant_category")
    )
    totals = categories.agg(
        F.struct(*(F.sum(name).alias(name) for name in share_cols))
    ).scalar()
    order = [_fraud_pct().desc(), F.asc_nulls_last("merchant_category")]
    running_window = Window.orderBy("category_rank")
    return (
        _rank_top_n(categories, order, top_n, "category_rank")
        .withColumn("totals", totals)
        .select(
            "category_rank",
            "merchant_category",
            *(
                percent(F.sum(m).over(running_window), F.col("totals")[m]).alias(name)
                for m, name in share_cols.items()
            ),
        )
    )


def monthly_stability(transactions: DataFrame) -> DataFrame:
    """Return the fraud rate per calendar month, with the minimum and maximum across all months."""
    measures = to_measures(transactions.dropna(subset="transaction_ts"))
    global_window = Window.partitionBy()
    return roll_up(
        measures, month_start(F.col("transaction_ts")).alias("month_start")
    ).select(
        "month_start",
        "txns",
        "fraud_txns",
        _fraud_pct().alias("fraud_pct"),
        F.min(_fraud_pct()).over(global_window).alias("min_fraud_pct"),
        F.max(_fraud_pct()).over(global_window).alias("max_fraud_pct"),
    )


def top_risk_segments(
    transactions: DataFrame, min_txns: int = MIN_SEGMENT_TXNS
) -> DataFrame:
    """Return the riskiest category, channel, period and signal combination with at least ``min_txns`` transactions."""

    def concat_dimensions(first: str, second: str) -> Column:
        left, right = (
            signals.dimension(transactions, name).cast("string")
            for name in (first, second)
        )
        return F.concat(left, F.lit("/"), right)

    dimension_cols = {
        "category": F.col("merchant_category"),
        "channel": concat_dimensions("channel", "card_present"),
        "period": F.when(signals.is_night(), "night").when(~signals.is_night(), "day"),
        "combination": concat_dimensions("is_international", "velocity_flag"),
    }
    finding_window = Window.partitionBy("finding")
    fraud_pct = percent(F.col("fraud_txns"), F.col("txns"))
    overall_pct = percent(
        F.sum("fraud_txns").over(finding_window), F.sum("txns").over(finding_window)
    )
    return (
        _fill_null_fraud_totals(
            roll_up_by_dimension(to_measures(transactions), dimension_cols)
        )
        .select(F.col("dimension").alias("finding"), "segment", "txns", "fraud_txns")
        .withColumns({"fraud_pct": fraud_pct, "lift": ratio(fraud_pct, overall_pct)})
        .filter(F.col("segment").isNotNull() & (F.col("txns") >= min_txns))
        .withColumn(
            "place",
            F.row_number().over(finding_window.orderBy(F.desc("fraud_pct"), "segment")),
        )
        .filter(F.col("place") == 1)
        .drop("place")
    )
