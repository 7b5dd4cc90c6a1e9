"""Reconciliation checks that validate independently computed results before release."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.exact import total
from cardsift.operators.crosscheck import compare_channels, recount_channels
from cardsift.operators.lines import (
    filter_data_lines,
    filter_non_blank_lines,
    parse_lines,
)
from cardsift.operators.monitoring import split_stats
from cardsift.operators.summaries import by_channel, by_hour
from cardsift.operators.tallies import to_measures, roll_up
from cardsift.plans.reports.sql_suite import run_suite, load_standard_queries
from cardsift.schemas import TRANSACTION
from cardsift.session import run_concurrently
from cardsift.sources import filesystem
from cardsift.sources.scratch import output_folder
from cardsift.sources.sinks import publish, read_result, write_csv
from cardsift.sources.tables import read_table

log = logging.getLogger(__name__)

# What each check asserts.
CHECKS = {
    "V1": "the SQL total counts every row that was read",
    "V2": "the rows of the categories add up to the total",
    "V3": "the frauds of the categories add up to the total",
    "V4": "the frauds of the channel summary add up to the total",
    "V5": "the rows of the hour summary add up to the total",
    "V6": "SQL and the channel summary agree on the frauds of every channel",
    "V7": "the rows of the months add up to the total",
    "V8": "every row is in the training or the test period",
    "V9": "the recount and the channel summary agree on the frauds of every channel",
}

RECOUNT = "channel_recount"
_RATE_SCHEMA = "txns bigint, fraud_txns bigint, fraud_pct double"

# Schemas of the published results that the checks read.
_RESULT_SCHEMAS = {
    "Q1": "total_txns bigint, fraud_txns bigint, fraud_pct double, fraud_amount double, avg_amount double",
    "Q2": f"merchant_category string, {_RATE_SCHEMA}, fraud_amount double",
    "Q3": f"channel string, card_present int, {_RATE_SCHEMA}",
    "Q6": f"txn_month int, {_RATE_SCHEMA}",
    "channel_summary": f"channel string, {_RATE_SCHEMA}, fraud_amount double",
    "hour_summary": f"txn_hour int, {_RATE_SCHEMA}, fraud_amount double",
    "time_split_stats": (
        "split_name string, txns bigint, labelled bigint, frauds bigint, fraud_pct double, fraud_weight double"
    ),
    RECOUNT: "channel string, txns bigint, fraud_txns bigint, fraud_amount double",
}


def _parse_recount_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines for the recount without relying on their position in the file."""
    return parse_lines(filter_non_blank_lines(lines), TRANSACTION)


def store_recount(rows: DataFrame, results: str) -> DataFrame:
    """Recount transactions by channel and write the result as CSV without a header."""
    return publish(recount_channels(rows), f"{results}/{RECOUNT}", header=False)


def recount_lines(lines: DataFrame, results: str) -> DataFrame:
    """Parse raw lines and run ``store_recount``, independently of any other job's output."""
    return store_recount(_parse_recount_lines(lines), results)


def channel_crosscheck_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Recount transactions and fraud per channel from the raw lines as an independent cross-check."""
    return recount_lines(
        read_table(spark, data_dir, "txn_lines"), output_folder(spark, out)
    )


def channel_result_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the channel totals that the main analysis (a) and the recount (b) derive from the raw files."""
    lines = read_table(spark, data_dir, "txn_lines")
    analysis_totals = roll_up(
        to_measures(parse_lines(filter_data_lines(lines), TRANSACTION)), "channel"
    )
    return compare_channels(
        analysis_totals, recount_channels(_parse_recount_lines(lines))
    )


def _counts_by_channel(transactions: DataFrame, results: str) -> DataFrame:
    """Pivot source and result counts into ``<result>_txns`` and ``<result>_frauds`` columns per channel.

    Results without a channel column are aggregated under a null channel.
    """
    combined_df = transactions.agg(
        F.lit("source").alias("result"), F.count("*").alias("txns")
    )
    for name, schema in _RESULT_SCHEMAS.items():
        result_df = read_result(
            transactions.sparkSession,
            f"{results}/{name}",
            schema,
            header=name != RECOUNT,
        )
        tagged_df = result_df.withColumnRenamed("total_txns", "txns").withColumn(
            "result", F.lit(name)
        )
        combined_df = combined_df.unionByName(tagged_df, allowMissingColumns=True)
    return (
        combined_df.filter(~F.col("split_name").eqNullSafe("none"))
        .groupBy("channel")
        .pivot("result", ["source", *_RESULT_SCHEMAS])
        .agg(F.sum("txns").alias("txns"), F.sum("fraud_txns").alias("frauds"))
    )


def _check_aggregates() -> dict[str, tuple[Column, Column]]:
    """Map each ID in ``CHECKS`` to the two aggregates over ``_counts_by_channel`` that must be equal."""
    in_summary = F.col("channel_summary_txns").isNotNull()

    def count_matching_channels(fraud_col: str) -> Column:
        return F.count_if(
            in_summary
            & (F.zeroifnull("channel_summary_frauds") == F.zeroifnull(fraud_col))
        )

    total_txns = total("Q1_txns")
    total_frauds = total("Q1_frauds")
    channel_count = F.count_if(in_summary)
    return {
        "V1": (total("source_txns"), total_txns),
        "V2": (total("Q2_txns"), total_txns),
        "V3": (total("Q2_frauds"), total_frauds),
        "V4": (total("channel_summary_frauds"), total_frauds),
        "V5": (total("hour_summary_txns"), total_txns),
        "V6": (count_matching_channels("Q3_frauds"), channel_count),
        "V7": (total("Q6_txns"), total_txns),
        "V8": (total("time_split_stats_txns"), total_txns),
        "V9": (count_matching_channels(f"{RECOUNT}_frauds"), channel_count),
    }


def reconcile(transactions: DataFrame, results: str) -> DataFrame:
    """Reconcile the SQL suite, analysis and recount outputs in a results directory.

    All checks are written to ``reconciliation`` and returned, whether they pass or fail.
    ``reconciliation.json`` marks the run as passed or failed.
    """
    spark = transactions.sparkSession
    structs = (
        F.struct(
            F.lit(check_id).alias("check_id"), a.alias("value_a"), b.alias("value_b")
        )
        for check_id, (a, b) in _check_aggregates().items()
    )
    df = (
        _counts_by_channel(transactions, results)
        .agg(F.array(*structs).alias("checks"))
        .select(F.inline("checks"))
    )
    checks = publish(
        df.withColumn("ok", F.col("value_a") == F.col("value_b")),
        f"{results}/reconciliation",
    )

    failed_ids = [row.check_id for row in checks.filter("NOT ok").collect()]
    run_status = {
        "status": "failed" if failed_ids else "passed",
        "failed_checks": failed_ids,
    }
    filesystem.write_json(spark, f"{results}/reconciliation.json", run_status)
    for check_id in failed_ids:
        log.warning(
            "results in %s fail check %s, that %s", results, check_id, CHECKS[check_id]
        )
    return checks


def reconcile_results(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the SQL results, summaries, train/test split stats and recount independently, then reconcile them."""
    results_dir = output_folder(spark, out)
    transactions = read_table(spark, data_dir, "card_txns")
    measures = to_measures(transactions)
    run_concurrently(
        spark,
        [
            partial(
                run_suite,
                transactions,
                results_dir,
                load_standard_queries(["Q1", "Q2", "Q3", "Q6"]),
            ),
            partial(write_csv, by_channel(measures), f"{results_dir}/channel_summary"),
            partial(write_csv, by_hour(measures), f"{results_dir}/hour_summary"),
            partial(
                write_csv, split_stats(transactions), f"{results_dir}/time_split_stats"
            ),
            partial(store_recount, transactions, results_dir),
        ],
    )
    return reconcile(transactions, results_dir)
