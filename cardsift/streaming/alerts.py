"""Streaming alerts on suspicious per-card payment patterns."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from cardsift.functions import signals
from cardsift.functions.exact import MONEY_SUM
from cardsift.operators.bursts import merge_runs, build_partial_runs
from cardsift.operators.history import HISTORY_INPUTS, with_card_history
from cardsift.schemas import PAYMENT_EVENT, schema_of
from cardsift.sources.scratch import materialize, output_folder
from cardsift.sources.versioned import distinct_values
from cardsift.streaming.events import EventJob
from cardsift.streaming.job import read_payment_stream
from cardsift.streaming.logs import BatchLog, ChangeLog


def _with_adjacent_days(days: Iterable[date], step: int) -> list[date]:
    return sorted({day + timedelta(offset) for day in days for offset in (0, step)})


class VelocityAlerts(EventJob):
    """Raises one alert per international payment whose card has five or more transactions in 24 hours.

    A payment affects its card's counts on the same day and the next, so both days are recomputed.
    Counts only increase, so alerts are inserted or updated but never deleted.
    """

    columns = (*HISTORY_INPUTS, "is_international")
    required = ("card_id", "transaction_ts")
    _stored = schema_of(
        transaction_id=StringType(),
        card_id=StringType(),
        transaction_ts=TimestampNTZType(),
        txn_count_24h=IntegerType(),
        txn_date=DateType(),
    )

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        log_schema = schema_of(
            StructType([PAYMENT_EVENT[name] for name in self.columns]),
            txn_date=DateType(),
        )
        self.payments = BatchLog(
            spark, f"{out}/events", log_schema, "txn_date", key="card_id"
        )
        primary_key = ["card_id", "transaction_id", "txn_date"]
        self.alerts = ChangeLog(
            spark, f"{out}/alerts", self._stored, primary_key, "txn_date"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        affected_dates = _with_adjacent_days(distinct_values(batch, "txn_date"), 1)
        card_history = materialize(
            self.payments.earlier(
                batch, batch_id, _with_adjacent_days(affected_dates, -1)
            )
        )
        alerts = with_card_history(
            batch.unionByName(card_history.drop("batch_id"))
        ).filter(
            (F.col("is_international") == 1)
            & signals.is_high_velocity()
            & F.col("txn_date").isin(affected_dates)
        )
        existing_alerts = self.alerts.earlier(batch, batch_id, affected_dates)
        self.alerts.upsert(
            alerts.join(
                existing_alerts, ["transaction_id", "txn_count_24h"], "left_anti"
            ),
            batch_id,
        )
        self.payments.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.latest().drop("txn_date")


class RapidRepeatBursts(EventJob):
    """Detects bursts of two or more payments on a card, each within five minutes of the previous one.

    Runs are partitioned by end date. Single-payment runs are stored too, because a late-arriving
    payment can extend any run or merge two runs.
    """

    columns = ("transaction_id", "transaction_ts", "card_id", "amount", "is_fraud")
    required = ("card_id", "transaction_ts")
    _stored = schema_of(
        card_id=StringType(),
        first_ts=TimestampNTZType(),
        last_ts=TimestampNTZType(),
        txns=LongType(),
        fraud_txns=LongType(),
        total_amount=MONEY_SUM,
        last_date=DateType(),
    )

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        self.runs = ChangeLog(
            spark,
            f"{out}/runs",
            self._stored,
            ["card_id", "first_ts", "last_date"],
            "last_date",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        min_date = batch.agg(F.min("txn_date")).first()[0]
        candidate_partitions = [
            end
            for end in self.runs.partitions
            if (min_date - date.fromisoformat(end)).days <= 1
        ]
        existing_runs = materialize(
            self.runs.latest(self.runs.earlier(batch, batch_id, candidate_partitions))
        )
        merged_runs = merge_runs(
            build_partial_runs(batch).unionByName(existing_runs.drop("last_date"))
        )
        self.runs.replace(
            existing_runs,
            merged_runs.withColumn("last_date", F.col("last_ts").cast("date")),
            batch_id,
        )

    def result(self) -> DataFrame:
        bursts = self.runs.latest().filter(F.col("txns") > 1).drop("last_date")
        return bursts.withColumn("total_amount", F.col("total_amount").cast("double"))


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the table of card-hold alerts for international payments on high-velocity cards."""
    job = VelocityAlerts(spark, f"{output_folder(spark, out)}/velocity_alerts")
    return job.catch_up(read_payment_stream(spark, data_dir))


def stream_rapid_repeat_bursts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sessionize rapid repeat payments into bursts, so that the cardholder confirms each burst once."""
    job = RapidRepeatBursts(spark, f"{output_folder(spark, out)}/bursts")
    return job.catch_up(read_payment_stream(spark, data_dir))
