"""Running totals of the payment feed: per hour, per day and per card.

Each job updates its totals incrementally, so previously processed payments are never re-aggregated.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from cardsift.functions import signals
from cardsift.functions.clock import truncate_to_hour, month_start
from cardsift.functions.exact import (
    MONEY_SUM,
    is_valid_money,
    to_money,
    rounded_percent,
    rounded_ratio,
)
from cardsift.operators.summaries import with_moving_average
from cardsift.operators.tallies import roll_up
from cardsift.schemas import schema_of
from cardsift.sources.scratch import output_folder
from cardsift.sources.versioned import VersionedTable, distinct_values
from cardsift.streaming.events import EventJob
from cardsift.streaming.job import read_payment_stream
from cardsift.streaming.logs import ChangeLog


class TimeAggregationJob(EventJob):
    """Maintains a versioned ``table`` of aggregates whose size is bounded by the number of time buckets.

    Each commit records its ``batch_id``, so a replayed batch is not double-counted.
    """

    table: VersionedTable

    @abstractmethod
    def revise(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch's payments into the aggregates and commit the result."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.notes.get("batch_id", -1) < batch_id:
            self.revise(batch, batch_id)


class HourlyRates(TimeAggregationJob):
    """Maintains fraud counts and rates per hour and channel. Late payments update their event-time hour."""

    columns = ("transaction_id", "transaction_ts", "channel", "amount", "is_fraud")
    required = ("transaction_ts",)
    _stored = schema_of(
        hour_start=TimestampNTZType(),
        channel=StringType(),
        txns=LongType(),
        labelled=LongType(),
        fraud_txns=LongType(),
        fraud_pct=DoubleType(),
        fraud_amount=MONEY_SUM,
        month_start=DateType(),
    )

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        self.table = VersionedTable(spark, f"{out}/rates", self._stored, "month_start")

    def revise(self, batch: DataFrame, batch_id: int) -> None:
        txn_ts = F.col("transaction_ts")
        keys = {
            "month_start": month_start(txn_ts),
            "hour_start": truncate_to_hour(txn_ts),
            "channel": F.col("channel"),
        }
        measures = {
            "txns": F.lit(1),
            "labelled": signals.flag(signals.is_labelled()),
            "fraud_txns": signals.flag(signals.is_fraud()),
            "fraud_amount": F.zeroifnull(signals.fraud_money()),
        }
        months = distinct_values(batch, month_start(txn_ts))
        deltas = batch.withColumns(keys | measures)
        totals = roll_up(
            self.table.read(months).unionByName(deltas, allowMissingColumns=True),
            *keys,
            measures=measures,
        )
        fraud_pct = rounded_percent(F.col("fraud_txns"), F.col("labelled"))
        self.table.replace(
            totals.withColumn("fraud_pct", fraud_pct), months, batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn("fraud_amount", F.col("fraud_amount").cast("double"))
            .drop("month_start")
        )


class DailyTrend(TimeAggregationJob):
    """Maintains daily counts and their moving average. With only one row per day, the table is rewritten in full."""

    columns = ("transaction_id", "transaction_ts", "is_fraud")
    required = ("transaction_ts",)
    _stored = schema_of(
        txn_date=DateType(),
        txns=LongType(),
        fraud_txns=LongType(),
        fraud_7d_avg=DoubleType(),
        year=IntegerType(),
    )

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        self.table = VersionedTable(spark, f"{out}/trend", self._stored, "year")

    def revise(self, batch: DataFrame, batch_id: int) -> None:
        measures = {"txns": F.lit(1), "fraud_txns": signals.flag(signals.is_fraud())}
        deltas = batch.withColumns(measures)
        counts = roll_up(
            self.table.read().unionByName(deltas, allowMissingColumns=True),
            "txn_date",
            measures=measures,
        )
        self.table.replace(
            with_moving_average(counts).withColumn("year", F.year("txn_date")),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("year")


class LiveCardProfiles(EventJob):
    """Maintains per-card profiles. Exact sums are kept in the state store; each batch upserts only changed cards."""

    columns = ("transaction_id", "transaction_ts", "card_id", "amount", "is_fraud")
    required = ("card_id",)
    output_mode = "update"
    _stored = schema_of(
        card_id=StringType(),
        txns=LongType(),
        fraud_txns=LongType(),
        avg_amount=DoubleType(),
        last_ts=TimestampNTZType(),
        risk_flag=StringType(),
    )

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        self.store = ChangeLog(spark, f"{out}/profiles", self._stored, ["card_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        grouped_by_card = super().prepare(stream).groupBy("card_id")
        amount = F.col("amount")
        return grouped_by_card.agg(
            F.count("*").alias("txns"),
            F.count_if(signals.is_fraud()).alias("fraud_txns"),
            rounded_ratio(
                F.sum(to_money(amount)), F.count_if(is_valid_money(amount)), 2
            ).alias("avg_amount"),
            F.max("transaction_ts").alias("last_ts"),
        ).withColumn("risk_flag", signals.risk_flag(F.col("fraud_txns")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.store.latest()


def stream_hourly_fraud_rates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the fraud count and rate per hour and channel from the payment stream."""
    return HourlyRates(spark, f"{output_folder(spark, out)}/hourly_rates").catch_up(
        read_payment_stream(spark, data_dir)
    )


def stream_daily_trend(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the daily fraud count and its 7-day moving average from the payment stream."""
    return DailyTrend(spark, f"{output_folder(spark, out)}/live_trend").catch_up(
        read_payment_stream(spark, data_dir)
    )


def stream_card_profiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally build each card's risk profile from the payment stream, starting from an empty store."""
    job = LiveCardProfiles(spark, f"{output_folder(spark, out)}/live_profiles")
    return job.catch_up(read_payment_stream(spark, data_dir))
