"""Deduplicate the at-least-once payment feed for exactly-once processing."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, StringType, StructType

from cardsift.functions import signals
from cardsift.operators.deliveries import delay_seconds, classify_timeliness
from cardsift.operators.skew import skew_join
from cardsift.schemas import CARD_PROFILE, PAYMENT_EVENT, schema_of
from cardsift.sources.scratch import output_folder
from cardsift.sources.tables import read_table
from cardsift.streaming.job import ForeachBatchJob, read_payment_stream
from cardsift.streaming.logs import BatchLog


class EventJob(ForeachBatchJob):
    """Base class for jobs that consume the payment feed, deduplicated by ``transaction_id``.

    The state store retains every ID seen, so dropping a duplicate costs one lookup however late it arrives.
    """

    # Feed columns to select, and columns that must be non-null for a payment to be processed.
    columns: tuple[str, ...] = tuple(PAYMENT_EVENT.names)
    required: tuple[str, ...] = ("transaction_id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        payments = (
            stream.dropna(subset=self.required)
            .select(*self.columns)
            .dropDuplicates(["transaction_id"])
        )
        return payments.withColumn("txn_date", signals.txn_date())


class LandingJob(EventJob):
    """Enriches payments with the ``added`` columns and appends them to a log partitioned by transaction date."""

    added: StructType

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        log_schema = schema_of(PAYMENT_EVENT, self.added, txn_date=DateType())
        self.log = BatchLog(spark, f"{out}/events", log_schema, "txn_date")

    @abstractmethod
    def enrich(self, payments: DataFrame) -> DataFrame:
        """Return the batch's payments with the ``added`` columns."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(self.enrich(batch), batch_id)


class EventLanding(LandingJob):
    """Lands every payment with all feed columns, plus its gateway arrival delay and timeliness."""

    added = schema_of(delay_seconds=DoubleType(), timeliness=StringType())

    def enrich(self, payments: DataFrame) -> DataFrame:
        return payments.withColumn("delay_seconds", delay_seconds()).withColumn(
            "timeliness", classify_timeliness(F.col("delay_seconds"))
        )

    def result(self) -> DataFrame:
        return self.log.read().select(
            "transaction_id", "card_id", "transaction_ts", "amount", *self.added.names
        )


class ProfileLookup(LandingJob):
    """Lands every payment enriched with its card's profile from the card store."""

    _cells = ("risk_flag", "fraud_txns", "avg_amount")
    added = schema_of(
        schema_of(in_store=BooleanType()),
        StructType([CARD_PROFILE[name] for name in _cells]),
        amount_vs_card_avg=DoubleType(),
    )

    def __init__(self, spark: SparkSession, out: str, profiles: DataFrame):
        super().__init__(spark, out)
        self.profiles = profiles.select(
            "card_id", *self._cells, F.lit(True).alias("found")
        )

    def enrich(self, payments: DataFrame) -> DataFrame:
        positive_avg_amount = F.when(F.col("avg_amount") > 0, F.col("avg_amount"))
        return skew_join(payments, self.profiles, "card_id").withColumns(
            {
                "in_store": F.col("found").isNotNull(),
                "amount_vs_card_avg": F.col("amount") / positive_avg_amount,
            }
        )

    def result(self) -> DataFrame:
        return self.log.read().select(
            "transaction_id", "card_id", "amount", *self.added.names
        )


def stream_event_landing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Land each payment in the feed exactly once and return the payments with their delay and timeliness."""
    return EventLanding(spark, f"{output_folder(spark, out)}/event_landing").catch_up(
        read_payment_stream(spark, data_dir)
    )


def stream_profile_lookup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join each incoming payment to its card's stored profile for screening."""
    profiles = read_table(spark, data_dir, "card_risk")
    job = ProfileLookup(spark, f"{output_folder(spark, out)}/profile_lookup", profiles)
    return job.catch_up(read_payment_stream(spark, data_dir))
