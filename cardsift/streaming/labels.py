"""Match payments to their labels, which may arrive weeks late, before the payment, more than once or never."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from cardsift.operators.labels import filter_valid_labels
from cardsift.operators.skew import skew_join
from cardsift.schemas import LABEL_EVENT, TRANSACTION, schema_of
from cardsift.sources.scratch import materialize, output_folder
from cardsift.sources.tables import table_path
from cardsift.streaming.job import ForeachBatchJob, read_parquet_stream
from cardsift.streaming.logs import ChangeLog

_LABEL_FIELDS = {
    "labelled_ts": TimestampNTZType(),
    "label_id": LongType(),
    "label": IntegerType(),
}
# Surrogate key for a payment: its batch ID and its row ID within that batch. Both are null for orphan labels.
_ARRIVAL_FIELDS = {"arrived_in": LongType(), "arrival_no": LongType()}


def union_payments_and_labels(
    payments: DataFrame, label_events: DataFrame
) -> DataFrame:
    """Union both streams so that they share one checkpoint. Only label events have a non-null ``label``."""
    labels = filter_valid_labels(label_events).withColumnRenamed("is_fraud", "label")
    return payments.unionByName(labels, allowMissingColumns=True)


class LabelMatching(ForeachBatchJob):
    """Stores every payment with its latest label. Unmatched labels are kept as orphans until their payment arrives.

    Each batch looks up only its own transaction IDs and writes only new or relabelled rows.
    """

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        log_schema = schema_of(TRANSACTION, **_ARRIVAL_FIELDS, **_LABEL_FIELDS)
        self.rows = ChangeLog(
            spark, f"{out}/labelled", log_schema, ["transaction_id", *_ARRIVAL_FIELDS]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*TRANSACTION.names, *_LABEL_FIELDS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        existing = materialize(self.rows.latest(self.rows.earlier(batch, batch_id)))
        is_payment = F.col("label").isNull()
        arrival_values = F.lit(batch_id).cast("long"), F.monotonically_increasing_id()
        arrival_cols = (F.when(is_payment, value) for value in arrival_values)
        combined = existing.unionByName(
            materialize(batch.withColumns(dict(zip(_ARRIVAL_FIELDS, arrival_cols))))
        )
        latest_labels = materialize(
            combined.groupBy("transaction_id")
            .agg(
                F.max(F.struct(*_LABEL_FIELDS)).alias("verdict"),
                F.count("arrived_in").alias("payments"),
            )
            .select("transaction_id", "payments", "verdict.*")
            .dropna(subset="label")
        )
        labelled = skew_join(
            combined.dropna(subset="arrived_in").drop(*_LABEL_FIELDS),
            latest_labels,
            "transaction_id",
        )
        orphans = latest_labels.filter(F.col("payments") == 0)
        self.rows.replace(
            existing, labelled.unionByName(orphans, allowMissingColumns=True), batch_id
        )

    def table(self) -> DataFrame:
        """Return all transaction columns plus ``label``, ``labelled_ts`` and ``status`` (labelled/waiting/orphan)."""
        status = F.when(F.col("arrived_in").isNull(), "orphan").when(
            F.col("label").isNull(), "waiting"
        )
        return self.rows.latest().select(
            *TRANSACTION.names,
            "label",
            "labelled_ts",
            status.otherwise("labelled").alias("status"),
        )

    def result(self) -> DataFrame:
        payment_cols = ("transaction_id", "transaction_ts", "card_id", "amount")
        return self.table().select(*payment_cols, "label", "labelled_ts", "status")


def stream_label_matching(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the table of payments and their latest labels as records arrive on either stream."""
    payments = read_parquet_stream(
        spark, table_path(data_dir, "card_txns"), TRANSACTION
    )
    labels = read_parquet_stream(
        spark, table_path(data_dir, "label_events"), LABEL_EVENT
    )
    job = LabelMatching(spark, f"{output_folder(spark, out)}/label_matching")
    return job.catch_up(union_payments_and_labels(payments, labels))
