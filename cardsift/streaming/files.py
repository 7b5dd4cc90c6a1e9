"""Streaming ingestion of incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, StringType

from cardsift.functions import signals
from cardsift.functions.exact import to_money, total
from cardsift.operators.lines import ACCEPTED, QUARANTINED, route_lines
from cardsift.schemas import TRANSACTION, schema_of
from cardsift.sources.delimited import read_data_lines
from cardsift.sources.scratch import output_folder
from cardsift.sources.tables import table_path
from cardsift.sources.zones import LakeZones
from cardsift.streaming.job import StreamJob, file_stream_reader

_STORED_SCHEMA = schema_of(
    TRANSACTION,
    file_name=StringType(),
    line=StringType(),
    reject_reason=StringType(),
    outcome=StringType(),
    txn_month=IntegerType(),
)


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the data lines, excluding headers, of CSV files arriving in a directory or raw zone."""
    return read_data_lines(spark, input_dir, file_stream_reader(spark, files_per_batch))


class FileIngest(StreamJob):
    """Appends valid lines to a month-partitioned table and quarantines invalid ones.

    Both outputs are partitions of one file sink, so Spark commits each batch to them atomically.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        lines = route_lines(stream, TRANSACTION).withColumn(
            "txn_month", signals.txn_month()
        )
        return (
            lines.writeStream.format("parquet")
            .partitionBy("outcome", "txn_month")
            .option("path", self._sink)
        )

    def table(self) -> DataFrame:
        """Return the accepted rows with their source file name."""
        return self._read(ACCEPTED).select(*TRANSACTION.names, "file_name", "txn_month")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file name and reject reason."""
        return self._read(QUARANTINED).select("file_name", "line", "reject_reason")

    def result(self) -> DataFrame:
        lines = self.table().unionByName(self.quarantine(), allowMissingColumns=True)
        return lines.groupBy("file_name").agg(
            F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
            F.count("reject_reason").alias("rejected"),
            F.count_if(signals.is_fraud()).alias("fraud_txns"),
            total(to_money(F.col("amount"))).cast("double").alias("total_amount"),
        )

    @property
    def _sink(self) -> str:
        return f"{self.out}/lines"

    def _read(self, outcome: str) -> DataFrame:
        return (
            self.spark.read.schema(_STORED_SCHEMA)
            .parquet(self._sink)
            .filter(F.col("outcome") == outcome)
        )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Land the input files in the raw zone, ingest each one once and return per-file totals."""
    base_dir = output_folder(spark, out)
    zones = LakeZones(spark, base_dir)
    zones.land(table_path(data_dir, "txn_lines"))
    return FileIngest(spark, f"{base_dir}/file_ingest").catch_up(
        read_line_stream(spark, zones.raw)
    )
