"""Shared infrastructure for streaming jobs: sources, triggers, checkpoints and state."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cardsift.schemas import PAYMENT_EVENT
from cardsift.session import cached
from cardsift.sources import filesystem
from cardsift.sources.scratch import scratch_scope
from cardsift.sources.tables import table_path

# Approximate input size per core for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 1 << 30
# By default, Spark ignores a new file last modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"
# State grows unbounded without a watermark, so keep it on disk in RocksDB and checkpoint only the changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that limits micro-batches by file count if given, otherwise by size."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = PAYMENT_EVENT,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_payment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment feed in ``data_dir`` as a stream, using its declared schema."""
    return read_parquet_stream(spark, table_path(data_dir, "auth_events"))


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``out``."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer configured with its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all input processed so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given.

        Applies ``STATE_SETTINGS`` to the session without overriding values that are already set.
        """
        for setting, value in STATE_SETTINGS.items():
            self.spark.conf.set(setting, self.spark.conf.get(setting, value))
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.writer(stream)
            .option("checkpointLocation", f"{self.out}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class ForeachBatchJob(StreamJob):
    """Base class for jobs that use ``foreachBatch`` because the built-in sinks are not sufficient."""

    output_mode = "append"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including stateful ones, that run before ``foreachBatch``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch. Spark may replay the last batch after a restart."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._absorb)
        )

    def _absorb(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), scratch_scope():
            # count() also evaluates every partition, which Spark requires in order to commit their state.
            if batch.count():
                self.process(batch, batch_id)
