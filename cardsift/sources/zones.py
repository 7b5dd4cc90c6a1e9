"""The raw, processed and results zones of a data lake under one base path."""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.parsing import is_blank
from cardsift.operators.lines import parse_lines
from cardsift.operators.skew import broadcast_if_small
from cardsift.schemas import TRANSACTION
from cardsift.session import local_frame, shuffle_partitions
from cardsift.sources import delimited, filesystem
from cardsift.sources.scratch import materialize, scratch_scope

# Lines per part when landing a table of lines. Each part is sorted and written by a single task.
PART_LINES = 1_000_000

_RECEIPT_SCHEMA = "file_name string, size_bytes bigint, parts_hash bigint, data_rows bigint, column_count int"


class LakeZones:
    """Data lake zones for delivered files, their columnar copy and derived results.

    Each delivered file is split on line boundaries so that it can be written in parallel, and lands as

        raw/file_name=<name>/part-*.txt                 the header line
        raw/file_name=<name>/rest=<block>/part-*.txt    all remaining lines

    Concatenating the parts in path order reproduces the file, regardless of its size or line endings,
    except that a byte-order mark is dropped and a missing final line feed is added.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.raw = f"{base}/raw"
        self.processed = f"{base}/processed"
        self.results = f"{base}/results"
        self.receipts = f"{base}/receipts"

    def land(
        self, source: str, overwrite: bool = False, part_lines: int = PART_LINES
    ) -> int:
        """Copy the files in ``source`` into the raw zone and return the number copied.

        Previously landed files are skipped unless ``overwrite`` is set. A file counts as landed
        only if its parts in the zone exactly match a receipt. Receipts are written last, so the
        next run repairs any partial write. Text is copied split by split without a shuffle, and
        only new files are read and have their statistics computed.
        """
        delimited.require_source_exists(self.spark, source)
        is_initial_load = not filesystem.list_folder(self.spark, self.receipts)
        if (
            not is_initial_load
            and not delimited.is_raw_zone(self.spark, self.raw)
            and self.has_deliveries()
        ):
            raise FileExistsError(
                f"{self.raw} has the layout of cardsift 0.1; land the files under a new base"
            )
        for zone in (self.raw, self.processed, self.results, self.receipts):
            filesystem.make_folder(self.spark, zone)
        filesystem.write_json(
            self.spark, f"{self.raw}/{delimited.ZONE_MARKER}", {"layout": 2}
        )
        with scratch_scope():
            skipped = None
            if not (overwrite or is_initial_load):
                skipped = broadcast_if_small(self.inventory().select("file_name"))
            if delimited.infer_source_format(
                source
            ) == "parquet" or delimited.is_raw_zone(self.spark, source):
                return self._write(*self._table_parts(source, skipped, part_lines))
            lines = self._text_parts(source, skipped)
            return 0 if lines is None else self._write(*lines)

    def inventory(self) -> DataFrame:
        """Return each landed file's size in bytes, data row count and column count, as recorded at landing."""
        receipts = self.spark.read.schema(_RECEIPT_SCHEMA).parquet(self.receipts)
        return receipts.join(
            self._stored(), ["file_name", "size_bytes", "parts_hash"], "left_semi"
        ).drop("parts_hash")

    def listing(self) -> DataFrame:
        """List ``(zone, path, size_bytes)`` for every file in the three zones without reading file contents."""
        zones = {"raw": self.raw, "processed": self.processed, "results": self.results}
        listings = (
            self._files(folder).select(
                F.lit(zone).alias("zone"), "path", F.col("length").alias("size_bytes")
            )
            for zone, folder in zones.items()
        )
        return reduce(DataFrame.unionByName, listings)

    def has_deliveries(self) -> bool:
        """Return whether the raw zone contains any files."""
        return (
            filesystem.exists(self.spark, self.raw)
            and not self._files(self.raw).isEmpty()
        )

    def read_text_columns(self) -> DataFrame:
        """Read all landed data lines, including malformed ones, as 16 string columns."""
        lines = delimited.read_data_lines(self.spark, self.raw)
        return parse_lines(lines, delimited.to_string_schema(TRANSACTION)).select(
            *TRANSACTION.names
        )

    def preview(self, num_rows: int = 5) -> DataFrame:
        """Return the first ``num_rows`` landed rows as string columns. The scan stops once it has enough rows."""
        landed = self.read_text_columns()
        return local_frame(self.spark, landed.take(num_rows), landed.schema).coalesce(1)

    def read_transactions(self) -> DataFrame:
        """Read all landed data lines with the transaction schema. Malformed values become null."""
        return delimited.read_transactions(self.spark, self.raw, "csv")

    def _files(self, folder: str) -> DataFrame:
        return self.spark.read.load(folder, "binaryFile", recursiveFileLookup=True)

    def _stored(self) -> DataFrame:
        """Return each file's folder, total size and a hash of its part names, which is unique per landing."""
        folder = F.regexp_replace("path", f"/(?:{delimited.REST}=[0-9]+/)?[^/]+$", "")
        parts = self._files(self.raw).select(
            delimited.landed_file_name().alias("file_name"), "path", "length"
        )
        parts_by_file = parts.groupBy("file_name", folder.alias("folder"))
        return parts_by_file.agg(F.sum("length").alias("size_bytes"), _parts_hash())

    def _table_parts(
        self, source: str, skipped: DataFrame | None, part_lines: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split a source of numbered lines into headers and sorted body lines.

        The task count scales with the input once shuffle partitions would average more than ``part_lines`` lines.
        """
        lines = _exclude_files(
            delimited.read_lines(self.spark, source), skipped
        ).withColumnRenamed("line", "value")
        body = _with_block_folder(
            lines.filter(F.col("line_no") > 1).withColumn(
                "block", F.floor(F.col("line_no") / part_lines)
            )
        )
        partition_cols = ["file_name", delimited.REST]
        num_tasks = ceil(body.count() / part_lines)
        repartitioned = (
            body.repartition(num_tasks, *partition_cols)
            if num_tasks > shuffle_partitions(self.spark)
            else body.repartition(*partition_cols)
        )
        return lines.filter(F.col("line_no") == 1), repartitioned.sortWithinPartitions(
            *partition_cols, "line_no"
        )

    def _text_parts(
        self, source: str, skipped: DataFrame | None
    ) -> tuple[DataFrame, DataFrame] | None:
        """Split text files into headers and body lines, or return ``None`` if there are no files to land.

        Only the paths are collected to the driver, where Spark's file index already holds them.
        """
        file_name = delimited.source_file_name(self.spark, source)
        files = _exclude_files(
            self._files(source).select(file_name.alias("file_name"), "path"), skipped
        )
        if not (
            paths := [
                filesystem.escape_glob(row.path)
                for row in files.select("path").collect()
            ]
        ):
            return None
        lines = delimited.read_text_files(self.spark.read, paths, file_name)
        return lines.filter("is_first"), _with_block_folder(
            lines.filter(~F.col("is_first"))
        )

    def _write(self, headers: DataFrame, body: DataFrame) -> int:
        """Overwrite each file's partition with its header, append the body lines, then write the receipt."""
        headers = materialize(headers.select("file_name", "value"))
        header_writer = headers.write.option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        )
        header_writer.partitionBy("file_name").text(self.raw)
        partition_cols = ["file_name", delimited.REST]
        body.select(*partition_cols, "value").write.partitionBy(*partition_cols).mode(
            "append"
        ).text(self.raw)

        written = (
            self._stored()
            .join(headers, "file_name", "left_semi")
            .select("folder")
            .collect()
        )
        if written:
            self._measured(
                [filesystem.escape_glob(row.folder) for row in written]
            ).write.parquet(self.receipts, "append")
        return len(written)

    def _measured(self, folders: list[str]) -> DataFrame:
        """Compute receipts for the files in the given raw zone folders."""
        is_continuation = F.expr(delimited.is_continuation_sql("path"))
        part_stats = (
            self.spark.read.options(**delimited.TEXT_READ_OPTIONS)
            .text(folders)
            .select("_metadata.file_path", "_metadata.file_size", delimited.line_text())
            .toDF("path", "bytes", "line")
            .groupBy("path", "bytes")
            .agg(
                F.count_if(~is_blank(F.col("line"))).alias("filled"),
                F.max(F.when(~is_continuation, F.size(F.split("line", ",")))).alias(
                    "fields"
                ),
            )
        )
        return part_stats.groupBy(
            delimited.landed_file_name("path").alias("file_name")
        ).agg(
            F.sum("bytes").alias("size_bytes"),
            _parts_hash(),
            F.sum(F.when(is_continuation, F.col("filled")).otherwise(0)).alias(
                "data_rows"
            ),
            F.max("fields").alias("column_count"),
        )


def _exclude_files(files: DataFrame, skipped: DataFrame | None) -> DataFrame:
    return files if skipped is None else files.join(skipped, "file_name", "left_anti")


def _with_block_folder(lines: DataFrame) -> DataFrame:
    """Add a partition column from each line's block, zero-padded so that folder names sort in numeric order."""
    return lines.withColumn(
        delimited.REST, F.lpad(F.col("block").cast("string"), 15, "0")
    )


def _parts_hash() -> Column:
    part_name = F.regexp_extract("path", f"(?:{delimited.REST}=[0-9]+/)?[^/]+$", 0)
    return F.bit_xor(F.xxhash64(part_name)).alias("parts_hash")
