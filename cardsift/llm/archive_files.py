"""Streaming I/O for web-archive files in Spark tasks, on any file system that Arrow supports.

This module handles only record framing and compression. Headers are parsed with Spark expressions.
"""

import gzip
import io
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.llm.batches import SLICE_BYTES
from cardsift.sources.filesystem import make_folder, qualify_path
from cardsift.sources.scratch import materialize

GZIP_MAGIC = b"\x1f\x8b"
MAX_LINE_BYTES = 1 << 20
BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def read_records(
    spark: SparkSession,
    path: str,
    parse_records: Callable[[BinaryIO], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Read the files under ``path`` into ``file``, ``position`` (record index) and the ``parse_records`` columns.

    Files may be plain or gzipped. Each is streamed by one task, which buffers a few megabytes or one record at a time.
    """
    output_schema = StructType.fromDDL(f"file string, position bigint, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def read_partition(
        path_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for file in (
            name for batch in path_batches for name in batch["path"].to_pylist()
        ):
            fs, fs_path = _resolve_filesystem(file)
            with io.BufferedReader(fs.open_input_file(fs_path), 1 << 20) as raw:
                stream = (
                    gzip.GzipFile(fileobj=raw)
                    if raw.peek(2).startswith(GZIP_MAGIC)
                    else raw
                )
                for position, record in enumerate(parse_records(stream)):
                    rows.append((file, position, *record))
                    size += len(file) + sum(
                        len(value)
                        for value in record
                        if isinstance(value, (bytes, str))
                    )
                    if size >= SLICE_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                        rows, size = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .mapInArrow(read_partition, output_schema)
    )


def write_records(
    df: DataFrame,
    output_dir: str,
    suffix: str,
    build_header: Callable[[str], bytes],
    level: int,
) -> DataFrame:
    """Write each value of the binary ``record`` column as a gzip member and return ``(file, records, bytes)`` per file.

    Each non-empty partition becomes a new file starting with ``build_header(name)``. It is written to a temporary
    path and renamed once complete. Task retries use the same final name, so an executor failure neither drops nor
    duplicates records.
    """
    spark, run_id = df.sparkSession, uuid4().hex
    make_folder(spark, output_dir)
    output_dir = qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in batch["record"].to_numpy(zero_copy_only=False)
        )
        if (first := next(records, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():05d}-{run_id}{suffix}"
        fs, fs_path = _resolve_filesystem(output_dir)
        temp_path = f"{fs_path}/.{name}.{uuid4().hex}"
        record_count = 1
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            size = out.write(
                gzip.compress(build_header(name), level, mtime=0)
                + gzip.compress(first, level, mtime=0)
            )
            for record_count, record in enumerate(records, 2):
                size += out.write(gzip.compress(record, level, mtime=0))
        fs.move(temp_path, f"{fs_path}/{name}")
        yield pa.record_batch(
            {
                "file": [f"{output_dir}/{name}"],
                "records": [record_count],
                "bytes": [size],
            }
        )

    return materialize(
        df.select("record").mapInArrow(
            write_partition, "file string, records bigint, bytes bigint"
        )
    )


def read_nonblank_line(stream: BinaryIO) -> bytes:
    """Read the next non-blank line with its line ending. Return empty bytes at EOF or if the stream is truncated."""
    try:
        while (line := stream.readline(MAX_LINE_BYTES)).isspace():
            pass
    except EOFError:
        return b""
    return line


def read_block(stream: BinaryIO, length: int) -> tuple[bytes, bytes]:
    """Read up to ``length`` bytes and split them into HTTP headers and payload.

    The headers include the terminating blank line and are empty for non-HTTP content.
    """
    chunks = []
    with suppress(EOFError):
        while length > 0 and (chunk := stream.read1(min(length, SLICE_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
    block = b"".join(chunks)
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        separator.end() if (separator := BLANK_LINE.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))
