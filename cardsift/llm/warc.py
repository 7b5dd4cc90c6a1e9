"""Read and write WARC 1.1 archives (ISO 28500), with payload deduplication."""

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.archive_files import (
    MAX_LINE_BYTES,
    read_nonblank_line,
    read_block,
    read_records,
    write_records,
)
from cardsift.llm.expressions import let
from cardsift.operators.skew import broadcast_if_small, skew_join
from cardsift.sources.scratch import materialize

# Mapping from column name to WARC header field, and the standard profile URI for identical-payload revisits.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CONTENT_LENGTH = re.compile(
    r"^content-length:\s*([0-9]+)", re.IGNORECASE | re.MULTILINE
)


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, converting 40 bits at a time."""
    digits = let(
        F.sha1(content),
        lambda digest: F.concat(
            *(
                F.lpad(F.conv(F.substring(digest, pos, 10), 16, 32), 8, "0")
                for pos in (1, 11, 21, 31)
            )
        ),
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def name_based_id(name: Column) -> Column:
    """Return a deterministic record ID: the SHA-1 digest of ``name`` formatted as a version 5 UUID."""
    return F.regexp_replace(
        F.sha1(name),
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )


def mark_revisits(
    records: DataFrame, min_bytes: int = 0, order_by: Column | None = None
) -> DataFrame:
    """Convert untruncated responses with duplicate payloads of at least ``min_bytes`` into revisit records.

    The record with the lowest ``order_by`` (date by default) is kept as the original, with ties broken by lowest
    record ID. A revisit keeps its HTTP headers and digest but drops the payload. Digests are compared without the
    payloads and the result is joined back on ``record_id``, so a payload shared by millions of records causes no skew.
    """
    eligible = (
        (F.col("record_type") == "response")
        & F.col("truncated").isNull()
        & (F.length("payload") >= min_bytes)
    )
    capture = F.struct(
        (F.col("date") if order_by is None else order_by).alias("rank"),
        "record_id",
        "target_uri",
        "date",
    )
    index = records.select(
        "record_id",
        "payload_digest",
        capture.alias("capture"),
        eligible.alias("eligible"),
    )
    index = materialize(index).filter("eligible")
    originals = index.groupBy("payload_digest").agg(
        F.min("capture").alias("original"), F.count("*").alias("captures")
    )
    revisits = (
        skew_join(
            index, originals.filter(F.col("captures") > 1), "payload_digest", "inner"
        )
        .filter(F.col("record_id") != F.col("original.record_id"))
        .select(
            "record_id",
            F.lit(REVISIT_PROFILE).alias("profile"),
            F.col("original.record_id").alias("refers_to"),
            F.col("original.target_uri").alias("refers_to_uri"),
            F.col("original.date").alias("refers_to_date"),
        )
        .distinct()
    )
    is_revisit = F.col("refers_to").isNotNull()
    return (
        records.drop(*revisits.columns[1:])
        .join(broadcast_if_small(revisits), "record_id", "left")
        .withColumns(
            {
                "record_type": F.when(is_revisit, "revisit").otherwise(
                    F.col("record_type")
                ),
                "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
            }
        )
    )


def write_warc(records: DataFrame, output_dir: str, level: int = 3) -> DataFrame:
    """Write records to new ``.warc.gz`` files, each starting with a ``warcinfo``, and return ``(file, records, bytes)``.

    The input has ``http_head``, ``payload`` and any of the ``HEADER_FIELDS``; other columns are ignored. Null
    fields are omitted, null content is written as empty, and line breaks in a field become spaces. The block length
    and digest are computed here. Duplicate rows are preserved, and empty input produces no files.
    """
    block = F.concat(
        *(F.coalesce(part, F.lit(b"")) for part in ("http_head", "payload"))
    )
    with_blocks = records.withColumn("block", block).withColumns(
        {
            "block_digest": F.concat(F.lit("sha1:"), sha1_base32(F.col("block"))),
            "content_length": F.length("block"),
        }
    )
    header_lines = [
        F.concat(
            F.lit(f"{field}: "),
            F.regexp_replace(F.col(column).cast("string"), "[\r\n]", " "),
        )
        for column, field in HEADER_FIELDS.items()
        if column in with_blocks.columns
    ]
    separator = F.lit(b"\r\n\r\n")
    record = F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines).cast("binary"),
        separator,
        "block",
        separator,
    )
    written_at = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    return write_records(
        with_blocks.select(record.alias("record")),
        output_dir,
        ".warc.gz",
        lambda name: _build_warcinfo_record(name, written_at),
        level,
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per WARC record: ``file``, ``position``, the ``HEADER_FIELDS``, ``http_head`` and ``payload``.

    Missing fields are null. ``intact`` indicates whether the block matches its declared SHA-1 digest, and is null
    if none is declared. The read fails on a non-WARC file.
    """
    raw_records = read_records(
        spark, path, _parse_records, "header string, http_head binary, payload binary"
    )
    fields = {
        column: F.get(
            F.regexp_extract_all(
                "header", F.lit(rf"\n(?i:{field}):[ \t]*([^\r\n]*)"), 1
            ),
            0,
        )
        for column, field in HEADER_FIELDS.items()
    }
    digest = F.concat(F.lit("sha1:"), sha1_base32(F.concat("http_head", "payload")))
    return (
        raw_records.withColumns(
            fields | {"content_length": fields["content_length"].try_cast("long")}
        )
        .withColumn(
            "intact",
            F.when(
                F.col("block_digest").startswith("sha1:"),
                F.col("block_digest") == digest,
            ),
        )
        .drop("header")
    )


def _build_warcinfo_record(filename: str, written_at: str) -> bytes:
    body = "software: cardsift\r\nformat: WARC File Format 1.1\r\n"
    return (
        f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <{uuid5(NAMESPACE_URL, filename).urn}>\r\n"
        f"WARC-Date: {written_at}\r\nWARC-Filename: {filename}\r\nContent-Type: application/warc-fields\r\n"
        f"Content-Length: {len(body)}\r\n\r\n{body}\r\n\r\n"
    ).encode()


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    while first_line := read_nonblank_line(stream):
        lines = [first_line]
        while (line := stream.readline(MAX_LINE_BYTES)).strip():
            lines.append(line)
        header = b"".join(lines).decode(errors="replace")
        if not header.startswith("WARC/") or not (
            length_match := CONTENT_LENGTH.search(header)
        ):
            raise ValueError(f"not a WARC record: {header[:80]!r}")
        yield header, *read_block(stream, int(length_match[1]))
