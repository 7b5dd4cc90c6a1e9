"""Read legacy ARC archives (versions 1 and 2) and convert them to WARC."""

from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.archive_files import read_nonblank_line, read_block, read_records
from cardsift.llm.warc import mark_revisits, name_based_id, sha1_base32, write_warc

# Record header fields for each ARC format version.
HEADER_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
# Legacy crawlers left spaces in URLs and content types, and omitted the time from some dates.
FIELD_PATTERNS = {
    "url": ".+?",
    "date": "[0-9]{8,17}",
    "content_type": ".*?",
    "length": "[0-9]{1,18}",
}
VERSION_BLOCK = "filedesc:"


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int | None = 0,
    priority: Column | None = None,
) -> DataFrame:
    """Convert the ARC files under ``source`` into new ``.warc.gz`` files in ``target`` and return their manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated (``priority`` is passed to ``warc.mark_revisits``);
    None disables deduplication. No record is dropped: see ``read_arc`` and ``to_warc_records`` for malformed ones.
    """
    df = to_warc_records(read_arc(spark, source))
    return write_warc(
        (
            df
            if min_revisit_bytes is None
            else mark_revisits(df, min_revisit_bytes, priority)
        ),
        target,
    )


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read ARC files into a DataFrame with one row per record.

    Columns are ``file``, ``position``, ``version``, ``header``, the header fields, ``http_head`` and ``payload``.
    Records are split by their declared lengths, so payloads may contain any bytes. Fields that the version lacks
    or that equal ``-`` are null. An invalid header line yields a record with no content and all-null fields, and
    parsing resumes at the next line. If a file ends early, its last record is marked ``truncated``.
    """
    raw_df = read_records(
        spark,
        path,
        _parse_records,
        "version int, header string, http_head binary, payload binary",
    )

    def parse_header(version: int) -> Column:
        names = HEADER_FIELDS[version]
        pattern = (
            "^"
            + " ".join(f"({FIELD_PATTERNS.get(name, '[^ ]+')})" for name in names)
            + r"\z"
        )
        delimited = F.regexp_replace(
            "header",
            f"(?s){pattern}",
            "\n".join(f"${i + 1}" for i in range(len(names))),
        )
        values = F.split(delimited, "\n")
        return F.when(
            F.size(values) == len(names), F.map_from_arrays(F.lit(list(names)), values)
        )

    # A version 2 file may still start with a version 1 header line.
    parsed_df = raw_df.withColumn(
        "fields",
        F.coalesce(F.when(F.col("version") == 2, parse_header(2)), parse_header(1)),
    )
    flat_df = parsed_df.withColumns(
        {name: F.nullif(F.col("fields")[name], F.lit("-")) for name in HEADER_FIELDS[2]}
    )
    typed_df = flat_df.withColumns(
        {name: F.col(name).try_cast("long") for name in ("status", "offset", "length")}
    )
    is_truncated = F.coalesce(
        F.length("http_head") + F.length("payload") < F.col("length"), F.lit(False)
    )
    return typed_df.drop("fields").withColumn("truncated", is_truncated)


def to_warc_records(arc_df: DataFrame) -> DataFrame:
    """Convert ARC records to WARC records with the schema expected by ``warc.write_warc``.

    Content with HTTP headers becomes a ``response`` and other content a ``resource``. Version blocks and malformed
    lines become ``metadata``. Record IDs are derived from file, position and header, so they are stable across
    conversions of the same files. ARC timestamps are UTC; missing or invalid ones default to the Unix epoch.
    """
    is_malformed = F.col("length").isNull()
    is_http = F.length("http_head") > 0
    is_metadata = is_malformed | (F.col("header").startswith(VERSION_BLOCK) & ~is_http)
    iso_ts = F.regexp_replace(
        F.rpad("date", 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    payload = F.when(is_malformed, F.col("header").cast("binary")).otherwise(
        F.col("payload")
    )
    declared_type = F.coalesce(
        F.nullif("content_type", F.lit("")), F.lit("application/octet-stream")
    )
    return arc_df.select(
        name_based_id(F.concat_ws(" ", "file", "position", "header")).alias(
            "record_id"
        ),
        F.when(is_metadata, "metadata")
        .when(is_http, "response")
        .otherwise("resource")
        .alias("record_type"),
        F.when(iso_ts.try_cast("timestamp").isNotNull(), iso_ts)
        .otherwise("1970-01-01T00:00:00Z")
        .alias("date"),
        F.replace("url", F.lit(" "), F.lit("%20")).alias("target_uri"),
        F.nullif("ip_address", F.lit("0.0.0.0")).alias("ip_address"),
        F.when(is_http, "application/http; msgtype=response")
        .otherwise(declared_type)
        .alias("content_type"),
        F.when(F.col("truncated"), "unspecified").alias("truncated"),
        F.concat(F.lit("sha1:"), sha1_base32(payload)).alias("payload_digest"),
        "http_head",
        payload.alias("payload"),
    )


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    version = 1
    while line := read_nonblank_line(stream):
        header = line.rstrip().decode(errors="replace")
        *fields, length = header.split(" ")
        has_length = (
            len(fields) >= 4
            and length.isascii()
            and length.isdigit()
            and len(length) <= 18
        )
        is_header = has_length and any(
            f.isascii() and f.isdigit() and 8 <= len(f) <= 17 for f in fields[2:-1]
        )
        http_head, payload = read_block(stream, int(length) if is_header else 0)
        if header.startswith(VERSION_BLOCK) and not http_head:
            version = 2 if payload.startswith(b"2 ") else 1
        yield version, header, http_head, payload
