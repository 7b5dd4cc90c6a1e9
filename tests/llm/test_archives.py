"""Tests for ARC to WARC conversion, using synthetic valid and corrupt archives."""

import gzip
from base64 import b32encode
from hashlib import sha1
from uuid import UUID

import pytest

from cardsift.llm.arc import convert_arc_to_warc, read_arc
from cardsift.llm.warc import read_warc, write_warc
from cardsift.session import local_frame
from tests.llm.corpus import with_conflicting_columns

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HEADER_LIKE_PAYLOAD = b"\nhttp://fake.example/ 0.0.0.0 20010101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n\xff\x00"
LARGE_PAYLOAD = bytes(range(256)) * 20_000


def make_arc_record(fields, content):
    return f"{fields} {len(content)}\n".encode() + content + b"\n"


def digest(content):
    return "sha1:" + b32encode(sha1(content).digest()).decode()


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    arc_dir = tmp_path_factory.mktemp("old archives %41")
    v1_records = [
        make_arc_record(
            "filedesc://one.arc 0.0.0.0 19970101000000 text/plain",
            b"1 0 test\nURL IP-address\n",
        ),
        make_arc_record(
            "http://a.example/late 192.0.2.1 19990102030405 text/html",
            HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
        ),
        make_arc_record(
            "http://a.example/a b 192.0.2.1 19970102 text/html; charset=x", HTTP_HEADERS
        ),
        b"this line is no header\n",
        make_arc_record(
            "dns:a.example 192.0.2.9 19971399000000 text/dns", b"192.0.2.1"
        ),
        make_arc_record(
            "http://a.example/cut 192.0.2.1 19970102030405 text/html",
            HTTP_HEADERS + b"0123456789",
        )[:-8],
    ]
    v2_records = [
        make_arc_record(
            "filedesc://two.arc 0.0.0.0 19980101000000 text/plain 200 - - 0 two.arc",
            b"2 0 test\nURL\n",
        ),
        make_arc_record(
            "http://b.example/early 192.0.2.2 19980102030405 text/html 302 abc /moved 77 two.arc",
            HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
        ),
        make_arc_record(
            "http://b.example/large 192.0.2.2 19980102030405 image/png 200 - - 99 two.arc",
            HTTP_HEADERS + LARGE_PAYLOAD,
        ),
    ]
    (arc_dir / "one.arc").write_bytes(b"".join(v1_records))
    (arc_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    (arc_dir / "empty.arc").touch()
    return str(arc_dir)


def test_parses_v1_and_v2_arc_headers(spark, source):
    rows = {row.url: row for row in read_arc(spark, source).collect()}
    v2_row = rows["http://b.example/early"]
    v1_row = rows["http://a.example/a b"]
    assert (
        v2_row.version,
        v2_row.status,
        v2_row.checksum,
        v2_row.location,
        v2_row.offset,
    ) == (2, 302, "abc", "/moved", 77)
    assert (v1_row.version, v1_row.status, v1_row.payload) == (1, None, b"")
    assert v1_row.content_type == "text/html; charset=x"
    assert [url for url, row in rows.items() if row.truncated] == [
        "http://a.example/cut"
    ]


def test_recovers_partial_payload_from_truncated_gzip(spark, tmp_path):
    member = gzip.compress(
        make_arc_record(
            "http://a.example/ 192.0.2.1 19990102030405 image/png",
            HTTP_HEADERS + LARGE_PAYLOAD,
        )
    )
    (tmp_path / "broken.arc.gz").write_bytes(member + member[: len(member) // 2])
    first, second = read_arc(spark, str(tmp_path)).collect()
    assert (first.truncated, second.truncated) == (False, True)
    assert second.payload and LARGE_PAYLOAD.startswith(second.payload)


def test_converts_every_arc_record_to_warc(spark, source, tmp_path):
    manifest = convert_arc_to_warc(spark, source, str(tmp_path / "new files")).collect()
    records = (
        read_warc(spark, str(tmp_path / "new files"))
        .filter("record_type <> 'warcinfo'")
        .collect()
    )
    rows = {(row.target_uri or "").rpartition("/")[2]: row for row in records}
    assert (
        sum(file.records for file in manifest)
        == len({row.record_id for row in records})
        == 9
    )
    assert all(
        row.intact and UUID(row.record_id.strip("<>")).version == 5 for row in records
    )
    assert {
        name: (row.record_type, row.date, row.payload)
        for name, row in rows.items()
        if ".arc" not in name
    } == {
        "early": ("response", "1998-01-02T03:04:05Z", HEADER_LIKE_PAYLOAD),
        "late": ("revisit", "1999-01-02T03:04:05Z", b""),
        "large": ("response", "1998-01-02T03:04:05Z", LARGE_PAYLOAD),
        "a%20b": ("response", "1997-01-02T00:00:00Z", b""),
        "cut": ("response", "1997-01-02T03:04:05Z", b"012"),
        "dns:a.example": ("resource", "1970-01-01T00:00:00Z", b"192.0.2.1"),
        "": ("metadata", "1970-01-01T00:00:00Z", b"this line is no header"),
    }
    revisit = rows["late"]
    assert (revisit.refers_to, revisit.payload_digest, revisit.http_head) == (
        rows["early"].record_id,
        digest(HEADER_LIKE_PAYLOAD),
        HTTP_HEADERS,
    )
    assert (revisit.block_digest, rows["cut"].truncated) == (
        digest(HTTP_HEADERS),
        "unspecified",
    )


@pytest.mark.parametrize("revisit_bytes", [None, len(HEADER_LIKE_PAYLOAD) + 1])
def test_no_revisit_records_when_disabled_or_below_size_threshold(
    spark, source, tmp_path, revisit_bytes
):
    convert_arc_to_warc(spark, source, str(tmp_path), revisit_bytes)
    assert (
        read_warc(spark, str(tmp_path)).filter("record_type = 'response'").count() == 5
    )


def test_output_follows_warc_format_for_malformed_and_duplicate_rows(spark, tmp_path):
    schema = "record_type string, target_uri string, date string, http_head binary, payload binary"
    records_df = with_conflicting_columns(
        local_frame(
            spark, [("resource", "a\r\nForged: 1", None, None, None)] * 2, schema
        )
    )
    write_warc(records_df.coalesce(1), str(tmp_path))
    (file,) = tmp_path.iterdir()
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: a  Forged: 1\r\nWARC-Block-Digest: {digest(b'')}"
    content = gzip.decompress(file.read_bytes())
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    ) and file.name.endswith(".warc.gz")
    assert content.endswith(
        f"{header}\r\nContent-Length: 0\r\n\r\n\r\n\r\n".encode() * 2
    )


def test_empty_source_directory_produces_no_files(spark, tmp_path):
    (tmp_path / "old").mkdir()
    assert convert_arc_to_warc(
        spark, str(tmp_path / "old"), str(tmp_path / "new")
    ).isEmpty()
    assert read_warc(spark, str(tmp_path / "new")).isEmpty()
