"""Tests for ARC and WARC handling. All archives are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import uuid
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from turnout.errors import FaultyInput
from turnout.llm.arc import read_arc
from turnout.llm.arc_to_warc import convert_archives
from turnout.llm.warc import read_warc, write_warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Binary payload containing lines that look like ARC and WARC headers.
LARGE_PAYLOAD = (
    bytes(range(256)) * 4
    + b"\nhttp://a.example/ 192.0.2.1 19990101000000 a/b 3\nWARC/1.1\r\n"
)


def make_arc_record(fields: str, content: bytes) -> bytes:
    return b"%s %d\n%s\n" % (fields.encode(), len(content), content)


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Test\nURL IP-address\n",
    ),
    make_arc_record(
        "http://a.example/a page 192.0.2.1 19961104142103 text/html; charset=x",
        HTTP_HEADERS + LARGE_PAYLOAD,
    ),
    make_arc_record(
        "dns:a.example 192.0.2.53 199611041421 text/dns",
        b"a.example. 60 IN A 192.0.2.1",
    ),
    make_arc_record("ftp://a.example/empty 0.0.0.0 19961345000000 no-type", b""),
    make_arc_record(
        "http://a.example/small 192.0.2.1 19961104142104 text/html",
        HTTP_HEADERS + LARGE_PAYLOAD[:999],
    ),
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 two.arc",
        b"2 0 Test\n",
    ),
    make_arc_record(
        "http://b.example/é 192.0.2.2 20010325023000 text/html 302 abc /b 99 two",
        HTTP_HEADERS + LARGE_PAYLOAD,
    ),
    make_arc_record(
        "http://b.example/ 192.0.2.2 20010325023001 a/b 200 - - 9 two",
        HTTP_HEADERS + LARGE_PAYLOAD[:999],
    ),
]


def folder_of(parent: Path, **files: bytes) -> str:
    (parent / "given").mkdir()
    for name, content in files.items():
        (parent / "given" / name).write_bytes(content)
    return str(parent / "given")


def read_gzip_members(warc_dir: Path) -> list[bytes]:
    members = []
    for file in warc_dir.glob("part-*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return members


def labeled_sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.fixture(scope="module")
def archives(tmp_path_factory) -> str:
    uncompressed = b"".join(ARC_V1_RECORDS)
    gzipped = b"".join(map(gzip.compress, ARC_V2_RECORDS))
    return folder_of(tmp_path_factory.mktemp("arc"), one=uncompressed, two=gzipped)


@pytest.fixture(scope="module")
def converted(hostile_spark, archives, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("warc") / "converted"
    assert convert_archives(hostile_spark, archives, str(output_dir)).isEmpty()
    return output_dir


def test_parses_arc_v1_and_v2_headers(hostile_spark, archives):
    captures_df = read_arc(hostile_spark, archives).withColumn(
        "date", F.unix_seconds("date")
    )
    _, with_spaces, dns, empty, _, _, redirect, _ = sorted(captures_df.collect())
    assert with_spaces[1:] == (
        *(
            len(ARC_V1_RECORDS[0]),
            "1",
            "http://a.example/a page",
            "192.0.2.1",
            847117263,
        ),
        *("text/html; charset=x", None, None, None, HTTP_HEADERS, LARGE_PAYLOAD, None),
    )
    assert redirect[2:6] == ("2", "http://b.example/é", "192.0.2.2", 985487400)
    assert redirect[6:10] == ("text/html", 302, "abc", "/b")
    assert (dns.date, dns.http_head, empty.date, empty.payload) == (
        847117260,
        None,
        None,
        b"",
    )


def test_each_gzip_member_is_a_valid_warc_record(converted):
    records = {}
    for member in read_gzip_members(converted):
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = body.removesuffix(b"\r\n\r\n")
        assert version == "WARC/1.1" and int(fields["Content-Length"]) == len(body) - 4
        assert fields["WARC-Block-Digest"] == labeled_sha1_digest(block)
        assert uuid.UUID(fields["WARC-Record-ID"].strip("<>")).version == 5
        records[fields["WARC-Date"]] = fields | {"block": block}

    assert [(date, records[date]["WARC-Type"]) for date in sorted(records)] == [
        ("1970-01-01T00:00:00Z", "resource"),
        ("1996-09-23T14:21:03Z", "warcinfo"),
        ("1996-11-04T14:21:00Z", "response"),
        ("1996-11-04T14:21:03Z", "response"),
        ("1996-11-04T14:21:04Z", "response"),
        ("2001-01-01T00:00:00Z", "warcinfo"),
        ("2001-03-25T02:30:00Z", "revisit"),
        ("2001-03-25T02:30:01Z", "response"),
    ]
    original = records["1996-11-04T14:21:03Z"]
    revisit = records["2001-03-25T02:30:00Z"]
    assert (original["block"], revisit["block"]) == (
        HTTP_HEADERS + LARGE_PAYLOAD,
        HTTP_HEADERS,
    )
    assert (
        original["WARC-Payload-Digest"]
        == revisit["WARC-Payload-Digest"]
        == labeled_sha1_digest(LARGE_PAYLOAD)
    )
    assert revisit["WARC-Refers-To"] == original["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a.example/a%20page"


def test_warc_records_round_trip_byte_for_byte(hostile_spark, converted, tmp_path):
    records_df = read_warc(hostile_spark, str(converted))
    assert records_df.where("fault IS NOT NULL").isEmpty()
    write_warc(records_df, str(tmp_path / "again"))
    assert sorted(read_gzip_members(tmp_path / "again")) == sorted(
        read_gzip_members(converted)
    )


def test_conversion_is_deterministic(spark, archives, converted, tmp_path):
    convert_archives(spark, archives, str(tmp_path / "again"))
    assert sorted(read_gzip_members(tmp_path / "again")) == sorted(
        read_gzip_members(converted)
    )


def test_reports_corruption_and_converts_remaining_records(spark, tmp_path):
    filedesc, page, dns, *_ = ARC_V1_RECORDS
    input_dir = folder_of(
        tmp_path,
        a=filedesc + b"not a header\nnor this\n" + dns + page[:-9],
        b=gzip.compress(filedesc) + gzip.compress(page)[:-30],
        c=b"",
    )
    with pytest.raises(FaultyInput, match="3 damaged places"):
        convert_archives(spark, input_dir, str(tmp_path / "warc"), strict=True)
    errors = sorted(
        convert_archives(spark, input_dir, str(tmp_path / "warc")).collect()
    )
    assert [row.fault for row in errors] == ["bad header", "truncated", "bad gzip"]
    records = read_warc(spark, str(tmp_path / "warc")).collect()
    assert len(records) == 4
    assert [row.payload for row in records if row.truncated] == [LARGE_PAYLOAD[:-8]]


def test_corrupt_gzip_member_does_not_affect_other_records(spark, tmp_path):
    filedesc, redirect, small = map(gzip.compress, ARC_V2_RECORDS)
    bad_checksum = redirect[:-8] + bytes(4) + redirect[-4:]
    members = [
        filedesc,
        bad_checksum,
        redirect[:200],
        small,
        bytes(9),
        redirect,
        b"junk",
        small,
    ]
    captures = sorted(
        read_arc(spark, folder_of(tmp_path, a=b"".join(members))).collect()
    )
    assert [(row.fault, row.result_code, row.payload) for row in captures[1:]] == [
        ("bad gzip", None, None),
        (None, 200, LARGE_PAYLOAD[:999]),
        (None, 302, LARGE_PAYLOAD),
        ("bad gzip", None, None),
        (None, 200, LARGE_PAYLOAD[:999]),
    ]
    assert len({row.offset for row in captures}) == len(captures)


def test_detects_block_digest_mismatch(spark, converted, tmp_path):
    input_dir = folder_of(
        tmp_path,
        a=b"".join(read_gzip_members(converted)).replace(b"60 IN A", b"61 IN A"),
    )
    errors_df = (
        read_warc(spark, input_dir)
        .where("fault IS NOT NULL")
        .select("target_uri", "fault")
    )
    assert errors_df.collect() == [("dns:a.example", "wrong block digest")]


def test_converts_records_larger_than_16_mb(spark, tmp_path):
    payload = LARGE_PAYLOAD * 16_000
    input_dir = folder_of(
        tmp_path,
        a=make_arc_record("ftp://a.example/ 192.0.2.1 19990101 a/b", payload) * 2,
    )
    convert_archives(spark, input_dir, str(tmp_path / "warc"))
    digests_df = read_warc(spark, str(tmp_path / "warc")).select(
        F.sha1("payload"), "fault"
    )
    assert digests_df.collect() == [(hashlib.sha1(payload).hexdigest(), None)] * 2


def test_empty_input_directory_produces_no_records(spark, tmp_path):
    convert_archives(spark, folder_of(tmp_path), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()
