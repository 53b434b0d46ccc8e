"""Reading and writing WARC 1.1 files (ISO 28500).

In a DataFrame, a record has the `HEADER_FIELDS` columns plus its content block in two binary columns:
`http_head`, which is null unless the block is an HTTP response, and `payload`. Dates are timestamps,
and the payload digest is SHA-1 in lowercase hex.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.columns import let
from turnout.llm.record_files import (
    BAD_HEADER,
    Frame,
    compress_gzip_member,
    read_content,
    read_frames,
    write_gzip_members,
)

# Maps column names to WARC header field names.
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
    "content_type": "Content-Type",
}
DATE_COLUMNS = ("date", "refers_to_date")
DIGEST_MISMATCH_ERROR = "wrong block digest"

CRLF = "\r\n"
VERSION_LINE = re.compile(rb"WARC/(\d+\.\d+)\r?\n")
LENGTH_LINE = re.compile(rb"\nContent-Length:[ \t]*(\d{1,18})\s", re.IGNORECASE)
# The base32hex alphabet used by Spark's `conv`, and the standard RFC 4648 base32 alphabet.
BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(records: DataFrame, path: str) -> None:
    """Write one `.warc.gz` file per partition to the new directory `path`, without a shuffle.

    Missing and null fields are omitted, and line breaks within a field are replaced with a space.
    A null payload is treated as empty. The content length and block digest are computed on write.
    """
    values = {name: F.col(name) for name in HEADER_FIELDS if name in records.columns}
    values |= {
        name: _format_iso_timestamp(values[name])
        for name in DATE_COLUMNS
        if name in values
    }
    if "payload_digest" in values:
        values["payload_digest"] = _encode_digest(values["payload_digest"])
    block = _build_content_block()
    header = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        *(
            _format_header_line(HEADER_FIELDS[name], value)
            for name, value in values.items()
        ),
        _format_header_line("WARC-Block-Digest", _encode_digest(F.sha1(block))),
        _format_header_line("Content-Length", F.length(block)),
        F.lit(CRLF),
    )
    record = F.concat(header.cast("binary"), block, F.lit(2 * CRLF.encode()))
    write_gzip_members(records, compress_gzip_member(record), path, ".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under `path` into one row per record, with its `file` and `offset`.

    `fault` takes the same values as in `read_arc`, or `wrong block digest` if the block does not
    match the SHA-1 in its header. Payload digests that use another algorithm are read as null.
    """
    values = {
        name: get_header_value("header", field) for name, field in HEADER_FIELDS.items()
    }
    values |= {name: values[name].try_cast("timestamp") for name in DATE_COLUMNS}
    values["payload_digest"] = _digest_to_hex(values["payload_digest"])
    digest_mismatch = _digest_to_hex(
        get_header_value("header", "WARC-Block-Digest")
    ) != F.sha1(_build_content_block())
    return read_frames(spark, path, _parse_warc_frames).select(
        "file",
        "offset",
        *(value.alias(name) for name, value in values.items()),
        "http_head",
        "payload",
        F.coalesce("fault", F.when(digest_mismatch, DIGEST_MISMATCH_ERROR)).alias(
            "fault"
        ),
    )


def get_header_value(headers: Column | str, name: str) -> Column:
    """Return the value of the first WARC or HTTP header called `name`, or null if it is missing."""
    pattern = F.lit(rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)")
    return F.get(F.regexp_extract_all(headers, pattern, 1), 0)


def _build_content_block() -> Column:
    return F.concat(
        *(F.coalesce(part, F.lit(b"")) for part in ("http_head", "payload"))
    )


def _format_header_line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "))


def _format_iso_timestamp(timestamp: Column) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    utc_timestamp = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.concat(
        F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def _encode_digest(sha1: Column) -> Column:
    """Encode a hex digest as base32 with a `sha1:` prefix, the format archive tools expect."""
    digits = F.translate(
        _convert_base(sha1, (16, 10), (32, 8)), BASE32HEX_ALPHABET, BASE32_ALPHABET
    )
    return F.concat(F.lit("sha1:"), digits)


def _digest_to_hex(labelled_digest: Column) -> Column:
    def convert(digits: Column) -> Column:
        from_base32 = _convert_base(
            F.translate(digits, BASE32_ALPHABET, BASE32HEX_ALPHABET), (32, 8), (16, 10)
        )
        return F.when(F.length(digits) == 40, digits).when(
            F.length(digits) == 32, from_base32
        )

    digest = F.regexp_extract(
        F.upper(labelled_digest), r"^SHA-?1:([0-9A-F]{40}|[A-Z2-7]{32})\s*$", 1
    )
    return F.lower(let(digest, convert))


def _convert_base(
    digest: Column, source: tuple[int, int], target: tuple[int, int]
) -> Column:
    """Convert a 160-bit number between bases. Each tuple is (base, digits per 40 bits)."""
    (base, width), (new_base, new_width) = source, target

    def convert(digits: Column) -> Column:
        chunks = (F.substring(digits, 1 + width * i, width) for i in range(4))
        return F.concat(
            *(F.lpad(F.conv(chunk, base, new_base), new_width, "0") for chunk in chunks)
        )

    return let(digest, convert)


def _parse_warc_frames(
    stream: BinaryIO, offset: int, _previous_version: str | None
) -> Iterator[Frame]:
    in_corrupt_region = False
    while header := stream.readline():
        version = VERSION_LINE.fullmatch(header)
        while (
            version
            and not header.endswith((b"\n\r\n", b"\n\n"))
            and (line := stream.readline())
        ):
            header += line
        if version and (length := LENGTH_LINE.search(header)):
            content, error = read_content(stream, int(length[1]))
            yield Frame(offset, version[1].decode(), header, content, error)
            offset = offset + len(content)
            in_corrupt_region = False
        elif header.strip() and not in_corrupt_region:
            yield Frame(offset, header=header, fault=BAD_HEADER)
            in_corrupt_region = True
        offset += len(header)
