"""Reader for ARC files, the web archive format that preceded WARC.

A file starts with a `filedesc://` record whose content declares the version. Each record consists
of a header line, content of the byte length given in the header's last field, and a newline.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.record_files import BAD_HEADER, Frame, read_content, read_frames

FILEDESC_SCHEME = "filedesc://"

# Header field patterns for each version. Fields are space-delimited, but legacy crawlers also left
# unescaped spaces in URLs and content types.
_COMMON_HEADER_FIELDS = {
    "url": r".+?",
    "ip_address": r"\S+",
    "date": r"\d{8,17}",
    "content_type": r".*?",
}
HEADER_FIELDS = {
    "1": {**_COMMON_HEADER_FIELDS, "length": r"\d{1,18}"},
    "2": {
        **_COMMON_HEADER_FIELDS,
        "result_code": r"\d{1,9}|-",
        "checksum": r"\S+",
        "location": r"\S+",
        "declared_offset": r"\d+|-",
        "declared_file": r"\S+",
        "length": r"\d{1,18}",
    },
}
HEADER_PATTERNS = {
    version: "^" + " ".join(f"({field})" for field in fields.values()) + r"\r?\n"
    for version, fields in HEADER_FIELDS.items()
}
MAX_HEADER_BYTES = 1 << 20


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files under `path`, returning one row per record and one per corrupt section.

    `fault` is null for a valid record. A record shorter than its declared length is `truncated` and
    keeps its partial content. Consecutive invalid header lines produce one `bad header` row, and
    reading resumes at the next header. After `bad gzip`, it resumes at the next valid gzip member.
    These last two have no `payload`. Fields absent from the version, `-` placeholders and invalid
    dates are null.
    """
    date = F.concat(F.rpad(_header_field("date"), 14, "0"), F.lit("Z"))
    return read_frames(spark, path, _iter_frames).select(
        "file",
        "offset",
        "version",
        _header_field("url").alias("url"),
        _header_field("ip_address").alias("ip_address"),
        F.try_to_timestamp(date, F.lit("yyyyMMddHHmmssX")).alias("date"),
        _header_field("content_type").alias("content_type"),
        _header_field("result_code").cast("int").alias("result_code"),
        _header_field("checksum").alias("checksum"),
        _header_field("location").alias("location"),
        "http_head",
        "payload",
        "fault",
    )


def _header_field(name: str) -> Column:
    value = F.lit(None)
    for version, fields in HEADER_FIELDS.items():
        if name in fields:
            pattern = "(?s)" + HEADER_PATTERNS[version]
            group = list(fields).index(name) + 1
            extracted = F.regexp_extract("header", pattern, group)
            value = F.when(F.col("version") == version, extracted).otherwise(value)
    return F.nullif(value, F.lit("-"))


def _iter_frames(stream: BinaryIO, offset: int, version: str | None) -> Iterator[Frame]:
    patterns = {
        version: re.compile(regex.encode())
        for version, regex in HEADER_PATTERNS.items()
    }
    version, in_corrupt_section = version or "1", False
    while line := stream.readline(MAX_HEADER_BYTES):
        # Files may have been concatenated, so a filedesc record can appear anywhere.
        is_filedesc = line.startswith(FILEDESC_SCHEME.encode())
        header_match = patterns["1" if is_filedesc else version].match(line)
        if header_match:
            content, fault = read_content(stream, int(header_match.groups()[-1]))
            if (
                is_filedesc
                and (declared_version := content[:1].decode("latin-1")) in patterns
            ):
                version = declared_version
            yield Frame(offset, version, line, content, fault)
            offset = offset + len(content)
            in_corrupt_section = False
        elif line.strip() and not in_corrupt_section:
            yield Frame(offset, header=line, fault=BAD_HEADER)
            in_corrupt_section = True
        offset += len(line)
