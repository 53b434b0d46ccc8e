"""Read and write length-prefixed record files with one gzip member per record, as in ARC and WARC.

Spark handles all I/O, so any storage it supports will work and writes tolerate executor loss.
Python only does framing and compression. Each file is read by a single task and must be under
2 GB; archives are typically split at 100 MB or 1 GB.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnout.llm.gzip_members import GZIP_WBITS, GZIP_MAGIC, GzipMemberReader
from turnout.sources.files import Location

HTTP_HEAD_END = re.compile(rb"\n\r?\n")
BATCH_BYTES = 4 << 20

TRUNCATED = "truncated"
BAD_HEADER = "bad header"
BAD_GZIP = "bad gzip"

FRAME_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "version": pa.string(),
        "header": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


class Frame(NamedTuple):
    """A record at an offset in the uncompressed file, or a corrupt region if `content` is None."""

    offset: int
    version: str | None = None
    header: bytes = b""
    content: bytes | None = None
    fault: str | None = None


# Takes a stream, its starting offset, and the last known format version, if any.
FrameParser = Callable[[BinaryIO, int, str | None], Iterator[Frame]]


def read_content(stream: BinaryIO, declared_length: int) -> tuple[bytes, str | None]:
    """Read up to `declared_length` bytes; return them with `TRUNCATED` on early EOF, else None.

    Reads in chunks so that a corrupt length cannot trigger a huge allocation.
    """
    chunks, remaining = [], declared_length
    while remaining and (chunk := stream.read(min(remaining, BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return b"".join(chunks), TRUNCATED if remaining else None


def read_frames(spark: SparkSession, path: str, parser: FrameParser) -> DataFrame:
    """Parse the plain or gzipped files under `path` into `FRAME_SCHEMA` rows using `parser`.

    Content that starts with an HTTP status line is split into `http_head` and `payload`. Any other
    content goes entirely into `payload`.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(*batch.columns):
                yield from _to_record_batches(
                    file_path.as_py(), _parse_plain_frames(content.as_py(), parser)
                )

    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files.select("path", "content").mapInArrow(
        parse_files, from_arrow_schema(FRAME_SCHEMA)
    )


def compress_gzip_member(record: Column, level: int = 1) -> Column:
    """Compress a binary value into a standalone gzip member. The output ends in a zero byte."""

    def compress(record: bytes) -> bytes:
        # A member ends with the high byte of its uncompressed size. That is nonzero from 16 MB up,
        # so append an empty member to supply the trailing zero.
        member = zlib.compress(record, level, GZIP_WBITS)
        return member + compress(b"") if member[-1] else member

    def compress_batch(records: pa.Array) -> pa.Array:
        return pa.array((compress(record.as_py()) for record in records), pa.binary())

    return F.arrow_udf(compress_batch, "binary")(record)


def write_gzip_members(df: DataFrame, member: Column, path: str, suffix: str) -> None:
    """Concatenate `compress_gzip_member` values into one file per partition in new folder `path`."""
    # The text writer passes bytes through unchanged but always appends a line separator, so strip
    # the trailing zero byte and let the writer add it back as the separator.
    members = df.select(member.alias("member"))
    members.selectExpr("string(substring(member, 1, length(member) - 1))").write.text(
        path, compression="none", lineSep="\0"
    )
    spark = df.sparkSession
    for part_file in Location(spark, f"{path}/part-*.txt").matches():
        Location(spark, part_file).rename(part_file.removesuffix(".txt") + suffix)


def _parse_plain_frames(content: bytes, parser: FrameParser) -> Iterator[Frame]:
    if content.startswith(GZIP_MAGIC):
        return _parse_gzip_frames(content, parser)
    return parser(io.BytesIO(content), 0, None)


def _parse_gzip_frames(content: bytes, parser: FrameParser) -> Iterator[Frame]:
    """Parse gzipped frames, reporting consecutive corrupt members as a single error.

    The uncompressed length of a corrupt region is unknown, so it advances the offset by one byte.
    """
    member_start = 0
    offset = 0
    version = None
    in_corrupt_region = False
    while member_start >= 0:
        reader = GzipMemberReader(content, member_start)
        try:
            for frame in parser(io.BufferedReader(reader), offset, version):
                offset = frame.offset + len(frame.header) + len(frame.content or b"")
                version, in_corrupt_region = frame.version or version, False
                yield frame
            return
        except zlib.error:
            if not in_corrupt_region:
                yield Frame(offset, fault=BAD_GZIP)
                offset += 1
            member_start, in_corrupt_region = reader.next_start(), True


def _to_record_batches(
    file_path: str, frames: Iterator[Frame]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for offset, version, header, content, error in frames:
        rows.append(
            (
                file_path,
                offset,
                version,
                _decode_header(header),
                *_split_http(content),
                error,
            )
        )
        buffered_bytes += len(file_path) + len(header) + len(content or b"")
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=FRAME_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=FRAME_SCHEMA)


def _decode_header(header: bytes) -> str:
    try:
        return header.decode()
    except UnicodeDecodeError:
        return header.decode("latin-1")


def _split_http(content: bytes | None) -> tuple[bytes | None, bytes | None]:
    if not content or not content.startswith(b"HTTP/"):
        return None, content
    blank_line = HTTP_HEAD_END.search(content)
    end = blank_line.end() if blank_line else len(content)
    return content[:end], content[end:]
