"""Expressions for splitting CSV text into records and fields.

Spark's CSV reader requires the same header in all files, drops record numbers, and has no mode that
reads the manually entered field `"Big Swing" Night` as `Big Swing Night`. These patterns handle all
three cases in the JVM. Their quantifiers are possessive, so matching takes linear time and stack
usage does not grow with field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# A lone CR is ordinary text; only LF and CRLF end a record.
UNQUOTED_CONTENT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"?+)?+{UNQUOTED_CONTENT_PATTERN}'
RECORD_PATTERN = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
QUOTED_FIELD_PATTERN = rf'(?s)\A"({QUOTED_CONTENT_PATTERN})"?+(.*)'


def split_records(content: Column | str) -> Column:
    """Split file content into raw records, dropping line terminators and empty lines."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.regexp_extract(field, QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, QUOTED_FIELD_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)
