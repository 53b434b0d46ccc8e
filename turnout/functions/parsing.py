"""Strict string parsers. Malformed input returns null and never raises an error.

Spark's casts alone are too lenient: they trim, accept `yes` as true and parse `2021` as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?\d+\z"
INSTANT_PATTERN = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d)?(Z|[+-]\d\d:\d\d)\z"
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss]XXX"
# Manually maintained files encode booleans as words; exports encode them as digits.
BOOLEAN_LITERALS = ("True", "False", "1", "0")


def convert(text: Column, sql_type: str) -> Column:
    """Cast a string to `sql_type`, assuming its format has already been validated."""
    if sql_type == "timestamp":
        return F.try_to_timestamp(text, F.lit(INSTANT_FORMAT))
    return text.try_cast(sql_type)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer."""
    return convert(F.when(text.rlike(INTEGER_PATTERN), text), "bigint")


def parse_boolean(text: Column) -> Column:
    """Parse `True`, `False`, `1` or `0` as a boolean."""
    return convert(F.when(text.isin(*BOOLEAN_LITERALS), text), "boolean")


def parse_count(text: Column) -> Column:
    """Parse a feed number such as `3`, `100.0` or `1e3`, truncating any fractional part."""
    # Skip the integer cast for decimals: a failed cast throws and catches an exception inside
    # Spark, and every score has a decimal point.
    integer_value = F.when(~text.contains("."), text).try_cast("bigint")
    return F.coalesce(integer_value, text.try_cast("double").try_cast("bigint"))


def parse_flag(text: Column) -> Column:
    """Parse a feed boolean: case-insensitive `true` or `false`, `1` or `0`."""
    return convert(
        F.when(F.lower(text).isin("true", "false", "1", "0"), text), "boolean"
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    # This runs on every game in many joins, and a regex would cost several times the cast. Once
    # the dashes and the last digit are checked, the cast accepts only digits in between.
    has_date_format = (
        (F.length(text) == 10)
        & (F.substring(text, 5, 1) == "-")
        & (F.substring(text, 8, 1) == "-")
        & F.substring(text, 10, 1).between("0", "9")
    )
    return convert(F.when(has_date_format, text), "date")


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp with optional seconds and a required `Z` or UTC offset."""
    return convert(F.when(text.rlike(INSTANT_PATTERN), text), "timestamp")


# Parser for each non-string column type used in the table schemas.
PARSERS = {
    "bigint": parse_integer,
    "boolean": parse_boolean,
    "date": parse_date,
    "timestamp": parse_instant,
}
