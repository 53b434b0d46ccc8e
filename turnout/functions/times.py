"""Date and time expressions that are independent of the session time zone and locale.

`year`, `date_format` and interval arithmetic all interpret timestamps in the session time zone, so
these helpers use Unix epoch time instead.
"""

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

# tzdata entries that are not real time zones, and IANA names that need an alias on the JVM.
EXCLUDED_ZONE_NAMES = {"Factory", "localtime"}
JVM_ZONE_NAMES = {"ROC": "Asia/Taipei"}


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, unaffected by DST or other UTC offset changes."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket_index(timestamp: Column | str, hours: int) -> Column:
    """Return the index of the epoch-aligned bucket of `hours` hours containing the timestamp."""
    micros = F.unix_micros(timestamp)
    bucket_size = F.lit(hours * MICROS_PER_HOUR)
    return F.call_function("div", micros - F.pmod(micros, bucket_size), bucket_size)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """An instant on the UTC clock in whole seconds, like `2021-05-02T02:10:00`."""
    epoch = F.expr("timestamp_ntz '1970-01-01 00:00:00'")
    utc_ntz = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T"))


def instant_text(timestamp: Column | str) -> Column:
    """An instant as the feeds write it: `2021-05-02T02:10Z`, with seconds only if not zero."""
    return F.concat(
        F.regexp_replace(format_utc_timestamp(timestamp), ":00$", ""), F.lit("Z")
    )


def format_utc_offset(minutes: Column | str) -> Column:
    """Format a UTC offset, e.g. `-03:30`; zero is `+00:00`."""
    abs_minutes = F.abs(minutes)
    return F.concat(
        F.when(F.sign(minutes) < 0, "-").otherwise("+"),
        F.lpad(F.floor(abs_minutes / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((abs_minutes % 60).cast("string"), 2, "0"),
    )


def weekday_name(date: Column | str) -> Column:
    """Return the full English weekday name for a date."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(date))


@cache
def _serialize_zone_mapping() -> str:
    zone_names = sorted(available_timezones() - EXCLUDED_ZONE_NAMES)
    if not zone_names:
        raise RuntimeError("No time zone database found; install the tzdata package.")
    return ",".join(f"{name}:{JVM_ZONE_NAMES.get(name, name)}" for name in zone_names)


def usable_zone(name: Column | str) -> Column:
    """Return the JVM time zone id for `name`, or null unless it exactly matches an IANA name.

    Legacy names such as `US/Eastern` are valid. `PST` and `+02:00` are not, although Spark accepts
    them. A zone newer than the JVM's tzdata also returns null, as converting with it would fail.
    """
    zone = F.try_element_at(F.str_to_map(F.lit(_serialize_zone_mapping())), name)
    probe_timestamp = F.concat(F.lit("2000-01-01 00:00:00 "), zone).try_cast(
        "timestamp"
    )
    return F.when(probe_timestamp.isNotNull(), zone)
