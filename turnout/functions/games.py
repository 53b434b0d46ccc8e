"""Shared column expressions for the games and promotions tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions.parsing import parse_date
from turnout.functions.text import lower_ascii, null_if_empty
from turnout.functions.times import utc_date

# Promotions are keyed by team and local date, and apply to every home game on that date.
TEAM_DAY_KEYS = ["team_abbr", "game_date_local"]


def season() -> Column:
    """Return a game's season: the UTC year of its start time."""
    return F.year(utc_date("game_dt")).alias("season")


def month_no() -> Column:
    """Return the UTC month (1-12) of a game's start time."""
    return F.month(utc_date("game_dt")).alias("month_no")


def local_date_string() -> Column:
    """Return the unvalidated date prefix of a game's local timestamp string."""
    return F.substring("game_dt_local", 1, 10)


def local_date() -> Column:
    """Return the local date at the venue. Casting the full timestamp would give the UTC date."""
    return parse_date(local_date_string()).alias("game_date_local")


def time_of_day() -> Column:
    """Classify the local start time as `day` (before 17:00), `night` (from 17:00) or `unknown`."""
    hour = F.substring("game_dt_local", 12, 2)
    return (
        F.when(hour.rlike("0[0-9]|1[0-6]"), "day")
        .when(hour.rlike("1[7-9]|2[0-3]"), "night")
        .otherwise("unknown")
        .alias("time_of_day")
    )


def attendance_or_zero() -> Column:
    """Return the attendance for use in totals, treating null and negative values as 0."""
    return F.greatest("attendance", F.lit(0))


def attendance_or_null() -> Column:
    """Return the attendance if positive, otherwise null so means and minimums skip the game."""
    return F.nullifzero(attendance_or_zero())


def seat_fill_rate(attendance: Column | str) -> Column:
    """Return attendance / capacity: unrounded, possibly above 1, null if capacity is 0 or null."""
    return F.try_divide(attendance, "capacity")


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase free text for use as a grouping key; return null if it ends up empty."""
    return lower_ascii(null_if_empty(F.trim(text)))


def promotion_label() -> Column:
    """Return a promotion's normalized short description, falling back to its title."""
    return F.coalesce(normalize_label("short_desc"), normalize_label("event")).alias(
        "label"
    )
