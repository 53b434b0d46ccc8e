"""Venue id and time zone lookups, and conversion of game times to local time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.columns import evaluate_once
from turnout.functions.times import (
    format_utc_offset,
    usable_zone,
    format_utc_timestamp,
    utc_date,
    weekday_name,
)
from turnout.operators.dedup import dedup_last
from turnout.operators.joins import join_null_safe


def current_timezones(timezones_df: DataFrame) -> DataFrame:
    """Return each venue's last row in the manual time zone file, even if its zone is missing."""
    return dedup_last(timezones_df.dropna(subset="venue_id"), ["venue_id"], ["line_no"])


def resolve_timezone(df: DataFrame, timezones_df: DataFrame) -> DataFrame:
    """Add each venue's configured `timezone` and its validated form, `zone` (null if invalid)."""
    zones_df = current_timezones(timezones_df.drop("city")).select(
        "venue_id", "timezone", usable_zone("timezone").alias("zone")
    )
    return join_null_safe(df, zones_df, ["venue_id"], "left")


def venue_lookup(dimensions_df: DataFrame, timezones_df: DataFrame) -> DataFrame:
    """Build a lookup table with the id and time zone for each exact venue name.

    The last row per name takes precedence, so manual rows override the feed. A second name for an
    id acts as an alias. `ids_seen` above 1 means that the name mapped to conflicting ids.
    """
    venue_ids_df = (
        dimensions_df.dropna(subset=["venue_name", "venue_id"])
        .groupBy("venue_name")
        .agg(
            F.max_by("venue_id", "position").alias("venue_id"),
            F.count_distinct("venue_id").alias("ids_seen"),
        )
    )
    return resolve_timezone(venue_ids_df, timezones_df)


def resolve_venue(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add `venue_id`, `timezone` and `zone` by exact `venue_name`; all null for an unknown name."""
    return join_null_safe(df, lookup_df.drop("ids_seen"), ["venue_name"], "left")


def localize_game_time(df: DataFrame) -> DataFrame:
    """Convert `game_dt` to each row's `zone`, adding the offset, local time, date and weekday.

    Spark has no timestamp type that retains an offset, so `game_dt_local` is an ISO string. The
    added columns are null if `zone` or `game_dt` is null.
    """
    # Some historical UTC offsets include seconds. Round to whole minutes so that the formatted
    # string still represents the same instant.
    offset_minutes = F.expr(
        "int(rint((unix_seconds(from_utc_timestamp(game_dt, zone)) - unix_seconds(game_dt)) / 60))"
    )
    # Shift the timestamp so that formatting it in UTC gives the venue's local time.
    shifted_ts = F.expr(
        "timestamp_seconds(unix_seconds(game_dt) + 60 * offset_minutes)"
    )
    local_date = utc_date(shifted_ts)
    return df.withColumn("offset_minutes", evaluate_once(offset_minutes)).withColumns(
        {
            "game_dt_local": F.concat(
                format_utc_timestamp(shifted_ts), format_utc_offset("offset_minutes")
            ),
            "game_date_local": local_date,
            "game_dt_dow": weekday_name(local_date),
        }
    )
