"""Validation of finished schedule events, separating home games from invalid events."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.columns import first_matching_condition
from turnout.ingest.lookups import localize_game_time, resolve_venue
from turnout.ingest.schedules import (
    SIDE_COLUMNS,
    derive_outcome,
    explode_competitions,
    explode_events,
    filter_home,
    pivot_competitors,
)
from turnout.operators.dedup import dedup_first
from turnout.schemas import GAMES, SCHEDULE_FEED
from turnout.sources.feeds import Reading, get_latest_fetches

EVENT_ORDER = ("doc_id", "event_pos")
REQUIRED_FIELDS = ("attendance", "neutral_site", "own.homeAway", *SIDE_COLUMNS)

# Failure conditions for an event, most severe first. An empty list of competitions is valid.
VALIDATION_RULES = {
    "bad_date": "game_dt IS NULL",
    "bad_event": "game_id IS NULL OR short_name IS NULL OR NOT lists_competitions",
    "unknown_venue": "comp_pos >= 0 AND venue_id IS NULL",
    "bad_zone": "comp_pos >= 0 AND zone IS NULL",
    "competitors": "comp_pos >= 0 AND NOT paired",
    "missing_field": "comp_pos >= 0 AND ({})".format(
        " OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS)
    ),
}


def scan_schedules(
    responses_df: DataFrame, teams_df: DataFrame, per: Sequence[str] = ()
) -> Reading:
    """Join `teams_df` (unique by `abbr`) to the latest parseable schedule in each `per` group.

    The result's unreadable rows are the newer fetches that were skipped.
    """
    latest_fetches = get_latest_fetches(responses_df, SCHEDULE_FEED, teams_df, per)
    return latest_fetches._replace(
        documents=latest_fetches.documents.join(teams_df, "abbr")
    )


def validate_competitions(
    schedules_df: DataFrame, lookup_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Validate home and away competitions of settled or undated events; set `reason` if invalid.

    Unfinished events are skipped, as they may be missing any field except their date.
    """
    events_df = (
        explode_events(schedules_df, as_of)
        .where("settled OR game_dt IS NULL")
        .withColumn("lists_competitions", F.isnotnull("competitions"))
    )
    competitions_df = pivot_competitors(
        explode_competitions(events_df, keep_empty=True)
    )
    reason = first_matching_condition(
        **{name: F.expr(rule) for name, rule in VALIDATION_RULES.items()}
    )
    return (
        resolve_venue(competitions_df, lookup_df)
        .withColumn("reason", reason)
        .drop(
            "competitors",
            "own",
            "opponent",
            "lists_competitions",
            "settled",
            "timezone",
        )
    )


def reduce_to_events(validated_df: DataFrame) -> DataFrame:
    """Keep one row per event: its most severe violation or, if valid, its last home competition.

    Valid away games are dropped.
    """
    severity_rank = F.array_position(F.lit(list(VALIDATION_RULES)), F.col("reason"))
    # `abbr` is redundant in the key, but avoids a shuffle if rows are already partitioned by team.
    return dedup_first(
        validated_df.where("reason IS NOT NULL OR home"),
        ["abbr", *EVENT_ORDER],
        [severity_rank.asc_nulls_last(), F.desc("comp_pos")],
    )


def faulty_events(events_df: DataFrame) -> DataFrame:
    """Return the events that failed validation, with the columns needed to locate and fix them."""
    return events_df.where("reason IS NOT NULL").select(
        *EVENT_ORDER, "abbr", "reason", "game_id", "venue_name"
    )


def home_games(events_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid home events as games table rows, plus feed position and `extra_columns`."""
    valid_df = filter_home(events_df.where("reason IS NULL"))
    return derive_outcome(localize_game_time(valid_df)).select(
        *GAMES.columns, *EVENT_ORDER, *extra_columns
    )


def teams_without_schedule(teams_df: DataFrame, schedules_df: DataFrame) -> DataFrame:
    """Return the teams for which `scan_schedules` found no document."""
    return teams_df.select("abbr").join(schedules_df, "abbr", "left_anti")
