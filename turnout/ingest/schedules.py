"""Transformations that flatten parsed schedule documents. None of them requires a shuffle."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.columns import evaluate_once
from turnout.functions.parsing import (
    parse_count,
    parse_flag,
    parse_instant,
    parse_integer,
)
from turnout.functions.text import join_notes
from turnout.functions.times import MICROS_PER_HOUR, micros_between

# A game is assumed to be over this many hours after it starts. The feed's status is not checked.
HOURS_UNTIL_SETTLED = 5

SIDE_COLUMNS = (
    "team_id",
    "team_abbr",
    "score",
    "opponent_team_id",
    "opponent_team_abbr",
    "opponent_score",
)


def is_settled(start_time: Column | str, reference_time: Column | str) -> Column:
    """Return whether a game is assumed over at `reference_time`; false if its start is null."""
    old_enough = (
        micros_between(start_time, reference_time)
        >= HOURS_UNTIL_SETTLED * MICROS_PER_HOUR
    )
    return F.coalesce(old_enough, F.lit(False))


def explode_events(
    schedules: DataFrame, as_of: datetime | None = None, keep_empty: bool = False
) -> DataFrame:
    """Explode schedules to one row per event, with a zero-based `event_pos` and a `settled` flag.

    An event is settled if it started at least five hours before both its document's fetch time and
    `as_of`, if given. An event without a valid date is never settled. With `keep_empty`, a document
    without events produces one row with a null `event_pos`.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    reference_time = (
        F.col("fetched_at") if as_of is None else F.least("fetched_at", F.lit(as_of))
    )
    return (
        schedules.selectExpr(
            "* EXCEPT (events)", f"{explode_fn}(events) AS (event_pos, event)"
        )
        .withColumn("game_dt", evaluate_once(parse_instant(F.col("event.date"))))
        .withColumns(
            {
                "game_id": parse_integer(F.col("event.id")),
                "short_name": F.col("event.shortName"),
                "competitions": F.col("event.competitions"),
                "settled": is_settled("game_dt", reference_time),
            }
        )
        .drop("event")
    )


def filter_settled(events: DataFrame) -> DataFrame:
    """Drop future games and those that may still be in progress."""
    return events.where("settled")


def explode_competitions(events: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode events to one row per competition, with a zero-based `comp_pos`.

    With `keep_empty`, an event without competitions produces one row with a null `comp_pos`.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    return (
        events.selectExpr(
            "* EXCEPT (competitions)",
            f"{explode_fn}(competitions) AS (comp_pos, competition)",
        )
        .withColumns(
            {
                "notes": join_notes("competition.notes.headline"),
                "venue_name": F.col("competition.venue.fullName"),
                "attendance": parse_count(F.col("competition.attendance")),
                "neutral_site": parse_flag(F.col("competition.neutralSite")),
                "competitors": F.col("competition.competitors"),
            }
        )
        .drop("competition")
    )


def flatten_games(schedules: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Flatten schedules to one typed row per competition, including unsettled events.

    With `keep_empty`, an empty document or event produces one row with a null `comp_pos`.
    """
    return explode_competitions(
        explode_events(schedules, keep_empty=keep_empty), keep_empty
    )


def pivot_competitors(competitions: DataFrame) -> DataFrame:
    """Pivot the competitors, in either order, into columns for the feed's team and its opponent.

    `paired` is true when there are exactly two competitors and exactly one is the feed's team. The
    other added columns are only meaningful in that case: `SIDE_COLUMNS`, `home`, and the raw
    competitor structs `own` and `opponent`.
    """
    first_is_own = "(get(competitors, 0).team.abbreviation <=> abbr)"
    second_is_own = "(get(competitors, 1).team.abbreviation <=> abbr)"
    return (
        competitions.selectExpr(
            "*",
            f"array_size(competitors) <=> 2 AND {first_is_own} != {second_is_own} AS paired",
            f"get(competitors, if({first_is_own}, 0, 1)) AS own",
            f"get(competitors, if({first_is_own}, 1, 0)) AS opponent",
        )
        .selectExpr(
            "*",
            "own.team.abbreviation AS team_abbr",
            "opponent.team.abbreviation AS opponent_team_abbr",
            "own.homeAway <=> 'home' AS home",
        )
        .withColumns(
            {
                "team_id": parse_integer(F.col("own.id")),
                "score": parse_count(F.col("own.score.value")),
                "opponent_team_id": parse_integer(F.col("opponent.id")),
                "opponent_score": parse_count(F.col("opponent.score.value")),
            }
        )
    )


def check_competitors(pivoted: DataFrame) -> DataFrame:
    """Return the competitions that are not between the feed's team and exactly one opponent."""
    return pivoted.where("NOT paired")


def filter_home(pivoted: DataFrame) -> DataFrame:
    """Keep the home team's row for each game, avoiding a shuffle to drop the away duplicate."""
    return pivoted.where("paired AND home").drop("home")


def derive_outcome(games: DataFrame) -> DataFrame:
    """Derive `winner` and `canceled` from the scores; both are null if either score is null.

    The feed reports a canceled game as 0-0, so `winner` is null. For any other tie it is false.
    """
    # Unlike logical AND, bitwise OR returns null whenever either score is null.
    flagged = games.withColumn("canceled", F.expr("(score | opponent_score) = 0"))
    return flagged.withColumn(
        "winner", F.expr("if(canceled, NULL, score > opponent_score)")
    )
