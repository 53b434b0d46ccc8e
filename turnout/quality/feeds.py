"""Completeness and consistency checks for the raw feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.columns import differs, evaluate_once, first_matching_condition
from turnout.functions.parsing import parse_count, parse_instant
from turnout.ingest.dimensions import get_listed_teams
from turnout.ingest.schedules import explode_events, is_settled, pivot_competitors
from turnout.operators.dedup import dedup_last
from turnout.operators.ordered import add_previous_non_null
from turnout.schemas import DETAILS_FEED, SCHEDULE_FEED, Feed
from turnout.sources.feeds import (
    get_latest_fetches,
    parse_responses,
    parse_valid_documents,
)
from turnout.sources.scratch import stage


def check_feed_coverage(
    directory: DataFrame, details: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Count the parseable responses for each listed team and flag missing details or schedules."""
    listed_teams = (
        get_listed_teams(directory)
        .dropna(subset="abbr")
        .groupBy("abbr")
        .agg(F.count("*").alias("times_listed"))
    )
    response_stats = (
        _flag_parseable_responses(details, DETAILS_FEED)
        .union(_flag_parseable_responses(schedules, SCHEDULE_FEED))
        .groupBy("abbr")
        .agg(
            F.expr("count_if(readable AND NOT is_schedule) AS detail_docs"),
            F.expr("count_if(readable AND is_schedule) AS schedule_docs"),
            F.expr("count_if(NOT readable) AS unreadable_docs"),
            F.expr(
                "max(if(readable AND is_schedule, fetched_at, NULL)) AS newest_schedule_at"
            ),
        )
    )
    status = first_matching_condition(
        no_details=F.expr("detail_docs = 0"),
        no_schedule=F.expr("schedule_docs = 0"),
        ok=F.lit(True),
    )
    return (
        listed_teams.join(response_stats, "abbr", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def schedule_progress(schedules: DataFrame) -> DataFrame:
    """Count finished, in-progress, upcoming and undated events in each team's latest schedule."""
    event_dates = parse_valid_documents(schedules, SCHEDULE_FEED).select(
        "abbr", "doc_id", "fetched_at", "events.date"
    )
    latest_schedules = dedup_last(
        event_dates, ["abbr"], ["fetched_at", "doc_id"]
    ).withColumn(
        "starts", evaluate_once(F.array_compact(F.transform("date", parse_instant)))
    )
    return latest_schedules.withColumns(
        {
            "over": F.filter("starts", lambda start: is_settled(start, "fetched_at")),
            "ahead": F.expr("filter(starts, start -> start > fetched_at)"),
        }
    ).selectExpr(
        "abbr",
        "doc_id",
        "bigint(size(over)) AS settled",
        "bigint(size(starts) - size(over) - size(ahead)) AS in_progress",
        "bigint(size(ahead)) AS upcoming",
        "bigint(size(date) - size(starts)) AS undated",
        "array_min(ahead) AS next_game_dt",
    )


def mirror_mismatches(schedules: DataFrame) -> DataFrame:
    """Find finished games whose home and away records in the latest schedules are missing or differ.

    Only the home record is stored, so these games are either not loaded or potentially incorrect.
    """
    events = (
        explode_events(get_latest_fetches(schedules, SCHEDULE_FEED).documents)
        .where("settled AND game_id IS NOT NULL")
        .withColumn("attendance", parse_count(F.get("competitions.attendance", 0)))
        .withColumn("competitors", F.get("competitions.competitors", 0))
    )
    game_struct = (
        "struct(abbr, game_dt, attendance, "
        "try_cast(own.score.value AS double) AS own_score, "
        "try_cast(opponent.score.value AS double) AS opponent_score)"
    )
    games = (
        pivot_competitors(events)
        .where("paired")
        .groupBy("game_id")
        .agg(
            F.expr(
                f"min_by({game_struct}, if(home, (doc_id, event_pos), NULL)) AS home"
            ),
            F.expr(
                f"min_by({game_struct}, if(home, NULL, (doc_id, event_pos))) AS away"
            ),
        )
    )
    problem = first_matching_condition(
        no_home=F.isnull("home"),
        no_away=F.isnull("away"),
        time=differs("home.game_dt", "away.game_dt"),
        attendance=differs("home.attendance", "away.attendance"),
        score=differs("home.own_score", "away.opponent_score")
        | differs("away.own_score", "home.opponent_score"),
    )
    return (
        games.withColumn("problem", problem)
        .dropna(subset="problem")
        .selectExpr(
            "game_id",
            "problem",
            "home.abbr AS home_abbr",
            "away.abbr AS away_abbr",
            "home.attendance AS home_attendance",
            "away.attendance AS away_attendance",
        )
    )


def diff_schedule_fetches(schedules: DataFrame) -> DataFrame:
    """Return games added, removed, finished or revised between a team's consecutive fetches."""
    fetch_cols = ["doc_id", "abbr", "fetched_at"]
    events = stage(
        explode_events(parse_valid_documents(schedules, SCHEDULE_FEED), keep_empty=True)
        .withColumn("attendance", parse_count(F.get("competitions.attendance", 0)))
        .select(*fetch_cols, "event_pos", "game_id", "settled", "attendance")
    )
    # Keep one row per fetch to avoid sorting all of its events.
    fetches = events.where("event_pos = 0 OR event_pos IS NULL").select(*fetch_cols)
    fetch_pairs = add_previous_non_null(
        fetches, ["abbr"], ["fetched_at", "doc_id"], F.col("doc_id"), "previous"
    )
    exploded_pairs = fetch_pairs.dropna(subset="previous").selectExpr(
        "doc_id AS later_doc_id",
        "inline(array((doc_id, true AS is_later), (previous AS doc_id, false AS is_later)))",
    )
    game_struct = "struct(settled, attendance)"
    games = (
        events.join(exploded_pairs, "doc_id")
        .dropna(subset="game_id")
        .groupBy(F.col("later_doc_id").alias("doc_id"), "game_id", "abbr")
        .agg(
            F.expr(f"min_by({game_struct}, if(is_later, NULL, event_pos)) AS old"),
            F.expr(f"min_by({game_struct}, if(is_later, event_pos, NULL)) AS new"),
        )
    )
    change_type = first_matching_condition(
        added=F.isnull("old"),
        removed=F.isnull("new"),
        settled=F.expr("new.settled AND NOT old.settled"),
        revised=F.expr("new.settled AND old.settled")
        & differs("old.attendance", "new.attendance"),
    )
    return (
        games.withColumn("change_type", change_type)
        .dropna(subset="change_type")
        .selectExpr(
            "* EXCEPT (old, new)",
            "old.attendance AS old_attendance",
            "new.attendance AS new_attendance",
        )
    )


def _flag_parseable_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    return parse_responses(responses, feed).select(
        "abbr",
        "fetched_at",
        F.isnotnull(feed.top_key).alias("readable"),
        F.lit(feed == SCHEDULE_FEED).alias("is_schedule"),
    )
