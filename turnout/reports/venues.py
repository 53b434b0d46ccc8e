"""Venue occupancy reports.

These reports attribute each game to the venue's tenant (the team based there) rather than the
game's home team. Neutral sites are therefore excluded, and a shared venue yields one row per team.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.games import seat_fill_rate
from turnout.operators.joins import join_by_id


def filter_attended(games: DataFrame) -> DataFrame:
    """Keep games with positive attendance, which excludes canceled and unreported games."""
    return games.where("attendance > 0")


def join_venue_tenant(df: DataFrame, venues: DataFrame, teams: DataFrame) -> DataFrame:
    """Join rows on `venue_id` to their venue and each of its tenant teams."""
    venue_tenants = venues.selectExpr(
        "venue_id", "name AS venue_name", "capacity"
    ).join(
        teams.selectExpr("venue_id", "team_id", "name AS team_name", "abbr"), "venue_id"
    )
    return join_by_id(df, venue_tenants, "venue_id")


def avg_attendance(games: DataFrame) -> DataFrame:
    """Compute average attendance per venue. Zeros are included, so canceled games lower it."""
    return games.groupBy("venue_id").agg(F.avg("attendance").alias("avg_attendance"))


def min_max_attendance(games: DataFrame) -> DataFrame:
    """Compute the minimum and maximum positive attendance per venue."""
    return (
        filter_attended(games)
        .groupBy("venue_id")
        .agg(
            F.min("attendance").alias("min_attendance"),
            F.max("attendance").alias("max_attendance"),
        )
    )


def attendance_ratio_daily(
    games: DataFrame, venues: DataFrame, teams: DataFrame
) -> DataFrame:
    """Compute the attendance-to-capacity ratio for each game, oldest first."""
    return (
        join_venue_tenant(games.drop("team_id"), venues, teams)
        .orderBy("game_dt", "game_id", "team_id")
        .select(
            "game_dt",
            "game_dt_dow",
            "venue_id",
            "team_id",
            "venue_name",
            "team_name",
            "opponent_team_abbr",
            "abbr",
            "attendance",
            "capacity",
            seat_fill_rate("attendance").alias("attendance_ratio"),
        )
    )


def attendance_ratio_avg(
    games: DataFrame, venues: DataFrame, teams: DataFrame
) -> DataFrame:
    """Rank venues by average attendance-to-capacity ratio, highest first."""
    return (
        join_venue_tenant(avg_attendance(games), venues, teams)
        .select(
            "venue_id",
            "team_id",
            "venue_name",
            "team_name",
            "abbr",
            seat_fill_rate("avg_attendance").alias("attendance_ratio"),
        )
        .orderBy(F.desc("attendance_ratio"), "venue_id", "team_id")
    )


def min_max_attendance_ratio(
    games: DataFrame, venues: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each venue's attendance range, ordered by minimum attendance ratio descending."""
    return (
        join_venue_tenant(min_max_attendance(games), venues, teams)
        .select(
            "venue_id",
            "venue_name",
            "abbr",
            "capacity",
            "min_attendance",
            "max_attendance",
        )
        .distinct()
        .withColumns(
            {
                "min_attendance_ratio": seat_fill_rate("min_attendance"),
                "max_attendance_ratio": seat_fill_rate("max_attendance"),
            }
        )
        .orderBy(F.desc("min_attendance_ratio"), "venue_id", "abbr")
    )
