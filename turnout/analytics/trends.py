"""Attendance trends over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.analytics.selections import filter_dated_games, get_games_with_fill_rate
from turnout.functions.games import attendance_or_zero, local_date
from turnout.operators.joins import join_null_safe
from turnout.operators.ordered import add_running_sums
from turnout.operators.trailing import add_trailing_stats
from turnout.reports.venues import filter_attended
from turnout.sources.scratch import stage


def daily_attendance(games: DataFrame) -> DataFrame:
    """Aggregate games and attendance by local date across all venues, zero-filling date gaps."""
    daily_totals = stage(
        games.groupBy(local_date()).agg(
            F.count("*").alias("game_count"),
            F.count_if("canceled").alias("canceled_games"),
            F.expr("count_if(attendance > 0) AS attended_games"),
            F.count_distinct("venue_id").alias("venue_count"),
            F.sum(attendance_or_zero()).alias("total_attendance"),
        )
    )
    date_spine = daily_totals.selectExpr(
        "explode(sequence(unix_date(min(game_date_local)), unix_date(max(game_date_local)))) AS day"
    ).selectExpr("date_from_unix_date(day) AS game_date_local")
    ytd_window = Window.partitionBy(F.year("game_date_local")).orderBy(
        "game_date_local"
    )
    return (
        date_spine.join(daily_totals, "game_date_local", "left")
        .fillna(0)
        .withColumns(
            {
                "avg_attendance": F.try_divide("total_attendance", "attended_games"),
                "season_to_date": F.sum("total_attendance").over(ytd_window),
            }
        )
    )


def cumulative_attendance(games: DataFrame) -> DataFrame:
    """Compare each team's cumulative home attendance with the previous season, by game number."""
    non_canceled = filter_dated_games(games.where("canceled IS NOT TRUE"))
    running_totals = add_running_sums(
        non_canceled.select("game_id", "team_id", "season", "game_dt", "attendance"),
        ["team_id", "season"],
        ["game_dt", "game_id"],
        game_no=F.lit(1),
        cumulative_attendance=attendance_or_zero(),
    )
    return running_totals.drop("game_dt", "attendance").withColumn(
        "prior_cumulative",
        _previous_season_value("cumulative_attendance", "team_id", "game_no"),
    )


def season_attendance(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute home attendance, rank and year-over-year change per team and season."""
    totals = stage(
        filter_dated_games(filter_attended(games))
        .groupBy("team_id", "season")
        .agg(
            F.count("*").alias("attended_games"),
            F.sum("attendance").alias("total_attendance"),
            F.avg("attendance").alias("avg_attendance"),
        )
    )
    # Derive ranks from running counts, as a window by season would put all teams in one partition.
    rank_keys = ["season", "total_attendance"]
    tie_counts = (
        totals.groupBy(*rank_keys)
        .count()
        .withColumn("shortfall", F.negative("total_attendance"))
    )
    ranks = add_running_sums(
        tie_counts, ["season"], ["shortfall"], level_or_ahead=F.col("count")
    ).selectExpr(*rank_keys, "level_or_ahead - count + 1 AS season_rank")
    change_ratio = F.col("avg_attendance") / _previous_season_value(
        "avg_attendance", "team_id"
    )
    return (
        join_null_safe(totals, ranks, rank_keys)
        .join(teams.select("team_id", "full_name"), "team_id", "left")
        .select(
            "team_id",
            "season",
            "full_name",
            "attended_games",
            "total_attendance",
            "avg_attendance",
            "season_rank",
            change_ratio.alias("change_ratio"),
        )
    )


def rolling_attendance(games: DataFrame, window_hours: int = 720) -> DataFrame:
    """Compare each game's attendance with its venue's mean and max in the prior `window_hours`."""
    attended_games = filter_dated_games(filter_attended(games)).select(
        "game_id", "venue_id", "game_dt", "attendance"
    )
    return add_trailing_stats(
        attended_games, ["venue_id"], "game_dt", "attendance", window_hours
    ).selectExpr(
        "game_id",
        "venue_id",
        "attendance",
        "recent_count AS recent_games",
        "try_divide(recent_sum, recent_count) AS recent_avg",
        "recent_max",
        "attendance / try_divide(recent_sum, recent_count) AS ratio_to_recent",
    )


def sellout_streaks(
    games: DataFrame, venues: DataFrame, min_games: int = 3
) -> DataFrame:
    """Find each team's streaks of consecutive sold-out home games, which may span seasons.

    Games with no attendance or an unknown capacity neither extend nor break a streak.
    """
    flagged_games = filter_dated_games(
        get_games_with_fill_rate(games, venues)
    ).selectExpr("team_id", "game_dt", "game_id", "attendance >= capacity AS sold_out")
    # Gaps and islands: games in the same streak share a running count of non-sellouts.
    with_misses = add_running_sums(
        flagged_games,
        ["team_id"],
        ["game_dt", "game_id"],
        misses=F.expr("int(NOT sold_out)"),
    )
    streaks = (
        with_misses.where("sold_out")
        .groupBy("team_id", "misses")
        .agg(
            F.min(F.struct("game_dt", "game_id")).alias("first"),
            F.max(F.struct("game_dt", "game_id")).alias("last"),
            F.count("*").alias("game_count"),
        )
        .where(F.col("game_count") >= min_games)
    )
    total_misses = with_misses.groupBy("team_id").agg(
        F.expr("count_if(NOT sold_out) AS all_misses")
    )
    return join_null_safe(streaks, total_misses, ["team_id"]).selectExpr(
        "first.game_id AS first_game_id",
        "team_id",
        "last.game_id AS last_game_id",
        "first.game_dt AS first_game_dt",
        "last.game_dt AS last_game_dt",
        "game_count",
        "misses = all_misses AS ongoing",
    )


def _previous_season_value(column: str, *keys: str) -> Column:
    """Return the previous season's value, or null. Assumes one row per `keys` and season."""
    window = Window.partitionBy(*keys).orderBy("season")
    return F.when(
        F.lag("season").over(window) == F.col("season") - 1, F.lag(column).over(window)
    )
