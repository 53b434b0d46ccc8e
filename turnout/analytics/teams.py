"""Team analytics: win-loss records, revenue and impact on attendance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.analytics.selections import (
    unpivot_home_away,
    filter_dated_games,
    filter_played_games,
    get_games_with_fill_rate,
)
from turnout.functions.games import attendance_or_null
from turnout.operators.joins import join_null_safe
from turnout.operators.trailing import add_trailing_sum
from turnout.reports.venues import filter_attended

TEAM_SEASON_KEYS = ["team_id", "season"]


def team_records(games: DataFrame) -> DataFrame:
    """Compute each team's overall season record and its average home and road attendance."""
    wins = F.expr("count_if(score > opponent_score)")
    losses = F.expr("count_if(score < opponent_score)")
    return (
        unpivot_home_away(filter_played_games(games))
        .withColumn("crowd", attendance_or_null())
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            wins.alias("wins"),
            losses.alias("losses"),
            F.expr("count_if(score = opponent_score) AS ties"),
            F.sum("score").alias("runs_for"),
            F.sum("opponent_score").alias("runs_against"),
            F.try_divide(wins, wins + losses).alias("win_ratio"),
            F.expr("avg(if(at_home, crowd, NULL)) AS avg_home_attendance"),
            F.expr("avg(if(at_home, NULL, crowd)) AS avg_road_attendance"),
        )
    )


def season_revenue(games: DataFrame, game_revenue: DataFrame) -> DataFrame:
    """Sum reported revenue per team and season, and count the games with revenue data.

    Revenue per attendee uses only games with non-null revenue and positive attendance.
    """
    return (
        filter_dated_games(games)
        .join(game_revenue.select("game_id", "revenue"), "game_id", "left")
        .withColumn("both_known", F.expr("revenue IS NOT NULL AND attendance > 0"))
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            F.count("*").alias("game_count"),
            F.count("revenue").alias("reported_games"),
            F.sum("revenue").alias("total_revenue"),
            F.expr(
                """sum(if(both_known, revenue, NULL)) / sum(if(both_known, attendance, NULL))
                   AS revenue_per_attendee"""
            ),
        )
    )


def visitor_draw(games: DataFrame) -> DataFrame:
    """Compare each visiting team's attendance with its hosts' baseline for other visitors.

    The baseline is computed per home team, venue and season by subtracting the visitor's totals
    from the host's, which avoids a game-level self-join.
    """
    baseline_keys = [*TEAM_SEASON_KEYS, "venue_id"]
    visitor_totals = (
        filter_dated_games(filter_attended(games))
        .where("opponent_team_id IS NOT NULL")
        .groupBy(*baseline_keys, "opponent_team_id")
        .agg(F.count("*").alias("games"), F.sum("attendance").alias("crowd"))
    )
    host_totals = visitor_totals.groupBy(*baseline_keys).agg(
        F.sum("games").alias("all_games"), F.sum("crowd").alias("all_crowd")
    )
    return (
        join_null_safe(visitor_totals, host_totals, baseline_keys)
        .where("all_games > games")
        .groupBy("opponent_team_id")
        .agg(
            F.sum("games").alias("road_games"),
            F.count_distinct("team_id").alias("host_count"),
            F.sum("crowd").alias("total_attendance"),
            F.expr(
                "sum((all_crowd - crowd) / (all_games - games) * games) AS expected_attendance"
            ),
        )
        .withColumn(
            "draw_ratio", F.try_divide("total_attendance", "expected_attendance")
        )
    )


def attendance_by_form(
    games: DataFrame, venues: DataFrame, window_size: int = 10
) -> DataFrame:
    """Average fill rate by the home team's wins in its previous `window_size` games that season."""
    team_games = unpivot_home_away(filter_played_games(games)).selectExpr(
        *TEAM_SEASON_KEYS,
        "game_dt",
        "game_id",
        "venue_id",
        "if(at_home, attendance, NULL) AS attendance",
        "int(score > opponent_score) AS won",
    )
    with_recent_wins = add_trailing_sum(
        team_games,
        TEAM_SEASON_KEYS,
        ["game_dt", "game_id"],
        "won",
        window_size,
        "recent_wins",
    )
    return (
        get_games_with_fill_rate(with_recent_wins.dropna(subset="recent_wins"), venues)
        .groupBy(F.expr("int(recent_wins) AS recent_wins"))
        .agg(
            F.count("*").alias("game_count"),
            F.avg("fill").alias("avg_attendance_ratio"),
        )
    )
