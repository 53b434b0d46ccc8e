"""Opponent-adjusted team ratings and attendance effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.analytics.selections import (
    unpivot_home_away,
    filter_played_games,
    get_games_with_fill_rate,
)
from turnout.operators.linear import solve_symmetric
from turnout.sources.scratch import stage

# Colley's method starts every team with one win and one loss.
PRIOR_GAMES = 2


def compute_team_strength(games: DataFrame, tolerance: float = 2e-5) -> DataFrame:
    """Compute each team's Colley rating per season: its record adjusted for strength of schedule.

    Ties are excluded. A season's ratings average 0.5, each with absolute error at most `tolerance`.
    """
    keys = ["team_id", "season"]
    matchups = stage(
        unpivot_home_away(filter_played_games(games).where("score != opponent_score"))
        .groupBy(*keys, "opponent_team_id")
        .agg(
            F.expr("count_if(score > opponent_score) AS wins"),
            F.expr("count_if(score < opponent_score) AS losses"),
        )
    )
    season_records = matchups.groupBy(*keys).agg(
        F.sum("wins").alias("wins"), F.sum("losses").alias("losses")
    )
    # Solve for deviations from 0.5. The matrix is diagonally dominant by a margin of PRIOR_GAMES,
    # so each unknown's error is at most the largest residual divided by PRIOR_GAMES.
    deviations = solve_symmetric(
        season_records.selectExpr(
            *keys,
            f"{PRIOR_GAMES} + wins + losses AS diagonal",
            "(wins - losses) / 2 AS target",
        ),
        matchups.selectExpr(
            *keys,
            "opponent_team_id AS other_team_id",
            "season AS other_season",
            "-(wins + losses) AS weight",
        ),
        keys,
        max_residual=PRIOR_GAMES * tolerance,
    )
    ratings = deviations.selectExpr(*keys, "0.5D + solution AS rating")
    return season_records.join(ratings.hint("merge"), keys)


def fit_attendance_effects(
    games: DataFrame, venues: DataFrame, penalty: float = 10, tolerance: float = 5e-4
) -> DataFrame:
    """Estimate each team's home and away multipliers on the baseline fill rate.

    Fits a ridge regression of log fill rate with one effect per team and role (home or away).
    `penalty` shrinks the effects of teams with few games toward zero. Each factor has a relative
    error of at most `tolerance`.
    """
    keys = ["team_id", "at_home"]
    matchups = stage(
        unpivot_home_away(
            get_games_with_fill_rate(games, venues).where(
                "opponent_team_id IS NOT NULL"
            )
        )
        .groupBy(*keys, "opponent_team_id")
        .agg(F.count("*").alias("games"), F.sum(F.ln("fill")).alias("log_fill"))
    )
    mean_log_fill = matchups.selectExpr("sum(log_fill) / sum(games)").scalar()
    role_totals = matchups.groupBy(*keys).agg(
        F.sum("games").alias("games"), F.sum("log_fill").alias("log_fill")
    )
    effects = solve_symmetric(
        role_totals.select(
            *keys,
            (F.col("games") + penalty).alias("diagonal"),
            (F.col("log_fill") - F.col("games") * mean_log_fill).alias("target"),
        ),
        matchups.selectExpr(
            *keys,
            "opponent_team_id AS other_team_id",
            "NOT at_home AS other_at_home",
            "games AS weight",
        ),
        keys,
        max_residual=penalty * tolerance,
    )
    return (
        role_totals.join(effects, keys)
        .groupBy("team_id")
        .agg(
            F.expr("sum(if(at_home, games, 0)) AS home_games"),
            F.expr("sum(if(at_home, 0, games)) AS road_games"),
            F.expr("exp(sum(if(at_home, solution, 0))) AS host_factor"),
            F.expr("exp(sum(if(at_home, 0, solution))) AS visitor_factor"),
        )
    )
