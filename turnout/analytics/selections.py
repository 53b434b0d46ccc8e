"""Game and venue filters and transformations shared by analytics and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.games import season
from turnout.functions.times import WEEKDAYS
from turnout.reports.venues import filter_attended


def filter_dated_games(games: DataFrame) -> DataFrame:
    """Keep games with a non-null start time and add a `season` column."""
    return games.where("game_dt IS NOT NULL").select("*", season())


def filter_games_with_weekday(games: DataFrame) -> DataFrame:
    """Keep games whose local weekday is a full English day name."""
    return games.where(F.col("game_dt_dow").isin(*WEEKDAYS))


def filter_venues_with_capacity(venues: DataFrame) -> DataFrame:
    """Keep venues with a positive capacity, which is required to compute a fill rate."""
    return venues.where("capacity > 0").drop("id")


def get_games_with_fill_rate(games: DataFrame, venues: DataFrame) -> DataFrame:
    """Return attended games with a known `capacity`, adding `fill` (attendance / capacity)."""
    return (
        filter_attended(games)
        .join(
            filter_venues_with_capacity(venues).select("venue_id", "capacity"),
            "venue_id",
        )
        .withColumn("fill", F.expr("attendance / capacity"))
    )


def filter_played_games(games: DataFrame) -> DataFrame:
    """Keep completed games that have a start time and two distinct teams.

    Completion is inferred from the scores, since the stored flags can contradict them.
    """
    return filter_dated_games(games).where(
        """score IS NOT NULL AND opponent_score IS NOT NULL
           AND NOT (score = 0 AND opponent_score = 0) AND opponent_team_id != team_id"""
    )


def unpivot_home_away(games: DataFrame) -> DataFrame:
    """Unpivot each game into an `at_home` row and an away row with teams and scores swapped."""
    return games.selectExpr(
        "* EXCEPT (team_id, score, opponent_team_id, opponent_score)",
        """stack(2, true, team_id, score, opponent_team_id, opponent_score,
                    false, opponent_team_id, opponent_score, team_id, score)
           AS (at_home, team_id, score, opponent_team_id, opponent_score)""",
    )
