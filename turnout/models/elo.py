"""Pregame Elo ratings for both teams in every game.

Elo updates are sequential, but within a time period, teams in different connected components of the
game graph cannot affect each other. The history is therefore split into periods, with a ratings
table carried forward between them. Within a period, components are processed in parallel, each
streamed through a task in chronological order. The result is exact for any period boundaries.

More periods give smaller components, but a single team's games are always processed sequentially.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.analytics.selections import filter_played_games
from turnout.operators.components import connected_components
from turnout.sources.scratch import stage
from turnout.sources.tables import create_empty_df

# Pickle this module's functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INITIAL_RATING = 1500.0
# The maximum rating change per game, and the rating difference that corresponds to 10:1 odds.
K_FACTOR = 8.0
ELO_SCALE = 400.0
RESULT_EXPR = (
    "if(score = opponent_score, 0.5D, double(score > opponent_score)) AS result"
)

RATED_GAMES_SCHEMA = (
    "game_id bigint, start bigint, home bigint, away bigint, "
    "home_rating double, away_rating double, gain double"
)


def expected_result(rating, opponent_rating):
    """Return the expected Elo result, from 0 to 1. Accepts numbers or columns."""
    return 1 / (1 + 10 ** ((opponent_rating - rating) / ELO_SCALE))


def compute_pregame_ratings(games: DataFrame, num_periods: int = 4) -> DataFrame:
    """Compute both teams' ratings before each played game, and the home team's expected result.

    Games are processed in order of start time, then ID, and ratings carry over between seasons.
    """
    schedule = _assign_periods(filter_played_games(games), num_periods)
    components = stage(connected_components(schedule, "node", "away_node"))
    rated_games = create_empty_df(games.sparkSession, RATED_GAMES_SCHEMA)
    ratings = _get_postgame_ratings(rated_games)
    for period in range(num_periods):
        period_games = schedule.where(F.col("period") == period).join(
            components, "node"
        )
        rated_period_games = stage(_rate_games_by_component(period_games, ratings))
        rated_games = rated_games.union(rated_period_games)
        if period + 1 < num_periods:
            ratings = stage(
                _get_latest_ratings(
                    ratings.union(_get_postgame_ratings(rated_period_games))
                )
            )
    expected = expected_result(F.col("home_rating"), F.col("away_rating"))
    return rated_games.select(
        "game_id", "home_rating", "away_rating", expected.alias("home_expected")
    )


def _assign_periods(played_games: DataFrame, num_periods: int) -> DataFrame:
    """Bucket games into periods of roughly equal size, with a graph node per (period, team)."""
    schedule = played_games.selectExpr(
        "game_id",
        "unix_micros(game_dt) AS start",
        "team_id AS home",
        "opponent_team_id AS away",
        RESULT_EXPR,
    )
    boundaries = schedule.approxQuantile(
        "start", [i / num_periods for i in range(num_periods)], 0.001
    )[1:]
    period = sum(
        ((F.col("start") > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    # A hash collision only merges two components, which does not affect the result.
    return schedule.withColumn("period", period).withColumns(
        {
            "node": F.xxhash64("period", "home"),
            "away_node": F.xxhash64("period", "away"),
        }
    )


def _rate_games_by_component(games: DataFrame, ratings: DataFrame) -> DataFrame:
    for side in ("home", "away"):
        opening_ratings = ratings.selectExpr(
            f"team AS {side}", f"rating AS {side}_opening"
        )
        games = games.join(opening_ratings, side, "left").fillna(
            INITIAL_RATING, f"{side}_opening"
        )
    return (
        games.repartition("component")
        .sortWithinPartitions("start", "game_id")
        .select(
            "game_id", "start", "home", "away", "home_opening", "away_opening", "result"
        )
        .mapInArrow(_apply_elo_updates, RATED_GAMES_SCHEMA)
    )


def _apply_elo_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Each update depends on the previous one, so this loop cannot be vectorized.
    ratings: dict[int, float] = {}
    for batch in batches:
        output_rows = []
        columns = (column.to_numpy().tolist() for column in batch.columns[2:])
        for home, away, home_opening, away_opening, result in zip(*columns):
            pregame_ratings = ratings.get(home, home_opening), ratings.get(
                away, away_opening
            )
            gain = K_FACTOR * (result - expected_result(*pregame_ratings))
            ratings[home], ratings[away] = (
                pregame_ratings[0] + gain,
                pregame_ratings[1] - gain,
            )
            output_rows.append((*pregame_ratings, gain))
        names = [*batch.column_names[:4], "home_rating", "away_rating", "gain"]
        yield pa.record_batch([*batch.columns[:4], *zip(*output_rows)], names)


def _get_postgame_ratings(rated_games: DataFrame) -> DataFrame:
    unpivot_expr = (
        "stack(2, home, home_rating + gain, away, away_rating - gain) AS (team, rating)"
    )
    return rated_games.selectExpr(unpivot_expr, "(start, game_id) AS moment")


def _get_latest_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("team").agg(
        F.max_by("rating", "moment").alias("rating"), F.max("moment").alias("moment")
    )
