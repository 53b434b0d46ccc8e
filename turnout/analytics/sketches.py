"""Approximate aggregations using fixed-size sketches built map-side before the shuffle."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.analytics.selections import filter_dated_games, get_games_with_fill_rate
from turnout.functions.games import month_no
from turnout.sources.tables import Table

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 registers per HyperLogLog (HLL) sketch give a standard error of about 0.8 percent.
DISTINCT_PRECISION = 14

SUMMARY_SCHEMA = (
    "season int, month_no int, game_count bigint, venues binary, matchups binary"
)


def approx_fill_quantiles(games: DataFrame, venues: DataFrame) -> DataFrame:
    """Estimate fill rate quantiles per venue, plus an overall row with a null `venue_id`."""
    quantiles = F.percentile_approx("fill", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        get_games_with_fill_rate(games, venues)
        .rollup("venue_id")
        .agg(F.count("*").alias("game_count"), quantiles.alias("quantiles"))
        .where("game_count > 0")
        .selectExpr(
            "venue_id",
            "game_count",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def build_monthly_summaries(games: DataFrame) -> DataFrame:
    """Compute the game count and HLL sketches of venues and matchups per UTC month."""
    matchup_hash = F.expr(
        """if(opponent_team_id IS NULL, NULL,
              xxhash64(least(team_id, opponent_team_id), greatest(team_id, opponent_team_id)))"""
    )
    return (
        filter_dated_games(games)
        .groupBy("season", month_no())
        .agg(
            F.count("*").alias("game_count"),
            F.hll_sketch_agg("venue_id", DISTINCT_PRECISION).alias("venues"),
            F.hll_sketch_agg(matchup_hash, DISTINCT_PRECISION).alias("matchups"),
        )
    )


def write_monthly_summaries(games: DataFrame, path: str) -> Table:
    """Overwrite the monthly summary table. Summaries of new games can be appended later."""
    table = Table(games.sparkSession, path, SUMMARY_SCHEMA)
    table.replace(build_monthly_summaries(games))
    return table


def approx_distinct_matchups(summaries: DataFrame) -> DataFrame:
    """Estimate distinct venues and matchups by month, season and overall from sketches alone."""
    return (
        summaries.rollup("season", "month_no")
        .agg(
            F.sum("game_count").alias("game_count"),
            F.hll_sketch_estimate(F.hll_union_agg("venues")).alias("venue_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("matchups")).alias(
                "matchup_estimate"
            ),
        )
        .where("game_count > 0")
    )


def approx_frequent_promotions(
    promotions: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find titles making up at least `min_share` of promotions without counting the long tail.

    Count error is at most `max_error` times the total number of promotions. There are no false
    negatives, and any false positive has a share of at least `min_share - 2 * max_error`.
    """
    threshold = min_share - max_error
    # The frequent-items sketch has a relative error bound of 3.5 / (number of items tracked).
    top_k_expr = f"approx_top_k(event, {ceil(1 / (threshold - max_error))}, {ceil(4 / max_error)})"
    return (
        promotions.where("event IS NOT NULL")
        .agg(F.count("*").alias("promotions"), F.expr(top_k_expr).alias("top"))
        .selectExpr("promotions", "inline(top) AS (event, estimated_count)")
        .where(F.col("estimated_count") >= threshold * F.col("promotions"))
        .drop("promotions")
    )
