"""Attendance by venue, location and playing conditions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.analytics.selections import (
    filter_dated_games,
    filter_games_with_weekday,
    filter_venues_with_capacity,
)
from turnout.functions.games import TEAM_DAY_KEYS, local_date, time_of_day
from turnout.functions.times import WEEKDAYS
from turnout.operators.dedup import top_n_per_key
from turnout.operators.joins import join_null_safe
from turnout.operators.medians import exact_median
from turnout.reports.venues import filter_attended
from turnout.sources.scratch import stage

VENUE_SEASON_KEYS = ["venue_id", "season"]
CONDITION_COLUMNS = ("roof", "surface", "site", "time_of_day")


def weekday_mean_aggs(value_col: str) -> list[Column]:
    """Build aggregates named `monday` to `sunday` that average `value_col` by local weekday."""
    return [
        F.expr(f"avg(if(game_dt_dow = '{day}', {value_col}, NULL)) AS {day.lower()}")
        for day in WEEKDAYS
    ]


def weekday_attendance(games: DataFrame) -> DataFrame:
    """Compute each venue's average attendance by local weekday and its weekend/weekday ratio."""
    return (
        filter_games_with_weekday(filter_attended(games))
        .withColumn("weekend", F.expr("game_dt_dow IN ('Saturday', 'Sunday')"))
        .groupBy("venue_id")
        .agg(
            F.count("*").alias("game_count"),
            *weekday_mean_aggs("attendance"),
            F.expr(
                """avg(if(weekend, attendance, NULL)) / avg(if(weekend, NULL, attendance))
                   AS weekend_ratio"""
            ),
        )
    )


def attendance_by_place(games: DataFrame, venues: DataFrame) -> DataFrame:
    """Roll up attendance and capacity per season by venue, city, state and overall.

    `grain` distinguishes subtotal rows from groups with a null state or city.
    """
    venue_totals = _preaggregate_by_venue(filter_dated_games(games), venues, "season")
    grain = """CASE WHEN grouping(state) = 1 THEN 'all' WHEN grouping(city) = 1 THEN 'state'
                    WHEN grouping(venue_id) = 1 THEN 'city' ELSE 'venue' END AS grain"""
    return (
        venue_totals.rollup("season", "state", "city", "venue_id")
        .agg(F.expr(grain), *_attendance_total_aggs())
        .where("season IS NOT NULL")
        .selectExpr("season", "grain", "* EXCEPT (season, grain)")
    )


def fill_by_conditions(games: DataFrame, venues: DataFrame) -> DataFrame:
    """Compute the fill rate for every combination of roof, surface, site and time of day.

    Dimensions aggregated out by the cube are labeled `all`.
    """
    venue_totals = _preaggregate_by_venue(
        games, venues, "neutral_site", time_of_day()
    ).withColumns(
        {
            "roof": _flag_to_label("indoor", "indoor", "outdoor"),
            "surface": _flag_to_label("grass", "grass", "turf"),
            "site": _flag_to_label("neutral_site", "neutral", "home"),
        }
    )
    return (
        venue_totals.cube(*CONDITION_COLUMNS)
        .agg(*_attendance_total_aggs())
        .where("game_count > 0")
        .fillna("all")
        .drop("total_seats")
    )


def top_crowds(games: DataFrame, promotions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` games by attendance per venue and season, with their promotion titles."""
    attended_games = filter_dated_games(filter_attended(games))
    order_by = [F.desc("attendance"), "game_dt", "game_id"]
    output_cols = [
        *VENUE_SEASON_KEYS,
        "place",
        "game_id",
        "attendance",
        "opponent_team_abbr",
    ]
    ranked = top_n_per_key(attended_games, VENUE_SEASON_KEYS, order_by, top_n, "place")
    top_games = stage(ranked.select(*output_cols, "team_abbr", local_date()))
    # Semi-join first so that only titles needed in the result are aggregated.
    titles = (
        promotions.where("event IS NOT NULL")
        .join(top_games, TEAM_DAY_KEYS, "left_semi")
        .groupBy(*TEAM_DAY_KEYS)
        .agg(
            F.array_join(F.sort_array(F.collect_set("event")), "; ").alias(
                "promotion_titles"
            )
        )
    )
    return join_null_safe(top_games, titles, TEAM_DAY_KEYS, "left").drop(*TEAM_DAY_KEYS)


def attendance_outliers(
    games: DataFrame, min_games: int = 10, mad_threshold: float = 5
) -> DataFrame:
    """Find attendance outliers per venue and season, which are likely data entry errors.

    Distance from the median is measured in median absolute deviations (MAD), which is robust to
    the outliers themselves.
    """
    attended_games = filter_dated_games(filter_attended(games)).select(
        "game_id", *VENUE_SEASON_KEYS, "attendance"
    )
    medians = exact_median(
        attended_games, VENUE_SEASON_KEYS, F.col("attendance"), "median_attendance"
    )
    baselines = stage(
        medians.where(F.col("group_size") >= min_games).drop("group_size")
    )
    with_median = join_null_safe(attended_games, baselines, VENUE_SEASON_KEYS)
    abs_deviation = F.expr("abs(attendance - median_attendance)")
    median_deviations = exact_median(
        with_median, VENUE_SEASON_KEYS, abs_deviation, "median_deviation"
    )
    return (
        join_null_safe(
            with_median,
            median_deviations.where("median_deviation > 0").drop("group_size"),
            VENUE_SEASON_KEYS,
        )
        .where(abs_deviation > mad_threshold * F.col("median_deviation"))
        .withColumn(
            "direction", F.expr("if(attendance > median_attendance, 'high', 'low')")
        )
    )


def _preaggregate_by_venue(
    games: DataFrame, venues: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Aggregate games and attendance by venue and `group_cols` before the join to avoid skew."""
    return (
        filter_attended(games)
        .groupBy("venue_id", *group_cols)
        .agg(F.count("*").alias("games"), F.sum("attendance").alias("crowd"))
        .join(filter_venues_with_capacity(venues), "venue_id")
    )


def _attendance_total_aggs() -> list[Column]:
    return [
        F.expr("sum(games) AS game_count"),
        F.expr("sum(crowd) AS total_attendance"),
        F.expr("sum(games * capacity) AS total_seats"),
        F.expr("sum(crowd) / sum(games * capacity) AS attendance_ratio"),
    ]


def _flag_to_label(flag_col: str, true_label: str, false_label: str) -> Column:
    return (
        F.when(F.col(flag_col), true_label)
        .when(~F.col(flag_col), false_label)
        .otherwise("unknown")
    )
