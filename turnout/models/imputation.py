"""Imputation of unreported attendance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.analytics.scheduling import link_doubleheaders
from turnout.analytics.selections import filter_venues_with_capacity
from turnout.functions.games import attendance_or_null, season, seat_fill_rate
from turnout.models.additive import AdditiveModel
from turnout.models.features import (
    ATTENDANCE_LAYERS,
    PREGAME_FEATURES,
    log_fill,
    with_pregame_features,
)
from turnout.reports.venues import filter_attended
from turnout.sources.scratch import stage

# Unlike forecasting, imputation can use data from the rest of the same season.
IMPUTATION_LAYERS = (*ATTENDANCE_LAYERS, (["team_id", "season"],))


def impute_missing_attendance(
    games: DataFrame, venues: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Return one row with `estimated_attendance` per played game without positive attendance.

    `basis` is the source of the estimate. `same_ticket` is the attendance reported for the second
    game of a doubleheader; use it in averages but not in totals, where it would double count.
    `model` is a prediction based on similar games. Both columns are null if no game has attendance.
    """
    examples = stage(
        with_pregame_features(
            _with_estimated_capacity(games, venues), promotions
        ).select(
            "game_id",
            "venue_id",
            season(),
            *PREGAME_FEATURES,
            "capacity",
            "seats",
            "attendance",
            F.expr(
                "NOT coalesce(canceled, score = 0 AND opponent_score = 0) AS played"
            ),
        )
    )
    # Cap the fill rate only if capacity is known; an estimate cannot prove attendance is invalid.
    fill_rate = F.expr("attendance / seats")
    target = F.when(F.isnull("capacity"), F.ln(fill_rate)).otherwise(
        log_fill(fill_rate)
    )
    train_df = filter_attended(examples).withColumn("log_fill", target)
    missing_df = examples.where("played AND (attendance > 0) IS NOT TRUE")
    if model := AdditiveModel.fit(train_df, "log_fill", IMPUTATION_LAYERS):
        predicted_attendance = F.expr(
            "greatest(1, bigint(rint(seats * exp(expected))))"
        )
        missing_df = model.predict(missing_df, "expected").withColumn(
            "modelled", predicted_attendance
        )
    else:
        missing_df = missing_df.withColumn("modelled", F.lit(None))
    single_ticket_games = (
        link_doubleheaders(games)
        .where("single_ticket")
        .selectExpr("first_game_id AS game_id", "second_attendance")
    )
    return missing_df.join(single_ticket_games, "game_id", "left").selectExpr(
        "game_id",
        "venue_id",
        "team_id",
        "attendance AS reported_attendance",
        "coalesce(second_attendance, modelled) AS estimated_attendance",
        "nvl2(second_attendance, 'same_ticket', nvl2(modelled, 'model', NULL)) AS basis",
    )


def compute_adjusted_venue_fill(
    games: DataFrame, venues: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Compute each venue's mean fill rate, both as reported and with missing attendance imputed.

    The reported ratio includes all zero-attendance games. The adjusted one covers only played games.
    """
    return (
        games.join(
            estimates.select("game_id", "estimated_attendance"), "game_id", "left"
        )
        .groupBy("venue_id")
        .agg(
            F.count("*").alias("game_count"),
            F.count("estimated_attendance").alias("estimated_games"),
            F.avg("attendance").alias("reported"),
            F.avg(F.coalesce(attendance_or_null(), "estimated_attendance")).alias(
                "adjusted"
            ),
        )
        .join(venues, "venue_id")
        .select(
            "venue_id",
            "game_count",
            "estimated_games",
            seat_fill_rate("reported").alias("reported_ratio"),
            seat_fill_rate("adjusted").alias("adjusted_ratio"),
        )
    )


def _with_estimated_capacity(games: DataFrame, venues: DataFrame) -> DataFrame:
    """Add the venue's reported `capacity` and its reported or estimated size as `seats`.

    A missing capacity is estimated from the venue's attendance and the typical fill rate of other
    venues, falling back to the mean venue size.
    """
    geomean_attendance = F.exp(F.avg(F.ln("attendance"))).alias("crowd")
    venue_attendance = (
        filter_attended(games).groupBy("venue_id").agg(geomean_attendance)
    )
    venue_stats = stage(
        venue_attendance.join(filter_venues_with_capacity(venues), "venue_id", "full")
    )
    geomean_fill_rate = venue_stats.selectExpr(
        "nvl(exp(avg(ln(crowd / capacity))), 1)"
    ).scalar()
    seats = F.coalesce("capacity", F.col("crowd") / geomean_fill_rate)
    venue_sizes = venue_stats.select("venue_id", "capacity", seats.alias("seats"))
    mean_seats = venue_sizes.agg(F.avg("seats")).scalar()
    return games.join(venue_sizes, "venue_id", "left").withColumn(
        "seats", F.coalesce("seats", mean_seats)
    )
