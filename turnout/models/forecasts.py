"""Predictions for the latest season from models trained on earlier seasons.

Each result includes a simple `baseline` alongside the predicted and actual values for model
evaluation. The result is empty if there is no training data.
"""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.analytics.selections import filter_dated_games, get_games_with_fill_rate
from turnout.concurrency import run_concurrently
from turnout.models.additive import AdditiveModel
from turnout.models.features import (
    ATTENDANCE_LAYERS,
    MAX_VALID_FILL_RATE,
    PREGAME_FEATURES,
    log_fill,
    with_pregame_features,
)
from turnout.operators.joins import join_null_safe
from turnout.operators.medians import exact_median
from turnout.reports.venues import filter_attended
from turnout.sources.scratch import stage
from turnout.sources.tables import create_empty_df

# Attendance far above capacity is a data entry error and understates revenue per attendee.
PRICE_LAYERS = ((["overfull"],), (["team_id"],))


def forecast_attendance(
    games: DataFrame, venues: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Forecast each game's attendance as `predicted`; the baseline uses the team's median fill rate."""
    train_df, test_df = _split_train_test(
        _build_attendance_examples(games, venues, promotions)
    )
    fill_rates = _add_all_teams_rollup(train_df)
    model, medians = run_concurrently(
        games.sparkSession,
        lambda: AdditiveModel.fit(train_df, "log_fill", ATTENDANCE_LAYERS),
        lambda: stage(exact_median(fill_rates, ["team_id"], F.col("fill"), "usual")),
    )
    if model is None:
        schema = "game_id bigint, attendance bigint, baseline double, predicted double"
        return create_empty_df(games.sparkSession, schema)
    return _with_team_baseline(model.predict(test_df, "expected"), medians).selectExpr(
        "game_id",
        "attendance",
        "capacity * baseline AS baseline",
        "capacity * exp(expected) AS predicted",
    )


def predict_sellouts(
    games: DataFrame, venues: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Predict each game's sellout `probability`; the baseline is the team's past sellout rate.

    Probabilities are calibrated by isotonic regression of past sellout rates on the forecast.
    """
    train_df, test_df = _split_train_test(
        _build_attendance_examples(games, venues, promotions)
    )
    model = AdditiveModel.fit(train_df, "log_fill", ATTENDANCE_LAYERS)
    if model is None:
        schema = "game_id bigint, sold_out boolean, baseline double, probability double"
        return create_empty_df(games.sparkSession, schema)
    sellout_rate = F.expr("avg(int(sold_out)) AS usual")
    # Bin forecasts in 1% steps, so the calibrator is fitted to a few hundred rows at any scale.
    bins = (
        model.predict(train_df, "expected")
        .groupBy(F.bround("expected", 2).alias("expected"))
        .agg(sellout_rate, F.count("*").alias("games"))
    )
    calibrator = IsotonicRegression(
        featuresCol="expected",
        labelCol="usual",
        weightCol="games",
        predictionCol="probability",
    ).fit(bins)
    team_rates = train_df.rollup("team_id").agg(sellout_rate)
    return _with_team_baseline(
        calibrator.transform(model.predict(test_df, "expected")), team_rates
    ).select("game_id", "sold_out", "baseline", "probability")


def estimate_revenue(
    games: DataFrame, game_revenue: DataFrame, venues: DataFrame
) -> DataFrame:
    """Compute each game's `estimated_revenue`; the baseline uses the overall mean price.

    The estimate is attendance times the team's revenue per attendee, extrapolated along the
    historical price trend.
    """
    examples = (
        filter_dated_games(filter_attended(games))
        .join(
            game_revenue.where("revenue > 0").select("game_id", "revenue"),
            "game_id",
            "left",
        )
        .join(
            venues.where("capacity > 0").select("venue_id", "capacity"),
            "venue_id",
            "left",
        )
        .selectExpr(
            "game_id",
            "season",
            "team_id",
            "attendance",
            "revenue",
            f"(attendance > {MAX_VALID_FILL_RATE}D * capacity) IS TRUE AS overfull",
            "ln(revenue / attendance) AS log_price",
        )
    )
    history_df, test_df = _split_train_test(examples)
    train_df = history_df.where("revenue IS NOT NULL")
    model = AdditiveModel.fit(train_df, "log_price", PRICE_LAYERS)
    if model is None:
        schema = (
            "game_id bigint, revenue bigint, baseline double, estimated_revenue double"
        )
        return create_empty_df(games.sparkSession, schema)
    price_stats = (
        model.predict(train_df, "expected")
        .selectExpr(
            "sum(double(revenue)) / sum(double(attendance)) AS per_head",
            """zeroifnull(regr_slope(log_price - expected, season))
               * (max(season) + 1 - avg(season)) AS rise""",
        )
        .first()
    )
    return model.predict(test_df, "expected").select(
        "game_id",
        "revenue",
        (F.col("attendance") * price_stats.per_head).alias("baseline"),
        (F.col("attendance") * F.exp(F.col("expected") + price_stats.rise)).alias(
            "estimated_revenue"
        ),
    )


def _build_attendance_examples(
    games: DataFrame, venues: DataFrame, promotions: DataFrame
) -> DataFrame:
    return with_pregame_features(
        filter_dated_games(get_games_with_fill_rate(games, venues)), promotions
    ).select(
        "game_id",
        "season",
        *PREGAME_FEATURES,
        "capacity",
        "attendance",
        "fill",
        log_fill("fill"),
        F.expr("attendance >= capacity AS sold_out"),
    )


def _split_train_test(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    staged = stage(examples)
    is_latest_season = F.col("season") == F.lit(staged.agg(F.max("season")).first()[0])
    return staged.where(~is_latest_season), staged.where(is_latest_season)


def _add_all_teams_rollup(df: DataFrame) -> DataFrame:
    """Duplicate each row with a null `team_id`, which represents the all-teams rollup."""
    return df.withColumn("team_id", F.expr("explode(array(team_id, NULL))"))


def _with_team_baseline(df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add the team's `usual` value as `baseline`; unseen teams fall back to the null-team rollup."""
    overall = baselines.where("team_id IS NULL").agg(F.max("usual")).scalar()
    return join_null_safe(
        df, baselines.select("team_id", "usual"), ["team_id"], "left"
    ).withColumn("baseline", F.coalesce("usual", overall))
