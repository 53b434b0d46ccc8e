"""Entry points that run the ratings and models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from turnout.models import (
    clusters,
    elo,
    forecasts,
    imputation,
    promotion_effect,
    strength,
    themes,
)
from turnout.sources.inputs import read_input, read_inputs


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Colley rating per season."""
    return strength.compute_team_strength(read_input(spark, data_dir, "games"))


def pregame_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' Elo ratings before each game."""
    return elo.compute_pregame_ratings(read_input(spark, data_dir, "games"))


def crowd_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's effect on attendance at home and away."""
    return strength.fit_attendance_effects(
        *read_inputs(spark, data_dir, "games", "venues")
    )


def promotion_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the attendance multiplier for promotions and for each weekday."""
    inputs = read_inputs(spark, data_dir, "games", "promotions")
    return promotion_effect.promotion_effect_model(*inputs)


def forecast_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast attendance for each game of the latest season."""
    inputs = read_inputs(spark, data_dir, "games", "venues", "promotions")
    return forecasts.forecast_attendance(*inputs)


def predict_sellouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sellout probability for each game of the latest season."""
    inputs = read_inputs(spark, data_dir, "games", "venues", "promotions")
    return forecasts.predict_sellouts(*inputs)


def estimate_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for each game of the latest season."""
    inputs = read_inputs(spark, data_dir, "games", "game_revenue", "venues")
    return forecasts.estimate_revenue(*inputs)


def impute_missing_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute attendance for played games that have none reported."""
    inputs = read_inputs(spark, data_dir, "games", "venues", "promotions")
    return imputation.impute_missing_attendance(*inputs)


def adjusted_venue_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each venue's fill rate before and after imputing missing attendance."""
    games, venues = read_inputs(spark, data_dir, "games", "venues")
    return imputation.compute_adjusted_venue_fill(
        games, venues, impute_missing_attendance(spark, data_dir)
    )


def cluster_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group venues into four clusters by weekly attendance pattern."""
    return clusters.cluster_venues(*read_inputs(spark, data_dir, "games", "venues"))


def group_promotion_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a theme to every promotion, whether labelled or not."""
    return themes.group_promotion_themes(read_input(spark, data_dir, "promotions"))


def theme_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attendance lift for each promotion theme."""
    return themes.compute_theme_lift(
        *read_inputs(spark, data_dir, "promotions", "games")
    )
