"""Clustering of venues by their day-of-week attendance patterns."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.analytics.selections import get_games_with_fill_rate
from turnout.analytics.venues import weekday_mean_aggs
from turnout.concurrency import run_concurrently
from turnout.functions.times import WEEKDAYS
from turnout.sources.scratch import stage

WEEKDAY_COLUMNS = [day.lower() for day in WEEKDAYS]
INITS_PER_ATTEMPT = 4
MAX_ATTEMPTS = 10
MAX_ITERATIONS = 300


def build_weekly_profiles(games: DataFrame, venues: DataFrame) -> DataFrame:
    """Compute each venue's mean fill rate per weekday, normalized by the mean of its seven days.

    Normalizing isolates the weekly pattern from the venue's overall fill rate. Venues with no data
    for one or more weekdays are dropped.
    """
    weekly_mean = f"({' + '.join(WEEKDAY_COLUMNS)}) / {len(WEEKDAY_COLUMNS)}"
    return (
        get_games_with_fill_rate(games, venues)
        .groupBy("venue_id")
        .agg(*weekday_mean_aggs("least(fill, 1D)"))
        .dropna()
        .selectExpr(
            "venue_id",
            *(f"{day} / ({weekly_mean}) AS {day}" for day in WEEKDAY_COLUMNS),
        )
    )


def cluster_venues(
    games: DataFrame, venues: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Return the weekly profiles with a k-means `cluster_id`. No cluster is empty."""
    profiles = stage(build_weekly_profiles(games, venues))
    num_clusters = (
        profiles.select(*WEEKDAY_COLUMNS).distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*WEEKDAY_COLUMNS))
    )
    return (
        _fit_best_model(features_df, num_clusters)
        .transform(features_df)
        .drop("features")
    )


def _fit_best_model(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the lowest-cost of several converged runs, as one run can hit a poor local minimum."""
    # Deduplicate profiles so that rare ones are equally likely to be picked as initial centroids.
    weighted = features_df.groupBy("features").agg(F.count("*").alias("venues"))
    params = {
        "k": num_clusters,
        "maxIter": MAX_ITERATIONS,
        "tol": 0.0,
        "weightCol": "venues",
    }
    for attempt in range(MAX_ATTEMPTS):
        seeds = range(attempt * INITS_PER_ATTEMPT, (attempt + 1) * INITS_PER_ATTEMPT)
        estimators = [
            KMeans(seed=seed, predictionCol="cluster_id", **params) for seed in seeds
        ]
        models = run_concurrently(
            features_df.sparkSession,
            *(partial(kmeans.fit, weighted) for kmeans in estimators),
        )
        if valid_models := list(filter(_is_valid_model, models)):
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise ArithmeticError(
        f"No run of k-means settled on {num_clusters} clusters that all have venues."
    )


def _is_valid_model(model: KMeansModel) -> bool:
    return model.summary.numIter < MAX_ITERATIONS and all(model.summary.clusterSizes)
