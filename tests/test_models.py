"""Evaluate the predictive models on held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df, game, collect_tuples
from tests.comparing import assert_tables_equal, game_facts
from turnout.functions.times import WEEKDAYS
from turnout.models import forecasts, queries
from turnout.models.clusters import WEEKDAY_COLUMNS, cluster_venues
from turnout.models.imputation import (
    compute_adjusted_venue_fill,
    impute_missing_attendance,
)
from turnout.models.themes import group_promotion_themes, compute_theme_lift
from turnout.sources.inputs import read_input, read_inputs


def split_train_test(data_dir, condition):
    games = game_facts(data_dir, f"season IS NOT NULL AND {condition}").sort_values(
        "game_id"
    )
    is_latest_season = games.season == games.season.max()
    return games[~is_latest_season], games[is_latest_season]


def to_pandas_by_game_id(df):
    return df.orderBy("game_id").toPandas()


def mean_absolute_error(predicted, actual):
    return (predicted - actual).abs().mean()


def test_attendance_forecast(spark, data_dir, sample_dir):
    result = to_pandas_by_game_id(queries.forecast_attendance(spark, data_dir))
    train, test = split_train_test(data_dir, "fill > 0")
    team_median_fill = test.team_id.map(train.groupby("team_id").fill.median())

    assert list(result.game_id) == list(test.game_id)
    np.testing.assert_allclose(
        result.baseline, team_median_fill.fillna(train.fill.median()) * test.seats
    )
    assert np.isfinite(result.predicted).all() and (result.predicted >= 0).all()
    if data_dir == sample_dir:
        baseline_error = mean_absolute_error(result.baseline, result.attendance)
        assert (
            mean_absolute_error(result.predicted, result.attendance)
            < 0.7 * baseline_error
        )


def test_sellout_probabilities(spark, data_dir, sample_dir):
    result = to_pandas_by_game_id(queries.predict_sellouts(spark, data_dir))
    train, test = split_train_test(data_dir, "fill > 0")
    sold_out = train.fill >= 1
    team_sellout_rate = test.team_id.map(sold_out.groupby(train.team_id).mean())

    assert list(result.sold_out) == list(test.fill >= 1)
    np.testing.assert_allclose(
        result.baseline, team_sellout_rate.fillna(sold_out.mean())
    )
    assert result.probability.between(0, 1).all()
    if data_dir == sample_dir:
        baseline_error = ((result.baseline - result.sold_out) ** 2).mean()
        assert (
            (result.probability - result.sold_out) ** 2
        ).mean() < 0.8 * baseline_error


def test_revenue_estimates(spark, data_dir, sample_dir):
    result = to_pandas_by_game_id(queries.estimate_revenue(spark, data_dir))
    train, test = split_train_test(data_dir, "crowd > 0")
    train_with_revenue = train[train.revenue > 0]
    revenue_per_attendee = (
        train_with_revenue.revenue.sum() / train_with_revenue.crowd.sum()
    )

    assert list(result.game_id) == list(test.game_id)
    np.testing.assert_allclose(result.baseline, test.crowd * revenue_per_attendee)
    assert (
        np.isfinite(result.estimated_revenue).all()
        and (result.estimated_revenue >= 0).all()
    )
    if data_dir == sample_dir:
        baseline_error = mean_absolute_error(result.baseline, result.revenue)
        assert (
            mean_absolute_error(result.estimated_revenue, result.revenue)
            < 0.5 * baseline_error
        )


@pytest.mark.parametrize(
    "model, prediction",
    [
        (forecasts.forecast_attendance, "predicted"),
        (forecasts.predict_sellouts, "probability"),
    ],
)
def test_latest_season_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, model, prediction
):
    games, *other_inputs = read_inputs(
        spark, awkward_dir, "games", "venues", "promotions"
    )
    is_latest_season = F.col("game_dt") >= at("2023-01-01T00:00")
    perturbed_df = games.withColumns(
        {
            name: F.when(is_latest_season, 3).otherwise(1) * F.col(name)
            for name in ("attendance", "score")
        }
    )
    expected_df, actual_df = (
        model(df, *other_inputs).select("game_id", prediction)
        for df in (games, perturbed_df)
    )
    assert_tables_equal(expected_df.toArrow(), actual_df.toArrow())
    assert model(games.where(is_latest_season), *other_inputs).isEmpty()


def test_attendance_imputation_outperforms_venue_mean_baseline(spark, sample_dir):
    games, venues, promotions = read_inputs(
        spark, sample_dir, "games", "venues", "promotions"
    )
    masked_df = games.withColumn(
        "attendance", F.expr("if(id % 10 = 0, NULL, attendance)")
    )
    estimates = impute_missing_attendance(masked_df, venues, promotions).toPandas()
    observed = game_facts(sample_dir, "crowd > 0 AND NOT canceled")
    holdout = observed[observed.id % 10 == 0].merge(
        estimates, "left", ["game_id", "venue_id"]
    )
    venue_means = holdout.venue_id.map(
        observed[observed.id % 10 != 0].groupby("venue_id").crowd.mean()
    )

    assert (holdout.estimated_attendance > 0).all()
    error = mean_absolute_error(holdout.estimated_attendance, holdout.crowd)
    assert error < 0.6 * mean_absolute_error(venue_means, holdout.crowd)


def test_imputation_is_unbiased_when_venue_capacity_is_missing(spark):
    # Weekend attendance is three times weekday attendance, so nearly twice the venue's mean.
    attendance_by_day = {
        day: 3000 if day % 7 in (1, 2) else 1000 for day in range(1, 29)
    }
    rows = [
        game(
            100 * hour + day,
            f"2021-05-{day:02}T{hour}:00",
            attendance if hour > 10 else None,
        )
        for day, attendance in attendance_by_day.items()
        for hour in range(10, 20)
    ]
    venues = make_df(spark, "venues", [{"venue_id": 1}])
    promotions = make_df(spark, "promotions", [])
    estimates = impute_missing_attendance(
        make_df(spark, "games", rows), venues, promotions
    )
    assert list(to_pandas_by_game_id(estimates).estimated_attendance) == pytest.approx(
        [*attendance_by_day.values()], 0.02
    )


def test_adjusted_venue_fill_uses_imputed_attendance_for_unreported_games(spark):
    rows = [
        game(1, "2021-05-01T13:00", 0),
        game(2, "2021-05-01T18:00", 50),
        game(3, "2021-05-02T18:00", None),
        game(4, "2021-05-03T18:00", 0, canceled=True),
        game(5, "2021-05-04T18:00", 50),
    ]
    games = make_df(spark, "games", rows)
    venues = make_df(spark, "venues", [(1, 1, "Park", 100)])
    estimates = impute_missing_attendance(
        games, venues, make_df(spark, "promotions", [])
    )
    assert sorted(
        collect_tuples(estimates, "game_id", "estimated_attendance", "basis")
    ) == [
        (1, 50, "same_ticket"),
        (3, 50, "model"),
    ]
    assert collect_tuples(compute_adjusted_venue_fill(games, venues, estimates)) == [
        (1, 5, 2, 0.25, 0.5)
    ]


def test_venue_clustering_converges_with_low_within_cluster_variance(spark, sample_dir):
    result = queries.cluster_venues(spark, sample_dir).orderBy("venue_id").toPandas()
    games = game_facts(sample_dir, "fill > 0").assign(
        fill=lambda df: df.fill.clip(upper=1)
    )
    weekday_means = games.pivot_table("fill", "venue_id", "game_dt_dow")[
        list(WEEKDAYS)
    ].dropna()
    profiles = result[WEEKDAY_COLUMNS].to_numpy()
    np.testing.assert_allclose(
        profiles, weekday_means.div(weekday_means.mean(axis=1), axis=0)
    )

    centroids = result.groupby("cluster_id")[WEEKDAY_COLUMNS].mean()
    squared_distances = ((profiles[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(squared_distances.argmin(axis=1)) == list(result.cluster_id)
    assert (
        squared_distances.min(axis=1).sum()
        < 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_venue_clustering_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("turnout.models.clusters.MAX_ITERATIONS", 1)
    monkeypatch.setattr("turnout.models.clusters.MAX_ATTEMPTS", 1)
    with pytest.raises(ArithmeticError, match="settled"):
        queries.cluster_venues(spark, sample_dir)


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_few_distinct_profiles_are_assigned_separate_clusters(spark, shapes):
    # Most venues share the first weekday profile, and the others differ from it only slightly.
    peak_days = [0] * 40 + list(range(shapes))
    games = [
        {
            "venue_id": venue_id,
            "game_dt_dow": day_name,
            "attendance": 500 + (day == peak_day),
        }
        for venue_id, peak_day in enumerate(peak_days)
        for day, day_name in enumerate(WEEKDAYS)
    ]
    venues = [
        {"venue_id": venue_id, "capacity": 1000} for venue_id in range(len(peak_days))
    ]
    result = cluster_venues(
        make_df(spark, "games", games), make_df(spark, "venues", venues)
    )
    assignments = {
        (peak_days[row.venue_id], row.cluster_id) for row in result.collect()
    }
    assert sorted(cluster_id for _, cluster_id in assignments) == list(range(shapes))


def test_held_out_labels_are_inferred_from_other_titles(spark, sample_dir):
    promotions = read_input(spark, sample_dir, "promotions")
    # Hold out only titles that occur once, so labels cannot leak through duplicate titles.
    holdout_flags_df = promotions.groupBy("event").agg(
        F.expr("count(*) = 1 AND min(id) % 3 = 0 AS hidden")
    )
    masked_df = promotions.join(holdout_flags_df, "event").selectExpr(
        "event",
        "if(hidden, NULL, short_desc) AS short_desc",
        "if(hidden, nullif(lower(trim(short_desc)), ''), NULL) AS truth",
    )
    holdout = group_promotion_themes(masked_df).dropna(subset="truth").toPandas()
    assert len(holdout) > 100
    assert (holdout.theme == holdout.truth).mean() > 0.95


def test_promotion_theme_falls_back_from_label_to_similar_titles_to_keyword(spark):
    cases = [
        ("Ace Figurine Night", " FIGURINE", "figurine", "label"),
        ("Bo Figurine Night", "Figurine", "figurine", "label"),
        ("Rocket Night", "Fireworks", "fireworks", "label"),
        ("Cy Figurine Day", " ", "figurine", "similar_titles"),
        ("Morning Yoga", None, "yoga", "keyword"),
        ("Yoga Night with Di", None, "yoga", "keyword"),
        ("🎬", None, "🎬", "keyword"),
        (" ", None, None, None),
        (None, None, None, None),
    ]
    rows = [
        (promotion_id, title, label)
        for promotion_id, (title, label, *_) in enumerate(cases)
    ]
    promotions = make_df(spark, "id bigint, event string, short_desc string", rows)
    themes_df = group_promotion_themes(promotions)
    assert (
        collect_tuples(themes_df.orderBy("id"), "event", "short_desc", "theme", "basis")
        == cases
    )


def test_theme_lift_aggregates_unlabeled_titles(spark):
    attendance_by_day = {1: 100, 8: 150, 15: 250}
    common_fields = {
        "team_id": 1,
        "team_abbr": "HAR",
        "venue_id": 1,
        "game_dt_dow": "Saturday",
    }
    games = [
        {
            "game_dt": start,
            "game_dt_local": start.isoformat(),
            "attendance": attendance,
            **common_fields,
        }
        for day, attendance in attendance_by_day.items()
        for start in [at(f"2021-05-{day:02}T18:00")]
    ]
    promotions = [
        {"team_abbr": "HAR", "game_date_local": game["game_dt"].date(), "event": title}
        for game, title in zip(games[1:], ["Morning Yoga", "Yoga with Di"])
    ]
    lift_df = compute_theme_lift(
        make_df(spark, "promotions", promotions), make_df(spark, "games", games)
    )
    assert collect_tuples(lift_df) == [("yoga", 2, 1, 400, 200.0, 2.0)]
