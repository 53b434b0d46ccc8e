"""Compare the distributed solvers with dense and sequential single-machine solutions."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.builders import at, make_df, collect_tuples, write_inputs
from tests.comparing import game_facts
from tests.planning import capture_write_plans
from turnout.functions.times import WEEKDAYS
from turnout.models import queries
from turnout.models.elo import compute_pregame_ratings
from turnout.models.promotion_effect import promotion_effect_model


def sequential_elo(games: pd.DataFrame) -> np.ndarray:
    ratings, rows = defaultdict(lambda: 1500.0), []
    for game in games.sort_values(["game_dt", "game_id"]).itertuples():
        home_rating = ratings[game.team_id]
        away_rating = ratings[game.opponent_team_id]
        expected_score = 1 / (1 + 10 ** ((away_rating - home_rating) / 400))
        rows.append((game.game_id, home_rating, away_rating, expected_score))
        rating_delta = 8 * (
            (np.sign(game.score - game.opponent_score) + 1) / 2 - expected_score
        )
        ratings[game.team_id] += rating_delta
        ratings[game.opponent_team_id] -= rating_delta
    return np.array(sorted(rows))


def make_games(matchups: list[tuple[int, int]]) -> list[dict]:
    """Build one game row per matchup, scheduled two per hour from May 2021."""
    return [
        {
            "game_id": -i,
            "game_dt": at("2021-05-01T00:00") + timedelta(hours=i // 2),
            "venue_id": 1,
            "attendance": 10 + 7 * i % 90,
            "team_id": home_id,
            "opponent_team_id": away_id,
            "score": 1 + i % 5,
            "opponent_score": 2,
        }
        for i, (home_id, away_id) in enumerate(matchups)
    ]


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory) -> str:
    """Write a skewed dataset and return its directory.

    It contains a chain of matchups linking 1,200 teams, one team that plays in a third of all
    games, and three teams with very long game histories.
    """
    chain_matchups = [(team_id, team_id + 1) for team_id in range(1200)]
    hot_key_matchups = [(0, 3 + i % 50) for i in range(7000)]
    rematches = [(600, 601), (601, 602), (602, 600)] * 4000
    matchups = (
        np.random.default_rng(1)
        .permutation(chain_matchups + hot_key_matchups + rematches)
        .tolist()
    )
    venues = [{"venue_id": 1, "capacity": 100}]
    data_dir = tmp_path_factory.mktemp("lopsided")
    return write_inputs(
        data_dir, games=make_games(chain_matchups + matchups), venues=venues
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "lopsided_dir"])
def league_dir(request) -> str:
    return request.getfixturevalue(request.param)


def one_hot_encode(values: pd.Series, categories) -> np.ndarray:
    return (values.to_numpy()[:, None] == np.array(categories)).astype(float)


def test_colley_ratings_match_dense_solution_per_season(spark, league_dir):
    ratings = queries.team_strength(spark, league_dir).toPandas().sort_values("team_id")
    decided_games = game_facts(league_dir, "played AND score <> opponent_score")
    assert set(ratings.season) == set(decided_games.season)
    for season, games in decided_games.groupby("season"):
        teams = sorted({*games.team_id, *games.opponent_team_id})
        incidence = one_hot_encode(games.team_id, teams) - one_hot_encode(
            games.opponent_team_id, teams
        )
        outcomes = (
            incidence * np.sign(games.score - games.opponent_score).to_numpy()[:, None]
        )
        expected = np.linalg.solve(
            2 * np.eye(len(teams)) + incidence.T @ incidence, 1 + outcomes.sum(0) / 2
        )

        season_ratings = ratings[ratings.season == season]
        assert list(season_ratings.team_id) == teams
        assert list(season_ratings.wins) == list((outcomes > 0).sum(0))
        assert list(season_ratings.losses) == list((outcomes < 0).sum(0))
        np.testing.assert_allclose(season_ratings.rating, expected, rtol=0, atol=2e-5)


@pytest.mark.parametrize("query", [queries.team_strength, queries.crowd_effects])
def test_solver_iterations_do_not_broadcast(spark, awkward_dir, query):
    with capture_write_plans(spark) as plans:
        query(spark, awkward_dir)
    iteration_plans = [plan for plan in plans if "residual_image" in plan]
    assert len(iteration_plans) > 1
    assert not any("Broadcast" in plan for plan in iteration_plans)


def test_attendance_effects_match_ridge_regression(spark, league_dir):
    effects = queries.crowd_effects(spark, league_dir).toPandas().sort_values("team_id")
    games = game_facts(league_dir, "fill > 0 AND opponent_team_id IS NOT NULL")
    teams = sorted({*games.team_id, *games.opponent_team_id})
    design = np.hstack(
        [
            one_hot_encode(games.team_id, teams),
            one_hot_encode(games.opponent_team_id, teams),
        ]
    )
    centred_log_fill = np.log(games.fill) - np.log(games.fill).mean()
    expected = np.linalg.solve(
        design.T @ design + 10 * np.eye(2 * len(teams)), design.T @ centred_log_fill
    )

    assert list(effects.team_id) == teams
    assert [*effects.home_games, *effects.road_games] == list(design.sum(0))
    factors = [*effects.host_factor, *effects.visitor_factor]
    np.testing.assert_allclose(factors, np.exp(expected), rtol=5e-4)


def test_elo_ratings_match_sequential_reference(spark, league_dir):
    ratings = sorted(collect_tuples(queries.pregame_ratings(spark, league_dir)))
    expected = sequential_elo(game_facts(league_dir, "played"))
    np.testing.assert_allclose(ratings, expected, rtol=1e-13)


@pytest.mark.parametrize("periods", [1, 7])
def test_elo_ratings_are_independent_of_period_count(hostile_spark, periods):
    rows = make_games([(0, 1), (2, 0), (1, 2)] * 8 + [(8, 9)] * 4)
    ratings_df = compute_pregame_ratings(make_df(hostile_spark, "games", rows), periods)
    expected = sequential_elo(pd.DataFrame(rows))
    np.testing.assert_allclose(sorted(collect_tuples(ratings_df)), expected, rtol=1e-13)


def test_promotion_effect_matches_least_squares_with_fixed_effects(spark, data_dir):
    games = game_facts(
        data_dir, f"season > 0 AND crowd > 0 AND game_dt_dow IN {WEEKDAYS}"
    )
    features = np.column_stack(
        [games.promoted, one_hot_encode(games.game_dt_dow, WEEKDAYS[1:])]
    )
    group_ids = games.groupby(["team_id", "venue_id", "season"]).ngroup()
    month_dummies = one_hot_encode(games.game_dt.dt.month, range(1, 13))
    design = np.hstack(
        [features, month_dummies, one_hot_encode(group_ids, group_ids.unique())]
    )
    expected = np.linalg.lstsq(
        design.T @ design, design.T @ np.log(games.crowd), rcond=1e-10
    )[0]

    model = queries.promotion_effect_model(spark, data_dir).toPandas()
    assert list(model.term) == ["promotion", *WEEKDAYS[1:]]
    assert list(model.game_count) == list(features.sum(0))
    np.testing.assert_allclose(model.factor, np.exp(expected[:7]), rtol=1e-8)


def test_unidentifiable_effects_are_null(spark):
    # Promotions are collinear with Fridays. Sundays occur only in their own fixed-effect group.
    attendance_by_day = {3: 100, 4: 120, 7: 300, 9: 50, 10: 100, 11: 120, 14: 300}
    games = [
        {
            "game_dt": start_time,
            "game_dt_local": start_time.isoformat(),
            "game_dt_dow": f"{start_time:%A}",
            "attendance": attendance,
            "team_abbr": "HAR",
            "team_id": 1,
            "venue_id": 2 if day == 9 else 1,
        }
        for day, attendance in attendance_by_day.items()
        for start_time in [at(f"2021-05-{day:02}T18:00")]
    ]
    fridays = [
        game["game_dt"].date() for game in games if game["game_dt_dow"] == "Friday"
    ]
    promotions = [{"team_abbr": "HAR", "game_date_local": day} for day in fridays]
    model_df = promotion_effect_model(
        make_df(spark, "games", games), make_df(spark, "promotions", promotions)
    )
    non_null_factors = {
        term: factor
        for term, _, factor in collect_tuples(model_df)
        if factor is not None
    }
    assert non_null_factors == {"Tuesday": pytest.approx(1.2)}
