"""Test each analytics query on small edge-case inputs against hand-calculated results."""

from datetime import date

import pytest

from tests.builders import at, game, promotion
from turnout.analytics import queries

VENUES = [{"venue_id": 1, "capacity": 100}, {"venue_id": 2, "capacity": 0}]


def make_may_game(day: int, attendance: int | None, **overrides) -> dict:
    """Build a game on the given day of May 2021, using the day as its ID."""
    return game(day, f"2021-05-{day:02}T18:00", attendance, **overrides)


def test_daily_attendance_fills_date_gaps_and_resets_running_total_each_year(answer):
    games = [
        game(1, "2020-12-31T03:00", 10, game_dt_local="2020-12-30T19:00:00-08:00"),
        game(2, "2020-12-30T20:00", 0, canceled=True, venue_id=2),
        game(3, "2021-01-01T20:00", 7),
        game(4, "2021-01-05T20:00", 99, game_dt_local="2021-02-30T20:00:00+00:00"),
    ]
    assert answer(queries.daily_attendance, games=games) == [
        (date(2020, 12, 30), 2, 1, 1, 2, 10, 10.0, 10),
        (date(2020, 12, 31), 0, 0, 0, 0, 0, None, 10),
        (date(2021, 1, 1), 1, 0, 1, 1, 7, 7.0, 7),
    ]


def test_cumulative_attendance_breaks_ties_by_id_and_compares_to_previous_season(
    answer,
):
    games = [
        game(1, "2020-05-01T18:00", 5),
        game(3, "2021-05-01T18:00", -4, canceled=None),
        game(2, "2021-05-01T18:00", 20),
        game(4, "2021-04-01T18:00", 50, canceled=True),
        game(5, "2023-05-01T18:00", None),
    ]
    assert answer(queries.cumulative_attendance, games=games) == [
        (1, 1, 2020, 1, 5, None),
        (2, 1, 2021, 1, 20, 5),
        (3, 1, 2021, 2, 20, None),
        (5, 1, 2023, 1, 0, None),
    ]


def test_season_attendance_gives_ties_same_rank_and_skips_next_rank(answer):
    games = [
        game(9, "2020-12-31T23:59", 10),
        make_may_game(1, 10),
        make_may_game(2, 30),
        make_may_game(3, 0),
    ]
    games += [make_may_game(4, 40, team_id=2), make_may_game(5, 39, team_id=3)]
    teams = [{"team_id": 1, "full_name": "One"}]
    assert answer(queries.season_attendance, games=games, teams=teams) == [
        (1, 2020, "One", 1, 10, 10.0, 1, None),
        (1, 2021, "One", 2, 40, 20.0, 1, 2.0),
        (2, 2021, None, 1, 40, 40.0, 1, None),
        (3, 2021, None, 1, 39, 39.0, 3, None),
    ]


def test_rolling_attendance_window_spans_exactly_720_hours(answer):
    games = [
        make_may_game(1, 10),
        game(2, "2021-05-01T18:00", 30),
        make_may_game(31, 40),
    ]
    games += [game(32, "2021-05-31T18:00:01", 10), make_may_game(20, 0)]
    assert answer(queries.rolling_attendance, games=games) == [
        (1, 1, 10, 0, None, None, None),
        (2, 1, 30, 0, None, None, None),
        (31, 1, 40, 2, 20.0, 30, 2.0),
        (32, 1, 10, 1, 40.0, 40, 0.25),
    ]


def test_sellout_streak_ends_only_on_reported_attendance_below_capacity(answer):
    attendances = [100, 0, 101, 100, 99, 100, 100, 99, 100, 100, 100]
    games = [
        make_may_game(day, attendance) for day, attendance in enumerate(attendances, 1)
    ]
    games.append(make_may_game(12, 1, venue_id=2))
    assert answer(queries.sellout_streaks, games=games, venues=VENUES) == [
        (1, 1, 4, at("2021-05-01T18:00"), at("2021-05-04T18:00"), 3, False),
        (9, 1, 11, at("2021-05-09T18:00"), at("2021-05-11T18:00"), 3, True),
    ]


def test_weekend_ratio_averages_over_games_not_days(answer):
    games = [
        make_may_game(1, 10),
        make_may_game(8, 20),
        make_may_game(2, 60),
        make_may_game(3, 15),
    ]
    games += [
        make_may_game(4, 99, game_dt_dow="tuesday"),
        make_may_game(5, 7, venue_id=2),
    ]
    assert answer(queries.weekday_attendance, games=games) == [
        (1, 4, 15.0, None, None, None, None, 15.0, 60.0, 2.0),
        (2, 1, None, None, 7.0, None, None, None, None, None),
    ]


def test_attendance_by_place_distinguishes_null_state_from_subtotal(answer):
    venues = [
        {"venue_id": 1, "capacity": 100, "state": "North", "city": "Mill"},
        {"venue_id": 2, "capacity": 50, "city": "Mill"},
    ]
    games = [
        make_may_game(1, 40),
        make_may_game(2, 60),
        make_may_game(3, 50, venue_id=2),
        make_may_game(4, 9, venue_id=3),
    ]
    assert answer(queries.attendance_by_place, games=games, venues=venues) == [
        (2021, "all", None, None, None, 3, 150, 250, 0.6),
        (2021, "city", None, "Mill", None, 1, 50, 50, 1.0),
        (2021, "city", "North", "Mill", None, 2, 100, 200, 0.5),
        (2021, "state", None, None, None, 1, 50, 50, 1.0),
        (2021, "state", "North", None, None, 2, 100, 200, 0.5),
        (2021, "venue", None, "Mill", 2, 1, 50, 50, 1.0),
        (2021, "venue", "North", "Mill", 1, 2, 100, 200, 0.5),
    ]


def test_night_games_start_at_5pm_in_every_grouping_set(answer):
    games = [game(1, "2021-05-01T16:59", 20), game(2, "2021-05-01T17:00", 60)]
    venues = [{"venue_id": 1, "capacity": 100, "indoor": True}]
    assert answer(queries.fill_by_conditions, games=games, venues=venues) == [
        (roof, surface, site, *totals)
        for roof in ("all", "indoor")
        for surface in ("all", "unknown")
        for site in ("all", "home")
        for totals in (("all", 2, 80, 0.4), ("day", 1, 20, 0.2), ("night", 1, 60, 0.6))
    ]


def test_top_crowds_breaks_ties_by_start_time_then_id(answer):
    games = [
        make_may_game(9, 50),
        make_may_game(2, 50),
        game(40, "2021-05-02T18:00", 50),
        make_may_game(20, 51),
    ]
    promotions = [promotion("2021-05-20", title) for title in ("caps", "Dogs", None)]
    promotions.append(promotion("2021-05-02", "Other team", team_abbr="har"))
    assert answer(queries.top_crowds, games=games, promotions=promotions) == [
        (1, 2021, 1, 20, 51, "ML", "Dogs; caps"),
        (1, 2021, 2, 2, 50, "ML", None),
        (1, 2021, 3, 40, 50, "ML", None),
    ]


def test_outliers_exceed_five_median_absolute_deviations_and_require_ten_games(answer):
    # The median is 100. The absolute deviations are 1, 1, 2, 2, 2, 2, 2, 10, 11 and 11.
    attendances = [89, 98, 98, 98, 99, 101, 102, 102, 110, 111]
    games = [
        make_may_game(day, attendance) for day, attendance in enumerate(attendances, 1)
    ]
    games += [
        make_may_game(day, attendance, venue_id=2)
        for day, attendance in enumerate([*attendances[1:9], 900], 11)
    ]
    assert answer(queries.attendance_outliers, games=games) == [
        (1, 1, 2021, 89, 100.0, 2.0, "low"),
        (10, 1, 2021, 111, 100.0, 2.0, "high"),
    ]


def test_team_records_use_scores_and_ignore_flags(answer):
    games = [
        make_may_game(1, 30, score=5, opponent_score=3, winner=False, canceled=True),
        make_may_game(2, 0, score=2, opponent_score=2, opponent_team_id=3),
        make_may_game(3, 9, score=0, opponent_score=0),
        make_may_game(4, 9, opponent_team_id=1),
    ]
    assert answer(queries.team_records, games=games) == [
        (1, 2021, 1, 0, 1, 7, 5, 1.0, 30.0, None),
        (2, 2021, 0, 1, 0, 3, 5, 0.0, None, 30.0),
        (3, 2021, 0, 0, 1, 2, 2, None, None, None),
    ]


def test_revenue_per_attendee_excludes_games_without_attendance(answer):
    games = [
        make_may_game(1, 10),
        make_may_game(2, 30),
        make_may_game(3, 0),
        make_may_game(4, 99),
        make_may_game(5, 9, team_id=2),
    ]
    revenue = [(1, 1, 100), (2, 2, -20), (3, 3, 500), (4, 4, None), (5, 77, 1)]
    assert answer(queries.season_revenue, games=games, game_revenue=revenue) == [
        (1, 2021, 4, 3, 580, 2.0),
        (2, 2021, 1, 0, None, None),
    ]


def test_visitor_draw_baseline_uses_only_other_visiting_teams(answer):
    games = [
        make_may_game(1, 30),
        make_may_game(2, 50),
        make_may_game(3, 20, opponent_team_id=3),
    ]
    games.append(make_may_game(4, 9, venue_id=2))
    assert answer(queries.visitor_draw, games=games) == [
        (2, 2, 1, 80, 40.0, 2.0),
        (3, 1, 1, 20, 40.0, 0.5),
    ]


def test_form_uses_previous_ten_home_and_away_games(answer):
    away_win = make_may_game(
        1, 10, team_id=2, opponent_team_id=1, score=0, opponent_score=1
    )
    ties = [make_may_game(day, 10, score=1, opponent_score=1) for day in range(2, 9)]
    wins = [
        make_may_game(9, 10),
        make_may_game(10, 10),
        make_may_game(11, 20),
        make_may_game(12, 80),
        make_may_game(13, 90),
    ]
    games = [away_win, *ties, *wins, game(99, "2022-05-01T18:00", 10)]
    actual = answer(queries.attendance_by_form, games=games, venues=VENUES)
    assert actual == [(3, 2, 0.5), (4, 1, 0.9)]


def test_promotion_lift_baseline_excludes_games_with_unlabeled_promotions(answer):
    saturday_games = [
        make_may_game(1, 60),
        make_may_game(8, 10),
        make_may_game(15, 30),
        make_may_game(22, 99),
    ]
    promotions = [
        promotion("2021-05-01", "Cap Night", " CAPS"),
        promotion("2021-05-01", "caps", "  "),
        promotion("2021-05-22", None),
        promotion("2021-05-03", "No other Monday"),
    ]
    actual = answer(
        queries.promotion_lift,
        games=[*saturday_games, make_may_game(3, 5)],
        promotions=promotions,
    )
    assert actual == [("caps", 1, 1, 60, 20.0, 3.0)]


def test_promotion_lift_handles_duplicate_games_and_null_join_keys(answer):
    promoted_game = game(1, "2021-05-01T19:00", 300)
    games = [
        promoted_game,
        promoted_game,
        game(2, "2021-05-01T19:00", 100, team_abbr=None),
        game(3, "2021-05-01T19:00", 200, game_dt_local=None),
        game(4, "2021-05-01T19:00", 150, game_dt_local="first of May"),
        game(5, "2021-05-01T19:00", 999, game_dt_dow=None),
        game(6, "2021-05-08T19:00", 999),
        game(7, "2021-05-01T19:00", 999, venue_id=2),
        game(8, "2021-05-01T19:00", 80, team_id=None, venue_id=None),
        game(9, "2021-05-15T19:00", 40, team_id=None, venue_id=None),
    ]
    promotions = [
        promotion("2021-05-01", "Caps"),
        promotion("2021-05-01", "Caps"),
        promotion("2021-05-01", "Bats"),
        promotion("2021-05-01", "No team", team_abbr=None),
        promotion(None, "No day"),
        promotion("2021-05-08", None),
    ]
    assert answer(queries.promotion_lift, games=games, promotions=promotions) == [
        ("bats", 3, 1, 680, 340.0, 2.0),
        ("caps", 3, 1, 680, 340.0, 2.0),
    ]
    assert answer(queries.promotion_lift, games=games) == []


def test_promotion_bundle_requires_three_shared_dates(answer):
    days_by_title = {
        "Dogs": "1234",
        "caps": "123",
        "CAPS ": "1",
        "bats": "125",
        "": "6",
    }
    promotions = [
        promotion(f"2021-05-0{day}", title)
        for title in days_by_title
        for day in days_by_title[title]
    ]
    actual = answer(queries.promotion_bundles, promotions=promotions)
    assert actual == [("caps", "dogs", 3, 3, 4, pytest.approx(3 * 5 / (3 * 4)))]


def test_doubleheader_requires_exactly_two_start_times_on_same_local_date(answer):
    games = [
        game(5, "2021-05-01T20:00", 0),
        game(6, "2021-05-01T20:00", 9),
        game(2, "2021-05-02T01:00", 70, game_dt_local="2021-05-01T21:00:00-04:00"),
        *(game(hour, f"2021-05-03T{hour}:00", 10) for hour in (11, 15, 19)),
    ]
    actual = answer(queries.link_doubleheaders, games=games)
    assert actual == [(5, 2, 1, 1, 2, date(2021, 5, 1), 0, 70, True)]


def test_makeup_game_starts_strictly_later_in_same_year(answer):
    games = [
        make_may_game(1, 0, canceled=True),
        game(2, "2021-05-01T18:00", 9),
        game(4, "2021-05-02T18:59", 9),
        game(3, "2021-05-02T18:59", 40, venue_id=2),
        game(5, "2021-12-31T23:00", 0, canceled=True),
        game(6, "2022-01-01T00:00", 9),
    ]
    assert answer(queries.makeup_games, games=games) == [
        (1, 1, 2, 3, 40, 24),
        (5, 1, 2, None, None, None),
    ]


def test_displaced_game_at_shared_venue_is_counted_once(answer):
    home_venues = {1: 1, 2: 2, 3: 2, 4: None}
    games = [
        make_may_game(1, 9),
        make_may_game(2, 20, venue_id=2),
        make_may_game(3, 30, venue_id=2, opponent_team_id=4),
        make_may_game(4, -1, venue_id=-1, neutral_site=True),
        make_may_game(5, 50, venue_id=7),
        make_may_game(6, 9, team_id=4),
    ]
    assert answer(
        queries.displaced_games,
        games=games,
        teams=[
            {"team_id": team_id, "venue_id": venue_id}
            for team_id, venue_id in home_venues.items()
        ],
        venues=[*VENUES, {"venue_id": -1}],
    ) == [
        (1, "neutral", 1, 1, 1, 0),
        (1, "opponent", 1, 1, 0, 20),
        (1, "other_team", 1, 1, 0, 30),
        (1, "unknown", 1, 1, 0, 50),
    ]


def test_schedule_groups_are_undirected_connected_components(answer):
    matchups = [(5, 3), (5, 9), (2, 9), (7, 7), (8, None)]
    games = [
        game(i, None, 0, team_id=home, opponent_team_id=away)
        for i, (home, away) in enumerate(matchups)
    ]
    assert answer(queries.schedule_groups, games=games, teams=[{"team_id": 1}]) == [
        (1, 1, 1),
        (2, 2, 4),
        (3, 2, 4),
        (5, 2, 4),
        (7, 7, 1),
        (8, 8, 1),
        (9, 2, 4),
    ]
