"""Test each data quality audit against hand-calculated results. All data errors are synthetic."""

import json
from datetime import date

from tests.builders import (
    at,
    competition,
    make_competitor,
    details,
    make_directory_body,
    event,
    game,
    promotion,
)
from turnout.quality import queries

NOON = at("2024-06-01T12:00")
NEXT_NOON = at("2024-06-02T12:00")
PAST_GAME_DATE = "2024-05-01T18:00Z"
ERROR_PAGE = "<html>Too busy</html>"
LEAGUE_INPUTS = {
    "team_directory": [(1, 1, NOON, make_directory_body("HAR"))],
    "team_details": [
        (1, "HAR", NOON, json.dumps({"team": details(1, "HAR", 5, "Harbor Park")}))
    ],
}


def meeting(
    game_id: int, crowd=10, start=PAST_GAME_DATE, score=2, venue="Harbor Park"
) -> dict:
    competitors = make_competitor(1, "HAR", "home", score), make_competitor(
        2, "ML", "away", 1
    )
    return event(game_id, start, competition(venue, crowd, *competitors))


def schedule(*events: dict) -> str:
    return json.dumps({"events": events})


def test_feed_coverage_counts_only_parseable_responses_for_currently_listed_teams(
    answer,
):
    directory = [
        (1, 1, NEXT_NOON, make_directory_body("HAR", "HAR", "ML", "NEW", None)),
        (2, 1, NOON, make_directory_body("GONE")),
    ]
    team_details = [(1, "HAR", NOON, '{"team": {}}'), (2, "ML", NOON, '{"team": {}}')]
    schedules = [
        (1, "HAR", NOON, schedule()),
        (2, "HAR", NEXT_NOON, ERROR_PAGE),
        (3, "ML", NOON),
    ]
    assert answer(
        queries.check_feed_coverage,
        team_directory=directory,
        team_details=team_details,
        team_schedules=schedules,
    ) == [
        ("HAR", 2, 1, 1, 1, NOON, "ok"),
        ("ML", 1, 1, 0, 1, None, "no_schedule"),
        ("NEW", 1, 0, 0, 0, None, "no_details"),
    ]


def test_schedule_progress_at_five_hour_and_fetch_time_boundaries(answer):
    start_times = ["07:00Z", "03:00:01-04:00", "12:00Z", "12:01Z", "13:00"]
    body = schedule(*(meeting(1, start=f"2024-06-01T{start}") for start in start_times))
    schedules = [
        (1, "HAR", NOON, schedule()),
        (2, "HAR", NOON, body),
        (3, "HAR", NOON, ERROR_PAGE),
    ]
    actual = answer(queries.schedule_progress, team_schedules=schedules)
    assert actual == [("HAR", 2, 1, 2, 1, 1, at("2024-06-01T12:01"))]


def test_home_away_comparison_reports_first_mismatch_per_game(answer):
    home_schedule = schedule(*map(meeting, (1, 2, 4, 5, 6)))
    away_schedule = schedule(
        meeting(1, start="2024-05-01T14:00-04:00", score=2.0),
        meeting(3),
        meeting(4, crowd=11, start="2024-05-01T18:01Z"),
        meeting(5, crowd=None, score=3),
        meeting(6, score=2.5),
    )
    schedules = [(1, "HAR", NOON, home_schedule), (2, "ML", NOON, away_schedule)]
    assert answer(queries.mirror_mismatches, team_schedules=schedules) == [
        (2, "no_away", "HAR", None, 10, None),
        (3, "no_home", None, "ML", None, 10),
        (4, "time", "HAR", "ML", 10, 11),
        (5, "attendance", "HAR", "ML", 10, None),
        (6, "score", "HAR", "ML", 10, 10),
    ]


def test_schedule_diff_orders_by_fetch_time_and_skips_failed_fetches(answer):
    tonight = "2024-06-01T18:00Z"
    earlier_body = schedule(
        meeting(1), meeting(2), meeting(3, None, tonight), meeting(4)
    )
    later_events = [
        meeting(1),
        meeting(1, 99),
        meeting(3, 30, tonight),
        meeting(4, None),
        meeting(5),
    ]
    schedules = [
        (1, "HAR", NEXT_NOON, schedule(*later_events)),
        (2, "HAR", NOON, earlier_body),
        (3, "HAR", NOON, ERROR_PAGE),
    ]
    assert answer(queries.diff_schedule_fetches, team_schedules=schedules) == [
        (1, 2, "HAR", "removed", 10, None),
        (1, 3, "HAR", "settled", None, 30),
        (1, 4, "HAR", "revised", 10, None),
        (1, 5, "HAR", "added", None, 10),
    ]


def test_check_lookups_uses_completed_games_and_last_lookup_entry(answer):
    venues = {1: "Harbor Park", 2: "harbor park", 3: "Kings Ground"}
    events = [meeting(game_id, venue=name) for game_id, name in venues.items()]
    body = schedule(
        *events, *events, meeting(4, start="2024-07-01T18:00Z", venue="Undecided")
    )
    start_time_range = (at("2024-05-01T18:00"),) * 2
    assert answer(
        queries.check_lookups,
        **LEAGUE_INPUTS,
        team_schedules=[(1, "HAR", NOON, body)],
        manual_venues=[(1, -1, "Kings Ground")],
        venue_timezones=[(1, 5, None, "US/Pacific"), (2, 5, None, "US/Pacfic")],
    ) == [
        ("Harbor Park", "bad_zone", 5, "US/Pacfic", 1, *start_time_range),
        ("Kings Ground", "no_zone", -1, None, 1, *start_time_range),
        ("harbor park", "unknown_venue", None, None, 1, *start_time_range),
    ]


def test_venue_aliases_allow_edit_distance_up_to_two_and_break_ties_by_name(answer):
    unmatched_names = [
        " HARBOR  park",
        "Harbour Parks",
        "Harbours Parks",
        "Rings Ground",
    ]
    body = schedule(*(meeting(1, venue=name) for name in unmatched_names))
    assert answer(
        queries.suggest_venue_aliases,
        **LEAGUE_INPUTS,
        team_schedules=[(1, "HAR", NOON, body)],
        manual_venues=[(1, -1, "Wings Ground"), (2, -2, "Kings Ground")],
    ) == [
        (" HARBOR  park", "Harbor Park", 5, 0),
        ("Harbour Parks", "Harbor Park", 5, 2),
        ("Harbours Parks", None, None, None),
        ("Rings Ground", "Kings Ground", -2, 1),
    ]


def test_foreign_key_audit_reports_each_violation_and_ignores_nulls(answer):
    assert answer(
        queries.audit_foreign_keys,
        teams=[{"id": 1, "team_id": 1}, {"id": 2, "team_id": 3, "venue_id": -9}],
        venues=[{"id": 1, "venue_id": -1}],
        games=[
            game(7, None, 0),
            game(8, None, 0, venue_id=-1, team_id=4, opponent_team_id=None),
        ],
        promotions=[promotion(None, "Caps", id=5)],
        game_revenue=[(1, 7, 100), (2, 70, 100)],
    ) == [
        ("game_revenue", "game_id", 2, 70),
        ("games", "opponent_team_id", 7, 2),
        ("games", "team_id", 8, 4),
        ("games", "venue_id", 7, 1),
        ("promotions", "venue_id", 5, 1),
        ("teams", "venue_id", 2, -9),
    ]


def test_game_rule_audit_reports_each_violation(answer):
    start = "2021-05-01T18:00"
    canceled_fields = {"score": 0, "opponent_score": 0, "canceled": True}
    games = [
        game(1, start, 0, **canceled_fields, winner=None),
        game(2, start, 5, **canceled_fields, winner=False),
        game(3, start, 5, score=1, opponent_score=1, winner=False),
        game(4, None, -1, score=None),
        game(5, start, 5, opponent_team_id=1, team_abbr="har"),
    ]
    assert answer(
        queries.audit_game_rules, games=games, teams=[{"team_id": 1, "abbr": "HAR"}]
    ) == [
        (2, "crowd_at_canceled"),
        (2, "outcome"),
        (4, "bad_attendance"),
        (4, "no_score"),
        (4, "no_time"),
        (5, "plays_itself"),
        (5, "wrong_abbr"),
    ]


def test_local_time_audit_handles_dst_transition(answer):
    daylight_time = "2021-11-07T01:30:00-04:00"
    standard_time = "2021-11-07T01:30:00-05:00"
    games = [
        game(1, "2021-11-07T05:30", 5, game_dt_local=daylight_time),
        game(2, "2021-11-07T06:30", 5, game_dt_local=daylight_time),
        game(3, "2021-11-07T05:30", 5, game_dt_local=daylight_time, venue_id=2),
        game(4, None, 5),
    ]
    zones = [
        (1, 1, None, "UTC"),
        (2, 1, None, "US/Eastern"),
        (3, 2, None, "us/eastern"),
    ]
    assert answer(queries.audit_local_times, games=games, venue_timezones=zones) == [
        (
            2,
            1,
            "US/Eastern",
            "differs",
            daylight_time,
            "Sunday",
            standard_time,
            "Sunday",
        ),
        (3, 2, "us/eastern", "no_zone", daylight_time, "Sunday", None, None),
    ]


def test_duplicate_games_keeps_first_stored_row_and_ignores_null_start_times(answer):
    start = "2021-05-01T18:00"
    games = [
        game(1, start, None, venue_id=2),
        game(2, start, 5),
        game(3, start, None, id=0),
    ]
    games += [game(4, "2021-05-01T18:01", 5), game(5, None, 5), game(6, None, 5)]
    assert answer(queries.duplicate_games, games=games) == [
        (1, 3, 3, True),
        (2, 3, 3, False),
    ]


def test_dimension_drift_compares_against_first_current_row_per_id(answer):
    assert answer(
        queries.dimension_drift,
        **LEAGUE_INPUTS,
        manual_venues=[(1, 5, "A second name")],
        teams=[
            (1, 1, "HAR Nine", "har", "HAR City Nine", "HAR City", 5),
            (2, 9, "Gone"),
        ],
        venues=[(1, 5, "Harbor Park", 90, True, False, "HAR City", None, None)],
    ) == [
        ("teams", 1, "abbr", "har", "HAR"),
        ("venues", 5, "capacity", "90", "100"),
        ("venues", 5, "grass", "false", "true"),
        ("venues", 5, "state", None, "North"),
    ]


def test_unmatched_promotions_suggests_earlier_game_date_on_tie(answer):
    promotions = [
        promotion("2021-05-01", "Matched", id=1),
        promotion("2021-05-03", "Midway", id=2),
        promotion("2021-05-04", "Nearer the later", id=3, venue_id=9),
        promotion("2021-05-05", "Elsewhere", id=4, venue_id=9),
        promotion("2021-05-05", "Padded", id=5, team_abbr="HAR "),
        promotion(None, "Undated", id=6),
    ]
    assert answer(
        queries.unmatched_promotions,
        promotions=promotions,
        games=[
            game(1, "2021-05-01T18:00", 0, canceled=True),
            game(2, "2021-05-05T18:00", 5),
        ],
        venues=[{"venue_id": 1}],
    ) == [
        (2, "HAR", date(2021, 5, 3), "no_game", date(2021, 5, 1)),
        (3, "HAR", date(2021, 5, 4), "no_game", date(2021, 5, 5)),
        (4, "HAR", date(2021, 5, 5), "no_venue", date(2021, 5, 5)),
        (5, "HAR ", date(2021, 5, 5), "no_game", None),
        (6, "HAR", None, "no_game", None),
    ]
