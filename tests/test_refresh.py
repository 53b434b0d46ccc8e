"""End-to-end tests from landing files to reports, checked against hand-calculated results."""

import pytest

from tests.builders import at, make_directory_body, collect_tuples
from tests.small_league import (
    SEASON_GAMES,
    TEAM_IDS,
    write_landing_file,
    write_league_files,
)
from tests.stopping import Stopped, fail_before_commit
from turnout.cli import main
from turnout.errors import FaultyInput
from turnout.plans.extract import build_dimensions, build_games
from turnout.plans.refresh import refresh_all, replay_refreshes
from turnout.quality.queries import audit_foreign_keys
from turnout.schemas import STORED_TABLES
from turnout.warehouse.store import Warehouse

# Maps a query on selected columns of each report to its expected rows, in order.
EXPECTED_REPORTS = {
    "SELECT abbr, attendance_ratio FROM attendance_ratio_daily": [
        ("HAR", 0.75),
        ("HAR", 0.0),
        ("ML", 0.0),
        ("ML", 1.1),
        ("HAR", 0.3),
        ("MES", None),
    ],
    "SELECT abbr, attendance_ratio FROM attendance_ratio_avg": [
        ("ML", 0.55),
        ("HAR", 0.35),
        ("MES", None),
    ],
    "SELECT * EXCEPT (venue_id, venue_name, capacity) FROM min_max_attendance_ratio": [
        ("ML", 22000, 22000, 1.1, 1.1),
        ("HAR", 12000, 30000, 0.3, 0.75),
        ("MES", 9000, 9000, None, None),
    ],
    "SELECT game_id FROM missing_attendance_data": [(103,)],
    "SELECT id, event, attendance_pct, run_diff FROM events_and_scores": [
        (1, "Caps", 0.75, 2),
        (3, "Watch Party", 1.125, -1),
        (2, "Dog Day", 0.0, -2),
        (2, "Dog Day", 1.1, 5),
    ],
    "SELECT id, game_id, avg_revenue_per_seat FROM revenue_with_attendance ORDER BY id": [
        (1, 101, 30.0),
        (2, 103, None),
    ],
}


def collect_tables(warehouse: Warehouse, names=STORED_TABLES) -> dict[str, list[tuple]]:
    return {
        name: collect_tuples(warehouse.table(name).read().orderBy("id"))
        for name in names
    }


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse after one strict refresh, in its own session to isolate its views."""
    warehouse = Warehouse(spark.newSession(), str(tmp_path_factory.mktemp("warehouse")))
    refresh_all(
        warehouse, write_league_files(tmp_path_factory.mktemp("landing")), strict=True
    )
    return warehouse


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def test_completed_games_are_stored_once_from_home_team_perspective(refreshed):
    games_df = refreshed.table("games").read().orderBy("id")
    assert collect_tuples(
        games_df, "id", "game_id", "game_dt_local", "game_dt_dow", "winner", "notes"
    ) == [
        (1, 101, "2023-04-01T19:10:00-07:00", "Saturday", True, "Opener\nRain"),
        (2, 102, "2023-04-03T13:10:00-07:00", "Monday", None, None),
        (3, 105, "2023-06-24T18:10:00+01:00", "Saturday", False, None),
        (4, 103, "2023-05-06T13:05:00-04:00", "Saturday", False, None),
        (5, 104, "2023-05-06T17:05:00-04:00", "Saturday", True, None),
        (6, 106, "2023-06-26T16:10:00-07:00", "Monday", False, None),
        (7, 107, "2023-07-01T00:00:00-07:00", "Saturday", True, None),
    ]


def test_venues_are_corrected_and_manual_venue_is_last(refreshed):
    venues_df = refreshed.table("venues").read().orderBy("id")
    assert collect_tuples(venues_df, "venue_id", "indoor", "zipcode") == [
        (1, False, None),
        (2, True, "01234"),
        (3, True, None),
        (-1, None, None),
    ]


@pytest.mark.parametrize("statement", EXPECTED_REPORTS)
def test_report_views_return_expected_rows_in_order(refreshed, statement):
    assert collect_tuples(refreshed.spark.sql(statement)) == EXPECTED_REPORTS[statement]


def test_warehouse_root_can_be_used_as_data_dir(refreshed):
    orphans_df = audit_foreign_keys(refreshed.spark, refreshed.root)
    assert collect_tuples(orphans_df) == [("game_revenue", "game_id", 3, 999)]


def test_corrected_attendance_requires_reload(warehouse, landing):
    refresh_all(warehouse, write_league_files(landing))
    tables_before = collect_tables(warehouse)
    corrected_dir = write_league_files(
        landing, (SEASON_GAMES[0]._replace(attendance=31000),)
    )

    refresh_all(warehouse, corrected_dir)
    assert collect_tables(warehouse) == tables_before
    refresh_all(warehouse, corrected_dir, reload=True)
    assert collect_tuples(warehouse.spark.sql("SELECT id, attendance FROM games")) == [
        (1, 31000)
    ]


def test_refresh_recovers_from_failure_at_each_stage(refreshed, warehouse, landing):
    data_dir = write_league_files(landing)
    for failing_dir in (
        "snapshots/venues",
        "snapshots/games",
        "tables/venues",
        "tables/promotions",
    ):
        with fail_before_commit(failing_dir), pytest.raises(Stopped):
            refresh_all(warehouse, data_dir)
    refresh_all(warehouse, data_dir)
    assert collect_tables(warehouse) == collect_tables(refreshed)


def test_build_games_respects_as_of_timestamp(warehouse, landing):
    games_df = build_games(
        warehouse, write_league_files(landing), as_of=at("2023-05-06T22:05")
    )
    assert sorted(collect_tuples(games_df, "game_id")) == [(101,), (102,), (103,)]


@pytest.mark.parametrize(
    "fault, reason, message",
    [
        ({"venue": "Harbour Park"}, "unknown_venue", "Harbour Park"),
        ({"scores": (5, None)}, "missing_field", "missing_field"),
        ({"scores": ("five", 3)}, "missing_field", "missing_field"),
        ({"attendance": {"paid": 5}}, "missing_field", "missing_field"),
        ({"away": "HAR"}, "competitors", "competitors"),
    ],
)
def test_invalid_event_is_quarantined_or_fails_strict_build(
    warehouse, landing, fault, reason, message
):
    data_dir = write_league_files(
        landing, (SEASON_GAMES[0]._replace(**fault), SEASON_GAMES[1])
    )
    with pytest.raises(FaultyInput, match=message):
        build_games(warehouse, data_dir, strict=True)
    assert list(landing.parent.iterdir()) == [landing]

    assert collect_tuples(build_games(warehouse, data_dir), "game_id") == [(102,)]
    quarantined_df = warehouse.read_quarantine("faulty_events")
    assert set(collect_tuples(quarantined_df, "game_id", "reason")) == {(101, reason)}


def test_team_without_details_is_quarantined_or_fails_strict_build(warehouse, landing):
    data_dir = write_league_files(landing)
    write_landing_file(
        landing,
        "team_directory/league_id=1/teams.json",
        make_directory_body(*TEAM_IDS, "NEW"),
    )
    with pytest.raises(FaultyInput, match="NEW"):
        build_dimensions(warehouse, data_dir, strict=True)
    assert list(landing.parent.iterdir()) == [landing]

    build_dimensions(warehouse, data_dir)
    assert collect_tuples(warehouse.read_quarantine("teams_without_details")) == [
        (1, 3, "NEW")
    ]


def test_team_without_schedule_is_quarantined_or_fails_strict_build(warehouse, landing):
    data_dir = write_league_files(landing)
    # Overwrite the schedule with a synthetic error page.
    write_landing_file(
        landing, "team_schedules/abbr=ML/schedule.json", "<html>Too busy</html>"
    )
    with pytest.raises(FaultyInput, match="ML"):
        build_games(warehouse, data_dir, strict=True)

    build_games(warehouse, data_dir)
    assert collect_tuples(warehouse.read_quarantine("teams_without_schedule")) == [
        ("ML",)
    ]


def test_numeric_strings_and_floats_are_cast_to_integers(warehouse, landing):
    mixed_type_game = SEASON_GAMES[0]._replace(attendance=100.0, scores=("3", 2.9))
    games_df = build_games(
        warehouse, write_league_files(landing, (mixed_type_game,)), strict=True
    )
    assert collect_tuples(games_df, "attendance", "score", "opponent_score") == [
        (100, 3, 2)
    ]


def test_build_quarantines_skipped_latest_fetch(warehouse, landing):
    data_dir = write_league_files(landing)
    # Synthetic error pages: one arrives before the valid schedule and one after it.
    for name in ("earlier", "then"):
        write_landing_file(
            landing, f"team_schedules/abbr=ML/{name}.json", f"<html>{name}</html>"
        )
    assert build_games(warehouse, data_dir, strict=True).count() == 7
    skipped_df = warehouse.read_quarantine("passed_over_schedules")
    assert collect_tuples(skipped_df, "abbr", "body") == [("ML", "<html>then</html>")]


def test_repeated_replay_adds_no_games_but_quarantines_new_invalid_events(
    warehouse, landing
):
    for num_invalid in (1, 2):
        invalid_games = (
            game._replace(venue="Nowhere") for game in SEASON_GAMES[:num_invalid]
        )
        replay_refreshes(
            warehouse,
            write_league_files(landing, (*invalid_games, *SEASON_GAMES[num_invalid:])),
        )
        assert warehouse.spark.sql("SELECT * FROM games").count() == 6
        assert (
            warehouse.read_quarantine("faulty_events_2023_07").count()
            == 2 * num_invalid
        )


def test_cli_runs_stages_individually(refreshed, warehouse, landing, capsys):
    data_dir = write_league_files(landing)
    assert main(["dimensions", data_dir, warehouse.root, "--strict"]) == 0
    assert (
        main(["games", data_dir, warehouse.root, "--as-of", "2023-08-01T00:00Z"]) == 0
    )
    assert (
        warehouse.spark.read.csv(
            capsys.readouterr().out.split()[0], header=True
        ).count()
        == 3
    )
    assert main(["snapshots", data_dir, warehouse.root, "--strict"]) == 0
    assert collect_tables(warehouse) == collect_tables(refreshed)

    main(["sql", warehouse.root, "SELECT game_id FROM missing_attendance_data"])
    assert "|103 " in capsys.readouterr().out
    main(
        ["query", "link_doubleheaders", warehouse.root, "--output", f"{landing}/pairs"]
    )
    pairs_df = warehouse.spark.read.parquet(f"{landing}/pairs")
    assert collect_tuples(
        pairs_df, "first_game_id", "second_game_id", "single_ticket"
    ) == [(103, 104, True)]


def test_cli_reports_invalid_input_with_nonzero_exit_code(warehouse, landing, capsys):
    data_dir = write_league_files(landing, (SEASON_GAMES[0]._replace(venue="Nowhere"),))
    assert main(["refresh", data_dir, warehouse.root, "--strict"]) == 1
    assert "Nowhere" in capsys.readouterr().err


def test_cli_fails_on_missing_warehouse(warehouse, capsys):
    assert main(["sql", warehouse.root, "SELECT * FROM games"]) == 1
    assert "No warehouse" in capsys.readouterr().err
