"""Test that appends, reloads and merges are idempotent and recover from interruptions."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, game, collect_tuples, write_inputs
from tests.comparing import (
    assert_matches_sql,
    assert_tables_equal,
    connect_duckdb,
    run_sql,
)
from tests.planning import get_physical_plan, capture_write_plans
from tests.stopping import Stopped, fail_before_commit
from turnout.cli import main
from turnout.equivalent_sql import build_equivalent_sql
from turnout.errors import FaultyInput
from turnout.ingest.queries import flatten_games, validate_schedules
from turnout.plans.load import load_snapshots, load_warehouse
from turnout.plans.queries import REPORT_RATIOS, keep_reports_current
from turnout.plans.refresh import refresh_all
from turnout.schemas import STORED_TABLES
from turnout.sources.inputs import read_input
from turnout.sources.seasons import SeasonArchive
from turnout.warehouse.appends import append_new_games, build_csv_batches, highest_id
from turnout.warehouse.corrections import merge_game_corrections
from turnout.warehouse.store import Warehouse


def versions(warehouse) -> dict:
    return {name: warehouse.table(name).versions.current() for name in STORED_TABLES}


def write_revenue_input(directory: Path, content: str) -> str:
    return write_inputs(directory, csv_files=[(1, "game_revenue", content)])


def test_incremental_and_repeated_appends_match_single_append(
    spark, warehouse, awkward_dir
):
    original_bytes = Path(awkward_dir, "games.parquet").read_bytes()
    games = warehouse.start_from(awkward_dir).table("games")
    max_stored_id = highest_id(games.read())
    incoming_df = read_input(spark, awkward_dir, "incoming_games")
    for batch_filter in (
        "row_no < 1000",
        "row_no BETWEEN 1000 AND 2500",
        "row_no > 2500",
        "true",
    ):
        append_new_games(warehouse, incoming_df.where(batch_filter))

    appended_df = games.read().where(F.col("id") > max_stored_id)
    assert_matches_sql(appended_df, "append_new_games", awkward_dir)
    assert Path(awkward_dir, "games.parquet").read_bytes() == original_bytes


def test_load_resumes_after_failure_and_is_idempotent(warehouse, awkward_dir):
    initial_game_count = warehouse.start_from(awkward_dir).table("games").read().count()
    with fail_before_commit("tables/games"), pytest.raises(Stopped):
        load_warehouse(warehouse, awkward_dir)
    assert [len(table_versions) for table_versions in versions(warehouse).values()] == [
        2,
        2,
        1,
        1,
        1,
    ]
    assert warehouse.table("games").read().count() == initial_game_count

    for _ in range(2):
        load_warehouse(warehouse, awkward_dir)
        assert [
            len(table_versions) for table_versions in versions(warehouse).values()
        ] == [2] * 5
    assert_matches_sql(
        warehouse.spark.table("promotions"), "load_promotions", awkward_dir
    )
    rejected_df = warehouse.read_quarantine("rejected_records").drop("header", "fields")
    assert_matches_sql(rejected_df, "check_csv_records", awkward_dir)


def test_reload_discards_existing_rows(warehouse, awkward_dir, tmp_path):
    warehouse.start_from(awkward_dir)
    load_warehouse(
        warehouse, write_revenue_input(tmp_path, "game_id,revenue\n7,50\n"), reload=True
    )
    tables = {name: collect_tuples(df) for name, df in warehouse.read_tables().items()}
    assert tables == dict.fromkeys(STORED_TABLES, []) | {"game_revenue": [(1, 7, 50)]}


def test_initial_load_creates_all_tables_with_expected_schemas(
    spark, warehouse, empty_dir
):
    load_warehouse(warehouse, empty_dir, stop_after="teams")
    for name, df in warehouse.read_tables().items():
        parquet_df = spark.read.parquet(*warehouse.table(name).versions.current_paths())
        assert parquet_df.select(df.columns).dtypes == df.dtypes


def test_strict_load_fails_on_invalid_value_but_skips_rows_with_missing_key(
    warehouse, tmp_path
):
    with pytest.raises(FaultyInput, match="lots"):
        load_warehouse(
            warehouse,
            write_revenue_input(tmp_path, "game_id,revenue\n7,lots"),
            strict=True,
        )
    assert not Path(warehouse.root).exists()

    load_warehouse(
        warehouse, write_revenue_input(tmp_path, "game_id,revenue\n,5\n7,"), strict=True
    )
    assert collect_tuples(warehouse.table("game_revenue").read()) == [(1, 7, None)]


def test_merge_is_atomic_and_idempotent(warehouse, awkward_dir):
    games = warehouse.start_from(awkward_dir).table("games")
    incoming_df = read_input(warehouse.spark, awkward_dir, "incoming_games")
    original_games = games.read().toArrow()
    with fail_before_commit("tables/games"), pytest.raises(Stopped):
        merge_game_corrections(warehouse, incoming_df)
    assert_tables_equal(games.read().toArrow(), original_games)

    merged_df = merge_game_corrections(warehouse, incoming_df)
    assert_matches_sql(merged_df, "merge_game_corrections", awkward_dir)
    rerun_df = merge_game_corrections(warehouse, incoming_df)
    expected_df = merged_df.withColumn("merge_action", F.lit("unchanged"))
    assert_tables_equal(rerun_df.toArrow(), expected_df.toArrow())


def test_merge_assigns_new_ids_without_rescanning_table(spark, warehouse, tmp_path):
    warehouse.start_from(write_inputs(tmp_path / "data", games=[game(7, None, 10)]))
    rows = [game(5, None, 20, row_no=1), game(3, None, 30, row_no=2)]
    append_new_games(warehouse, make_df(spark, "incoming_games", rows[:1]))
    with (
        capture_write_plans(spark) as plans,
        patch(
            "turnout.warehouse.corrections.highest_id", wraps=highest_id
        ) as highest_id_spy,
    ):
        merged_df = merge_game_corrections(
            warehouse, make_df(spark, "incoming_games", rows)
        )

    assert sorted(collect_tuples(merged_df, "id", "game_id")) == [
        (7, 7),
        (8, 5),
        (9, 3),
    ]
    assert collect_tuples(highest_id_spy.call_args.args[0], "game_id") == [(5,)]
    (id_assignment_plan,) = [plan for plan in plans if "rangepartitioning" in plan]
    assert "Join" not in id_assignment_plan


def test_merge_preserves_existing_rows_with_duplicate_or_null_keys(
    hostile_spark, tmp_path
):
    existing_rows = [
        game(1, None, 10),
        game(1, None, 10),
        game(None, None, 20, id=2),
        game(3, None, None),
    ]
    incoming_rows = [
        game(9, None, 90, row_no=1),
        game(8, None, 80, row_no=2),
        game(8, None, 80, row_no=2),
        game(1, None, 11, row_no=3),
        game(9, None, 91, row_no=4),
        game(None, None, 21, row_no=5),
        game(3, None, 30, row_no=6, venue_id=None),
    ]
    data_dir = write_inputs(
        tmp_path / "data", games=existing_rows, incoming_games=incoming_rows
    )
    warehouse = Warehouse.trial(hostile_spark).start_from(data_dir)
    incoming_df = read_input(hostile_spark, data_dir, "incoming_games")

    unchanged_df = merge_game_corrections(warehouse, incoming_df.where("row_no < 0"))
    assert collect_tuples(unchanged_df, "merge_action") == [("unchanged",)] * len(
        existing_rows
    )
    merged_df = merge_game_corrections(warehouse, incoming_df).orderBy("id")
    assert collect_tuples(merged_df, "id", "game_id", "attendance", "merge_action") == [
        (1, 1, 11, "updated"),
        (1, 1, 11, "updated"),
        (2, None, 20, "unchanged"),
        (3, 3, None, "unchanged"),
        (4, 9, 91, "inserted"),
        (5, 8, 80, "inserted"),
    ]


def test_snapshot_load_matches_full_refresh(spark, warehouse, awkward_dir):
    def collect_tables() -> list:
        return [
            df.replace("", None).toArrow() for df in warehouse.read_tables().values()
        ]

    refresh_all(warehouse, awkward_dir)
    refreshed_tables = collect_tables()
    refreshed_versions = versions(warehouse)
    load_snapshots(warehouse, awkward_dir)
    assert versions(warehouse) == refreshed_versions

    load_snapshots(warehouse, awkward_dir, reload=True)
    for actual, expected in zip(collect_tables(), refreshed_tables):
        assert_tables_equal(actual, expected)
    assert not warehouse.table("games").read_traced(file_id="bigint").isEmpty()
    with pytest.raises(FaultyInput, match="malformed"):
        load_snapshots(warehouse, awkward_dir, strict=True)

    new_session = spark.newSession()
    Warehouse.existing(new_session, warehouse.root).register_views()
    assert (
        new_session.table("events_and_scores").count()
        == spark.table("events_and_scores").count()
    )
    assert not new_session.table("attendance_ratio_avg").isEmpty()


def test_report_views_stay_current_after_load_append_merge_and_stream(
    spark, sample_dir
):
    warehouse = Warehouse.trial(spark).start_from(sample_dir)
    load_warehouse(warehouse, sample_dir)
    # IDs do not affect the reports' row counts or ratios.
    games_sql_by_stage = {
        "load": "FROM games",
        "append": f"FROM games UNION ALL BY NAME ({build_equivalent_sql('append_new_games')})",
        "merge": f"SELECT * EXCLUDE merge_action FROM ({build_equivalent_sql('merge_game_corrections')})",
        "stream": f"""FROM games UNION ALL BY NAME SELECT * EXCLUDE doc_id
            FROM ({build_equivalent_sql("stream_feed_games")}) ANTI JOIN games USING (game_id)""",
    }
    expected = {}
    with connect_duckdb(sample_dir) as conn:
        for name, df in warehouse.read_tables().items():
            conn.from_arrow(df.toArrow()).create_view(name)
        for stage, statement in games_sql_by_stage.items():
            conn.from_arrow(conn.sql(statement).to_arrow_table()).create_view("games")
            for report, ratio in (
                REPORT_RATIOS | {"missing_attendance_data": "NULL"}
            ).items():
                summary_sql = f"SELECT count(*), avg({ratio}) FROM ({build_equivalent_sql(report)})"
                expected[stage, report] = pytest.approx(
                    conn.sql(summary_sql).fetchall()[0]
                )
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(keep_reports_current(spark, sample_dir))
    } == expected


def test_schedule_validation_quarantines_invalid_records(spark, warehouse, awkward_dir):
    with pytest.raises(FaultyInput, match="schedule events are faulty"):
        validate_schedules(spark, awkward_dir, warehouse, strict=True)
    invalid_df = warehouse.read_quarantine("invalid_events").drop(
        "game_id", "venue_name"
    )
    assert_matches_sql(invalid_df, "validate_schedules", awkward_dir)

    flattened_df = flatten_games(spark, awkward_dir, warehouse)
    quarantined_df = warehouse.read_quarantine("unreadable_team_schedules")
    assert (
        not quarantined_df.isEmpty()
        and quarantined_df.join(flattened_df, "doc_id").isEmpty()
    )


def test_cli_appends_merges_and_archives_exports(
    spark, warehouse, awkward_dir, tmp_path, capsys
):
    games = warehouse.start_from(awkward_dir).table("games")
    main(["stream", "append_games", awkward_dir, warehouse.root])
    main(["append", awkward_dir, warehouse.root])
    main(["compact", warehouse.root])
    obsolete_versions = [
        Path(line).name for line in capsys.readouterr().out.splitlines()
    ]
    assert obsolete_versions == ["version-000001-link", "version-000002-append"]

    main(["merge", awkward_dir, warehouse.root])
    main(["archive", warehouse.root, str(tmp_path / "archive")])
    expected = run_sql("merge_game_corrections", awkward_dir).drop_columns(
        "merge_action"
    )
    assert_tables_equal(games.read().toArrow(), expected)
    archived_df = SeasonArchive(spark, str(tmp_path / "archive")).read()
    assert_tables_equal(archived_df.drop("season").toArrow(), expected)


def test_csv_headers_are_resolved_once_per_file_and_kept_only_for_rejected_records(
    spark, warehouse, tmp_path
):
    data_dir = write_revenue_input(
        tmp_path / "data", "revenue,game_id\n5,1\n,2\nmuch,3"
    )
    files_df = read_input(spark, data_dir, "csv_files")
    (batch,) = build_csv_batches(warehouse, files_df, ["game_revenue"])
    assert sorted(collect_tuples(batch.rows, "game_id", "revenue")) == [
        (1, 5),
        (2, None),
    ]
    assert "header" not in get_physical_plan(batch.rows).partition("Location")[0]
    assert collect_tuples(warehouse.read_quarantine("rejected_records")) == [
        (1, 3, "game_revenue", ["revenue", "game_id"], ["much", "3"], "bad_value")
    ]
