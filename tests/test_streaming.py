"""Test that streaming results are unaffected by micro-batch boundaries, restarts and crashes."""

import os
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_arrow_table, at, make_df, collect_tuples
from tests.comparing import assert_matches_sql, run_sql
from tests.planning import capture_write_input_files
from tests.stopping import Stopped, fail_before_commit
from turnout.catalog import STREAMING_JOBS
from turnout.streaming.games import AppendGames, FeedGames
from turnout.streaming.summaries import Homestands, VenueFill

# The last table each job writes in a step. Failing there leaves the step partially committed.
FINAL_WRITE_PATHS = {
    "feed_games": "tables/games",
    "append_games": "tables/games",
    "daily_attendance": "totals",
    "venue_fill": "venue_fill/games",
    "homestands": "homestands/homestands",
    "feed_health": "heard",
    "promotion_results": "promotion_results/results",
    "attendance_revisions": "figures",
}


class LandingZone:
    """A data directory where one source arrives file by file and other inputs are static copies."""

    def __init__(self, root: Path, source: str, seed_dir: str):
        self.data_dir = str(root)
        self.folder = root / f"{source}.parquet"
        self.folder.mkdir(parents=True)
        for file in Path(seed_dir).iterdir():
            if file.name != self.folder.name:
                (root / file.name).write_bytes(file.read_bytes())

    def add(self, table) -> None:
        file_index = len(list(self.folder.iterdir()))
        # Spark ignores dotfiles, so write to one and rename it to publish the file atomically.
        temp_path = self.folder / ".landing"
        pq.write_table(table, temp_path)
        os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
        temp_path.rename(self.folder / f"{file_index}.parquet")


def export(row_no: int, game_id: int, **overrides) -> dict:
    keys = {"row_no": row_no, "game_id": game_id, "team_id": 1, "venue_id": 1}
    return {"landed_at": at("2023-06-01T00:00")} | keys | overrides


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_reference_sql_after_crashes_and_restarts(
    warehouse, awkward_dir, tmp_path, name
):
    job_cls = STREAMING_JOBS[name]
    landing = LandingZone(tmp_path / "landing", job_cls.source, awkward_dir)
    rows = pq.read_table(f"{awkward_dir}/{job_cls.source}.parquet")
    rows, quarter = rows.sort_by(rows.column_names[0]), len(rows) // 4
    if name != "feed_games":
        warehouse.start_from(awkward_dir)
    original_handle = job_cls.handle

    def run_job():
        job = job_cls(warehouse, landing.data_dir)
        job.steps_per_compaction = 2
        return job.catch_up(files_per_batch=1)

    def handle_then_fail(*args):
        original_handle(*args)
        raise Stopped

    landing.add(rows[:quarter])
    run_job()
    landing.add(rows[quarter : 2 * quarter])
    landing.add(rows[2 * quarter :])
    with fail_before_commit(FINAL_WRITE_PATHS[name]):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_job()
    # This time, fail after the step completes but before the checkpoint is committed.
    with patch.object(job_cls, "handle", handle_then_fail):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_job()
    assert_matches_sql(run_job(), f"stream_{name}", awkward_dir)


@pytest.mark.parametrize(
    "name", [name for name, job in STREAMING_JOBS.items() if job.order]
)
def test_out_of_order_file_fails_stream_unless_order_check_is_disabled(
    warehouse, empty_dir, tmp_path, name
):
    job_cls = STREAMING_JOBS[name]
    landing = LandingZone(tmp_path / "landing", job_cls.source, empty_dir)
    fetch = {"abbr": "HAR", "fetched_at": at("2023-06-01T00:00")}
    for row_numbers in ([5], [], [3]):
        rows = [
            export(n, 7, doc_id=n, game_dt=fetch["fetched_at"], **fetch)
            for n in row_numbers
        ]
        landing.add(make_arrow_table(job_cls.source, rows))
    original_conf = warehouse.spark.conf.getAll
    job = job_cls(warehouse, landing.data_dir)
    with pytest.raises(
        StreamingQueryException, match=f"{job_cls.order} 3 came after 5"
    ):
        job.catch_up(files_per_batch=1)
    assert warehouse.spark.conf.getAll == original_conf

    rows_before, job.order = collect_tuples(job.result()), None
    assert collect_tuples(job.catch_up()) == rows_before


def test_compaction_limits_active_directories_and_keeps_views_fresh(
    warehouse, empty_dir, tmp_path
):
    landing = LandingZone(tmp_path / "landing", "incoming_games", empty_dir)
    for i in range(12):
        landing.add(make_arrow_table("incoming_games", [export(i, i, attendance=0)]))
    job = AppendGames(warehouse, landing.data_dir)
    job.steps_per_compaction = 2
    job.catch_up(files_per_batch=1)
    assert warehouse.spark.sql("SELECT * FROM games").count() == 12
    assert len(warehouse.table("games").versions.current()) <= 4
    assert len(warehouse.quarantine_folder("streamed_keyless_rows").current()) <= 4


def test_venue_fill_reads_games_table_only_on_first_start(
    warehouse, empty_dir, tmp_path
):
    landing = LandingZone(tmp_path / "landing", "incoming_games", empty_dir)
    existing_games = [
        export(0, game_id, attendance=10 * game_id) for game_id in (1, 2, 3)
    ]
    warehouse.table("venues").replace(
        make_df(warehouse.spark, "venues", [(1, 1, "Park", 100)])
    )
    warehouse.table("games").replace(make_df(warehouse.spark, "games", existing_games))
    job = VenueFill(warehouse, landing.data_dir)
    landing.add(make_arrow_table("incoming_games", [export(1, 1, attendance=25)]))
    with capture_write_input_files() as input_files:
        assert collect_tuples(job.catch_up()) == [(1, 3, 0.25, 20, 30)]
    assert input_files and not [
        file for file in input_files if "/tables/games/" in file
    ]


def test_late_arriving_game_merges_two_homestands(warehouse, empty_dir, tmp_path):
    landing = LandingZone(tmp_path / "landing", "incoming_games", empty_dir)
    job = Homestands(warehouse, landing.data_dir)
    row_numbers = count()

    def ingest_games(*days: int) -> list[tuple]:
        games = [
            export(
                next(row_numbers),
                day,
                game_dt=at(f"2023-05-{day}T00:00"),
                attendance=day,
            )
            for day in days
        ]
        landing.add(make_arrow_table("incoming_games", games))
        return collect_tuples(
            job.catch_up().orderBy("first_game_dt"), "game_count", "total_attendance"
        )

    assert ingest_games(11, 15) == [(1, 11), (1, 15)]
    assert ingest_games(10, 13, 15) == [(4, 49)]


def test_venue_fill_drops_venue_when_its_only_game_is_relocated(
    warehouse, empty_dir, tmp_path
):
    landing = LandingZone(tmp_path / "landing", "incoming_games", empty_dir)
    venues = [{"venue_id": 1, "capacity": 100}, {"venue_id": 2, "capacity": 200}]
    warehouse.table("venues").replace(make_df(warehouse.spark, "venues", venues))
    job = VenueFill(warehouse, landing.data_dir)

    landing.add(make_arrow_table("incoming_games", [export(1, 7, attendance=50)]))
    assert collect_tuples(job.catch_up()) == [(1, 1, 0.5, 50, 50)]
    landing.add(
        make_arrow_table("incoming_games", [export(2, 7, attendance=20, venue_id=2)])
    )
    assert collect_tuples(job.catch_up()) == [(2, 1, 0.1, 20, 20)]


def test_running_stream_processes_new_files(warehouse, empty_dir, tmp_path):
    landing = LandingZone(tmp_path / "landing", "incoming_games", empty_dir)
    query = AppendGames(warehouse, landing.data_dir).start(interval="100 milliseconds")
    try:
        for rows in ([export(1, 7), export(2, None)], [export(3, 7), export(4, 8)]):
            landing.add(make_arrow_table("incoming_games", rows))
            # The first call may return based on a directory listing taken before the file landed.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_tuples(warehouse.table("games").read(), "id", "game_id")) == [
        (1, 7),
        (2, 8),
    ]
    assert collect_tuples(
        warehouse.read_quarantine("streamed_keyless_rows"), "row_no"
    ) == [(2,)]


def test_feed_stream_quarantines_all_unreadable_responses(warehouse, awkward_dir):
    FeedGames(warehouse, awkward_dir).catch_up()
    expected_count = sum(
        run_sql("stream_feed_health", awkward_dir)["unreadable_docs"].to_pylist()
    )
    assert (
        warehouse.read_quarantine("streamed_unreadable_schedules").count()
        == expected_count
        > 0
    )
    assert not warehouse.read_quarantine("streamed_faulty_events").isEmpty()
