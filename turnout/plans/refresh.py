"""Refresh the warehouse from the feeds."""

from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from turnout.concurrency import run_concurrently
from turnout.functions.times import utc_date
from turnout.ingest.dimensions import get_tracked_teams
from turnout.ingest.games import (
    EVENT_ORDER,
    validate_competitions,
    faulty_events,
    home_games,
    reduce_to_events,
    scan_schedules,
)
from turnout.ingest.readers import read_dimensions, read_venue_lookup
from turnout.plans.extract import (
    build_dimensions,
    build_games,
    build_dimension_batches,
    build_games_batch,
)
from turnout.plans.load import MANUAL_TABLES, read_manual_files
from turnout.schemas import GAMES
from turnout.sources.inputs import read_input
from turnout.sources.scratch import short_lived_stages, stage
from turnout.warehouse.appends import (
    Batch,
    append_new_rows,
    build_csv_batches,
    load_batches,
)
from turnout.warehouse.store import Warehouse


@short_lived_stages()
def refresh_all(
    warehouse: Warehouse,
    data_dir: str,
    *,
    reload: bool = False,
    strict: bool = False,
    as_of: datetime | None = None,
) -> None:
    """Build the dimensions and games, then load them along with the manually maintained files.

    Stages exchange typed DataFrames; the CSV snapshots are a side output. Every stage is
    idempotent, so a refresh interrupted at any point can be rerun.
    """
    dimensions = build_dimensions(warehouse, data_dir, strict=strict)
    games = build_games(
        warehouse, data_dir, strict=strict, as_of=as_of, dimensions=dimensions
    )
    manual_files = read_manual_files(warehouse.spark, data_dir)
    batches = [
        *build_dimension_batches(dimensions),
        build_games_batch(games),
        *build_csv_batches(warehouse, manual_files, MANUAL_TABLES, strict=strict),
    ]
    load_batches(warehouse, batches, reload=reload)


@short_lived_stages()
def replay_refreshes(warehouse: Warehouse, data_dir: str) -> None:
    """Backfill the games table by replaying a month-end refresh for every month with a fetch.

    Each run reads only the schedules fetched that month and appends new games, so existing rows
    keep their original values and late-arriving games are loaded by a later run. Rows carry their
    `run_month` for lineage, and each run has its own quarantine, such as `faulty_events_2024_05`.
    """
    spark = warehouse.spark
    dimensions = stage(read_dimensions(spark, data_dir))
    responses = read_input(spark, data_dir, "team_schedules").withColumn(
        "run_month", F.trunc(utc_date("fetched_at"), "month")
    )
    # Parse the documents once for all runs; each run then reads only its own partition.
    schedules = scan_schedules(
        responses, get_tracked_teams(dimensions), per=["run_month"]
    ).documents
    competitions = validate_competitions(
        schedules, read_venue_lookup(spark, data_dir, dimensions)
    )
    events = stage(reduce_to_events(competitions), partition_by=["run_month"])

    months = sorted(
        month for (month,) in events.select("run_month").distinct().collect()
    )
    for month in months:
        run_events = events.where(F.col("run_month") == month)
        invalid_events = faulty_events(run_events)
        batch = Batch(GAMES, home_games(run_events, "run_month"), EVENT_ORDER)
        run_concurrently(
            spark,
            partial(
                warehouse.quarantine, f"faulty_events_{month:%Y_%m}", invalid_events
            ),
            partial(append_new_rows, warehouse, batch),
        )
