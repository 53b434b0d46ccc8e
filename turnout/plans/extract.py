"""Extract teams, venues and games from the raw feeds into CSV snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame

from turnout.concurrency import run_concurrently
from turnout.errors import raise_on_violations
from turnout.ingest.dimensions import (
    build_dimension_rows,
    get_tracked_teams,
    select_team_columns,
    teams_without_details,
    select_venue_columns,
)
from turnout.ingest.games import (
    validate_competitions,
    faulty_events,
    home_games,
    reduce_to_events,
    scan_schedules,
    teams_without_schedule,
)
from turnout.ingest.readers import read_dimensions, read_listed_teams, read_venue_lookup
from turnout.schemas import GAMES, TEAMS, VENUES
from turnout.sources.inputs import read_input
from turnout.sources.scratch import stage
from turnout.sources.snapshots import write_csv_snapshot
from turnout.warehouse.appends import Batch
from turnout.warehouse.store import Warehouse


def build_dimension_batches(dimensions: DataFrame) -> tuple[Batch, Batch]:
    """Build the teams and venues batches in team directory order, with manual venues last."""
    return (
        Batch(TEAMS, select_team_columns(dimensions), ["position"]),
        Batch(VENUES, select_venue_columns(dimensions), ["position"]),
    )


def build_games_batch(games: DataFrame) -> Batch:
    """Build a batch from the `build_games` output, ordered by team directory and event position."""
    return Batch(GAMES, games, ["position", "event_pos"])


def build_dimensions(
    warehouse: Warehouse, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Overwrite the teams and venues snapshots and return the combined dimension rows.

    Listed teams without parseable details are quarantined. With `strict`, they instead fail the
    job before it writes anything.
    """
    spark = warehouse.spark
    listed_teams = stage(read_listed_teams(spark, data_dir))
    teams_missing_details = teams_without_details(listed_teams)
    if strict:
        raise_on_violations(
            teams_missing_details, "listed teams have no readable details"
        )

    dimensions = build_dimension_rows(
        listed_teams, read_input(spark, data_dir, "manual_venues")
    )
    teams_batch, venues_batch = build_dimension_batches(dimensions)
    run_concurrently(
        spark,
        lambda: warehouse.quarantine("teams_without_details", teams_missing_details),
        lambda: _write_snapshot(warehouse, teams_batch),
        lambda: _write_snapshot(warehouse, venues_batch),
    )
    return dimensions


def build_games(
    warehouse: Warehouse,
    data_dir: str,
    *,
    strict: bool = False,
    as_of: datetime | None = None,
    dimensions: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the games snapshot with the latest schedules' finished home games and return them.

    Invalid events and teams without a parseable schedule are quarantined. With `strict`, they
    instead fail the job before it writes anything. Unparseable fetches that fall back to an older
    fetch are always quarantined. `as_of` excludes games that had not finished by that time. Pass
    the output of `build_dimensions` as `dimensions` to avoid recomputing it.
    """
    spark = warehouse.spark
    if dimensions is None:
        dimensions = stage(read_dimensions(spark, data_dir))
    teams = get_tracked_teams(dimensions)
    responses = read_input(spark, data_dir, "team_schedules")
    venue_lookup, schedules = run_concurrently(
        spark,
        lambda: read_venue_lookup(spark, data_dir, dimensions),
        lambda: scan_schedules(responses, teams),
    )
    events = stage(
        reduce_to_events(
            validate_competitions(schedules.documents, venue_lookup, as_of)
        )
    )
    invalid_events = faulty_events(events)
    teams_missing_schedule = teams_without_schedule(teams, schedules.documents)
    if strict:
        unknown_venues = (
            invalid_events.where("reason = 'unknown_venue'")
            .select("venue_name")
            .distinct()
        )
        raise_on_violations(unknown_venues, "venue names are unknown")
        raise_on_violations(invalid_events, "schedule events are faulty")
        raise_on_violations(teams_missing_schedule, "teams have no readable schedule")

    games = home_games(events, "position")
    run_concurrently(
        spark,
        lambda: warehouse.quarantine("faulty_events", invalid_events),
        lambda: warehouse.quarantine("teams_without_schedule", teams_missing_schedule),
        lambda: warehouse.quarantine("passed_over_schedules", schedules.unreadable),
        lambda: _write_snapshot(warehouse, build_games_batch(games)),
    )
    return games


def _write_snapshot(warehouse: Warehouse, batch: Batch) -> None:
    path = warehouse.snapshot_path(batch.spec.name)
    write_csv_snapshot(batch.rows.orderBy(*batch.order), batch.spec, path)
