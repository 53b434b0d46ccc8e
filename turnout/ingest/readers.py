"""Readers that load commonly used feed-derived tables directly from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from turnout.ingest.dimensions import (
    build_dimension_rows,
    get_tracked_teams,
    scan_team_details,
)
from turnout.ingest.games import (
    validate_competitions,
    home_games,
    reduce_to_events,
    scan_schedules,
)
from turnout.ingest.lookups import venue_lookup
from turnout.ingest.schedules import flatten_games
from turnout.schemas import SCHEDULE_FEED
from turnout.sources.feeds import parse_valid_documents
from turnout.sources.inputs import read_input, read_inputs
from turnout.sources.scratch import stage


def read_listed_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the currently listed teams with their detail documents."""
    return scan_team_details(
        *read_inputs(spark, data_dir, "team_directory", "team_details")
    )


def read_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current team and venue dimension rows."""
    manual_venues = read_input(spark, data_dir, "manual_venues")
    return build_dimension_rows(read_listed_teams(spark, data_dir), manual_venues)


def read_venue_lookup(
    spark: SparkSession, data_dir: str, dimensions: DataFrame | None = None
) -> DataFrame:
    """Build and stage the venue lookup so Spark knows its size before shuffling events to join."""
    if dimensions is None:
        dimensions = read_dimensions(spark, data_dir)
    return stage(
        venue_lookup(dimensions, read_input(spark, data_dir, "venue_timezones"))
    )


def read_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all valid schedule documents."""
    return parse_valid_documents(
        read_input(spark, data_dir, "team_schedules"), SCHEDULE_FEED
    )


def read_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid schedule documents, flattened to one row per competition."""
    return flatten_games(read_schedules(spark, data_dir))


def read_feed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, completed home games from the listed teams' latest schedules."""
    dimensions = stage(read_dimensions(spark, data_dir))
    responses = read_input(spark, data_dir, "team_schedules")
    schedules = scan_schedules(responses, get_tracked_teams(dimensions)).documents
    lookup = read_venue_lookup(spark, data_dir, dimensions)
    return home_games(reduce_to_events(validate_competitions(schedules, lookup)))
