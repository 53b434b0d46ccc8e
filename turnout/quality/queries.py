"""Entry points for running the data quality checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from turnout.ingest.readers import read_competitions, read_dimensions, read_venue_lookup
from turnout.quality import feeds, lookups, tables
from turnout.schemas import STORED_TABLES
from turnout.sources.inputs import read_input, read_inputs


def check_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each listed team has a parseable details document and schedule."""
    responses = read_inputs(
        spark, data_dir, "team_directory", "team_details", "team_schedules"
    )
    return feeds.check_feed_coverage(*responses)


def schedule_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each team's latest schedule by status."""
    return feeds.schedule_progress(read_input(spark, data_dir, "team_schedules"))


def mirror_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that differ between the home and away teams' schedules."""
    return feeds.mirror_mismatches(read_input(spark, data_dir, "team_schedules"))


def diff_schedule_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive fetches of each schedule."""
    return feeds.diff_schedule_fetches(read_input(spark, data_dir, "team_schedules"))


def check_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find venue names and time zones missing from the manually maintained lookup files."""
    venue_lookup = read_venue_lookup(spark, data_dir)
    return lookups.check_lookups(read_competitions(spark, data_dir), venue_lookup)


def suggest_venue_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching known venue for each unknown venue name."""
    venue_lookup = read_venue_lookup(spark, data_dir)
    lookup_failures = lookups.check_lookups(
        read_competitions(spark, data_dir), venue_lookup
    )
    return lookups.suggest_venue_aliases(lookup_failures, venue_lookup)


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that reference a missing team, venue or game."""
    stored_tables = {name: read_input(spark, data_dir, name) for name in STORED_TABLES}
    return tables.audit_foreign_keys(stored_tables)


def audit_game_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored games with missing or inconsistent values."""
    return tables.audit_game_rules(*read_inputs(spark, data_dir, "games", "teams"))


def audit_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored games whose local time does not match their venue's time zone."""
    return tables.audit_local_times(
        *read_inputs(spark, data_dir, "games", "venue_timezones")
    )


def duplicate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games stored under more than one ID."""
    return tables.find_duplicate_games(read_input(spark, data_dir, "games"))


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored team and venue values that differ from the current feeds."""
    stored_tables = read_inputs(spark, data_dir, "teams", "venues")
    return tables.detect_dimension_drift(
        read_dimensions(spark, data_dir), *stored_tables
    )


def unmatched_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotions with no matching game or an unknown venue."""
    stored_tables = read_inputs(spark, data_dir, "promotions", "games", "venues")
    return tables.find_unmatched_promotions(*stored_tables)
