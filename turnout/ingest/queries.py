"""Standalone queries for each ingestion step, from a data directory's feeds to flat rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.errors import raise_on_violations
from turnout.ingest import dimensions, games, history, lookups, readers, schedules
from turnout.schemas import DETAILS_FEED, DIRECTORY_FEED, SCHEDULE_FEED, VENUES
from turnout.sources.feeds import Reading, parse_outcomes, parse_valid_documents
from turnout.sources.inputs import read_input
from turnout.sources.scratch import stage
from turnout.warehouse.store import Warehouse

COMPETITION_KEYS = ("doc_id", "event_pos", "comp_pos")
FLAT_COLUMNS = (
    *COMPETITION_KEYS,
    *("abbr", "game_id", "game_dt", "short_name", "notes"),
    *("venue_name", "attendance", "neutral_site", "settled"),
)


def scan_team_directory(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List each directory document's teams and positions; quarantine unparseable responses."""
    parsed_df = parse_outcomes(
        read_input(spark, data_dir, DIRECTORY_FEED.name), DIRECTORY_FEED
    )
    documents_df, unparseable_df = Reading.of(stage(parsed_df), DIRECTORY_FEED)
    (warehouse or Warehouse.trial(spark)).quarantine(
        "unreadable_team_directory", unparseable_df
    )
    return dimensions.scan_team_directory(documents_df)


def scan_team_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the detail document that a refresh uses for each listed team, if any."""
    return readers.read_listed_teams(spark, data_dir).drop("team")


def extract_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the team from each parseable detail document."""
    teams_df = dimensions.extract_teams(_read_details(spark, data_dir))
    return teams_df.select("doc_id", *dimensions.TEAM_COLUMNS, "venue_id")


def extract_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the venue from each parseable detail document, without corrections."""
    venues_df = dimensions.extract_venues(_read_details(spark, data_dir))
    return venues_df.select("doc_id", *dimensions.VENUE_COLUMNS)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the venue from each parseable detail document and correct known feed errors."""
    venues_df = extract_venues(spark, data_dir)
    return dimensions.apply_corrections(
        venues_df, "venue_id", dimensions.VENUE_CORRECTIONS
    )


def union_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the listed teams' venues with the manual venues, keeping duplicates."""
    return dimensions.select_venue_columns(
        readers.read_dimensions(spark, data_dir)
    ).select(*VENUES.columns)


def current_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's current row from the manual time zone file."""
    return lookups.current_timezones(read_input(spark, data_dir, "venue_timezones"))


def venue_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each venue name to its venue id and time zone."""
    timezones_df = read_input(spark, data_dir, "venue_timezones")
    lookup_df = lookups.venue_lookup(
        readers.read_dimensions(spark, data_dir), timezones_df
    )
    return lookup_df.selectExpr("* EXCEPT (zone)", "zone IS NOT NULL AS zone_ok")


def venue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's name and capacity history with validity periods."""
    return history.venue_history(read_input(spark, data_dir, "team_details"))


def scan_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the schedule document that a refresh uses for each team, with its event count."""
    teams_df = dimensions.get_tracked_teams(readers.read_dimensions(spark, data_dir))
    latest_df = games.scan_schedules(
        read_input(spark, data_dir, "team_schedules"), teams_df
    ).documents
    return latest_df.selectExpr(
        "abbr", "doc_id", "fetched_at", "size(events) AS event_count"
    )


def flatten_games(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten all schedules to one typed row per competition; quarantine unparseable responses."""
    responses_df = read_input(spark, data_dir, SCHEDULE_FEED.name)
    parsed_df = parse_outcomes(responses_df, SCHEDULE_FEED).withColumn(
        "failed", F.isnull("events")
    )
    # Keep one row per unparseable response so that a single parse produces both tables.
    flattened_df = schedules.flatten_games(parsed_df, keep_empty=True)
    staged_df = stage(
        flattened_df.select(*FLAT_COLUMNS, "fetched_at", "body", "failed")
    )
    unparseable_df = staged_df.where("failed").select(*responses_df.columns)
    (warehouse or Warehouse.trial(spark)).quarantine(
        "unreadable_team_schedules", unparseable_df
    )
    return staged_df.where("comp_pos IS NOT NULL").select(*FLAT_COLUMNS)


def join_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the competitions that have notes, with their headlines concatenated."""
    competitions_df = readers.read_competitions(spark, data_dir)
    return competitions_df.select(*COMPETITION_KEYS, "game_id", "notes").dropna(
        subset="notes"
    )


def filter_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that had finished when their schedule was fetched."""
    events_df = schedules.explode_events(readers.read_schedules(spark, data_dir))
    return schedules.filter_settled(events_df).select(
        *games.EVENT_ORDER, "game_id", "game_dt"
    )


def pivot_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot competitors into columns for the schedule's team and its opponent, with the outcome."""
    outcomes_df = schedules.derive_outcome(
        _read_pivoted(spark, data_dir).where("paired")
    )
    return outcomes_df.select(
        *COMPETITION_KEYS, *schedules.SIDE_COLUMNS, "home", "winner", "canceled"
    )


def check_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished competitions that are not between the schedule's team and one opponent."""
    settled_df = schedules.filter_settled(_read_pivoted(spark, data_dir))
    return schedules.check_competitors(settled_df).selectExpr(
        *COMPETITION_KEYS,
        "abbr",
        "game_id",
        "array_size(competitors) AS competitor_count"
    )


def filter_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the competitions in which the schedule's team is the home team."""
    home_df = schedules.filter_home(_read_pivoted(spark, data_dir))
    return home_df.select(*COMPETITION_KEYS, "game_id", *schedules.SIDE_COLUMNS)


def derive_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stored game's outcome from its scores, ignoring its stored flags."""
    scores_df = read_input(spark, data_dir, "games").select(
        "game_id", "score", "opponent_score"
    )
    return schedules.derive_outcome(scores_df)


def resolve_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each competition's venue id, returning null for unknown venue names."""
    return _read_competitions_with_venues(spark, data_dir).select(
        *COMPETITION_KEYS, "venue_name", "venue_id"
    )


def resolve_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the currently configured time zone for each stored game's venue."""
    games_df = read_input(spark, data_dir, "games").select("game_id", "venue_id")
    timezones_df = read_input(spark, data_dir, "venue_timezones")
    return lookups.resolve_timezone(games_df, timezones_df).drop("zone")


def localize_game_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each scheduled start to the venue's local time, with the offset, date and weekday."""
    columns = ["game_id", "game_dt", "venue_id", "timezone"]
    start_times_df = (
        _read_competitions_with_venues(spark, data_dir)
        .select(*columns, "zone")
        .dropna()
        .distinct()
    )
    return lookups.localize_game_time(start_times_df).select(
        *columns, "game_dt_local", "offset_minutes", "game_date_local", "game_dt_dow"
    )


def validate_schedules(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine and return invalid events from all schedules; with `strict`, fail if any exist."""
    validated_df = games.validate_competitions(
        readers.read_schedules(spark, data_dir),
        readers.read_venue_lookup(spark, data_dir),
    )
    invalid_df = games.faulty_events(
        games.reduce_to_events(validated_df.dropna(subset="reason"))
    )
    quarantined_df = (warehouse or Warehouse.trial(spark)).quarantine(
        "invalid_events", invalid_df
    )
    if strict:
        raise_on_violations(quarantined_df, "schedule events are faulty")
    return quarantined_df.select(*games.EVENT_ORDER, "abbr", "reason")


def fill_at_game_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seat fill rate of each game in the feeds, using the capacity as of game time."""
    versions_df = history.extract_venue_versions(
        read_input(spark, data_dir, "team_details")
    )
    attendance_df = readers.read_feed_games(spark, data_dir).select(
        *history.ATTENDANCE_COLUMNS
    )
    return history.fill_at_game_time(stage(attendance_df), versions_df)


def _read_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_documents(
        read_input(spark, data_dir, "team_details"), DETAILS_FEED
    )


def _read_pivoted(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedules.pivot_competitors(readers.read_competitions(spark, data_dir))


def _read_competitions_with_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.resolve_venue(
        readers.read_competitions(spark, data_dir),
        readers.read_venue_lookup(spark, data_dir),
    )
