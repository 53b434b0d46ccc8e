"""Streaming jobs that append to the games table."""

from functools import partial

from pyspark.sql import DataFrame

from turnout.concurrency import run_concurrently
from turnout.ingest.dimensions import get_tracked_teams
from turnout.ingest.games import (
    EVENT_ORDER,
    validate_competitions,
    faulty_events,
    home_games,
    reduce_to_events,
)
from turnout.ingest.readers import read_dimensions, read_venue_lookup
from turnout.operators.joins import join_null_safe
from turnout.schemas import GAMES, SCHEDULE_FEED
from turnout.sources.feeds import Reading, parse_outcomes
from turnout.sources.inputs import repartition_small_scan
from turnout.sources.scratch import stage
from turnout.streaming.job import StreamJob
from turnout.warehouse.appends import (
    Batch,
    append_new_games,
    append_new_rows,
    null_key_rows,
)
from turnout.warehouse.store import Warehouse

# Quarantine tables for records rejected by the streaming jobs.
NULL_KEY_ROWS_TABLE = "streamed_keyless_rows"
UNPARSEABLE_SCHEDULES_TABLE = "streamed_unreadable_schedules"
INVALID_EVENTS_TABLE = "streamed_faulty_events"


class AppendGames(StreamJob):
    """Appends each exported game once, deduplicating against the target table."""

    name = "append_games"
    source = "incoming_games"

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse, data_dir)
        self.appends_to(
            warehouse.table(GAMES.name).versions,
            warehouse.quarantine_folder(NULL_KEY_ROWS_TABLE),
        )

    def handle(self, batch_df: DataFrame, step: int) -> None:
        self.warehouse.quarantine(
            NULL_KEY_ROWS_TABLE, null_key_rows(batch_df, GAMES), f"step{step}"
        )
        append_new_games(self.warehouse, batch_df)

    def result(self) -> DataFrame:
        """Return the games loaded from exports, with their source row number and arrival time."""
        games_table = self.warehouse.table(GAMES.name)
        return games_table.read_traced(row_no="bigint", landed_at="timestamp").drop(
            "id"
        )


class FeedGames(StreamJob):
    """Appends each game from the first schedule document in which it is completed and valid.

    The teams and the venue lookup are read when the job is created.
    """

    name = "feed_games"
    source = "team_schedules"
    order = "doc_id"

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse, data_dir)
        dimensions = stage(read_dimensions(self.spark, data_dir))
        self.teams = get_tracked_teams(dimensions)
        self.lookup = read_venue_lookup(self.spark, data_dir, dimensions)
        quarantine_dirs = map(
            warehouse.quarantine_folder,
            (UNPARSEABLE_SCHEDULES_TABLE, INVALID_EVENTS_TABLE),
        )
        self.appends_to(warehouse.table(GAMES.name).versions, *quarantine_dirs)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return parse_outcomes(repartition_small_scan(batch_df), SCHEDULE_FEED)

    def handle(self, batch_df: DataFrame, step: int) -> None:
        parsed_docs, unparseable_docs = Reading.of(batch_df, SCHEDULE_FEED)
        schedules = join_null_safe(parsed_docs, self.teams, ["abbr"], "left_semi")
        validated_events = stage(
            reduce_to_events(validate_competitions(schedules, self.lookup))
        )
        games_batch = Batch(GAMES, home_games(validated_events), EVENT_ORDER)
        quarantine = partial(self.warehouse.quarantine, run=f"step{step}")
        run_concurrently(
            self.spark,
            lambda: quarantine(UNPARSEABLE_SCHEDULES_TABLE, unparseable_docs),
            lambda: quarantine(INVALID_EVENTS_TABLE, faulty_events(validated_events)),
            lambda: append_new_rows(self.warehouse, games_batch),
        )

    def result(self) -> DataFrame:
        """Return the games loaded from schedules, with their source document ID."""
        return self.warehouse.table(GAMES.name).read_traced(doc_id="bigint").drop("id")
