"""Streaming jobs that maintain aggregates, rewriting only the rows a micro-batch affects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.games import (
    attendance_or_zero,
    attendance_or_null,
    seat_fill_rate,
)
from turnout.functions.times import MICROS_PER_HOUR, micros_between, utc_date
from turnout.operators.dedup import dedup_last
from turnout.operators.spans import merge_spans
from turnout.schemas import GAMES, SCHEDULE_FEED
from turnout.sources.feeds import parse_responses
from turnout.sources.scratch import stage
from turnout.streaming.job import NewGamesJob, StreamJob, id_range_predicate
from turnout.warehouse.appends import drop_null_keys
from turnout.warehouse.store import Warehouse

LATE_THRESHOLD_HOURS = 168
HOMESTAND_GAP_HOURS = 96


class DailyAttendance(NewGamesJob):
    """Aggregates game counts and attendance per venue and UTC day.

    Games that arrive more than a week late are counted only in `late_games`.
    """

    name = "daily_attendance"
    columns = ("venue_id", "game_dt", "attendance", "landed_at")

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse, data_dir)
        schema = (
            "venue_id bigint, game_day date, "
            "game_count bigint, total_attendance bigint, late_games bigint"
        )
        self.totals = self.keyed_table("totals", schema, "venue_id", "game_day")

    def handle(self, batch_df: DataFrame, step: int) -> None:
        is_late = (
            micros_between("game_dt", "landed_at")
            > LATE_THRESHOLD_HOURS * MICROS_PER_HOUR
        )
        increments = (
            batch_df.where("game_dt IS NOT NULL")
            .groupBy("venue_id", utc_date("game_dt").alias("game_day"))
            .agg(
                F.count_if(~is_late).alias("game_count"),
                F.sum(F.when(is_late, 0).otherwise(attendance_or_zero())).alias(
                    "total_attendance"
                ),
                F.count_if(is_late).alias("late_games"),
            )
        )
        self.totals.add(increments, step)

    def result(self) -> DataFrame:
        return self.totals.read()


class Homestands(NewGamesJob):
    """Sessionizes each team's home games into homestands of games less than four days apart.

    A late-arriving game may merge two existing homestands.
    """

    name = "homestands"
    columns = ("team_id", "game_dt", "attendance")

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse, data_dir)
        schema = (
            "team_id bigint, first_game_dt timestamp, last_game_dt timestamp, "
            "game_count bigint, total_attendance bigint"
        )
        self.homestands = self.keyed_table(
            "homestands", schema, "team_id", "first_game_dt"
        )

    def handle(self, batch_df: DataFrame, step: int) -> None:
        new_spans = batch_df.where("game_dt IS NOT NULL").select(
            "team_id",
            F.col("game_dt").alias("first_game_dt"),
            F.col("game_dt").alias("last_game_dt"),
            F.lit(1).alias("game_count"),
            attendance_or_zero().alias("total_attendance"),
        )
        existing_spans = self.homestands.read(only=new_spans.select("team_id"))
        merged_spans = stage(
            merge_spans(
                existing_spans.unionByName(new_spans),
                ["team_id"],
                "first_game_dt",
                "last_game_dt",
                HOMESTAND_GAP_HOURS,
            )
        )
        self.homestands.upsert(
            merged_spans.join(existing_spans, merged_spans.columns, "left_anti"),
            step,
            removed=existing_spans.join(merged_spans, self.homestands.key, "left_anti"),
        )

    def result(self) -> DataFrame:
        return self.homestands.read()


class VenueFill(StreamJob):
    """Maintains each venue's mean fill rate and min/max attendance, applying exported corrections.

    A correction can retract a venue's minimum, so the job keeps an attendance histogram per venue
    and applies each micro-batch to it as a delta. State is initialized from a snapshot of the games
    table on the job's first start.
    """

    name = "venue_fill"
    source = "incoming_games"
    columns = ("game_id", "venue_id", "attendance")

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse, data_dir)
        self.venues = warehouse.table("venues").read()
        attendance_ddl = "venue_id bigint, attendance bigint"
        self.games = self.keyed_table(
            "games", f"game_id bigint, {attendance_ddl}", "game_id"
        )
        self.crowds = self.keyed_table(
            "crowds", f"{attendance_ddl}, games bigint", "venue_id", "attendance"
        )
        schema = (
            "venue_id bigint, game_count bigint, attendance_ratio double, "
            "min_attendance bigint, max_attendance bigint"
        )
        self.summary = self.keyed_table("summary", schema, "venue_id")
        if not self.summary.exists():
            self.games.upsert(
                warehouse.table("games").read().select(*self.columns), step=0
            )
            self.crowds.upsert(
                _build_attendance_histogram(self.games.read(), 1), step=0
            )
            self.summary.upsert(self._summarise(self.crowds.read()), step=0)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_null_keys(stream_df, GAMES).select("row_no", *self.columns)

    def handle(self, batch_df: DataFrame, step: int) -> None:
        latest_rows = stage(
            dedup_last(batch_df, ["game_id"], ["row_no"]).drop("row_no")
        )
        prior_rows = self.games.read(
            only=latest_rows.select("game_id"), within=id_range_predicate(latest_rows)
        )
        deltas = stage(
            _build_attendance_histogram(latest_rows, 1).union(
                _build_attendance_histogram(prior_rows, -1)
            )
        )
        self.crowds.add(deltas, step)
        affected_venues = deltas.select("venue_id").distinct()
        self.summary.upsert(
            self._summarise(self.crowds.read(only=affected_venues)),
            step,
            removed=affected_venues,
        )
        self.games.upsert(latest_rows, step)

    def result(self) -> DataFrame:
        return self.summary.read()

    def _summarise(self, histogram: DataFrame) -> DataFrame:
        weighted_mean_sql = (
            "sum(double(attendance) * games) / sum(nvl2(attendance, games, NULL))"
        )
        return (
            histogram.where("games > 0")
            .groupBy("venue_id")
            .agg(
                F.sum("games").alias("game_count"),
                F.expr(weighted_mean_sql).alias("attendance_ratio"),
                F.min(attendance_or_null()).alias("min_attendance"),
                F.max(attendance_or_null()).alias("max_attendance"),
            )
            .join(self.venues.select("venue_id", "capacity"), "venue_id")
            .withColumn("attendance_ratio", seat_fill_rate("attendance_ratio"))
            .drop("capacity")
        )


class FeedHealth(StreamJob):
    """Tracks failed, empty and usable schedule responses per UTC fetch date."""

    name = "feed_health"
    source = "team_schedules"
    order = None

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse, data_dir)
        schema = (
            "fetch_day date, doc_count bigint, unreadable_docs bigint, empty_docs bigint, "
            "event_count bigint, team_count bigint"
        )
        self.days = self.keyed_table("days", schema, "fetch_day")
        self.heard = self.keyed_table(
            "heard", "fetch_day date, abbr string", "fetch_day", "abbr"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_responses(stream_df, SCHEDULE_FEED).select(
            utc_date("fetched_at").alias("fetch_day"),
            "abbr",
            F.array_size("events").alias("events"),
        )

    def handle(self, batch_df: DataFrame, step: int) -> None:
        # Distinct counts are not additive across micro-batches, so count only new team-day pairs.
        team_days = batch_df.dropna(subset="events").select(*self.heard.key).distinct()
        new_team_days = team_days.join(
            self.heard.read(only=team_days), self.heard.key, "left_anti"
        )
        daily_counts = batch_df.groupBy("fetch_day").agg(
            F.count("*").alias("doc_count"),
            F.expr("count_if(events IS NULL) AS unreadable_docs"),
            F.expr("count_if(events = 0) AS empty_docs"),
            F.sum("events").alias("event_count"),
        )
        team_counts = new_team_days.groupBy("fetch_day").agg(
            F.count("*").alias("team_count")
        )
        self.days.add(
            daily_counts.join(team_counts, "fetch_day", "left").fillna(0), step
        )
        self.heard.upsert(new_team_days, step)

    def result(self) -> DataFrame:
        return self.days.read()


def _build_attendance_histogram(games: DataFrame, sign: int) -> DataFrame:
    return games.groupBy("venue_id", "attendance").agg(
        (sign * F.count("*")).alias("games")
    )
