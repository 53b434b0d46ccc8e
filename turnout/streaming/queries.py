"""One-off runs of the streaming jobs against a temporary warehouse.

Each function processes all available input in the data directory and returns the job's output. The
backlog runs as a single micro-batch because existing files may be picked up in any order.
"""

from pyspark.sql import DataFrame, SparkSession

from turnout.streaming.alerts import AttendanceRevisions, PromotionResults
from turnout.streaming.games import AppendGames, FeedGames
from turnout.streaming.summaries import (
    DailyAttendance,
    FeedHealth,
    Homestands,
    VenueFill,
)
from turnout.warehouse.store import Warehouse


def stream_feed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games loaded from incoming schedules, each as first reported completed."""
    return FeedGames(Warehouse.trial(spark), data_dir).catch_up()


def stream_append_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new games appended to the games table from incoming exports."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, ["games"])
    return AppendGames(warehouse, data_dir).catch_up()


def stream_daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily attendance per venue, with late-arriving games counted separately."""
    return DailyAttendance(Warehouse.trial(spark), data_dir).catch_up()


def stream_venue_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's mean fill rate and min/max attendance, with corrections applied."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, ["games", "venues"])
    return VenueFill(warehouse, data_dir).catch_up()


def stream_homestands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's homestands and their total attendance."""
    return Homestands(Warehouse.trial(spark), data_dir).catch_up()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics on failed, empty and usable schedule responses."""
    return FeedHealth(Warehouse.trial(spark), data_dir).catch_up()


def stream_promotion_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance and result for each promotion matched to an incoming game."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, ["promotions", "venues"])
    return PromotionResults(warehouse, data_dir).catch_up()


def stream_attendance_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each incoming row that changes a game's attendance."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, ["games"])
    return AttendanceRevisions(warehouse, data_dir).catch_up()
