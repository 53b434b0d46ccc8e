"""Entry points for running the reports and their transformations on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession

from turnout.reports import games, venues
from turnout.reports.views import REPORTS, register_report
from turnout.sources.inputs import read_input, read_inputs


def attendance_ratio_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance-to-capacity ratio for each game played at a team's home venue."""
    return _build_report(spark, data_dir, "attendance_ratio_daily")


def attendance_ratio_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank venues by average attendance-to-capacity ratio."""
    return _build_report(spark, data_dir, "attendance_ratio_avg")


def min_max_attendance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum attendance for each home venue."""
    return _build_report(spark, data_dir, "min_max_attendance_ratio")


def missing_attendance_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games that were played but report zero attendance."""
    return _build_report(spark, data_dir, "missing_attendance_data")


def events_and_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance and results for each promotion date."""
    return _build_report(spark, data_dir, "events_and_scores")


def revenue_with_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per attendee for each game with a revenue record."""
    return _build_report(spark, data_dir, "revenue_with_attendance")


def filter_attended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games with positive attendance."""
    return venues.filter_attended(read_input(spark, data_dir, "games"))


def avg_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average attendance per venue, including neutral and unknown venues."""
    return venues.avg_attendance(read_input(spark, data_dir, "games"))


def min_max_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported attendance range per venue, including neutral and unknown venues."""
    return venues.min_max_attendance(read_input(spark, data_dir, "games"))


def join_venue_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's home team and the tenant team that the venue reports attribute it to."""
    stored_games, *dimensions = read_inputs(spark, data_dir, "games", "venues", "teams")
    game_venues = stored_games.selectExpr(
        "game_id", "team_id AS home_team_id", "venue_id"
    )
    return venues.join_venue_tenant(game_venues, *dimensions)


def join_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each promotion to its matching games."""
    joined = games.join_promotions(
        *read_inputs(spark, data_dir, "promotions", "games", "venues")
    )
    return joined.selectExpr(
        "id AS promotion_id",
        "game_id",
        "team_abbr",
        "game_date_local",
        "venue_id",
        "event",
    )


def join_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revenue record with all columns of its matching game."""
    return games.join_revenue(*read_inputs(spark, data_dir, "game_revenue", "games"))


def _build_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    _, inputs = REPORTS[name]
    return register_report(
        name, {table: read_input(spark, data_dir, table) for table in inputs}
    )
