"""Register the warehouse tables and reports as temporary views for use with `spark.sql`."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from turnout.concurrency import run_concurrently
from turnout.reports import games, venues

# Maps each report name to its builder function and input tables.
REPORTS = {
    "attendance_ratio_daily": (
        venues.attendance_ratio_daily,
        ("games", "venues", "teams"),
    ),
    "attendance_ratio_avg": (venues.attendance_ratio_avg, ("games", "venues", "teams")),
    "min_max_attendance_ratio": (
        venues.min_max_attendance_ratio,
        ("games", "venues", "teams"),
    ),
    "missing_attendance_data": (games.missing_attendance_data, ("games",)),
    "events_and_scores": (games.events_and_scores, ("promotions", "games", "venues")),
    "revenue_with_attendance": (
        games.revenue_with_attendance,
        ("game_revenue", "games"),
    ),
}


def register_report(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a report from the given tables, register it as a temporary view and return it."""
    build_report, inputs = REPORTS[name]
    report = build_report(*(tables[table] for table in inputs))
    report.createOrReplaceTempView(name)
    return report


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register the five tables and six reports as lazily evaluated temporary views."""
    run_concurrently(
        tables["games"].sparkSession,
        *(partial(df.createOrReplaceTempView, name) for name, df in tables.items()),
        *(partial(register_report, name, tables) for name in REPORTS),
    )
