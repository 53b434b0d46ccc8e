"""Registry of queries and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from turnout.streaming import alerts, games, summaries

QUERY_PACKAGES = (
    "reports plans ingest warehouse quality analytics models streaming".split()
)

STREAMING_JOBS = {
    job.name: job
    for job in (
        games.FeedGames,
        games.AppendGames,
        summaries.DailyAttendance,
        summaries.VenueFill,
        summaries.Homestands,
        summaries.FeedHealth,
        alerts.PromotionResults,
        alerts.AttendanceRevisions,
    )
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public `queries` module functions. Each takes a session and a data directory."""
    modules = (
        import_module(f"turnout.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
