"""Dry runs of the end-to-end jobs.

Each function runs its job in full against a temporary warehouse and returns the result. The data
directory is never modified.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.columns import mean_in_any_order
from turnout.functions.games import TEAM_DAY_KEYS, local_date
from turnout.operators.joins import join_null_safe
from turnout.operators.ordered import assign_row_ids
from turnout.plans import extract, load, refresh
from turnout.schemas import GAMES, STORED_TABLES, VENUES
from turnout.sources.inputs import read_input
from turnout.sources.snapshots import csv_record
from turnout.streaming.games import FeedGames
from turnout.warehouse.appends import append_new_games
from turnout.warehouse.corrections import merge_game_corrections
from turnout.warehouse.store import Warehouse

# SQL expression for the ratio used to summarize each report.
REPORT_RATIOS = {
    "attendance_ratio_daily": "attendance_ratio",
    "attendance_ratio_avg": "attendance_ratio",
    "min_max_attendance_ratio": "min_attendance_ratio",
    "missing_attendance_data": "double(NULL)",
    "events_and_scores": "attendance_pct",
    "revenue_with_attendance": "avg_revenue_per_seat",
}


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams and venues snapshot rows with sequence numbers."""
    dimensions = extract.build_dimensions(Warehouse.trial(spark), data_dir)
    return assign_row_ids(dimensions, ["position"], name="seq").drop("position")


def build_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games snapshot rows: the finished home games in the latest schedules."""
    return extract.build_games(Warehouse.trial(spark), data_dir).select(*GAMES.columns)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files and return the inserted rows with their source file and record number."""
    warehouse = Warehouse.trial(spark).start_from(data_dir)
    load.load_warehouse(warehouse, data_dir)
    inserted_dfs = (
        warehouse.table(name)
        .read_traced(file_id="bigint", record_no="bigint")
        .selectExpr(
            f"'{name}' AS table_name",
            "id",
            f"{spec.required[0]} AS ref_id",
            "file_id",
            "record_no",
        )
        for name, spec in STORED_TABLES.items()
    )
    return reduce(DataFrame.union, inserted_dfs)


def reload_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five tables from the CSV files alone and return the games table."""
    warehouse = Warehouse.trial(spark)
    load.load_warehouse(warehouse, data_dir, reload=True)
    return warehouse.table(GAMES.name).read()


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count before a load, at a simulated stop and after the rerun."""
    warehouse = Warehouse.trial(spark).start_from(data_dir)
    tables_by_stage = {"rows_before": warehouse.read_tables()}
    load.load_warehouse(warehouse, data_dir, stop_after=VENUES.name)
    tables_by_stage["rows_at_stop"] = warehouse.read_tables()
    load.load_warehouse(Warehouse(spark, warehouse.root), data_dir)
    tables_by_stage["rows_after"] = warehouse.read_tables()
    return reduce(
        DataFrame.union,
        (_count_rows_by_stage(name, tables_by_stage) for name in STORED_TABLES),
    )


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games inserted by a full refresh, with venue, team, revenue and promotion count."""
    warehouse = Warehouse.trial(spark).start_from(data_dir)
    refresh.refresh_all(warehouse, data_dir)
    tables = warehouse.read_tables()
    new_games = warehouse.table(GAMES.name).read_traced(doc_id="bigint")
    promotion_counts = (
        tables["promotions"]
        .dropna(subset=TEAM_DAY_KEYS)
        .groupBy(*TEAM_DAY_KEYS)
        .count()
    )
    venues = tables["venues"].selectExpr("venue_id", "name AS venue_name", "capacity")
    teams = tables["teams"].selectExpr("team_id", "name AS team_name")
    return (
        join_null_safe(
            new_games.select("*", local_date()), promotion_counts, TEAM_DAY_KEYS, "left"
        )
        .join(venues, "venue_id", "left")
        .join(teams, "team_id", "left")
        .join(tables["game_revenue"].drop("id"), "game_id", "left")
        .selectExpr(
            "id",
            "game_id",
            "game_dt_local",
            "attendance",
            "venue_id",
            "team_id",
            "venue_name",
            "capacity",
            "team_name",
            "revenue",
            "zeroifnull(count) AS promotion_count",
        )
    )


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load freshly built snapshots and the manual files, and return the inserted rows as CSV."""
    warehouse = Warehouse.trial(spark).start_from(data_dir)
    dimensions = extract.build_dimensions(warehouse, data_dir)
    extract.build_games(warehouse, data_dir, dimensions=dimensions)
    load.load_snapshots(warehouse, data_dir)
    inserted_dfs = (
        warehouse.table(name)
        .read_traced(file_id="bigint")
        .select(
            F.lit(name).alias("table_name"), "id", csv_record(spec).alias("csv_record")
        )
        for name, spec in STORED_TABLES.items()
    )
    return reduce(DataFrame.union, inserted_dfs)


def keep_reports_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the report views after each successive stage: load, append, merge and stream."""
    warehouse = Warehouse.trial(spark).start_from(data_dir)
    incoming_games = read_input(spark, data_dir, "incoming_games")
    stages = {
        "load": lambda: load.load_warehouse(warehouse, data_dir),
        "append": lambda: append_new_games(warehouse, incoming_games),
        "merge": lambda: merge_game_corrections(warehouse, incoming_games),
        "stream": lambda: FeedGames(warehouse, data_dir).catch_up(),
    }
    summaries = []
    for stage, run_stage in stages.items():
        run_stage()
        summaries += [
            spark.table(report).select(
                F.lit(stage).alias("stage"),
                F.lit(report).alias("report_name"),
                F.count("*").alias("row_count"),
                mean_in_any_order(F.expr(ratio_expr)).alias("mean_ratio"),
            )
            for report, ratio_expr in REPORT_RATIOS.items()
        ]
    return reduce(DataFrame.union, summaries)


def replay_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monthly refreshes and return each game with the run month that inserted it."""
    warehouse = Warehouse.trial(spark)
    refresh.replay_refreshes(warehouse, data_dir)
    return (
        warehouse.table(GAMES.name)
        .read_traced(run_month="date")
        .select(
            "game_id",
            "id",
            "run_month",
            "game_dt",
            "venue_id",
            "team_id",
            "attendance",
            "score",
            "opponent_score",
        )
    )


def _count_rows_by_stage(
    name: str, tables_by_stage: Mapping[str, Mapping[str, DataFrame]]
) -> DataFrame:
    id_dfs = (
        tables_by_stage[stage][name].selectExpr("id", f"'{stage}' AS moment")
        for stage in tables_by_stage
    )
    return reduce(DataFrame.union, id_dfs).select(
        F.lit(name).alias("table_name"),
        *(
            F.expr(f"count_if(moment = '{stage}') AS {stage}")
            for stage in tables_by_stage
        ),
        F.expr("max(if(moment = 'rows_after', id, NULL)) AS max_id"),
    )
