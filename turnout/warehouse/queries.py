"""Standalone load and export steps over a data directory.

Steps that write use scratch space and return their output, read back from storage. The data
directory is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.csv_text import split_records
from turnout.functions.games import attendance_or_zero
from turnout.operators.dedup import dedup_first
from turnout.operators.ordered import assign_row_ids
from turnout.schemas import GAME_REVENUE, GAMES, PROMOTIONS, TableSpec
from turnout.sources import csv_files, snapshots
from turnout.sources.inputs import read_input, read_inputs
from turnout.sources.scratch import create_scratch_dir
from turnout.sources.seasons import SeasonArchive
from turnout.warehouse import appends, corrections
from turnout.warehouse.store import Warehouse


def scan_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field of every CSV file as a string, labeled with its header name."""
    return csv_files.scan_csv_table(read_input(spark, data_dir, "csv_files"))


def check_csv_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid CSV records and return them with their rejection reason."""
    validated = csv_files.validate_records(read_input(spark, data_dir, "csv_files"))
    rejected = (warehouse or Warehouse.trial(spark)).quarantine(
        "rejected_records", csv_files.rejected_records(validated)
    )
    return rejected.select(*csv_files.RECORD_ORDER, "table_name", "reason")


def parse_game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from the games CSV files, cast to the table's schema."""
    validated = csv_files.validate_records(
        _read_table_csv_files(spark, data_dir, GAMES)
    )
    return csv_files.load_typed_table(validated, GAMES)


def load_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the manually maintained promotion files to the promotions table and return it."""
    return _load_one_table(spark, data_dir, PROMOTIONS)


def load_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the manually maintained revenue files to the revenue table and return it."""
    return _load_one_table(spark, data_dir, GAME_REVENUE)


def loadable_game_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported game rows with non-null game, venue and team IDs."""
    return appends.drop_null_keys(read_input(spark, data_dir, "incoming_games"), GAMES)


def first_game_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid exported rows, keeping the first row for each game."""
    return dedup_first(loadable_game_rows(spark, data_dir), GAMES.key, ["row_no"])


def assign_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs, starting at 1, to the exported game rows in arrival order."""
    incoming = read_input(spark, data_dir, "incoming_games").select("row_no", "game_id")
    return assign_row_ids(incoming, ["row_no"])


def append_new_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new exported games to the games table and return them with their assigned IDs."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, [GAMES.name])
    appends.append_new_games(warehouse, read_input(spark, data_dir, "incoming_games"))
    return warehouse.table(GAMES.name).read_traced(row_no="bigint").drop("row_no")


def explain_skipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported rows an append would skip, with the columns they would have corrected."""
    incoming, games = read_inputs(spark, data_dir, "incoming_games", "games")
    return corrections.explain_skipped_rows(incoming, games)


def merge_game_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest exported row for each game and return the resulting games table."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, [GAMES.name])
    incoming = read_input(spark, data_dir, "incoming_games")
    return corrections.merge_game_corrections(warehouse, incoming)


def write_csv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored games as a CSV snapshot and return the raw records written."""
    path = create_scratch_dir(spark)
    snapshots.write_csv_snapshot(read_input(spark, data_dir, "games"), GAMES, path)
    return (
        snapshots.read_csv_snapshot(spark, GAMES, path)
        .select(F.posexplode(split_records("content")).alias("line", "csv_record"))
        .where("line > 0")
        .selectExpr(
            "bigint(substring_index(csv_record, ',', 1)) AS game_id", "csv_record"
        )
    )


def export_season_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored games partitioned by season and return summary statistics per season."""
    archive = SeasonArchive(spark, create_scratch_dir(spark))
    archive.export(read_input(spark, data_dir, "games"))
    return (
        archive.read()
        .groupBy("season")
        .agg(
            F.count("*").alias("game_count"),
            F.count_distinct("venue_id").alias("venue_count"),
            F.sum(attendance_or_zero()).alias("total_attendance"),
            F.min("game_dt").alias("first_game_dt"),
            F.max("game_dt").alias("last_game_dt"),
        )
    )


def _read_table_csv_files(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    return read_input(spark, data_dir, "csv_files").where(
        F.col("table_name") == spec.name
    )


def _load_one_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    warehouse = Warehouse.trial(spark).start_from(data_dir, [spec.name])
    (batch,) = appends.build_csv_batches(
        warehouse, _read_table_csv_files(spark, data_dir, spec), [spec.name]
    )
    appends.append_new_rows(warehouse, batch)
    return warehouse.table(spec.name).read()
