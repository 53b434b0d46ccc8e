"""Load the five warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.schemas import (
    GAME_REVENUE,
    GAMES,
    PROMOTIONS,
    STORED_TABLES,
    TEAMS,
    VENUES,
)
from turnout.sources.inputs import read_input
from turnout.sources.scratch import short_lived_stages
from turnout.sources.snapshots import read_csv_snapshot
from turnout.warehouse.appends import build_csv_batches, load_batches
from turnout.warehouse.store import Warehouse

# Manually maintained tables, which have no source feed.
MANUAL_TABLES = (PROMOTIONS.name, GAME_REVENUE.name)


@short_lived_stages()
def load_warehouse(
    warehouse: Warehouse,
    data_dir: str,
    *,
    reload: bool = False,
    strict: bool = False,
    stop_after: str | None = None,
) -> None:
    """Load the CSV files in the data directory and register the tables and reports as views.

    By default only new keys are inserted, so correcting a value requires `reload`, which rebuilds
    the tables from the files alone. `stop_after` stops the load after the named table; any
    subsequent load picks up the remaining tables.
    """
    table_names = list(STORED_TABLES)
    if stop_after:
        table_names = table_names[: table_names.index(stop_after) + 1]
    files = read_input(warehouse.spark, data_dir, "csv_files")
    load_batches(
        warehouse,
        build_csv_batches(warehouse, files, table_names, strict=strict),
        reload=reload,
    )
    warehouse.create_missing_tables()


@short_lived_stages()
def load_snapshots(
    warehouse: Warehouse, data_dir: str, *, reload: bool = False, strict: bool = False
) -> None:
    """Load all five tables from the latest snapshots and the manual files in the data directory.

    No feeds are read. The result matches a refresh, except that CSV cannot distinguish empty
    strings from nulls.
    """
    snapshots = (
        read_csv_snapshot(warehouse.spark, spec, warehouse.snapshot_path(spec.name))
        for spec in (TEAMS, VENUES, GAMES)
    )
    files = reduce(
        DataFrame.union, snapshots, read_manual_files(warehouse.spark, data_dir)
    )
    batches = build_csv_batches(warehouse, files, STORED_TABLES, strict=strict)
    load_batches(warehouse, batches, reload=reload)


def read_manual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files for the manually maintained tables from the data directory."""
    files = read_input(spark, data_dir, "csv_files")
    return files.where(F.col("table_name").isin(*MANUAL_TABLES))
