"""Command-line interface: `python -m turnout --help`."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from turnout.catalog import STREAMING_JOBS, discover_queries
from turnout.errors import FaultyInput
from turnout.plans.extract import build_dimensions, build_games
from turnout.plans.load import load_snapshots, load_warehouse
from turnout.plans.refresh import refresh_all, replay_refreshes
from turnout.schemas import GAMES, TEAMS, VENUES
from turnout.session import build_session
from turnout.sources.inputs import read_input
from turnout.sources.seasons import SeasonArchive
from turnout.sources.snapshots import get_snapshot_dir
from turnout.warehouse.appends import append_new_games
from turnout.warehouse.corrections import merge_game_corrections
from turnout.warehouse.store import Warehouse

Options = argparse.Namespace


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError("needs a zone, like 2024-07-01T12:00Z")
    return timestamp


ARGUMENTS = {
    "data": {"help": "the folder with the inputs"},
    "warehouse": {"help": "the warehouse folder"},
    "target": {"help": "the folder to export to"},
    "statement": {"help": "SQL over the five tables and the six reports"},
    "query": {
        "help": "a name from the list command",
        "choices": discover_queries(),
        "metavar": "query",
    },
    "stream": {"choices": STREAMING_JOBS},
    "--strict": {
        "action": "store_true",
        "help": "stop on faulty input, don't quarantine it",
    },
    "--reload": {
        "action": "store_true",
        "help": "rebuild the tables instead of appending",
    },
    "--as-of": {
        "type": instant,
        "help": "leave out games that had not finished by this instant",
    },
    "--season": {"type": int, "help": "rewrite only this season"},
    "--any-order": {
        "action": "store_true",
        "help": "take rows that land late as they come",
    },
    "--every": {"help": "keep running and look for files this often, like '1 minute'"},
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many files at a time",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--show": {"type": int, "default": 20, "help": "otherwise print this many rows"},
}


def refresh(spark: SparkSession, options: Options) -> None:
    """Build snapshots from the feeds and manual files, load them, and print their directories."""
    warehouse = Warehouse(spark, options.warehouse)
    refresh_all(
        warehouse,
        options.data,
        reload=options.reload,
        strict=options.strict,
        as_of=options.as_of,
    )
    _print_snapshots(warehouse, TEAMS.name, VENUES.name, GAMES.name)


def dimensions(spark: SparkSession, options: Options) -> None:
    """Rebuild only the teams and venues snapshots, and print their directories."""
    warehouse = Warehouse(spark, options.warehouse)
    build_dimensions(warehouse, options.data, strict=options.strict)
    _print_snapshots(warehouse, TEAMS.name, VENUES.name)


def games(spark: SparkSession, options: Options) -> None:
    """Rebuild only the games snapshot, and print its directory."""
    warehouse = Warehouse(spark, options.warehouse)
    build_games(warehouse, options.data, strict=options.strict, as_of=options.as_of)
    _print_snapshots(warehouse, GAMES.name)


def load(spark: SparkSession, options: Options) -> None:
    """Load the data directory's CSV files without running extraction."""
    warehouse = Warehouse(spark, options.warehouse)
    load_warehouse(
        warehouse, options.data, reload=options.reload, strict=options.strict
    )


def snapshots(spark: SparkSession, options: Options) -> None:
    """Load the warehouse's existing snapshots and the data directory's manual files."""
    warehouse = Warehouse(spark, options.warehouse)
    load_snapshots(
        warehouse, options.data, reload=options.reload, strict=options.strict
    )


def adopt(spark: SparkSession, options: Options) -> None:
    """Initialize a warehouse from the data directory's stored tables, without copying them."""
    Warehouse(spark, options.warehouse).start_from(options.data)


def replay(spark: SparkSession, options: Options) -> None:
    """Append the games from all landed schedules, month by month."""
    replay_refreshes(Warehouse(spark, options.warehouse), options.data)


def append(spark: SparkSession, options: Options) -> None:
    """Append the exported games that are not stored yet."""
    incoming_df = read_input(spark, options.data, "incoming_games")
    append_new_games(Warehouse(spark, options.warehouse), incoming_df)


def merge(spark: SparkSession, options: Options) -> None:
    """Merge the exported games into the games table as corrections."""
    incoming_df = read_input(spark, options.data, "incoming_games")
    merge_game_corrections(Warehouse(spark, options.warehouse), incoming_df)


def archive(spark: SparkSession, options: Options) -> None:
    """Export the stored games partitioned by season, and print each partition directory."""
    games_table = Warehouse.existing(spark, options.warehouse).table(GAMES.name)
    season_archive = SeasonArchive(spark, options.target)
    if options.season is None:
        season_archive.export(games_table.read())
    else:
        season_archive.rewrite_season(games_table.read(), options.season)
    print(*season_archive.folders().values(), sep="\n")


def compact(spark: SparkSession, options: Options) -> None:
    """Compact each table's appended data, and print the obsolete directories."""
    warehouse = Warehouse.existing(spark, options.warehouse)
    warehouse.compact()
    for directory in warehouse.obsolete_folders():
        print(directory)


def stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job = STREAMING_JOBS[options.stream](
        Warehouse(spark, options.warehouse), options.data
    )
    if options.any_order:
        job.order = None
    job.start(options.every, options.files_per_batch).awaitTermination()


def sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL statement against a warehouse."""
    Warehouse.existing(spark, options.warehouse).register_views()
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query against a data directory or a warehouse."""
    _write_or_show(discover_queries()[options.query](spark, options.data), options)


COMMANDS: dict[Callable[[SparkSession, Options], None], tuple[str, ...]] = {
    refresh: ("data", "warehouse", "--reload", "--strict", "--as-of"),
    dimensions: ("data", "warehouse", "--strict"),
    games: ("data", "warehouse", "--strict", "--as-of"),
    load: ("data", "warehouse", "--reload", "--strict"),
    snapshots: ("data", "warehouse", "--reload", "--strict"),
    adopt: ("data", "warehouse"),
    replay: ("data", "warehouse"),
    append: ("data", "warehouse"),
    merge: ("data", "warehouse"),
    archive: ("warehouse", "target", "--season"),
    compact: ("warehouse",),
    stream: (
        "stream",
        "data",
        "warehouse",
        "--every",
        "--files-per-batch",
        "--any-order",
    ),
    sql: ("warehouse", "statement", "--output", "--show"),
    query: ("query", "data", "--output", "--show"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:30}{query.__doc__}"
                for name, query in discover_queries().items()
            )
        )
        return 0
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (FaultyInput, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="turnout")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for func, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _print_snapshots(warehouse: Warehouse, *table_names: str) -> None:
    for table_name in table_names:
        print(get_snapshot_dir(warehouse.spark, warehouse.snapshot_path(table_name)))


def _write_or_show(result_df: DataFrame, options: Options) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)
