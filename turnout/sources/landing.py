"""Read raw JSON and CSV files from landing directories.

    team_directory/league_id=1/*.json      one response per file
    team_details/abbr=HAR/*.json
    team_schedules/abbr=HAR/*.json
    csv_files/table_name=promotions/*.csv
    manual_venues/*.csv
    venue_timezones/*.csv

A file's modification time is used as its fetch time and determines arrival order.
Each file is read whole by one task, so parallelism depends on the number of files.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.errors import raise_on_violations
from turnout.operators.ordered import assign_row_ids
from turnout.schemas import Feed, TableSpec
from turnout.sources.csv_files import (
    RECORD_ORDER,
    validate_records,
    load_typed_table,
    rejected_records,
)
from turnout.sources.files import Location
from turnout.sources.tables import create_empty_df

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
ARRIVAL_ORDER = ("modificationTime", "path")
NAME_ORDER = ("path",)
# Captures the writing task's partition id and the file index within that task.
PART_FILE_PATTERN = r"part-(\d+)-[^/]*c(\d+)\.csv$"
FILES_PER_BROADCAST = 200_000


def read_response_files(spark: SparkSession, directory: str, feed: Feed) -> DataFrame:
    """Return one row per raw JSON file, with the schema `feed.response_schema`."""
    partition_ddl = f"{feed.subject} {feed.subject_type}"
    files_df = _assign_file_ids(
        _scan(spark, directory, "*.json", partition_ddl), ARRIVAL_ORDER
    )
    return files_df.selectExpr(
        "file_id AS doc_id",
        feed.subject,
        "modificationTime AS fetched_at",
        "text AS body",
    )


def read_csv_inbox(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per CSV file in the `table_name=...` partition directories."""
    files_df = _assign_file_ids(
        _scan(spark, directory, "*.csv", "table_name string"), ARRIVAL_ORDER
    )
    return files_df.selectExpr("file_id", "table_name", "text AS content")


def read_part_files(spark: SparkSession, directory: str, table_name: str) -> DataFrame:
    """Return one row per Spark CSV part file, with a `file_id` that preserves row order."""
    partition_id, file_index = (
        f"bigint(regexp_extract(path, r'{PART_FILE_PATTERN}', {group}))"
        for group in (1, 2)
    )
    return _scan(spark, directory, "part-*.csv").selectExpr(
        f"shiftleft({partition_id}, 20) + {file_index} AS file_id",
        f"'{table_name}' AS table_name",
        "text AS content",
    )


def read_lookup_files(
    spark: SparkSession, directory: str, spec: TableSpec
) -> DataFrame:
    """Read a manually maintained lookup as typed rows numbered by `line_no`.

    A malformed line fails the job, since skipping it could restore the line it was meant to correct.
    """
    files_df = _assign_file_ids(
        _scan(spark, directory, "*.csv"), NAME_ORDER
    ).selectExpr("file_id", f"'{spec.name}' AS table_name", "text AS content")
    validated_df = validate_records(files_df, {spec.name: spec})
    raise_on_violations(
        rejected_records(validated_df).drop("header"), f"malformed lines in {directory}"
    )
    lookup_df = assign_row_ids(
        load_typed_table(validated_df, spec), RECORD_ORDER, name="line_no"
    )
    return lookup_df.drop(*RECORD_ORDER)


def _scan(
    spark: SparkSession, directory: str, pattern: str, partition_ddl: str = ""
) -> DataFrame:
    """Read each matching file into a UTF-8 `text` column, stripping any byte order mark."""
    schema = f"{FILE_SCHEMA}, {partition_ddl}" if partition_ddl else FILE_SCHEMA
    files_df = spark.read.load(directory, "binaryFile", schema, pathGlobFilter=pattern)
    if partition_ddl and not Location(spark, directory).holds(pattern):
        # With no matching files, Spark treats the partition column as a data column.
        files_df = create_empty_df(spark, schema)
    return files_df.selectExpr(
        "* EXCEPT (content)", r"trim(LEADING '\uFEFF' FROM string(content)) AS text"
    )


def _assign_file_ids(files_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a 1-based `file_id` ordered by `order_by`, without shuffling file contents.

    Ids are computed from the file listing alone and broadcast in batches of bounded size. Each
    batch scans only the modification time range of its own files.
    """
    listing_df = files_df.select("path", "modificationTime")
    file_ids_df = assign_row_ids(listing_df, order_by, name="file_id").selectExpr(
        "*",
        f"file_id div {FILES_PER_BROADCAST} AS lot",
        "unix_micros(modificationTime) AS landed",
    )

    def join_batch_ids(batch: int, *time_range: int) -> DataFrame:
        in_time_range = F.col("modificationTime").between(
            *(F.timestamp_micros(F.lit(ts)) for ts in time_range)
        )
        batch_file_ids_df = file_ids_df.where(F.col("lot") == batch).select(
            "path", "file_id"
        )
        return files_df.where(in_time_range).join(
            F.broadcast(batch_file_ids_df), "path"
        )

    batches = file_ids_df.groupBy("lot").agg(F.min("landed"), F.max("landed")).collect()
    return reduce(
        DataFrame.union, (join_batch_ids(*batch) for batch in batches or [(0, 0, 0)])
    )
