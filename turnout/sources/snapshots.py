"""CSV snapshots of a table, for people and tools that do not read Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.times import instant_text
from turnout.schemas import TableSpec
from turnout.sources.landing import read_part_files
from turnout.sources.versions import REPLACE, VersionedDirectory

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Notes contain line breaks, so files are not splittable. Keep each small enough for one task.
    "maxRecordsPerFile": 200_000,
}


def write_csv_snapshot(df: DataFrame, spec: TableSpec, path: str) -> str:
    """Overwrite the snapshot at `path` with `df`, preserving row order; return its directory."""
    formatted_df = df.select(
        *(_format_csv_field(name, sql_type) for name, sql_type in spec.columns.items())
    )
    snapshot = VersionedDirectory(df.sparkSession, path)
    return snapshot.write(REPLACE, formatted_df.write.options(**CSV_OPTIONS).csv)


def get_snapshot_dir(spark: SparkSession, path: str) -> str:
    """Return the directory containing only the current snapshot's files, for external tools."""
    version_dirs = VersionedDirectory(spark, path).current_paths()
    if not version_dirs:
        raise FileNotFoundError(f"No snapshot at {path}")
    return version_dirs[-1]


def read_csv_snapshot(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read the current snapshot as one row per file, with the schema the CSV loader expects."""
    return read_part_files(spark, get_snapshot_dir(spark, path), spec.name)


def csv_record(spec: TableSpec) -> Column:
    """Serialize a table row as a snapshot CSV record, without the line terminator."""

    def quote_if_needed(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)

    fields = (
        _format_csv_field(name, sql_type).cast("string")
        for name, sql_type in spec.columns.items()
    )
    return F.array_join(F.transform(F.array(*fields), quote_if_needed), ",", "")


def _format_csv_field(name: str, sql_type: str) -> Column:
    if sql_type == "timestamp":
        return instant_text(name).alias(name)
    if sql_type == "boolean":
        return F.col(name).cast("int")
    return F.col(name)
