"""Warehouse directory layout and access to all job outputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from turnout.reports.views import register_views
from turnout.schemas import STORED_TABLES
from turnout.sources.files import Location
from turnout.sources.inputs import get_parquet_path, get_stored_table
from turnout.sources.scratch import create_scratch_dir
from turnout.sources.tables import Table
from turnout.sources.versions import APPEND, REPLACE, VersionedDirectory


class Warehouse:
    """A file-based warehouse with these subdirectories under its root:

    - `tables`: the five stored tables,
    - `snapshots`: CSV snapshots of the feed data ingested by the last refresh,
    - `quarantine`: rejected input records, with the rejection reason,
    - `streams`: each stream's checkpoint and tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open an existing warehouse for reading.

        Raises FileNotFoundError if it is missing, so a mistyped path is not treated as empty.
        """
        if not Location(spark, f"{root}/tables").exists():
            raise FileNotFoundError(f"No warehouse at {root}")
        return cls(spark, root)

    @classmethod
    def trial(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a scratch directory for dry runs."""
        return cls(spark, create_scratch_dir(spark))

    def start_from(
        self, data_dir: str, table_names: Iterable[str] = STORED_TABLES
    ) -> "Warehouse":
        """Seed missing tables from the Parquet data in `data_dir`.

        Each is a shallow clone: it references the source files and never modifies them.
        """
        for name in table_names:
            table = self.table(name)
            if not table.exists():
                table.versions.link(get_parquet_path(data_dir, name))
        return self

    def table(self, name: str) -> Table:
        return get_stored_table(self.spark, self.root, name)

    def read_tables(self) -> dict[str, DataFrame]:
        """Return point-in-time DataFrames for the five tables, unaffected by later loads."""
        return {name: self.table(name).read() for name in STORED_TABLES}

    def register_views(self) -> None:
        """Register the current state of the five tables and six reports as Spark SQL views.

        Called at the end of every job that modifies a table, and once in each new session.
        """
        register_views(self.read_tables())

    def create_missing_tables(self) -> None:
        """Initialize each missing table with an empty version using its declared schema."""
        for table in map(self.table, STORED_TABLES):
            if not table.exists():
                table.replace(table.read())

    def compact(self) -> None:
        """Compact each table that has accumulated appends into a single version."""
        for name in STORED_TABLES:
            self.table(name).compact()

    def obsolete_folders(self) -> list[str]:
        """List all directories superseded by later writes. They are not deleted automatically."""
        patterns = (
            f"{self.root}/{{tables,snapshots,quarantine}}/*",
            self.stream_path("*", "*"),
        )
        return [
            version_dir
            for pattern in patterns
            for path in Location(self.spark, pattern).matches()
            for version_dir in VersionedDirectory(self.spark, path).obsolete_folders()
        ]

    def snapshot_path(self, name: str) -> str:
        return f"{self.root}/snapshots/{name}"

    def stream_path(self, stream: str, name: str) -> str:
        return f"{self.root}/streams/{stream}/{name}"

    def quarantine(self, name: str, rejected_df: DataFrame, run: str = "") -> DataFrame:
        """Write rejected records to quarantine and return them as read back from storage.

        Replaces the previous records by default, since a full load detects them again.
        Incremental jobs pass a run ID as `run` to append instead, once per run.
        """
        mode = APPEND if run else REPLACE
        version_dir = self.quarantine_folder(name).write(
            mode, rejected_df.write.parquet, run
        )
        return self.spark.read.schema(rejected_df.schema).parquet(version_dir)

    def read_quarantine(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.quarantine_folder(name).current_paths())

    def quarantine_folder(self, name: str) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{self.root}/quarantine/{name}")
