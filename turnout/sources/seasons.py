"""A games archive partitioned by season. Each partition can be read or overwritten independently.

version-000001-replace/season=2020/     a full export, as plain partitioned Parquet
version-000001-replace/season=2021/
version-000002-append/season=2021/      a later overwrite of one season
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.games import season
from turnout.schemas import GAMES
from turnout.sources.files import Location
from turnout.sources.tables import read_parquet
from turnout.sources.versions import APPEND, REPLACE, VersionedDirectory

# Spark's placeholder for a null partition value.
NULL_SEASON_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SeasonArchive:
    """The season archive at `root`. Games without a start time have a season of None."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = VersionedDirectory(spark, root)

    def export(self, games: DataFrame) -> str:
        """Atomically replace the whole archive and return the directory holding its partitions."""
        # Rebalancing splits a large season across tasks without fragmenting a small one.
        rebalanced_df = games.select("*", season()).hint("rebalance", "season")
        return self._versions.write(
            REPLACE, rebalanced_df.write.partitionBy("season").parquet
        )

    def rewrite_season(self, games: DataFrame, year: int | None) -> str:
        """Overwrite one season with its rows from `games`, even if none, and return its path."""
        partition = f"season={NULL_SEASON_PARTITION if year is None else year}"
        season_df = games.where(F.equal_null(season(), F.lit(year)))
        version_dir = self._versions.write(
            APPEND, lambda path: season_df.write.parquet(f"{path}/{partition}")
        )
        return f"{version_dir}/{partition}"

    def folders(self) -> dict[int | None, str]:
        """Map each season to its current partition directory, for use by any Parquet reader."""
        return {
            (
                None
                if path.endswith(NULL_SEASON_PARTITION)
                else int(path.rpartition("=")[2])
            ): path
            for version_dir in self._versions.current_paths()
            for path in Location(self.spark, f"{version_dir}/season=*").matches()
        }

    def read(self) -> DataFrame:
        """Read the games from all seasons."""
        return self._read(list(self.folders().values()))

    def read_season(self, year: int | None) -> DataFrame:
        """Read the games from one season."""
        return self._read(
            [
                path
                for season_year, path in self.folders().items()
                if season_year == year
            ]
        )

    def _read(self, paths: list[str]) -> DataFrame:
        return read_parquet(self.spark, paths, GAMES.stored_schema).select(
            "*", season()
        )
