"""Parquet tables backed by versioned directories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.dedup import dedup_last
from turnout.operators.joins import join_null_safe
from turnout.schemas import to_ddl
from turnout.sources.versions import APPEND, REPLACE, VersionedDirectory


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins to it are optimized away."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def read_parquet(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


class Table:
    """A table with a declared schema that can be appended to or replaced atomically.

    Written rows may include extra provenance columns. These are stored with the data but are not
    part of the table schema; only `read_traced` returns them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.versions = VersionedDirectory(spark, path)

    def exists(self) -> bool:
        return bool(self.versions.current())

    def read(self) -> DataFrame:
        """Read a snapshot of the current rows, unaffected by later writes."""
        return read_parquet(self.spark, self.versions.current_paths(), self.schema)

    def read_last_write(self) -> DataFrame:
        """Read only the rows written in the latest version."""
        return read_parquet(self.spark, self.versions.current_paths()[-1:], self.schema)

    def read_traced(self, **provenance: str) -> DataFrame:
        """Read the current rows with non-null provenance columns, given as `name=sql_type`."""
        schema = f"{self.schema}, {to_ddl(provenance)}"
        df = read_parquet(self.spark, self.versions.current_paths(), schema)
        return df.where(" AND ".join(f"{name} IS NOT NULL" for name in provenance))

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append `df` and read back the written rows. Appends with the same tag are idempotent."""
        return self._write(APPEND, df, tag)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read back the written rows."""
        return self._write(REPLACE, df)

    def compact(self) -> None:
        """Compact many small appends into one version, preserving provenance columns."""
        paths = self.versions.current_paths()
        if len(paths) > 1:
            self.replace(self.spark.read.parquet(*paths, mergeSchema=True))

    def _write(self, mode: str, df: DataFrame, tag: str = "") -> DataFrame:
        version_dir = self.versions.write(mode, df.write.parquet, tag)
        return self.spark.read.schema(df.schema).parquet(version_dir)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by appending to a change log."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.key = list(key)
        self._changes = Table(spark, path, f"{schema}, step bigint, removed boolean")

    def exists(self) -> bool:
        return self._changes.exists()

    def read(
        self, only: DataFrame | None = None, within: Column | str = "true"
    ) -> DataFrame:
        """Read the current row for each key.

        `only` holds values of some or all key columns. It filters the change log before the
        shuffle, so looking up a few keys does not deduplicate the whole table. `within` is a
        predicate on the key, which is also pushed down to the scan.
        """
        changes_df = self._changes.read().where(within)
        if only is not None:
            changes_df = join_null_safe(
                changes_df, only.distinct(), only.columns, "left_semi"
            )
        return self._newest(changes_df).drop("step", "removed")

    def upsert(
        self, df: DataFrame, step: int, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in `removed`, then upsert the rows in `df`.

        `step` must increase from one call to the next. Replaying a step is a no-op.
        """
        changes_df = df.withColumn("removed", F.lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.key, F.lit(True).alias("removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._changes.append(
            changes_df.withColumn("step", F.lit(step).cast("bigint")), f"step{step}"
        )

    def add(self, increments_df: DataFrame, step: int) -> None:
        """Add increments to each key's running totals. All non-key columns must be additive."""
        sums = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in self.key
        ]
        combined_df = self.read(only=increments_df.select(*self.key)).unionByName(
            increments_df
        )
        self.upsert(combined_df.groupBy(*self.key).agg(*sums), step)

    def compact(self) -> None:
        """Rewrite the change log without superseded rows or tombstones."""
        self._changes.replace(self._newest(self._changes.read()))

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return dedup_last(changes_df, self.key, ["step", ~F.col("removed")]).where(
            "NOT removed"
        )
