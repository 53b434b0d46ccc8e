"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A staged table outlives any executor, cuts the lineage of an iterative job, and has a known size, so
that Spark broadcasts it only if it really is small. Stages are removed when the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from turnout.sources.files import ManagedDirectory

_scoped_scratch_dirs: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "short_lived", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def _create_managed_dir(spark: SparkSession) -> ManagedDirectory:
    scratch_dir = ManagedDirectory(
        spark, f"{_get_scratch_root(spark)}/turnout-{uuid.uuid4().hex}"
    )
    if (scoped_dirs := _scoped_scratch_dirs.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage and return its path."""
    return _create_managed_dir(spark).path


def stage(
    df: DataFrame, partition_by: Sequence[str] = (), reader: SparkSession | None = None
) -> DataFrame:
    """Materialize `df` as Parquet and read it back with `reader` or its own session."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path, partitionBy=list(partition_by))
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


def stage_with_metrics(
    df: DataFrame, reader: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage `df` and return it with the metrics observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return stage(observed_df, reader=reader), observation.get


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Delete data staged in a block or function on exit. Its results must not read that data."""
    scoped_dirs: list[ManagedDirectory] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


class IterationState:
    """The working table of an iterative job. Only the latest iteration is kept on disk."""

    def __init__(self) -> None:
        self._folder: ManagedDirectory | None = None

    def advance(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Stage the next iteration and return it with the metrics observed during the write."""
        spark = df.sparkSession
        scratch_dir = _create_managed_dir(spark)
        observation = Observation()
        observed_df = df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        observed_df.write.parquet(f"{scratch_dir.path}/rows")
        if self._folder:
            self._folder.remove()
        self._folder = scratch_dir
        return (
            spark.read.schema(df.schema).parquet(f"{scratch_dir.path}/rows"),
            observation.get,
        )
