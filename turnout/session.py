"""Spark configuration that the jobs are tuned for. Results do not depend on it."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Streaming defaults for any session. They are set only while a query starts.
STREAM_DEFAULTS = {
    # Streaming state retains every game id indefinitely, so store it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Defaults for sessions created by Turnout.
SESSION_DEFAULTS = {
    # Split skewed join partitions even when doing so adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's legacy default, this type lets readers skip row groups by timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A row can hold a whole feed document, so use smaller batches than Spark's default of 4,096.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
STARTUP_SETTINGS = {
    # A refresh or micro-batch needs more than the 100 generated classes Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Artifact isolation and DataFrame debugging slow down every plan, and the jobs use neither.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_STREAM_START_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the default settings; `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("turnout")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_defaults(spark, SESSION_DEFAULTS)
    return spark


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Apply streaming defaults to queries started in the block, then restore the session config.

    In local mode a query gets one state store partition per core. Adaptive execution cannot
    coalesce these partitions, so each micro-batch would otherwise commit 200 of them.
    """
    sc = spark.sparkContext
    defaults = dict(STREAM_DEFAULTS)
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with _STREAM_START_LOCK:
        applied_keys = _apply_defaults(spark, defaults)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def _apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply the defaults not already set by the user or the cluster, and return their keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
