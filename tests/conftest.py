import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_inputs
from tests.builders import write_inputs
from turnout.session import build_session
from turnout.warehouse.store import Warehouse

# Force small data through the same code paths as large data: multiple partitions, multiple Arrow
# batches and shuffle joins. The time zone has a large UTC offset and a 30-minute DST shift.
STRESS_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def hostile_spark(spark) -> SparkSession:
    session = spark.newSession()
    for key, value in STRESS_SPARK_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_inputs(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def answer(hostile_spark, tmp_path) -> Callable[..., list[tuple]]:
    """Provide a helper that runs a query on the given inputs and returns sorted rows, nulls first."""

    def run_query(query: Callable, **inputs: list) -> list[tuple]:
        result_df = query(hostile_spark, write_inputs(tmp_path, **inputs))
        rows = result_df.orderBy(*result_df.columns).toArrow().to_pylist()
        return [tuple(row.values()) for row in rows]

    return run_query
