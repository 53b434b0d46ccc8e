"""Helpers for inspecting physical plans, including those of a query's intermediate writes."""

import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs and unpartitioned ordered windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\([^,]* (ASC|DESC)"
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(spark: SparkSession) -> AbstractContextManager[list[str]]:
    """Capture the physical plan of each DataFrame the session writes within the context."""
    return _capture_on_write(
        lambda df: [get_physical_plan(df)] if df.sparkSession is spark else []
    )


def capture_write_input_files() -> AbstractContextManager[list[str]]:
    """Capture the input files of each DataFrame written within the context."""
    return _capture_on_write(lambda df: df.inputFiles())


@contextmanager
def _capture_on_write(
    extract_metadata: Callable[[DataFrame], list[str]],
) -> Iterator[list[str]]:
    captured = []
    original_init = DataFrameWriter.__init__

    def capture_and_init(writer: DataFrameWriter, df: DataFrame) -> None:
        captured.extend(extract_metadata(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_and_init):
        yield captured
