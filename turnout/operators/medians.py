"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.joins import join_null_safe
from turnout.operators.ordered import add_running_sums


def exact_median(
    df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Return one row per group with `keys`, the median as `name`, and `group_size`.

    Nulls are ignored. An even count gives the mean of the two middle values. Spark's built-in
    `median` holds all of a group's distinct values in one task's memory; this ranks them instead.
    """
    value_counts = (
        df.groupBy(*keys, value.alias("_value")).count().dropna(subset="_value")
    )
    cumulative_counts = add_running_sums(
        value_counts, keys, ["_value"], _up_to=F.col("count")
    )
    group_sizes = cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("group_size")
    )
    return (
        join_null_safe(cumulative_counts, group_sizes, keys)
        .where("2 * _up_to >= group_size AND 2 * (_up_to - count) <= group_size")
        .groupBy(*keys)
        .agg(F.avg("_value").alias(name), F.max("group_size").alias("group_size"))
    )
