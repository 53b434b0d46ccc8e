"""Skew-tolerant row numbers, running sums and previous-value lookups.

A window function processes each group in a single task. These operators first range-partition by
the group keys and sort columns, so a large group spans many similarly sized partitions. Windows are
evaluated per partition, then combined with the group's aggregates from preceding partitions. Range
boundaries are sampled, so the partitioned data is staged to keep them stable for later steps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from turnout.operators.joins import join_null_safe
from turnout.sources.scratch import stage

PARTITION_ID_COLUMN = "_slice"


def assign_row_ids(
    df: DataFrame, order_by: Sequence[str], last_id: int = 0, name: str = "id"
) -> DataFrame:
    """Prepend consecutive IDs from `last_id + 1`, ordered by `order_by`, which must be unique."""
    indexed = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                PARTITION_ID_COLUMN: F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per partition. IDs are consecutive within a partition, so one offset each closes the gaps.
    partition_stats = sorted(
        indexed.groupBy(PARTITION_ID_COLUMN)
        .agg(F.min("_place"), F.count("*"))
        .collect()
    )
    offsets = [0] * (
        partition_stats[-1][PARTITION_ID_COLUMN] + 1 if partition_stats else 1
    )
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = last_id + 1 - min_id
        last_id += row_count
    return indexed.select(
        (F.col("_place") + F.get(F.lit(offsets), PARTITION_ID_COLUMN)).alias(name),
        *df.columns,
    )


def add_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Add a running sum of each measure within each group, including the current row.

    `order_by` must be unique within a group. Nulls are treated as 0.
    """
    filled = df.withColumns(
        {name: F.zeroifnull(measure) for name, measure in measures.items()}
    )
    partitioned = _range_partition(filled, [*keys, *order_by])
    totals = partitioned.groupBy(*keys, PARTITION_ID_COLUMN).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    preceding_sums = {
        f"_earlier_{name}": F.sum(name).over(
            _preceding_rows_window(keys, [PARTITION_ID_COLUMN])
        )
        for name in measures
    }
    running_window = (
        Window.partitionBy(*keys, PARTITION_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(name).over(running_window) for name in measures}
    )
    return (
        _join_preceding_totals(local_sums, totals, keys, preceding_sums)
        .withColumns(
            {name: F.expr(f"{name} + zeroifnull(_earlier_{name})") for name in measures}
        )
        .drop(PARTITION_ID_COLUMN, *preceding_sums)
    )


def add_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the last non-null `value` from the group's preceding rows, or null if there is none.

    Pass a struct as `value` to get the previous row. A row with a non-null value must not tie with
    any other row of its group on `order_by`.
    """
    partitioned = _range_partition(df.withColumn(name, value), [*keys, *order_by])
    last_in_partition = F.max_by(name, F.when(F.isnotnull(name), F.struct(*order_by)))
    last_values = partitioned.groupBy(*keys, PARTITION_ID_COLUMN).agg(
        last_in_partition.alias(name)
    )
    last_non_null = F.last(name, ignorenulls=True)
    local_values = partitioned.withColumn(
        name,
        last_non_null.over(
            _preceding_rows_window([*keys, PARTITION_ID_COLUMN], order_by)
        ),
    )
    return (
        _join_preceding_totals(
            local_values,
            last_values,
            keys,
            {
                "_earlier": last_non_null.over(
                    _preceding_rows_window(keys, [PARTITION_ID_COLUMN])
                )
            },
        )
        .withColumn(name, F.coalesce(name, "_earlier"))
        .drop(PARTITION_ID_COLUMN, "_earlier")
    )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return stage(
        df.repartitionByRange(*order_by).withColumn(
            PARTITION_ID_COLUMN, F.spark_partition_id()
        )
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_preceding_totals(
    df: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    preceding_exprs: dict[str, Column],
) -> DataFrame:
    # Only a partition's first group can start earlier, so this is at most one row per partition.
    preceding_totals = (
        totals.withColumns(preceding_exprs)
        .select(*keys, PARTITION_ID_COLUMN, *preceding_exprs)
        .dropna("all", subset=[*preceding_exprs])
    )
    return join_null_safe(
        df, F.broadcast(preceding_totals), [*keys, PARTITION_ID_COLUMN], "left"
    )
