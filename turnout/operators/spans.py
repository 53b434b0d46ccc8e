"""Merge overlapping or nearby time spans (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.times import MICROS_PER_HOUR, micros_between, time_bucket_index


def merge_spans(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap_hours: int
) -> DataFrame:
    """Merge spans within each group that overlap or are less than `gap_hours` apart.

    All columns other than `keys`, `start_col` and `end_col` are summed. The result can be merged
    incrementally with later spans.

    Spans that start in the same `gap_hours` bucket always merge, so they are pre-aggregated before
    the shuffle. Each window partition then holds one row per bucket, regardless of group size.
    """
    measure_cols = [
        name for name in spans.columns if name not in (*keys, start_col, end_col)
    ]
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(name).alias(name) for name in measure_cols),
    ]
    buckets = spans.groupBy(
        *keys, time_bucket_index(start_col, gap_hours).alias("_period")
    ).agg(*agg_exprs)
    window = Window.partitionBy(*keys).orderBy("_period")
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_apart",
            micros_between(prev_max_end, start_col) >= gap_hours * MICROS_PER_HOUR,
        )
        .withColumn("_span", F.count_if("_apart").over(window))
        .groupBy(*keys, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )
