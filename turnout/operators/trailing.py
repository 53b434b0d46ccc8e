"""Trailing aggregates over time-based and row-based windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.times import MICROS_PER_HOUR, time_bucket_index
from turnout.operators.joins import join_null_safe
from turnout.operators.ordered import add_running_sums
from turnout.sources.scratch import stage

ROWS_PER_CHUNK = 1000
# A group over either limit is skewed. They bound sliding-window work per row and per task, respectively.
MAX_ROWS_PER_PERIOD = 200
MAX_ROWS_PER_GROUP = 50_000


def add_trailing_stats(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, hours: int
) -> DataFrame:
    """Add `recent_count`, `recent_sum` and `recent_max` of `value_col` over the preceding `hours`.

    The window covers the group's rows that are strictly earlier, by at most `hours`.

    A sliding window needs only one shuffle, but Spark recomputes it for each row, in one task per
    group. Skewed groups are therefore staged separately, with all columns, and bucketed by time.
    """
    skewed_keys = stage(_find_skewed_keys(df, keys, time_col, hours))
    trailing_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_micros(time_col))
        .rangeBetween(-hours * MICROS_PER_HOUR, -1)
    )
    unskewed_stats = join_null_safe(df, skewed_keys, keys, "left_anti").withColumns(
        {
            "recent_count": F.count(value_col).over(trailing_window),
            "recent_sum": F.zeroifnull(F.sum(value_col).over(trailing_window)),
            "recent_max": F.max(value_col).over(trailing_window),
        }
    )
    # Prevent a broadcast: these similar rows compress well, so file size can understate their size.
    skewed_rows = stage(join_null_safe(df, skewed_keys, keys, "left_semi")).hint(
        "merge"
    )
    return unskewed_stats.unionByName(
        _bucketed_trailing_stats(skewed_rows, keys, time_col, value_col, hours)
    )


def add_trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    num_rows: int,
    name: str,
) -> DataFrame:
    """Add the sum of `value_col` over the group's previous `num_rows` rows; null if there are fewer.

    Each group is numbered and split into chunks. The rows just before each chunk are replicated
    into it so it can be windowed independently. `order_by` must be unique within a group.
    """
    chunk_id = f"_number div {ROWS_PER_CHUNK}"
    target_chunks = F.expr(
        f"explode(sequence({chunk_id}, (_number + {num_rows}) div {ROWS_PER_CHUNK}))"
    )
    trailing_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy("_number")
        .rowsBetween(-num_rows, -1)
    )
    return (
        add_running_sums(df, keys, order_by, _number=F.lit(1))
        .withColumn("_stretch", target_chunks)
        .withColumn(
            name,
            F.when(F.col("_number") > num_rows, F.sum(value_col).over(trailing_window)),
        )
        .where(f"_stretch = {chunk_id}")
        .drop("_number", "_stretch")
    )


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], time_col: str, hours: int
) -> DataFrame:
    """Return keys with too many rows for a sliding window, per `hours` bucket or in total."""
    bucket_counts = df.groupBy(*keys, time_bucket_index(time_col, hours)).agg(
        F.count("*").alias("_rows")
    )
    is_skewed = (F.max("_rows") > MAX_ROWS_PER_PERIOD) | (
        F.sum("_rows") > MAX_ROWS_PER_GROUP
    )
    return (
        bucket_counts.groupBy(*keys)
        .agg(is_skewed.alias("_busy"))
        .where("_busy")
        .select(*keys)
    )


def _bucketed_trailing_stats(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, hours: int
) -> DataFrame:
    """Compute the `add_trailing_stats` columns for groups of any size.

    Time is bucketed by the window length, so each frame is a suffix of one bucket plus a prefix of
    the next: two running aggregates. Rows are pre-aggregated by timestamp, so a task's work per
    group is bounded by the distinct timestamps in a bucket, however many rows share a timestamp.
    """
    timestamp_stats = df.groupBy(*keys, time_col).agg(
        F.count(value_col).alias("_count"),
        F.sum(value_col).alias("_sum"),
        F.max(value_col).alias("_max"),
    )
    # Assign each timestamp to its own bucket and, at the same offset, to the next one.
    bucketed = timestamp_stats.withColumn("_lag", F.explode(F.lit([0, 1]))).withColumns(
        {
            "_period": time_bucket_index(time_col, hours) + F.col("_lag"),
            "_offset": F.pmod(F.unix_micros(time_col), F.lit(hours * MICROS_PER_HOUR)),
        }
    )
    bucket_window = Window.partitionBy(*keys, "_period").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_window = bucket_window.orderBy("_offset", "_lag")
    suffix_window = bucket_window.orderBy(F.desc("_offset"), F.desc("_lag"))

    def build_partial_aggs(agg_func: str, column: str) -> tuple[Column, Column]:
        return (
            F.expr(f"{agg_func}(if(_lag = 0, {column}, NULL))").over(prefix_window),
            F.expr(f"{agg_func}(if(_lag = 1, {column}, NULL))").over(suffix_window),
        )

    def sum_partials(column: str) -> Column:
        prefix_sum, suffix_sum = build_partial_aggs("sum", column)
        return F.zeroifnull(prefix_sum) + F.zeroifnull(suffix_sum)

    stats = bucketed.select(
        *keys,
        time_col,
        "_lag",
        sum_partials("_count").alias("recent_count"),
        sum_partials("_sum").alias("recent_sum"),
        F.greatest(*build_partial_aggs("max", "_max")).alias("recent_max"),
    )
    return join_null_safe(df, stats.where("_lag = 0").drop("_lag"), [*keys, time_col])
