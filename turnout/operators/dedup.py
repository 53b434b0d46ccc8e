"""Deterministic deduplication and top-N selection per key.

`dropDuplicates` keeps an arbitrary row; these functions select by an explicit ordering. They filter
on a row number, which Spark optimizes into a limit that every task applies *before* the shuffle. A
key with a billion duplicates therefore shuffles only one row per map task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first `n` rows per key, numbered from 1 in `rank_col`. Null keys compare equal."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {n}")


def dedup_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def dedup_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row according to `order_by`."""
    return dedup_first(df, keys, [F.desc(column) for column in order_by])
