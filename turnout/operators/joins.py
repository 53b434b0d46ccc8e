"""Skew-tolerant joins between rows and their group aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a per-group `summary` using null-safe equality on `keys`.

    Prefer this to a plain join whenever `summary` was just aggregated on `keys`. Adaptive execution
    splits a skewed key only if both sides are shuffled for the join itself, and a plain join would
    reuse the aggregation's shuffle. The null-safe comparison always forces new shuffles.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = df.join(
        summary.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def join_by_id(df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Inner join like `join_null_safe`, on a single integer key that is never null in `summary`.

    Comparing bitwise complements also forces new shuffles. Unlike the null-safe comparison, it
    leaves a single numeric sort key, which avoids row-by-row comparisons within a skewed key.
    """
    key_alias = f"_group_{key}"
    joined = df.join(
        summary.withColumnRenamed(key, key_alias), F.expr(f"~{key} = ~{key_alias}")
    )
    return joined.drop(key_alias)
