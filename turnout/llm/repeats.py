"""Disambiguate duplicate rows that have the same key and text.

Any assignment based on a hash of key and text is identical for all duplicates, which causes skew: a
record delivered a million times would end up in a single slot, shard and task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.ordered import add_running_sums
from turnout.sources.scratch import stage


def add_duplicate_index(packed: DataFrame) -> DataFrame:
    """Add `repeat`, a zero-based row index within each `identity`.

    `packed` must have `row`, `key`, and `identity`, a hash of key and text. Indices depend on row
    content, not input order or partitioning, and no single task processes all rows of an identity.
    Only duplicate rows are staged. If all keys are unique, the duplicate check reads only the keys.
    """
    with_default_index = packed.withColumn("repeat", F.lit(0).cast("long"))
    if _find_duplicate_values(packed, "key").isEmpty():
        return with_default_index
    duplicate_ids = stage(_find_duplicate_values(packed, "identity"))
    sort_keys = {
        "content": F.xxhash64(F.to_json("row")),
        "serial": F.monotonically_increasing_id(),
    }
    # Stage the rows because a task retry could generate different `serial` values.
    duplicates = stage(
        packed.join(duplicate_ids, "identity", "left_semi").withColumns(sort_keys)
    )
    numbered = add_running_sums(
        duplicates, ["identity"], list(sort_keys), repeat=F.lit(1)
    )
    return with_default_index.join(duplicate_ids, "identity", "left_anti").unionByName(
        numbered.withColumn("repeat", F.col("repeat") - 1).drop(*sort_keys)
    )


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).count().where("count > 1").select(column)
