"""As-of joins that match each row to the nearest earlier or later row of another DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.ordered import add_previous_non_null


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Join each `left` row to the latest `right` row with the same keys at or before its timestamp.

    `forward` matches the earliest row at or after the timestamp instead, and `strict` excludes
    equal timestamps. Unmatched left rows are kept with nulls; null keys and timestamps never
    match. `right` must be unique by keys and timestamp.

    Uses an ordered union instead of a range join to avoid fan-out.
    """
    value_cols = [name for name in right.columns if name not in keys]
    direction = -1 if forward else 1
    tagged_right = right.dropna(subset=[*keys, right_time_col]).select(
        *keys,
        (F.unix_micros(right_time_col) * direction).alias("_time"),
        F.lit(0).alias("_turn"),
        F.struct(*value_cols).alias("_entry"),
    )
    # Salt with a row hash so that many rows with the same key and timestamp can span partitions.
    tagged_left = left.withColumns(
        {
            "_time": F.unix_micros(left_time_col) * direction,
            "_turn": F.lit(-1 if strict else 1),
            "_spread": F.hash(*left.columns),
        }
    )
    combined = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    filled = add_previous_non_null(
        combined, keys, ["_time", "_turn", "_spread"], F.col("_entry"), "_entry"
    )
    return filled.where("_turn != 0").select(*left.columns, "_entry.*")
