"""Small general-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point scale factor for storing a fractional part in a 64-bit integer.
FRACTION_SCALE = 2.0**62


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, however often it is referenced downstream.

    Predicate pushdown inlines a column's expression into every filter on it, so a document would be
    reparsed for each reference. A generator acts as an optimization barrier. Use one per `select`.
    """
    return F.explode(F.array(expr))


def differs(left: Column | str, right: Column | str) -> Column:
    """Test null-safe inequality: null equals null and differs from every non-null value."""
    return ~F.equal_null(left, right)


def first_matching_condition(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def mean_in_any_order(ratio: Column) -> Column:
    """Return the unrounded mean of a ratio of 64-bit integers, letting Spark skip upstream sorts.

    Spark keeps a view's sort below an average of doubles but eliminates it for integers. Each ratio
    is therefore split losslessly into its integer part and two integers that encode its fraction.
    """
    mean = F.lit(0.0)
    for exponent in range(3):
        integer_part = ratio.cast("bigint")
        mean += F.avg(integer_part) / FRACTION_SCALE**exponent
        ratio = (ratio - integer_part) * FRACTION_SCALE
    return mean
