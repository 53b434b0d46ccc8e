"""Error handling for failing a job on invalid input."""

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 20


class FaultyInput(Exception):
    """Raised when the input violates a validation rule that the job enforces."""


def raise_on_violations(violations_df: DataFrame, message: str) -> None:
    """Raise `FaultyInput` with a count and example rows if there are any violations.

    Violations are passed as a separate DataFrame because the optimizer could prune a column-level
    assertion or evaluate it before the filter that exempts a row.
    """
    examples = violations_df.orderBy(*violations_df.columns).take(MAX_ERROR_EXAMPLES)
    if examples:
        lines = [
            f"{violations_df.count()} {message}:",
            *(f"  {row.asDict()}" for row in examples),
        ]
        raise FaultyInput("\n".join(lines))
