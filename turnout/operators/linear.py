"""Solve large sparse linear systems whose matrix and vectors are stored as DataFrames.

Uses the Chronopoulos and Gear (1989) variant of conjugate gradients with a Jacobi (diagonal)
preconditioner. Each iteration needs one join and returns only three aggregates to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.sources.scratch import IterationState

MAX_ITERATIONS = 10_000
STATE_COLUMNS = ("diagonal", "solution", "residual", "direction", "direction_image")


def solve_symmetric(
    equations: DataFrame,
    off_diagonal: DataFrame,
    keys: Sequence[str],
    max_residual: float,
) -> DataFrame:
    """Solve a symmetric positive definite system, and return `keys` and `solution` per unknown.

    `equations` has one row per unknown: `keys`, `diagonal` and the right-hand side `target`.
    `off_diagonal` has the entries of both the upper and lower triangles: `keys` for the row, the
    same names prefixed `other_` for the column, and `weight`. It is read many times, so stage it.
    Iteration stops once every absolute residual is at most `max_residual`.
    """
    keys = list(keys)
    vectors = equations.selectExpr(
        *keys,
        "double(diagonal) AS diagonal",
        "0D AS solution",
        "double(target) AS residual",
        "0D AS direction",
        "0D AS direction_image",
    )
    state = IterationState()
    prev_energy = alpha = float("inf")
    for _ in range(MAX_ITERATIONS):
        vectors, metrics = state.advance(
            _with_residual_image(vectors, off_diagonal, keys),
            energy=F.expr("sum(residual * residual / diagonal)"),
            curvature=F.expr("sum(residual_image * residual / diagonal)"),
            worst=F.expr("max(abs(residual))"),
        )
        if (metrics["worst"] or 0) <= max_residual:
            return vectors.select(*keys, "solution")
        beta = metrics["energy"] / prev_energy
        alpha = metrics["energy"] / (
            metrics["curvature"] - beta * metrics["energy"] / alpha
        )
        prev_energy = metrics["energy"]
        vectors = _conjugate_gradient_step(vectors, beta, alpha)
    raise ArithmeticError(
        f"No solution after {MAX_ITERATIONS} steps; is the system positive definite?"
    )


def _with_residual_image(
    vectors: DataFrame, off_diagonal: DataFrame, keys: list[str]
) -> DataFrame:
    """Add `residual_image`, the product of the matrix and the preconditioned residual."""
    other_keys = [f"other_{key}" for key in keys]
    preconditioned = vectors.selectExpr(*keys, "residual / diagonal").toDF(
        *other_keys, "scaled"
    )
    # Force a sort-merge join, since a broadcast would pass through the driver on every iteration.
    off_diagonal_terms = off_diagonal.join(
        preconditioned.hint("merge"), other_keys
    ).selectExpr(*keys, "weight * scaled AS residual_image")
    diagonal_terms = vectors.selectExpr(
        *keys, *STATE_COLUMNS, "residual AS residual_image"
    )
    return (
        diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in (*STATE_COLUMNS, "residual_image")
            )
        )
    )


def _conjugate_gradient_step(
    vectors: DataFrame, beta: float, alpha: float
) -> DataFrame:
    direction = f"(residual / diagonal + {beta!r}D * direction)"
    direction_image = f"(residual_image + {beta!r}D * direction_image)"
    return vectors.withColumns(
        {
            "solution": F.expr(f"solution + {alpha!r}D * {direction}"),
            "residual": F.expr(f"residual - {alpha!r}D * {direction_image}"),
            "direction": F.expr(direction),
            "direction_image": F.expr(direction_image),
        }
    )
