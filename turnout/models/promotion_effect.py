"""Estimate the multiplicative effect of promotions on attendance, controlling for other factors.

The model is a least squares regression of log attendance on month, weekday and promotion, with a
fixed effect per (team, venue, season). The number of fixed effects grows with the data, so Spark
absorbs them by demeaning within each group. The remaining regressors depend only on a game's
*cell*, one of 12 x 7 x 2 combinations, so the final solve on the driver needs only per-cell sums.
"""

from math import exp

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from turnout.analytics.selections import filter_dated_games, filter_games_with_weekday
from turnout.functions.games import TEAM_DAY_KEYS, local_date, month_no
from turnout.functions.times import WEEKDAYS
from turnout.operators.joins import join_null_safe
from turnout.reports.venues import filter_attended

FIXED_EFFECT_KEYS = ["team_id", "venue_id", "season"]
CELL_KEYS = ["promoted", "game_dt_dow", "month_no"]

# Map each term to the (column, value) that defines its indicator. Monday is the reference weekday.
REPORTED_TERMS = {
    "promotion": ("promoted", True),
    **{day: ("game_dt_dow", day) for day in WEEKDAYS[1:]},
}
TERMS = REPORTED_TERMS | {
    f"month_{month}": ("month_no", month) for month in range(1, 13)
}


def promotion_effect_model(games: DataFrame, promotions: DataFrame) -> DataFrame:
    """Estimate the attendance multiplier (`factor`) for promotions and for each weekday.

    The factor is null if it is not identifiable, e.g. if promotions run on all and only Fridays.
    """
    cells = _build_centered_cells(games, promotions).collect()
    factors = _fit_effects(cells) if cells else [None] * len(TERMS)
    term_structs = (
        F.struct(
            F.lit(term).alias("term"),
            F.lit(sum(cell.games for cell in cells if cell[column] == value))
            .cast("bigint")
            .alias("game_count"),
            F.lit(factor).cast("double").alias("factor"),
        )
        for (term, (column, value)), factor in zip(REPORTED_TERMS.items(), factors)
    )
    return games.sparkSession.tvf.inline(F.array(*term_structs))


def _build_centered_cells(games: DataFrame, promotions: DataFrame) -> DataFrame:
    """Aggregate game counts, demeaned log attendance and group means by cell (at most 168 rows)."""
    promoted_days = (
        promotions.selectExpr(*TEAM_DAY_KEYS, "true AS promoted").dropna().distinct()
    )
    attended_games = filter_games_with_weekday(
        filter_dated_games(filter_attended(games))
    )
    cells = (
        join_null_safe(
            attended_games.select("*", local_date(), month_no()),
            promoted_days,
            TEAM_DAY_KEYS,
            "left",
        )
        .fillna(False, "promoted")
        .groupBy(*FIXED_EFFECT_KEYS, *CELL_KEYS)
        .agg(F.count("*").alias("games"), F.sum(F.ln("attendance")).alias("log_crowd"))
    )
    group_means = cells.groupBy(*FIXED_EFFECT_KEYS).agg(
        F.min(F.struct(*CELL_KEYS)).alias("anchor"),
        F.expr("sum(log_crowd) / sum(games) AS mean_log_crowd"),
        *(
            F.expr(f"sum(if({column} = {value!r}, games, 0)) / sum(games) AS {term}")
            for term, (column, value) in TERMS.items()
        ),
    )
    return (
        cells.join(group_means, FIXED_EFFECT_KEYS)
        .groupBy(*CELL_KEYS)
        .agg(
            F.sum("games").alias("games"),
            F.collect_set("anchor").alias("anchors"),
            F.expr("sum(log_crowd - games * mean_log_crowd) AS centred_log_crowd"),
            F.array(*(F.expr(f"sum(games * {term})") for term in TERMS)).alias(
                "level_means"
            ),
        )
    )


def _build_design_row(cell: Row) -> np.ndarray:
    return np.array(
        [cell[column] == value for column, value in TERMS.values()], dtype=float
    )


def _fit_effects(cells: list[Row]) -> list[float | None]:
    design = np.array([_build_design_row(cell) for cell in cells])
    counts = np.array([[cell.games] for cell in cells])
    gram = design.T @ (counts * design - np.array([cell.level_means for cell in cells]))
    moments = design.T @ np.array([cell.centred_log_crowd for cell in cells])

    # Only contrasts between cells in the same fixed-effect group are identifiable. They are small
    # integers, so their rank is unaffected by the floating-point error accumulated in `gram`.
    contrasts = np.unique(
        [
            row - _build_design_row(anchor)
            for row, cell in zip(design, cells)
            for anchor in cell.anchors
        ],
        axis=0,
    )
    basis = np.linalg.svd(contrasts, full_matrices=False).Vh[
        : np.linalg.matrix_rank(contrasts)
    ]
    coefficients = basis.T @ np.linalg.solve(basis @ gram @ basis.T, basis @ moments)
    identifiable_mask = np.isclose((basis**2).sum(axis=0), 1, rtol=0, atol=1e-9)
    return [
        exp(coef) if identifiable else None
        for coef, identifiable in zip(coefficients, identifiable_mask)
    ]
