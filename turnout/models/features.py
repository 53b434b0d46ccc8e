"""Pregame features, factor layers and the target variable for the attendance models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.games import TEAM_DAY_KEYS, normalize_label, local_date, month_no
from turnout.operators.joins import join_null_safe

PREGAME_FEATURES = (
    "team_id",
    "opponent_team_id",
    "game_dt_dow",
    "month_no",
    "promotion",
)

# Fit broad effects first, then the team-weekday interaction, opponent and promotion effects.
ATTENDANCE_LAYERS = (
    (["team_id"], ["game_dt_dow"], ["month_no"]),
    (["team_id", "game_dt_dow"], ["opponent_team_id"], ["promotion"]),
)

# Standing room allows attendance slightly above capacity. Anything higher is a data entry error.
MAX_VALID_FILL_RATE = 1.1


def with_pregame_features(games: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add `month_no` and `promotion`, the day's first short label by sort order (empty if unlabeled)."""
    daily_promotions = (
        promotions.dropna(subset=TEAM_DAY_KEYS)
        .groupBy(*TEAM_DAY_KEYS)
        .agg(
            F.coalesce(F.min(normalize_label("short_desc")), F.lit("")).alias(
                "promotion"
            )
        )
    )
    return join_null_safe(
        games.select("*", local_date(), month_no()),
        daily_promotions,
        TEAM_DAY_KEYS,
        "left",
    )


def log_fill(fill_rate: Column | str) -> Column:
    """Return the target: the log of the capped fill rate, making multiplicative effects additive."""
    return F.ln(F.least(fill_rate, F.lit(MAX_VALID_FILL_RATE))).alias("log_fill")
