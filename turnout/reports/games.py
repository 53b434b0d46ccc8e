"""Game-level reports on missing attendance, promotions and revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.games import TEAM_DAY_KEYS, local_date_string, seat_fill_rate
from turnout.functions.text import null_if_empty


def missing_attendance_data(games: DataFrame) -> DataFrame:
    """Return games that were played but report zero attendance, oldest first.

    Most are the first game of a single-admission doubleheader, where attendance is reported on
    the second game.
    """
    return games.where("attendance = 0 AND NOT canceled").orderBy("game_dt", "id")


def join_promotions(
    promotions: DataFrame, games: DataFrame, venues: DataFrame
) -> DataFrame:
    """Join promotions to games by team and local date, adding attendance and results.

    Capacity comes from the promotion's venue, which may differ from the game's venue.
    `event` uses the short description when available.
    """
    # Dates have a canonical format, so cast promotion dates to strings to avoid parsing game dates.
    keyed_games = games.drop("id", "venue_id").withColumns(
        _day_join_keys(local_date_string())
    )
    return (
        promotions.join(venues.select("venue_id", "name", "capacity"), "venue_id")
        .selectExpr(*TEAM_DAY_KEYS, f"* EXCEPT ({', '.join(TEAM_DAY_KEYS)})")
        .withColumns(_day_join_keys(F.col("game_date_local").cast("string")))
        .join(keyed_games, ["_hash", "team_abbr", "_day"])
        .drop("_hash", "_day")
        .withColumns(
            {
                "event": F.coalesce(null_if_empty("short_desc"), "event"),
                "attendance_pct": seat_fill_rate("attendance"),
                "run_diff": F.try_subtract("score", "opponent_score"),
            }
        )
    )


def events_and_scores(
    promotions: DataFrame, games: DataFrame, venues: DataFrame
) -> DataFrame:
    """Return attendance and results for each promotion date, ordered by venue and local time."""
    return (
        join_promotions(promotions, games, venues)
        .orderBy("venue_id", "game_dt_local", "id", "game_id")
        .select(
            "id",
            "venue_id",
            "name",
            "game_dt_local",
            "game_dt_dow",
            "event",
            "attendance",
            "capacity",
            "attendance_pct",
            "team_abbr",
            "opponent_team_abbr",
            "winner",
            "score",
            "opponent_score",
            "run_diff",
        )
    )


def join_revenue(game_revenue: DataFrame, games: DataFrame) -> DataFrame:
    """Join revenue records to games, dropping records with no matching game."""
    return game_revenue.join(games.drop("id"), "game_id")


def revenue_with_attendance(game_revenue: DataFrame, games: DataFrame) -> DataFrame:
    """Compute revenue per attendee for each game with a revenue record."""
    return join_revenue(game_revenue, games).select(
        "id",
        "game_id",
        "revenue",
        "attendance",
        F.try_divide("revenue", "attendance").alias("avg_revenue_per_seat"),
    )


def _day_join_keys(date_col: Column) -> dict[str, Column]:
    """Build join keys with a leading hash, so the join sorts on one integer, not two strings."""
    return {"_hash": F.xxhash64("team_abbr", date_col), "_day": date_col}
