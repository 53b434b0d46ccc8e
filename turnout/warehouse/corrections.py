"""Detect and upsert game corrections, which insert-only loads ignore."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.dedup import dedup_first
from turnout.operators.joins import join_null_safe
from turnout.operators.ordered import assign_row_ids
from turnout.schemas import GAMES
from turnout.sources.scratch import short_lived_stages, stage
from turnout.warehouse.appends import drop_null_keys, highest_id, null_key_rows
from turnout.warehouse.store import Warehouse


def explain_skipped_rows(incoming: DataFrame, games: DataFrame) -> DataFrame:
    """Return the incoming rows an append would skip, with the reason and any differing columns.

    `reason` is `null_key`, `stored` or `repeat`. `changed_columns` lists the columns that differ
    from the row retained for that game, and is empty for an exact duplicate.
    """
    valid_rows = drop_null_keys(incoming, GAMES).select(
        "row_no", "game_id", _game_struct("offered")
    )
    first_rows = dedup_first(valid_rows, ["game_id"], ["row_no"]).toDF(
        "first_row_no", "game_id", "first"
    )
    matched_games = games.join(
        valid_rows.select("game_id").distinct(), "game_id", "left_semi"
    )
    stored_rows = matched_games.select("game_id", _game_struct("stored"))
    diff_sql = ", ".join(
        f"if(offered.{name} <=> kept.{name}, NULL, '{name}')" for name in GAMES.columns
    )
    retained_rows = first_rows.join(stored_rows, "game_id", "left").selectExpr(
        "game_id",
        "if(stored IS NULL, first_row_no, NULL) AS kept_row_no",
        "if(stored IS NULL, 'repeat', 'stored') AS reason",
        "coalesce(stored, first) AS kept",
    )
    duplicates = (
        join_null_safe(valid_rows, retained_rows, ["game_id"])
        .where("NOT row_no <=> kept_row_no")
        .selectExpr(
            "row_no",
            "game_id",
            "reason",
            f"concat_ws(',', {diff_sql}) AS changed_columns",
        )
    )
    invalid_rows = null_key_rows(incoming, GAMES).selectExpr(
        "row_no", "game_id", "'null_key' AS reason"
    )
    return duplicates.unionByName(invalid_rows, allowMissingColumns=True)


def upsert_games(incoming: DataFrame, games: DataFrame, max_id: int) -> DataFrame:
    """Return `games` with the latest incoming row for each game upserted.

    Existing games keep their IDs; new games are numbered after `max_id` in order of first arrival.
    `merge_action` is `inserted`, `updated` or `unchanged`.
    """
    match_condition = F.col("stored.game_id") == F.col("offered.game_id").outer()
    # ID assignment evaluates its input twice, so stage the `is_new` flag. Computing it here, where
    # the rows are already partitioned by game, also avoids a shuffle.
    latest_rows = stage(
        drop_null_keys(incoming, GAMES)
        .groupBy("game_id")
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.max_by(F.struct(*GAMES.columns), "row_no").alias("latest"),
        )
        .alias("offered")
        .withColumn("is_new", ~games.alias("stored").where(match_condition).exists())
    )
    existing_games = (
        games.join(latest_rows.where("NOT is_new"), "game_id", "left")
        .select("id", "latest", _game_struct("stored"))
        .selectExpr(
            "id",
            "coalesce(latest, stored) AS game",
            "if(coalesce(latest, stored) <=> stored, 'unchanged', 'updated') AS merge_action",
        )
    )
    inserted_games = assign_row_ids(
        latest_rows.where("is_new"), ["first_row_no"], max_id
    ).selectExpr("id", "latest AS game", "'inserted' AS merge_action")
    return existing_games.unionByName(inserted_games).select(
        "id", "game.*", "merge_action"
    )


@short_lived_stages()
def merge_game_corrections(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Upsert the incoming rows and atomically replace the games table with the result."""
    table = warehouse.table(GAMES.name)
    # IDs increase monotonically and appends are never empty, so the last write has the max ID.
    max_id = highest_id(table.read_last_write())
    merged = table.replace(upsert_games(incoming, table.read(), max_id))
    warehouse.register_views()
    return merged


def _game_struct(alias: str) -> Column:
    return F.struct(*GAMES.columns).alias(alias)
