"""Audits for the warehouse tables, which are append-only and enforce no value constraints."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.columns import differs, first_matching_condition
from turnout.functions.games import TEAM_DAY_KEYS, local_date
from turnout.ingest.dimensions import select_team_columns, select_venue_columns
from turnout.ingest.lookups import localize_game_time, resolve_timezone
from turnout.ingest.schedules import derive_outcome
from turnout.operators.dedup import dedup_first
from turnout.operators.joins import join_null_safe
from turnout.schemas import FOREIGN_KEYS, TEAMS, VENUES, ForeignKey, TableSpec

# Maps each rule name to a SQL predicate that is true when a stored game violates the rule.
GAME_RULES = {
    "no_time": "game_dt IS NULL",
    "no_score": "score IS NULL OR opponent_score IS NULL",
    "outcome": "canceled IS NOT NULL AND NOT stored_outcome <=> (winner, canceled)",
    "bad_attendance": "attendance IS NULL OR attendance < 0",
    "crowd_at_canceled": "stored_outcome.canceled AND attendance > 0",
    "plays_itself": "opponent_team_id = team_id",
    "wrong_abbr": "abbr IS NOT NULL AND NOT team_abbr <=> abbr",
}


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every orphaned foreign key value with the ID of the referencing row."""
    return reduce(
        DataFrame.union, (_find_orphan_keys(tables, key) for key in FOREIGN_KEYS)
    )


def audit_game_rules(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Validate games against `GAME_RULES` and return one row per game and violated rule."""
    recomputed = derive_outcome(
        games.withColumn("stored_outcome", F.struct("winner", "canceled"))
    )
    violations = F.array(
        *(F.when(F.expr(predicate), name) for name, predicate in GAME_RULES.items())
    )
    return (
        recomputed.join(teams.select("team_id", "abbr"), "team_id", "left")
        .select("game_id", F.explode(violations).alias("rule_name"))
        .dropna(subset="rule_name")
    )


def audit_local_times(games: DataFrame, timezones: DataFrame) -> DataFrame:
    """Find games whose stored local time or weekday does not match the venue's current time zone."""
    dated_games = games.dropna(subset="game_dt").selectExpr(
        "game_id", "venue_id", "game_dt", "struct(game_dt_local, game_dt_dow) AS stored"
    )
    problem = first_matching_condition(
        no_zone=F.isnull("zone"),
        differs=differs("stored", F.struct("game_dt_local", "game_dt_dow")),
    )
    return (
        localize_game_time(resolve_timezone(dated_games, timezones))
        .withColumn("problem", problem)
        .dropna(subset="problem")
        .selectExpr(
            "game_id",
            "venue_id",
            "timezone",
            "problem",
            "stored.*",
            "game_dt_local AS expected_local",
            "game_dt_dow AS expected_dow",
        )
    )


def find_duplicate_games(games: DataFrame) -> DataFrame:
    """Find games with the same teams and start time as a game stored earlier under another ID."""
    natural_key = ["team_id", "opponent_team_id", "game_dt"]
    keyed_games = games.dropna(subset=natural_key)
    duplicate_groups = (
        keyed_games.groupBy(*natural_key)
        .agg(
            F.min("id").alias("kept_id"),
            F.min_by("game_id", "id").alias("kept_game_id"),
            F.min_by("attendance", "id").alias("kept_attendance"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    return (
        join_null_safe(keyed_games, duplicate_groups, natural_key)
        .where("id != kept_id")
        .selectExpr(
            "game_id",
            "kept_game_id",
            "copies",
            "attendance <=> kept_attendance AS same_attendance",
        )
    )


def detect_dimension_drift(
    dimensions: DataFrame, teams: DataFrame, venues: DataFrame
) -> DataFrame:
    """Find stored team and venue values that a reload from the current feeds would change."""
    return _detect_table_drift(TEAMS, teams, select_team_columns(dimensions)).union(
        _detect_table_drift(VENUES, venues, select_venue_columns(dimensions))
    )


def find_unmatched_promotions(
    promotions: DataFrame, games: DataFrame, venues: DataFrame
) -> DataFrame:
    """Return promotions dropped by the promotions report, with the team's nearest home game date."""
    known_venues = venues.selectExpr("venue_id", "true AS known_venue")
    problem = first_matching_condition(
        no_game=F.expr("(nearest_game_date = game_date_local) IS NOT TRUE"),
        no_venue=F.isnull("known_venue"),
    )
    return (
        join_null_safe(
            promotions,
            _find_nearest_home_dates(promotions, games),
            TEAM_DAY_KEYS,
            "left",
        )
        .join(known_venues, "venue_id", "left")
        .select("id", *TEAM_DAY_KEYS, problem.alias("problem"), "nearest_game_date")
        .dropna(subset="problem")
    )


def _find_orphan_keys(tables: Mapping[str, DataFrame], key: ForeignKey) -> DataFrame:
    child_keys = tables[key.table].selectExpr(
        f"'{key.table}' AS table_name",
        f"'{key.column}' AS column_name",
        "id",
        f"{key.column} AS missing_value",
    )
    parent_keys = tables[key.target_table].selectExpr(f"{key.target_column} AS target")
    return child_keys.dropna().join(
        parent_keys, F.expr("missing_value = target"), "left_anti"
    )


def _detect_table_drift(
    spec: TableSpec, stored_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    (key,) = spec.key
    value_cols = [name for name in spec.columns if name != key]
    stack_args = ", ".join(
        f"'{name}', string(stored.{name}), string(fed.{name})" for name in value_cols
    )
    return (
        stored_df.alias("stored")
        .join(dedup_first(source_df, [key], ["position"]).alias("fed"), key)
        .selectExpr(
            f"'{spec.name}' AS table_name",
            f"{key} AS ref_id",
            f"stack({len(value_cols)}, {stack_args}) AS (column_name, stored_value, current_value)",
        )
        .where(differs("stored_value", "current_value"))
    )


def _find_nearest_home_dates(promotions: DataFrame, games: DataFrame) -> DataFrame:
    """Find the nearest home game date per team and promotion date; ties go to the earlier date."""
    game_days = games.select("team_abbr", local_date(), F.lit(True).alias("is_game"))
    team_days = (
        game_days.union(promotions.select(*TEAM_DAY_KEYS, F.lit(False)))
        .groupBy(*TEAM_DAY_KEYS)
        .agg(
            F.expr("any(is_game) AS has_game"),
            F.expr("any(NOT is_game) AS has_promotion"),
        )
        .dropna()
    )
    # Each team has at most one row per day, which bounds the window partition size.
    team_window = Window.partitionBy("team_abbr")
    home_date = F.expr("if(has_game, game_date_local, NULL)")
    return (
        team_days.withColumns(
            {
                "before": F.max(home_date).over(team_window.orderBy("game_date_local")),
                "after": F.min(home_date).over(
                    team_window.orderBy(F.desc("game_date_local"))
                ),
            }
        )
        .where("has_promotion")
        .selectExpr(
            *TEAM_DAY_KEYS,
            """if(datediff(after, game_date_local) < datediff(game_date_local, before),
                  after, coalesce(before, after)) AS nearest_game_date""",
        )
    )
