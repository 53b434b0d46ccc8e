"""Schedule analytics: doubleheaders, makeup games, displaced home games and team groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.analytics.selections import filter_dated_games
from turnout.functions.columns import first_matching_condition
from turnout.functions.games import attendance_or_zero, local_date
from turnout.functions.times import MICROS_PER_HOUR, micros_between
from turnout.operators.asof import asof_join
from turnout.operators.components import connected_components
from turnout.operators.joins import join_null_safe
from turnout.sources.scratch import stage


def link_doubleheaders(games: DataFrame) -> DataFrame:
    """Pair games played by the same two teams at the same venue on the same local date.

    `single_ticket` flags pairs whose attendance is reported only for the second game. Games are
    deduplicated first, and dates with three or more games are excluded.
    """
    group_keys = ["venue_id", "team_id", "opponent_team_id", "game_date_local"]
    non_canceled = games.where("NOT canceled").select("*", local_date())
    return (
        _deduplicate_by_start_time(non_canceled, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("starts"),
            F.min_by("game_id", "game_dt").alias("first_game_id"),
            F.max_by("game_id", "game_dt").alias("second_game_id"),
            F.min_by("attendance", "game_dt").alias("first_attendance"),
            F.max_by("attendance", "game_dt").alias("second_attendance"),
        )
        .where("starts = 2")
        .selectExpr(
            "first_game_id",
            "second_game_id",
            *group_keys,
            "first_attendance",
            "second_attendance",
            "(first_attendance = 0 AND second_attendance > 0) IS TRUE AS single_ticket",
        )
    )


def makeup_games(games: DataFrame) -> DataFrame:
    """Match each canceled game to its likely makeup: the same matchup's next game that season."""
    join_keys = ["team_id", "opponent_team_id", "season"]
    canceled = (
        filter_dated_games(games)
        .where("canceled")
        .select("game_id", *join_keys, "game_dt")
    )
    canceled_matchups = canceled.select(*join_keys).distinct()
    candidates = join_null_safe(
        filter_dated_games(games).where("NOT canceled"),
        canceled_matchups,
        join_keys,
        "left_semi",
    )
    deduped = _deduplicate_by_start_time(candidates, join_keys).toDF(
        *join_keys, "makeup_dt", "makeup_game_id", "makeup_attendance"
    )
    matched = asof_join(
        canceled, deduped, join_keys, "game_dt", "makeup_dt", forward=True, strict=True
    )
    return matched.select(
        "game_id",
        "team_id",
        "opponent_team_id",
        "makeup_game_id",
        "makeup_attendance",
        F.floor(micros_between("game_dt", "makeup_dt") / MICROS_PER_HOUR).alias(
            "hours_later"
        ),
    )


def displaced_games(games: DataFrame, teams: DataFrame, venues: DataFrame) -> DataFrame:
    """Aggregate home games played away from the team's home venue, by team and site type.

    The venue reports exclude games at `unknown` and `neutral` sites, and attribute games at
    `opponent` and `other_team` sites to that venue's home team.
    """
    home_venues = teams.select("team_id", "venue_id").dropna()
    venue_flags = venues.selectExpr("venue_id", "true AS known").join(
        home_venues.selectExpr("venue_id", "true AS has_resident").distinct(),
        "venue_id",
        "left",
    )
    site_kind = first_matching_condition(
        unknown=F.isnull("known"),
        neutral=F.isnull("has_resident"),
        opponent=F.expr("venue_id = opponent_venue_id"),
        other_team=F.lit(True),
    )
    displaced = (
        games.groupBy("team_id", "opponent_team_id", "venue_id")
        .agg(
            F.count("*").alias("games"),
            F.count_if("neutral_site").alias("flagged"),
            F.sum(attendance_or_zero()).alias("crowd"),
        )
        .join(home_venues.toDF("team_id", "own_venue_id"), "team_id")
        .where("venue_id != own_venue_id")
        .join(
            home_venues.toDF("opponent_team_id", "opponent_venue_id"),
            "opponent_team_id",
            "left",
        )
    )
    return (
        join_null_safe(displaced, venue_flags, ["venue_id"], "left")
        .groupBy("team_id", site_kind.alias("site_kind"))
        .agg(
            F.sum("games").alias("game_count"),
            F.count_distinct("venue_id").alias("venue_count"),
            F.sum("flagged").alias("flagged_neutral"),
            F.sum("crowd").alias("total_attendance"),
        )
    )


def schedule_groups(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Group teams into connected components of the matchup graph, labeled by lowest team ID.

    The tables have no league column, so these groups determine which teams are comparable.
    """
    matchups = stage(games.select("team_id", "opponent_team_id").distinct())
    components = connected_components(matchups, "team_id", "opponent_team_id")
    # Teams with no opponents are missing from the components, so each gets a singleton group.
    members = (
        components.toDF("team_id", "component")
        .unionByName(teams.select("team_id"), allowMissingColumns=True)
        .unionByName(matchups.select("team_id"), allowMissingColumns=True)
        .groupBy("team_id")
        .agg(F.coalesce(F.max("component"), "team_id").alias("component"))
    )
    groups = members.groupBy("component").agg(
        F.min("team_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_null_safe(members, groups, ["component"]).drop("component")


def _deduplicate_by_start_time(games: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the lowest game ID per `keys` and start time, dropping rows with nulls in either."""
    return (
        games.dropna(subset=[*keys, "game_dt"])
        .groupBy(*keys, "game_dt")
        .agg(
            F.min("game_id").alias("game_id"),
            F.min_by("attendance", "game_id").alias("attendance"),
        )
    )
