"""Promotion attendance lift and co-occurrence analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.analytics.selections import filter_dated_games
from turnout.functions.games import TEAM_DAY_KEYS, local_date, promotion_label
from turnout.operators.cooccurrence import find_frequent_pairs
from turnout.operators.joins import join_null_safe
from turnout.reports.venues import filter_attended
from turnout.sources.scratch import stage


def get_labeled_promotion_days(promotions: DataFrame) -> DataFrame:
    """Return one row per team, promotion date and `label`. The label may be null."""
    return (
        promotions.dropna(subset=TEAM_DAY_KEYS)
        .select(*TEAM_DAY_KEYS, promotion_label())
        .distinct()
    )


def promotion_lift(promotions: DataFrame, games: DataFrame) -> DataFrame:
    """Compute attendance lift per promotion label against a baseline of non-promoted games.

    Baseline games match on team, venue, weekday and season. Games with no baseline are excluded.
    """
    baseline_keys = ["team_id", "venue_id", "game_dt_dow", "season"]
    labels = get_labeled_promotion_days(promotions)
    # One narrow row per team-day partitions evenly, so a shuffle hash join avoids sorting games.
    promoted_days = (
        promotions.select(*TEAM_DAY_KEYS).dropna().distinct().hint("shuffle_hash")
    )
    attended_games = (
        filter_dated_games(filter_attended(games))
        .where("game_dt_dow IS NOT NULL")
        .select(*baseline_keys, "team_abbr", local_date(), "attendance")
    )
    # Null the team-day keys of non-promoted games so they aggregate to one baseline row per group.
    totals = stage(
        join_null_safe(
            attended_games,
            promoted_days.withColumn("promoted", F.lit(True)),
            TEAM_DAY_KEYS,
            "left",
        )
        .groupBy(
            *baseline_keys,
            *(F.expr(f"if(promoted, {key}, NULL) AS {key}") for key in TEAM_DAY_KEYS),
        )
        .agg(F.count("*").alias("games"), F.sum("attendance").alias("crowd"))
    )
    promoted_totals = totals.where("team_abbr IS NOT NULL")
    baselines = totals.where("team_abbr IS NULL").selectExpr(
        *baseline_keys, "crowd / games AS baseline"
    )
    return (
        join_null_safe(
            promoted_totals.join(labels.dropna(), TEAM_DAY_KEYS),
            baselines,
            baseline_keys,
        )
        .groupBy("label")
        .agg(
            F.sum("games").alias("game_count"),
            F.count_distinct("team_id").alias("team_count"),
            F.sum("crowd").alias("total_attendance"),
            F.expr("sum(games * baseline) AS expected_attendance"),
        )
        .withColumn("lift", F.try_divide("total_attendance", "expected_attendance"))
    )


def promotion_bundles(promotions: DataFrame, min_days: int = 3) -> DataFrame:
    """Find pairs of promotion labels that co-occur and therefore have confounded effects.

    `lift` is the ratio of observed same-day co-occurrence to that expected under independence.
    """
    basket_items = stage(
        get_labeled_promotion_days(promotions)
        .dropna()
        .select(F.struct(*TEAM_DAY_KEYS).alias("basket"), F.col("label").alias("item"))
    )
    days_per_label = basket_items.groupBy("item").count()
    total_days = basket_items.agg(F.count_distinct("basket")).scalar()
    pairs = find_frequent_pairs(basket_items, min_days).toDF(
        "label_a", "label_b", "days_together"
    )
    with_days_a = join_null_safe(
        pairs, days_per_label.toDF("label_a", "days_a"), ["label_a"]
    )
    return join_null_safe(
        with_days_a, days_per_label.toDF("label_b", "days_b"), ["label_b"]
    ).withColumn(
        "lift",
        F.expr("double(days_together)")
        * total_days
        / F.expr("double(days_a) * days_b"),
    )
