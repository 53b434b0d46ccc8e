"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df, game, promotion, collect_tuples
from tests.planning import (
    UNSCALABLE_PLAN_PATTERN,
    get_physical_plan,
    capture_write_plans,
)
from turnout.analytics.promotions import promotion_lift
from turnout.catalog import discover_queries
from turnout.operators.joins import join_null_safe, join_by_id
from turnout.operators.ordered import add_running_sums
from turnout.operators.trailing import MAX_ROWS_PER_GROUP, add_trailing_stats
from turnout.sources.csv_files import validate_records, rejected_records
from turnout.sources.inputs import read_input


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame with a third of its rows on one key, using a low AQE skew threshold."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(key, value)
    return session.range(90_000, numPartitions=10).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def test_detects_unscalable_plans(skewed):
    assert UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(skewed.crossJoin(skewed)))
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(skewed.selectExpr("rank() OVER (ORDER BY key)"))
    )


def test_join_null_safe_splits_skewed_key(skewed):
    assert (
        max_partition_fraction(
            join_null_safe(skewed, skewed.groupBy("key").count(), ["key"])
        )
        < 0.1
    )


def test_join_by_id_splits_skewed_key(skewed):
    assert (
        max_partition_fraction(join_by_id(skewed, skewed.groupBy("key").count(), "key"))
        < 0.1
    )


def test_running_sums_split_skewed_key(skewed):
    assert (
        max_partition_fraction(
            add_running_sums(skewed, ["key"], ["id"], number=F.lit(1))
        )
        < 0.2
    )


def test_trailing_stats_shuffle_small_groups_once(spark):
    df = spark.range(100).selectExpr(
        "id", "id % 10 AS key", "timestamp_seconds(id * 60) AS time"
    )
    stats_df = add_trailing_stats(df, ["key"], "time", "id", hours=1)
    assert len(stats_df.collect()) == 100
    final_plan = get_physical_plan(stats_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Exchange hashpartitioning") == 1


def test_trailing_stats_split_skewed_timestamp(skewed):
    df = skewed.withColumn("time", F.timestamp_seconds("key"))
    assert (
        max_partition_fraction(add_trailing_stats(df, ["key"], "time", "id", hours=1))
        < 0.1
    )


def test_trailing_stats_split_oversized_group(skewed):
    ids_df = skewed.sparkSession.range(MAX_ROWS_PER_GROUP + 1)
    df = ids_df.selectExpr(
        "id", "sign(id + 1) AS key", "timestamp_seconds(id * 3600) AS time"
    )
    assert (
        max_partition_fraction(add_trailing_stats(df, ["key"], "time", "id", hours=1))
        < 0.1
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(discover_queries()["min_max_attendance_ratio"](spark, sample_dir))
    assert "ReadSchema: struct<venue_id:bigint,attendance:bigint>" in plan
    assert re.search(r"PushedFilters: .*GreaterThan\(attendance,0\)", plan)


@pytest.mark.parametrize("name", ["top_crowds", "first_game_rows", "schedule_progress"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    with capture_write_plans(spark) as plans:
        plans.append(get_physical_plan(discover_queries()[name](spark, sample_dir)))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", "".join(plans))


@pytest.mark.parametrize("name", ["pivot_competitors", "check_lookups"])
def test_each_schedule_is_parsed_once(spark, sample_dir, plan_of, name):
    assert plan_of(discover_queries()[name](spark, sample_dir)).count("from_json(") == 1


# One step parses the latest fetches; another parses older ones for teams whose latest fetch failed.
@pytest.mark.parametrize(
    "name, steps", [("flatten_games", 1), ("mirror_mismatches", 2)]
)
def test_staged_schedules_are_not_reparsed(spark, sample_dir, name, steps):
    with capture_write_plans(spark) as plans:
        result_df = discover_queries()[name](spark, sample_dir)
    assert [plan.count("from_json(") for plan in plans if "from_json(" in plan] == [
        1
    ] * steps
    assert "from_json(" not in get_physical_plan(result_df)


def test_filtering_validated_records_does_not_reparse_csv(spark, sample_dir, plan_of):
    validated_df = validate_records(read_input(spark, sample_dir, "csv_files"))
    for records_df in (validated_df, rejected_records(validated_df)):
        assert plan_of(records_df).count("regexp_extract_all") == 3


def test_report_summaries_avoid_global_sort(spark, awkward_dir):
    summaries_df = discover_queries()["keep_reports_current"](spark, awkward_dir)
    assert "rangepartitioning" not in get_physical_plan(summaries_df)


def test_games_without_promotion_are_aggregated_before_staging(spark):
    saturday_games = [
        game(day, f"2021-05-{day:02}T19:00", 100) for day in (1, 8, 15, 22, 29)
    ]
    promotions_df = make_df(spark, "promotions", [promotion("2021-05-08", "Caps")])
    lift_df = promotion_lift(promotions_df, make_df(spark, "games", saturday_games))
    staged_df = spark.read.parquet(*lift_df.inputFiles())
    assert sorted(collect_tuples(staged_df, "games", "crowd")) == [(1, 100), (4, 400)]
