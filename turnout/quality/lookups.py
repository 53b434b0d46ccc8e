"""Checks for missing entries in the manually maintained venue and time zone lookup files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.columns import first_matching_condition
from turnout.functions.text import normalize_name
from turnout.ingest.lookups import resolve_venue
from turnout.ingest.schedules import filter_settled
from turnout.operators.dedup import dedup_first
from turnout.operators.joins import join_null_safe
from turnout.operators.similar_text import find_similar_pairs
from turnout.sources.scratch import stage


def check_lookups(competitions: DataFrame, venue_lookup: DataFrame) -> DataFrame:
    """Find venue names in finished games that do not resolve to a venue with a valid time zone."""
    problem = first_matching_condition(
        unknown_venue=F.isnull("venue_id"),
        no_zone=F.isnull("timezone"),
        bad_zone=F.isnull("zone"),
    )
    return (
        resolve_venue(
            filter_settled(competitions).dropna(subset="venue_name"), venue_lookup
        )
        .withColumn("problem", problem)
        .dropna(subset="problem")
        .groupBy("venue_name", "problem", "venue_id", "timezone")
        .agg(
            F.count_distinct("game_id").alias("game_count"),
            F.min("game_dt").alias("first_game_dt"),
            F.max("game_dt").alias("last_game_dt"),
        )
    )


def suggest_venue_aliases(
    lookup_failures: DataFrame, venue_lookup: DataFrame
) -> DataFrame:
    """Fuzzy-match each unknown venue name from `check_lookups` to the closest known name.

    The maximum edit distance is 2, ignoring ASCII case and spacing. Ties go to the first name in
    code point order.
    """
    unknown_names = stage(
        lookup_failures.where("problem = 'unknown_venue'").select(
            "venue_name", normalize_name("venue_name").alias("wanted")
        )
    )
    known_names = venue_lookup.select(
        F.col("venue_name").alias("suggested_name"),
        "venue_id",
        normalize_name("venue_name").alias("known"),
    )
    matches = find_similar_pairs(
        unknown_names.select("wanted"), known_names.select("known")
    ).join(dedup_first(known_names, ["known"], ["suggested_name"]), "known")
    best_matches = dedup_first(matches, ["wanted"], ["distance", "suggested_name"])
    return join_null_safe(unknown_names, best_matches, ["wanted"], "left").select(
        "venue_name", "suggested_name", "venue_id", "distance"
    )
