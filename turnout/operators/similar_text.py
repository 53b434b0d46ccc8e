"""Find all string pairs within an edit distance of two without a cross join.

Two strings are within two edits only if deleting up to two characters from each makes them equal.
The same holds for any window taken at the same offset in both. Strings are therefore split into
windows whose deletion variants serve as blocking keys, and each query is joined only on its most
selective window. Common prefixes and suffixes thus do not inflate the candidate set. The number of
keys is linear in string length, and key rows store the string's ID rather than its text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.dedup import dedup_first
from turnout.operators.joins import join_null_safe
from turnout.sources.scratch import stage

MAX_EDIT_DISTANCE = 2
WINDOW_CHARS = 24


def find_similar_pairs(queries: DataFrame, references: DataFrame) -> DataFrame:
    """Return all query (`wanted`) and reference (`known`) pairs within two edits, with `distance`.

    Each input must have one string column and is read multiple times. An edit inserts, deletes or
    replaces one code point.
    """
    distance = F.levenshtein("wanted", "known", MAX_EDIT_DISTANCE)
    return (
        find_candidate_pairs(queries, references)
        .withColumn("distance", distance)
        .where("distance >= 0")
    )


def find_candidate_pairs(queries: DataFrame, references: DataFrame) -> DataFrame:
    """Return the candidate (`wanted`, `known`) pairs for `find_similar_pairs` to verify."""
    queries = _with_ids(queries)
    references = _with_ids(references)
    reference_keys = stage(
        _build_blocking_keys(references, reach=MAX_EDIT_DISTANCE).select("id", "key")
    )
    # Prevent a broadcast: Spark estimates size from the input strings, not the exploded keys.
    key_counts = reference_keys.groupBy("key").count().hint("merge")
    matches = stage(
        join_null_safe(_build_blocking_keys(queries, reach=0), key_counts, ["key"])
    )
    # An unmatched window rules out the query; picking the lowest-cost window handles that case too.
    costs = (
        _split_into_windows(queries, reach=0)
        .select("id", "window")
        .join(matches, ["id", "window"], "left")
    )
    costs = costs.groupBy("id", "window").agg(
        F.zeroifnull(F.sum("count")).alias("cost")
    )
    most_selective = matches.join(
        dedup_first(costs, ["id"], ["cost", "window"]), ["id", "window"]
    )
    return (
        most_selective.select("id", "key")
        .join(reference_keys.toDF("known_id", "key"), "key")
        .select("id", "known_id")
        .distinct()
        .join(queries.toDF("wanted", "id"), "id")
        .join(references.toDF("known", "known_id"), "known_id")
        .select("wanted", "known")
    )


def _with_ids(texts: DataFrame) -> DataFrame:
    return texts.toDF("text").distinct().withColumn("id", F.xxhash64("text"))


def _split_into_windows(texts: DataFrame, reach: int) -> DataFrame:
    """Split strings into windows, adding an empty one if `reach` more characters would need it."""
    last_index = f"int(greatest(length(text) + {reach} - 1, 0) div {WINDOW_CHARS})"
    return texts.selectExpr(
        "*", f"explode(sequence(0, {last_index})) AS window"
    ).selectExpr(
        "id",
        "window",
        f"substr(text, window * {WINDOW_CHARS} + 1, {WINDOW_CHARS}) AS letters",
    )


def _build_blocking_keys(texts: DataFrame, reach: int) -> DataFrame:
    # Set the partition count explicitly, or Spark would coalesce these small input partitions.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _split_into_windows(texts, reach)
        .repartition(num_partitions, "id", "window")
        .withColumn("first", F.expr("explode(sequence(1, length(letters) + 1))"))
        .withColumn("shorter", _delete_char_at("letters", "first"))
        .withColumn("second", F.expr("explode(sequence(first, length(shorter) + 1))"))
        .select(
            "id",
            "window",
            F.xxhash64("window", _delete_char_at("shorter", "second")).alias("key"),
        )
    )


def _delete_char_at(text_col: str, position_col: str) -> Column:
    """Delete the character at a 1-based position; a position past the end is a no-op."""
    return F.overlay(text_col, F.lit(""), position_col, 1)
