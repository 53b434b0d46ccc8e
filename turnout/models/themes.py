"""Classify free-text promotion titles into themes.

Word-label associations are learned from the manually entered short labels: "figurine" nearly always
occurs with one label, "evening" with many. Each predictive word in a title votes for its label.
Titles with no predictive word are grouped by their most widely shared keyword. The method only
aggregates counts over distinct titles, with no pairwise comparisons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.analytics.promotions import promotion_lift
from turnout.functions.games import normalize_label
from turnout.operators.dedup import dedup_first
from turnout.operators.joins import join_null_safe
from turnout.sources.scratch import stage

WORD_PATTERN = r"[\p{L}\p{M}]{2,}"
# Function words and time-of-day words that carry no information about the theme.
STOP_WORDS = "a after afternoon an and at by day evening for from in night of on or the to with".split()
# Minimum share of a word's labelled occurrences that a label needs to receive the word's vote.
MIN_WORD_CONFIDENCE = 0.5


def classify_title_themes(promotions: DataFrame) -> DataFrame:
    """Return each distinct title with its `theme`, `basis` and `confidence` (at most 1).

    The basis is `similar_titles` if the theme was learned from labelled promotions. Otherwise it is
    `keyword`, and the confidence is null.
    """
    words = F.regexp_extract_all(F.lower("event"), F.lit(WORD_PATTERN), 0)
    title_words = stage(
        promotions.dropna(subset="event")
        .groupBy("event", normalize_label("short_desc").alias("label"))
        .count()
        .withColumn("word", F.explode_outer(F.array_except(words, F.lit(STOP_WORDS))))
    )
    vocabulary = _build_vocabulary(title_words)
    is_predictive = f"confidence >= {MIN_WORD_CONFIDENCE}"
    candidates = (
        join_null_safe(
            title_words.select("event", "word").distinct(), vocabulary, ["word"], "left"
        )
        .groupBy(
            "event",
            F.coalesce(
                F.expr(f"if({is_predictive}, label, word)"), normalize_label("event")
            ).alias("theme"),
        )
        .agg(
            # The exponent lets one high-confidence word outweigh several low-confidence words.
            F.expr(
                f"bround(sum(if({is_predictive}, pow(confidence, 4), 0)), 9) AS votes"
            ),
            F.expr(f"max(if({is_predictive}, confidence, NULL)) AS confidence"),
            F.expr("max(if(label IS NULL, titles, 0)) AS shared_by"),
        )
    )
    top_themes = dedup_first(
        candidates, ["event"], [F.desc("votes"), F.desc("shared_by"), "theme"]
    )
    return top_themes.dropna(subset="theme").selectExpr(
        "event",
        "theme",
        "if(votes > 0, 'similar_titles', 'keyword') AS basis",
        "confidence",
    )


def group_promotion_themes(promotions: DataFrame) -> DataFrame:
    """Assign each promotion a `theme` from its short label (basis `label`), else from its title."""
    manual_label = normalize_label("short_desc")
    return join_null_safe(
        promotions, classify_title_themes(promotions), ["event"], "left"
    ).withColumns(
        {
            "theme": F.coalesce(manual_label, "theme"),
            "basis": F.nvl2(manual_label, F.lit("label"), "basis"),
            "confidence": F.nvl2(manual_label, F.lit(1.0), "confidence"),
        }
    )


def compute_theme_lift(promotions: DataFrame, games: DataFrame) -> DataFrame:
    """Compute `promotion_lift` by theme, pooling one-off titles with similar promotions."""
    relabelled = group_promotion_themes(promotions).withColumn(
        "short_desc", F.col("theme")
    )
    return promotion_lift(stage(relabelled), games).withColumnRenamed("label", "theme")


def _build_vocabulary(title_words: DataFrame) -> DataFrame:
    """Return each word's title count (`titles`), top `label` and `confidence` in that label."""
    # Weight each title by its log promotion count so that one frequent title cannot dominate a word.
    label_weights = (
        title_words.dropna(subset="word")
        .groupBy("word", "label")
        .agg(
            F.count("*").alias("titles"),
            F.expr("sum(if(label IS NULL, NULL, floor(log2(2 * count)))) AS weight"),
        )
    )
    return label_weights.groupBy("word").agg(
        F.sum("titles").alias("titles"),
        F.expr("max_by(label, (weight, label)) AS label"),
        F.expr("max(weight) / (sum(weight) + 1) AS confidence"),
    )
