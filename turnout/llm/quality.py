"""Text quality scoring with weak supervision.

Each heuristic rule votes good or bad, or abstains. `turnout.llm.label_model` estimates each rule's
accuracy from the whole corpus and converts a document's votes into a probability. Unlike a filter
where all rules must pass, this does not reject a good document over a single outlying metric.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.columns import evaluate_once
from turnout.llm.columns import (
    SHINGLE_WORDS,
    let,
    empty_if_null,
    pack_row,
    unpack_row,
    map_sliding_windows,
    split_words,
)
from turnout.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from turnout.sources.scratch import stage


class QualityRule(NamedTuple):
    """A labeling function on `figure`, a SQL expression over the fields of `compute_text_stats`.

    Votes good at or beyond the `good` threshold and bad strictly beyond the `bad` threshold.
    Abstains if the value is between the two or null.
    """

    name: str
    figure: str
    good: float
    bad: float

    def vote(self) -> Column:
        normalized_metric = (F.expr(self.figure) - self.good) / (self.bad - self.good)
        return (
            F.when(normalized_metric <= 0, GOOD)
            .when(normalized_metric > 1, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("length", "n_words", good=50, bad=10),
    QualityRule(
        "word_length", "abs(try_divide(word_chars, n_words) - 6.5)", good=2.5, bad=3.5
    ),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1),
    QualityRule(
        "letterless_words", "try_divide(n_letterless_words, n_words)", good=0.1, bad=0.3
    ),
    QualityRule(
        "non_letters", "try_divide(n_non_letters, word_chars)", good=0.08, bad=0.2
    ),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", good=0.1, bad=0.3),
    QualityRule("emphasis", "try_divide(n_emphasis_runs, n_words)", good=0.01, bad=0.1),
    QualityRule(
        "unfinished_lines",
        "1 - try_divide(n_finished_lines, n_lines)",
        good=0.2,
        bad=0.7,
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.3
    ),
    QualityRule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", good=0.05, bad=0.2
    ),
    QualityRule(
        "vocabulary", "try_divide(ln(n_distinct_words), ln(n_words))", good=0.8, bad=0.7
    ),
)
# Reject regardless of votes: fewer than 10 words, or more than 20% of words in repeated n-grams.
HARD_REJECT_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Java's `\s` matches exactly the whitespace used to split words.
COUNTED_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
    "n_letterless_words": r"[^\p{L}\s](?<!\S.)[^\p{L}\s]*+(?!\S)",
    "n_emphasis_runs": r"[!?#*$%&]{2,}",
    "n_finished_lines": r"[.!?…。！？\"'”’»)][\s&&[^\n]]*+(?=\n|\z)",
}


def compute_text_stats(text: Column | str) -> Column:
    """Return a struct of counts over the whole text, all 0 if the text is null or empty.

    In addition to `COUNTED_PATTERNS`, the fields are `n_words`, `n_distinct_words`, `word_chars`
    (code points in words), `n_lines` (non-blank lines), `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words covered by any repeated 5-gram).
    """
    text = empty_if_null(text)

    def build_stats(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in COUNTED_PATTERNS.items()
            },
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        F.struct(split_words(text).alias("words"), lines.alias("lines")), build_stats
    )


def fit_label_model(
    documents: DataFrame, text: str = "text", rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies from all documents, for inspection or for scoring other batches."""
    return _fit_from_votes(_with_votes(documents, text, rules), rules)


def judge_quality(
    documents: DataFrame,
    text: str = "text",
    *,
    rules: Sequence[QualityRule] = RULES,
    model: LabelModel | None = None,
    min_quality: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add `measures`, the rules' `votes`, the probability `quality`, `hopeless` and `kept`.

    `hopeless` flags hard rejects, including null and empty texts. A document is kept if it is not
    a hard reject and its quality is at least `min_quality`. If `model` is omitted, one is fitted on
    these documents, duplicates included. That stages the documents, which is much cheaper with
    `keep_text=False`. Returns one row per input row, so empty input gives empty output. Existing
    columns with any of the five names are overwritten.
    """
    votes_df = _with_votes(documents, text, rules)
    if not keep_text:
        votes_df = votes_df.withColumn("row", F.col("row").dropFields(text))
    if model is None:
        votes_df = stage(votes_df)
        model = _fit_from_votes(votes_df, rules)
    quality = model.probability(F.col("votes"))
    return unpack_row(
        votes_df,
        **{name: F.col(name) for name in ("measures", "votes", "hopeless")},
        quality=quality,
        kept=~F.col("hopeless") & (quality >= min_quality),
    )


def _with_votes(
    documents: DataFrame, text: str, rules: Sequence[QualityRule]
) -> DataFrame:
    stats_df = pack_row(
        documents, measures=evaluate_once(compute_text_stats(text))
    ).select("*", "measures.*")
    votes = F.array(*(rule.vote() for rule in rules)).alias("votes")
    return stats_df.select(
        "row", "measures", votes, F.expr(HARD_REJECT_CONDITION).alias("hopeless")
    )


def _fit_from_votes(votes_df: DataFrame, rules: Sequence[QualityRule]) -> LabelModel:
    # Collects at most 3 ** len(rules) rows regardless of corpus size, in practice a few hundred.
    vote_counts = votes_df.groupBy("votes").count().collect()
    return LabelModel.fit(
        {tuple(votes): count for votes, count in sorted(vote_counts)}, len(rules)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. A fast hash check skips the exact count for most texts."""
    hashes = map_sliding_windows(words, SHINGLE_WORDS, F.xxhash64)
    may_repeat = let(
        hashes, lambda values: F.size(F.array_distinct(values)) < F.size(values)
    )
    ngrams = map_sliding_windows(
        words, SHINGLE_WORDS, lambda *window: F.concat_ws(" ", *window)
    )
    indexed_ngrams = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("phrase"), i.alias("start"))
    )
    starts = let(F.sort_array(indexed_ngrams), _find_repeat_starts)
    return F.when(may_repeat, let(starts, _count_covered_words)).otherwise(0)


def _find_repeat_starts(sorted_ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        return ngram["phrase"].isin(
            *(F.get(sorted_ngrams, i + offset)["phrase"] for offset in (-1, 1))
        )

    return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    # Count each n-gram's words up to the next start. `least` ignores the null after the last one.
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(SHINGLE_WORDS)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
