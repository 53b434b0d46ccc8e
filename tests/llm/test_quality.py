import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    numbered,
    generate_text,
    read_sample_column,
    words,
)
from turnout.llm.label_model import ABSTAIN, BAD, GOOD, RuleAccuracy, LabelModel
from turnout.llm.quality import fit_label_model, judge_quality, compute_text_stats
from turnout.llm.queries import document_quality

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXTS = [generate_text(30 + 10 * seed, seed) for seed in range(60)]
# Synthetic texts, deliberately corrupted for the tests.
LOW_QUALITY_TEXTS = [
    separator.join(words(100, seed))
    for seed in range(4)
    for separator in ("### ", " | ", "$$$ ")
]


def counts_by_brute_force(text: str | None) -> tuple[int, ...]:
    text = text or ""
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_stats_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "a\n", "\n", "\r\n", "é😀\xa0", "#|", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=size % 60)) for size in range(300)]
    texts += [row[1] for row in EDGE_CASE_ROWS] + [
        "a " * 5,
        "a " * 6,
        "again " * 100_000,
    ]
    actual = collect_by_doc_id(
        numbered(spark, texts).select("doc_id", compute_text_stats("text").alias("it")),
        "it",
    )
    expected = list(map(counts_by_brute_force, texts))
    assert [
        tuple(stats[name] for name in COUNT_COLUMNS) for stats in actual
    ] == expected


def test_text_stats_count_lines_and_character_classes(spark):
    text = 'Él SAID: "no!!" \n\n42 -- x1 😀\nEnd.'
    (stats,) = numbered(spark, [text]).select(compute_text_stats("text")).first()
    assert (stats.n_lines, stats.n_finished_lines, stats.n_emphasis_runs) == (3, 2, 1)
    assert (stats.n_capitals, stats.n_non_letters, stats.n_letterless_words) == (
        6,
        12,
        3,
    )


def test_label_model_recovers_rule_accuracies_from_votes_alone():
    true_accuracies = [
        RuleAccuracy(0.99, 0.5),
        RuleAccuracy(0.9, 0.9),
        RuleAccuracy(0.7, 0.8),
        RuleAccuracy(0.95, 0.7),
    ]
    rng = random.Random(1)

    def simulate_votes(label: int) -> tuple[int, ...]:
        votes = (
            label if rng.random() < accuracy[label == BAD] else -label
            for accuracy in true_accuracies
        )
        return tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)

    labels = rng.choices([GOOD, BAD], [0.7, 0.3], k=50_000)
    model = LabelModel.fit(Counter(map(simulate_votes, labels)), len(true_accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracies) == [
        pytest.approx(accuracy, abs=0.03) for accuracy in true_accuracies
    ]


def test_label_model_tolerates_one_noisy_rule_on_large_clean_corpus():
    all_good_votes = (GOOD,) * 11
    noisy_votes = (BAD,) + (GOOD,) * 10
    model = LabelModel.fit({all_good_votes: 9 * 10**9, noisy_votes: 10**9}, 11)
    assert model.log_odds(noisy_votes) > 1


def test_rejects_low_quality_texts_but_tolerates_one_bad_vote(spark):
    unpunctuated = [generate_text(200, seed).replace(".", "") for seed in range(5)]
    scored_df = judge_quality(
        numbered(
            spark, [*unpunctuated, *CLEAN_TEXTS, *LOW_QUALITY_TEXTS, None, "Too short."]
        )
    )
    assert BAD in collect_by_doc_id(scored_df, "votes")[0]
    assert collect_by_doc_id(scored_df, "kept") == [True] * 65 + [False] * 14


def test_keeps_all_documents_in_clean_corpus(hostile_spark):
    assert all(
        collect_by_doc_id(judge_quality(numbered(hostile_spark, CLEAN_TEXTS)), "kept")
    )
    assert all(
        collect_by_doc_id(
            judge_quality(numbered(hostile_spark, CLEAN_TEXTS[:1])), "kept"
        )
    )


def test_fitted_model_scores_another_batch(spark):
    model = fit_label_model(numbered(spark, CLEAN_TEXTS + LOW_QUALITY_TEXTS))
    scored_df = judge_quality(
        numbered(spark, [LOW_QUALITY_TEXTS[0], CLEAN_TEXTS[9]]), model=model
    )
    assert collect_by_doc_id(scored_df, "quality") == pytest.approx([0, 1], abs=0.02)


def test_predictions_match_held_out_labels_on_sample_data(spark, sample_dir):
    rows = sorted(document_quality(spark, sample_dir).collect())
    texts = read_sample_column(sample_dir, "documents", "text")
    assert [row[1:6] for row in rows] == list(map(counts_by_brute_force, texts))
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = zip(
        *(
            read_sample_column(sample_dir, "labels", name)
            for name in ("doc_id", "quality")
        )
    )
    matches = [
        rows[doc_id].kept == label
        for doc_id, label in labels
        if not rows[doc_id].base_failed
    ]
    assert sum(matches) / len(matches) > 0.98
