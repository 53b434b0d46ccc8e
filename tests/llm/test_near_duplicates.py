import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    bag,
    collect_by_doc_id,
    documents,
    numbered,
    generate_text,
    read_sample_column,
    weighted_jaccard,
    words,
)
from turnout.llm import near_duplicates
from turnout.llm.bag_minhash import Bags
from turnout.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from turnout.llm.queries import duplicate_classes


def cluster_by_brute_force(texts: list[str | None]) -> list[int]:
    bags = list(map(bag, texts))
    inverted_index = defaultdict(list)
    for doc_id, shingles in enumerate(bags):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    groups = set(map(tuple, inverted_index.values()))
    class_ids = list(range(len(texts)))
    for left, right in {pair for group in groups for pair in combinations(group, 2)}:
        min_id, max_id = sorted((class_ids[left], class_ids[right]))
        if min_id != max_id and weighted_jaccard(bags[left], bags[right]) >= 0.8:
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def apply_random_edits(original_words: list[str], num_edits: int, seed: int) -> str:
    edited_words = original_words.copy()
    for i in random.Random(seed).sample(range(len(original_words)), num_edits):
        edited_words[i] = f"edit{seed}x{i}"
    return " ".join(edited_words)


@pytest.fixture
def checked_pairs(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs sent to exact verification in each pass."""
    counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    return counts


@pytest.mark.parametrize(
    "one, other",
    [
        ({"a": 1}, {"a": 3}),
        ({"a": 5, "b": 7}, {"a": 6, "b": 2, "c": 1}),
        ({"a": 1000, "b": 1}, {"a": 700, "b": 90}),
        (
            dict.fromkeys(map(str, range(900)), 1),
            dict.fromkeys(map(str, range(300, 1000)), 2),
        ),
        ({"a": 4}, {"b": 4}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    texts = pa.array(" ".join(Counter(weights).elements()) for weights in (one, other))
    left_signature, right_signature = Bags.of_texts(texts, 1).signatures(20_000)
    expected = weighted_jaccard(Counter(one), Counter(other))
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.012
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(
        ["", "one two", generate_text(3000, 1), "again " * 500, generate_text(40, 2)]
    )
    batch_signatures = Bags.of_texts(texts, 5).signatures(240)
    for i, signature in enumerate(batch_signatures):
        assert (Bags.of_texts(texts[i : i + 1], 5).signatures(240) == signature).all()


def test_duplicate_classes_match_brute_force(hostile_spark):
    base_words = words(200, 1)
    chain_words = words(900, 2)
    phrase = " ".join(words(10, 3)) + " "
    texts = [
        *(apply_random_edits(base_words, 2 + seed % 5, seed) for seed in range(40)),
        # A transitive chain: only adjacent texts meet the similarity threshold.
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 400, 20)),
        # Pairs sharing 80 and 79 of 100 shingles: at and just below the threshold.
        *(
            " ".join(words(size, seed))
            for seed, prefix_size in ((4, 84), (5, 83))
            for size in (104, prefix_size)
        ),
        # The same set of shingles, but with different frequencies.
        *(phrase * repetitions for repetitions in (10, 11, 30)),
        *(None, "", " \n", "two words", "Two\tWORDS", "two words more", "two words"),
    ]
    class_ids = collect_by_doc_id(
        near_duplicate_classes(numbered(hostile_spark, texts)), "class_id"
    )
    assert class_ids == cluster_by_brute_force(texts)
    assert class_ids[40:] == [40] * 20 + [
        60,
        60,
        62,
        63,
        64,
        64,
        66,
        67,
        67,
        67,
        70,
        70,
        72,
        70,
    ]


def test_finds_duplicates_that_do_not_match_bucket_representative(spark, checked_pairs):
    class SingleBucketConfig(SimilarityConfig):
        def sign(self, texts):
            sizes = SimilarityConfig.sign(self, texts).field("size")
            return pa.StructArray.from_arrays(
                [sizes, [[0]] * len(texts)], ["size", "buckets"]
            )

    texts = [
        apply_random_edits(words(100 + seed % 7, seed % 20), seed % 4, seed)
        for seed in range(120)
    ]
    classes_df = near_duplicate_classes(numbered(spark, texts), SingleBucketConfig())
    assert collect_by_doc_id(classes_df, "class_id") == cluster_by_brute_force(texts)
    assert 0 < checked_pairs[1] < 3 * len(texts)


def test_large_groups_and_shared_passages_avoid_all_pairs_comparison(
    spark, checked_pairs
):
    original, passage = words(200, 1), words(100, 2)
    # Each edited copy matches only the original. Texts sharing the passage do not match each other.
    copies = [apply_random_edits(original, 4, seed) for seed in range(600)] + [
        " ".join(original)
    ] * 600
    overlapping_texts = [
        " ".join(passage + [f"own{seed}x{i}" for i in range(15)]) for seed in range(600)
    ]
    class_ids = collect_by_doc_id(
        near_duplicate_classes(numbered(spark, copies + overlapping_texts)), "class_id"
    )
    assert class_ids == [0] * 1200 + list(range(1200, 1800))
    assert sum(checked_pairs) < 10 * 1200


def test_deduplication_keeps_one_row_per_class(spark):
    text_a, text_b, text_c = (" ".join(words(100, seed)) for seed in range(3))
    rows = [
        *[(7, text_a), (5, text_a + " more"), (5, text_a + " more"), (None, text_a)],
        *[(5, text_b, "lo", "b"), (5, text_b, "lo", "a")],
        *[(None, text_c), (None, text_c)],
        *[(9, None), (8, "")],
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "text", "source"
    )
    expected = [
        (5, text_a + " more", "web"),
        (5, text_b, "a"),
        (None, text_c, "web"),
        (8, "", "web"),
    ]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(expected)


def test_duplicate_classes_match_brute_force_on_sample_data(spark, sample_dir):
    expected = cluster_by_brute_force(
        read_sample_column(sample_dir, "documents", "text")
    )
    assert (
        collect_by_doc_id(duplicate_classes(spark, sample_dir), "class_id") == expected
    )
