from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from turnout.llm.fingerprints import BottomK, from_fingerprint, to_fingerprint

BOTTOM_K = BottomK()


def make_shingle_text(start: int, end: int) -> str:
    """Build a text with one distinct shingle per integer in `range(start, end)`."""
    return " ".join(f"w{i}" for i in range(start, end + 4))


def collect_estimates(spark, pairs: list[tuple]) -> list[tuple]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    left, right = F.col("one"), F.col("other")
    sketches_df = pairs_df.withColumns(
        {name: BOTTOM_K.sketch(name) for name in pairs_df.columns}
    )
    estimates_df = sketches_df.select(
        BOTTOM_K.resemblance(left, right),
        BOTTOM_K.containment(left, right),
        BOTTOM_K.distinct_shingles(left),
    )
    return estimates_df.collect()


def test_estimates_for_short_texts_are_exact(spark):
    expected = {
        (make_shingle_text(0, 80), make_shingle_text(60, 180)): (20 / 180, 20 / 80, 80),
        ("a b c d e " * 50, "a\tb\nc  d e"): (1 / 5, 1 / 5, 5),
        ("two words", "two words"): (1, 1, 1),
        ("two words", "twow ords"): (0, 0, 1),
        (None, " \n"): (1, 1, 0),
        ("", "word"): (0, 1, 0),
        ("word", None): (0, 0, 1),
        ("word", make_shingle_text(0, 200_000)): (0, None, 1),
    }
    assert collect_estimates(spark, list(expected)) == list(expected.values())


def test_estimates_for_long_texts_are_within_tolerance_and_unbiased(spark):
    starts = range(0, 1_000_000, 10_000)
    pairs = [
        (make_shingle_text(i, i + 2000), make_shingle_text(i + 500, i + 5000))
        for i in starts
    ]
    for estimates, expected in zip(
        zip(*collect_estimates(spark, pairs)), (0.3, 0.75, 2000)
    ):
        assert mean(estimates) == pytest.approx(expected, rel=0.04)
        assert estimates == pytest.approx([expected] * len(pairs), rel=0.45)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(hostile_spark):
    chunks = [(1, make_shingle_text(i, i + 100)) for i in range(0, 3000, 100)]
    chunks += [
        (1, None),
        (None, make_shingle_text(0, 3)),
        (None, make_shingle_text(0, 3)),
        (2, ""),
    ]
    full_texts = [
        (1, make_shingle_text(0, 3000)),
        (None, make_shingle_text(0, 3)),
        (2, ""),
    ]
    chunk_sketches_df, full_sketches_df = (
        documents(hostile_spark, rows).select(
            "doc_id", BOTTOM_K.sketch("text").alias("hash")
        )
        for rows in (chunks, full_texts)
    )
    expected = dict(full_sketches_df.collect())
    assert (
        dict(BOTTOM_K.merge_groups(chunk_sketches_df, ["doc_id"], "hash").collect())
        == expected
    )
    partial_sketches = (
        BOTTOM_K.sketch(F.lit(make_shingle_text(*bounds)))
        for bounds in ((0, 900), (900, 3000))
    )
    assert hostile_spark.range(1).select(BOTTOM_K.merge(*partial_sketches)).first() == (
        expected[1],
    )


def test_fingerprint_round_trip_preserves_sketch(spark):
    docs = documents(spark, [(1, make_shingle_text(0, 900)), (2, "short"), (3, None)])
    sketch = BOTTOM_K.sketch("text")
    rows = docs.select(sketch, from_fingerprint(to_fingerprint(sketch))).collect()
    assert [len(original) for original, decoded in rows if original == decoded] == [
        128,
        1,
        0,
    ]
