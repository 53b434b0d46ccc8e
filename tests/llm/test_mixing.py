import math
from collections import Counter
from itertools import accumulate, count, pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from turnout.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from turnout.llm.queries import training_mix

SOURCES = ["hot"] * 9000 + ["rare"] * 1000 + [None] * 1000 + ["unwanted"] * 1000
ROWS = [(doc_id, "ten bytes.", "lo", source) for doc_id, source in enumerate(SOURCES)]
WEIGHTS = {"hot": 2, "rare": 2, None: 1, "absent": 5}


def poisson_pmf(k: int, mean: float) -> float:
    return math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))


def quantile(probability: float, mean: float) -> int:
    cdf_values = accumulate(poisson_pmf(k, mean) for k in count())
    return next(k for k, cdf in enumerate(cdf_values) if cdf >= probability)


def mixed(df, **options) -> list:
    return mix_sources(df, compute_sampling_rates(df, WEIGHTS), **options).collect()


def test_poisson_quantile_matches_reference_for_small_and_large_means(spark):
    cases = list(product((1e-9, 0.2, 0.5, 0.99, 1 - 1e-9), (0.01, 1.0, 7.5, 2000.0)))
    df = spark.createDataFrame([*cases, (0.999, 0.0)], "p double, mean double")
    actual = df.select(poisson_quantile(F.col("p"), F.col("mean"))).collect()
    assert [k for (k,) in actual] == [quantile(*case) for case in cases] + [0]


def test_sampling_rates_scale_sources_to_target_proportions(hostile_spark):
    text_by_source = {"a": "é" * 8, None: "four", "b": None}
    df = documents(
        hostile_spark,
        [(1, text, "lo", source) for source, text in text_by_source.items()],
    )
    rates = {
        row.source: row[1:] for row in compute_sampling_rates(df, epochs=3).collect()
    }
    assert rates == {
        "a": pytest.approx((16, 2 / 3, 2.5)),
        None: pytest.approx((4, 1 / 3, 5)),
        "b": (0, 0, 0),
    }
    assert mix_sources(df, compute_sampling_rates(df, {})).isEmpty()
    with pytest.raises(ValueError):
        compute_sampling_rates(df, {"a": -1})


def test_mix_has_target_weights_poisson_counts_and_random_order(spark):
    rows = mixed(documents(spark, ROWS))
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"hot": 4800, "rare": 4800, None: 2400}, rel=0.06
    )

    copy_counts = Counter(row.doc_id for row in rows)
    expected_keys = {
        (doc_id, copy) for doc_id in copy_counts for copy in range(copy_counts[doc_id])
    }
    assert {(row.doc_id, row.copy) for row in rows} == expected_keys
    histogram = Counter(copy_counts[doc_id] for doc_id in range(9000))
    expected_pmf = [poisson_pmf(k, 4800 / 9000) for k in range(5)]
    assert [histogram[k] / 9000 for k in range(5)] == pytest.approx(
        expected_pmf, abs=0.02
    )

    same_source_pairs = sum(
        left.source == right.source for left, right in pairwise(rows)
    )
    assert same_source_pairs / len(rows) == pytest.approx(
        0.4**2 + 0.4**2 + 0.2**2, abs=0.02
    )
    assert sum(left.doc_id == right.doc_id for left, right in pairwise(rows)) < 15


def test_mix_depends_on_seed_but_not_partitioning(spark):
    df = documents(spark, ROWS[::20])
    assert mixed(df) == mixed(df.repartition(7)) != mixed(df, seed=1)


def test_duplicate_rows_are_sampled_and_shuffled_independently(hostile_spark):
    duplicates = [(None, "ten bytes.", lang, "rare") for lang in ("lo", "ka") * 1500]
    input_df = documents(hostile_spark, ROWS[:3000] + duplicates).coalesce(2)
    rows = mixed(input_df)
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx({"hot": 3000, "rare": 3000}, rel=0.06)
    assert len({row.shuffle_key for row in rows}) == len(rows)
    assert rows == mixed(input_df.repartition(5))


def test_mix_approximately_preserves_row_count_on_sample_data(spark, sample_dir):
    input_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    mixed_df = training_mix(spark, sample_dir)
    assert mixed_df.count() == pytest.approx(input_df.count(), rel=0.1)
    assert mixed_df.select(*input_df.columns).subtract(input_df).isEmpty()
