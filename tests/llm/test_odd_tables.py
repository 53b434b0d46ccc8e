"""Edge cases for all operators: nulls, duplicates, long texts, empty input and column conflicts."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.planning import (
    UNSCALABLE_PLAN_PATTERN,
    get_physical_plan,
    capture_write_plans,
)
from turnout.llm import sharding
from turnout.llm.bpe import Tokenizer, encode_texts
from turnout.llm.fingerprints import BottomK
from turnout.llm.language import fit_language_model, identify_languages
from turnout.llm.main_text import extract_main_text
from turnout.llm.mixing import mix_sources, compute_sampling_rates
from turnout.llm.near_duplicates import near_duplicate_classes
from turnout.llm.quality import judge_quality
from turnout.llm.secret_scans import SecretLedger
from turnout.sources.scratch import create_scratch_dir

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """row key content holder node blob best tokens rate identity repeat serial place n_words
    a.b""".split()


def shard(df: DataFrame) -> DataFrame:
    slotted_df = sharding.with_slots(df)
    return sharding.place(
        slotted_df, sharding.SlotMap.first(sharding.compute_slot_sizes(slotted_df), 3)
    )


def mix(df: DataFrame) -> DataFrame:
    rates_df = compute_sampling_rates(df).withColumn("rate", F.lit(30.0))
    return mix_sources(df, rates_df).where("copy = 0")


def identify(df: DataFrame) -> DataFrame:
    return identify_languages(df, fit_language_model(df, steps=5))


def scan(df: DataFrame) -> DataFrame:
    return SecretLedger(df.sparkSession, create_scratch_dir(df.sparkSession)).scan(df)


# Each entry pairs an operator with one of the columns it adds.
JVM_OPERATORS = {
    "sharding": (shard, "position"),
    "secrets": (scan, "secrets"),
    "quality": (judge_quality, "quality"),
    "mixing": (mix, "copy"),
    "fingerprints": (
        lambda df: df.withColumn("sketch", BottomK().sketch("text")),
        "sketch",
    ),
}
OPERATORS = JVM_OPERATORS | {
    "main text": (lambda df: extract_main_text(df, html="text"), "n_chars"),
    "near duplicates": (near_duplicate_classes, "class_id"),
    "language": (identify, "score"),
    "tokens": (lambda df: encode_texts(df, Tokenizer.from_file()), "token_ids"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(hostile_spark, name):
    operator, output_column = OPERATORS[name]
    extra_columns = {
        column: F.lit("given") for column in [*CONFLICTING_COLUMNS, output_column]
    }
    with capture_write_plans(hostile_spark) as plans:
        result_df = operator(
            documents(hostile_spark, EDGE_CASE_ROWS).withColumns(extra_columns)
        )
    rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter((row.doc_id, row.lang, row.source) for row in rows) == Counter(
        (doc_id, lang, source) for doc_id, _, lang, source in EDGE_CASE_ROWS
    )
    assert all(
        row[output_column] != "given" == row[column]
        for row in rows
        for column in CONFLICTING_COLUMNS
    )

    all_plans = "\n".join([*plans, get_physical_plan(result_df)])
    assert not UNSCALABLE_PLAN_PATTERN.search(all_plans)
    assert bool(re.search("EvalPython|MapIn", all_plans)) == (name not in JVM_OPERATORS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_produces_empty_output(spark, name):
    operator, output_column = OPERATORS[name]
    assert operator(documents(spark, [])).select(output_column).collect() == []
