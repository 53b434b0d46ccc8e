import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_table,
    documents,
    generate_text,
)
from tests.stopping import Stopped, fail_before_commit
from turnout.sources.scratch import stage

# The password is a dummy test value.
TEXT_WITH_SECRET = (
    generate_text(80, 50) + ' password = "made-up-value" ' + generate_text(20, 51)
)
ROWS = [
    *(
        (100 + seed, generate_text(100, seed, "ka"), "ka", "books")
        for seed in range(10, 30)
    ),
    *((200 + seed, generate_text(100, seed), "lo", "web") for seed in range(10, 50)),
    (300, generate_text(100, 10) + " And a little more."),
    (301, TEXT_WITH_SECRET),
    *EDGE_CASE_ROWS[:9],
]


def test_each_stage_processes_full_output_of_previous_stage(spark, tokenizer):
    extra_columns = {
        name: F.lit("given") for name in ("row", "secrets", "score", "copy", "class_id")
    }
    df = input_df = documents(spark, ROWS).withColumns(extra_columns)
    stage_outputs = []
    for _, transform in STAGES:
        assert df.dtypes == input_df.dtypes
        df = stage(transform(spark, df, "unused"))
        stage_outputs.append(df.collect())
        assert all(
            row[name] == "given" for row in stage_outputs[-1] for name in extra_columns
        )
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    assert len(filtered) == len(ROWS) - 5
    assert len(deduplicated) == len(filtered) - 2 and 300 not in {
        row.doc_id for row in deduplicated
    }
    (changed_row,) = set(redacted) - set(deduplicated)
    assert len(redacted) == len(deduplicated) and changed_row.n_chars == len(
        changed_row.text
    )
    assert changed_row.text == TEXT_WITH_SECRET.replace("made-up-value", "[SECRET]")
    assert set(mixed) < set(redacted) and len(set(mixed)) < len(mixed)
    decoded = tokenizer.decode(pa.array([row.token_ids for row in encoded])).to_pylist()
    assert sorted(decoded) == sorted(row.text.encode() for row in mixed)
    digests = [hashlib.sha256(text).hexdigest() for text in decoded]
    assert [row.decoded_sha256 for row in encoded] == digests


def test_pipeline_handles_empty_corpus_and_resumes_after_failure(spark, tmp_path):
    pq.write_table(make_document_table([]), tmp_path / "documents.parquet")
    paths = str(tmp_path), str(tmp_path / "output")
    with fail_before_commit("source_mix"), pytest.raises(Stopped):
        run(spark, *paths)
    assert run(spark, *paths).select("doc_id", "token_ids").collect() == []
    attempts = [len(list((tmp_path / "output" / name).iterdir())) for name, _ in STAGES]
    assert attempts == [1, 1, 1, 2, 1]
