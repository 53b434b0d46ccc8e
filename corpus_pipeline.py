"""From raw documents to a shuffled, tokenised training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage takes the session, the previous stage's output and the data directory. Its output is
written to Parquet before the next stage starts, so losing an executor recomputes at most part of
one stage. Every stage except the last preserves its input columns. Empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.bpe import Tokenizer, encode_texts
from turnout.llm.columns import pack_row, unpack_row
from turnout.llm.language import fit_language_model, filter_by_language
from turnout.llm.mixing import mix_sources, compute_sampling_rates
from turnout.llm.near_duplicates import drop_near_duplicates
from turnout.llm.secret_scans import SecretLedger, redact_secrets
from turnout.llm.tables import read_documents
from turnout.session import build_session
from turnout.sources.scratch import create_scratch_dir, short_lived_stages
from turnout.sources.versions import REPLACE, VersionedDirectory


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in a language learned from the labelled documents.

    Null texts and texts without letters are dropped. The filter ignores a document's own label,
    but if no document is labelled, the model has no languages and every document is dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id per group (nulls last)."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars`. Documents without credentials are unchanged."""
    packed = pack_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    scanned = SecretLedger(spark, create_scratch_dir(spark)).scan(packed)
    redacted = scanned.withColumn(
        "text", redact_secrets(F.col("text"), F.col("secrets"))
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_row(redacted, text=F.col("text"), n_chars=n_chars)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents so that each source is weighted by the square root of its byte count.

    Null counts as a source. Upsampled copies keep the original id. The result is shuffled.
    """
    packed = pack_row(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    return unpack_row(mix_sources(packed, compute_sampling_rates(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, token count and checksums."""
    return encode_texts(docs, Tokenizer.from_file()).drop("text", "token_starts")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_target_weights),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data directory and return the final stage's output.

    Each stage writes to `output_dir/<stage name>`, using a scratch directory by default. Stages
    that have already completed there are skipped.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = output_dir or create_scratch_dir(spark)
    for name, transform in STAGES:
        stage_dir = VersionedDirectory(spark, f"{output_dir}/{name}")
        if not stage_dir.current():
            with short_lived_stages():
                stage_dir.write(REPLACE, transform(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(*stage_dir.current_paths())
    return docs


def main() -> None:
    """Run the pipeline and print the output directory of the tokenised mix."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="a folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a folder for the stages' results; reuse it to resume"
    )
    args, spark = parser.parse_args(), build_session()
    run(spark, args.data, args.output)
    print(*VersionedDirectory(spark, f"{args.output}/{STAGES[-1][0]}").current_paths())


if __name__ == "__main__":
    main()
