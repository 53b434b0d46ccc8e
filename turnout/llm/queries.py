"""Queries that apply the corpus operators to a data directory's tables with standard parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import sharding
from turnout.llm.bpe import Tokenizer, encode_texts
from turnout.llm.language import fit_language_model, identify_languages
from turnout.llm.main_text import extract_main_text
from turnout.llm.mixing import mix_sources, compute_sampling_rates
from turnout.llm.near_duplicates import near_duplicate_classes
from turnout.llm.quality import judge_quality
from turnout.llm.secret_scans import FORMAT_RULES, GENERIC_RULES, SecretLedger
from turnout.llm.tables import read_documents, read_pages
from turnout.sources.scratch import create_scratch_dir, stage

NUM_SHARDS = 40


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        read_pages(spark, data_dir).select("page_id", "url", "html")
    )
    return pages.select("page_id", "url", "text", "n_chars")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest ID in its class of exact and near duplicates."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return near_duplicate_classes(documents).select("doc_id", "class_id")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 byte-balanced shards; `slot` is its position in the shard.

    `grown_shard` is null because a document's placement after adding a shard depends on the shard
    sizes at that time, not on its key.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    slotted = stage(sharding.with_slots(documents).drop("text"))
    map_store = sharding.SlotMapStore(spark, create_scratch_dir(spark))
    slot_map = map_store.rebalance(sharding.compute_slot_sizes(slotted), NUM_SHARDS)
    return sharding.place(slotted, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split.

    Documents with a null ID are never held out.
    """
    held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2))
    documents = read_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = fit_language_model(documents.where("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of generic ones.

    Generic spans cover the whole match, so the span of an assignment starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_span(secret: Column) -> Column:
        return F.concat_ws(":", secret["kind"], secret["start"], secret["end"])

    def format_spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, format_span), ",")

    documents = read_documents(spark, data_dir).select("doc_id", "text")
    rules = [
        *(rule._replace(whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    ]
    scanned = SecretLedger(spark, create_scratch_dir(spark), rules).scan(documents)
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token IDs and decoded text."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    encoded = encode_texts(documents, Tokenizer.from_file())
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, quality probability and filter result."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    stat_names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge_quality(documents, keep_text=False).select(
        "doc_id",
        *(f"measures.{name}" for name in stat_names),
        F.col("hopeless").alias("base_failed"),
        "kept",
        "quality",
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size in bytes."""
    documents = read_documents(spark, data_dir)
    return mix_sources(documents, compute_sampling_rates(documents))
