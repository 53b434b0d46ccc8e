"""CLI with one subcommand per corpus operator. See `python -m turnout.llm --help`.

Each command reads Parquet files or archives and writes to a directory that must not already exist.
"""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from turnout.errors import FaultyInput
from turnout.llm import sharding
from turnout.llm.arc_to_warc import convert_archives
from turnout.llm.bpe import Tokenizer, decode_tokens, encode_texts
from turnout.llm.fingerprints import BottomK, to_fingerprint
from turnout.llm.language import fit_language_model, identify_languages
from turnout.llm.main_text import extract_main_text
from turnout.llm.mixing import mix_sources, compute_sampling_rates
from turnout.llm.near_duplicates import drop_near_duplicates
from turnout.llm.quality import judge_quality
from turnout.llm.secret_scans import SecretLedger
from turnout.session import build_session

Options = argparse.Namespace


def source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


ARGUMENTS = {
    "input": {"help": "the file or folder to read"},
    "output": {"help": "the new folder to write"},
    "--shards": {"type": int, "required": True, "help": "how many shards to make"},
    "--maps": {
        "required": True,
        "help": "the folder that keeps the slot map between runs",
    },
    "--strict": {"action": "store_true", "help": "stop on any damage, before writing"},
    "--labelled": {"help": "documents with `lang` to learn from; by default the input"},
    "--ledger": {
        "required": True,
        "help": "the folder that remembers what has been scanned",
    },
    "--keys": {
        "nargs": "+",
        "default": ["doc_id"],
        "help": "the columns that name a version",
    },
    "--ranks": {"help": "a file of token ranks; by default that in $TOKENIZER_DIR"},
    "--weights": {
        "nargs": "+",
        "type": source_weight,
        "help": "targets, like web=3 books=2",
    },
    "--epochs": {
        "type": float,
        "default": 1.0,
        "help": "the size of the mix over the input's",
    },
    "--seed": {"type": int, "default": 0, "help": "another seed gives another mix"},
}


def extract(spark: SparkSession, options: Options) -> None:
    """Replace each page's HTML with its extracted main text."""
    extract_main_text(spark.read.parquet(options.input)).drop("html").write.parquet(
        options.output
    )


def dedup(spark: SparkSession, options: Options) -> None:
    """Keep one document from each cluster of exact or near duplicates."""
    drop_near_duplicates(spark.read.parquet(options.input)).write.parquet(
        options.output
    )


def shard(spark: SparkSession, options: Options) -> None:
    """Write shards balanced by byte size, with minimal changes to the stored slot map."""
    slotted = sharding.with_slots(spark.read.parquet(options.input))
    store = sharding.SlotMapStore(spark, options.maps)
    slot_map = store.rebalance(sharding.compute_slot_sizes(slotted), options.shards)
    sharding.write_shards(sharding.place(slotted, slot_map), options.output)


def convert(spark: SparkSession, options: Options) -> None:
    """Convert ARC archives to WARC and print fault counts by type."""
    faults = convert_archives(
        spark, options.input, options.output, strict=options.strict
    )
    faults.groupBy("fault").count().show()


def languages(spark: SparkSession, options: Options) -> None:
    """Add each document's predicted language and its probability."""
    model = fit_language_model(spark.read.parquet(options.labelled or options.input))
    identify_languages(spark.read.parquet(options.input), model).write.parquet(
        options.output
    )


def secrets(spark: SparkSession, options: Options) -> None:
    """List the type and location of every secret, scanning only content not yet in the ledger."""
    scanned = SecretLedger(spark, options.ledger).scan(
        spark.read.parquet(options.input), options.keys
    )
    scanned.select(*options.keys, F.inline("secrets")).write.parquet(options.output)


def encode(spark: SparkSession, options: Options) -> None:
    """Replace each text with its token ids, offsets and checksums."""
    encoded = encode_texts(
        spark.read.parquet(options.input), Tokenizer.from_file(options.ranks)
    )
    encoded.drop("text").write.parquet(options.output)


def decode(spark: SparkSession, options: Options) -> None:
    """Replace token ids with their decoded bytes."""
    decoded = decode_tokens(
        spark.read.parquet(options.input), Tokenizer.from_file(options.ranks)
    )
    decoded.drop("token_ids").write.parquet(options.output)


def quality(spark: SparkSession, options: Options) -> None:
    """Add each document's probability of being high quality, and a flag for whether to keep it."""
    judge_quality(spark.read.parquet(options.input)).write.parquet(options.output)


def mix(spark: SparkSession, options: Options) -> None:
    """Resample sources to target weights, by default the square roots of their byte sizes."""
    documents = spark.read.parquet(options.input)
    weights = options.weights and dict(options.weights)
    rates = compute_sampling_rates(documents, weights, epochs=options.epochs)
    mix_sources(documents, rates, seed=options.seed).write.parquet(options.output)


def fingerprint(spark: SparkSession, options: Options) -> None:
    """Replace each text with its bottom-k fingerprint."""
    documents = spark.read.parquet(options.input)
    fingerprinted = documents.withColumn(
        "fingerprint", to_fingerprint(BottomK().sketch("text"))
    )
    fingerprinted.drop("text").write.parquet(options.output)


COMMANDS: dict[Callable[[SparkSession, Options], None], tuple[str, ...]] = {
    extract: (),
    dedup: (),
    shard: ("--shards", "--maps"),
    convert: ("--strict",),
    languages: ("--labelled",),
    secrets: ("--ledger", "--keys"),
    encode: ("--ranks",),
    decode: ("--ranks",),
    quality: (),
    mix: ("--weights", "--epochs", "--seed"),
    fingerprint: (),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (FaultyInput, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="turnout.llm")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in ("input", "output", *arguments):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser
