"""Small test corpora. All texts are synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to na ni mo ra shi".split(),
    "lo": "lor em ip sum dol or sit am et qué".split(),
    "zh": "жи ла по ст ра не ко во да ть".split(),
}


def words(count: int, seed: int, language: str = "lo") -> list[str]:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: int, language: str = "lo") -> str:
    """Generate `count` words as twelve-word sentences, one per line."""
    tokens = words(count, seed, language)
    return "\n".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    )


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from `(doc_id, text[, lang[, source]])` tuples."""
    records = [
        {
            "lang": "lo",
            "source": "web",
            "n_chars": None if row[1] is None else len(row[1]),
        }
        | dict(zip(DOCUMENT_SCHEMA.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows))


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def read_sample_column(sample_dir: str, table: str, column: str) -> list:
    return pq.read_table(os.path.join(sample_dir, f"{table}.parquet"))[
        column
    ].to_pylist()


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def bag(text: str | None) -> Counter:
    """Count the five-word shingles in a text (naive reference implementation)."""
    tokens = (text or "").lower().encode().split()
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


EDGE_CASE_ROWS = [
    (1, generate_text(120, 1), "lo", "web"),
    (1, generate_text(120, 1), "lo", "web"),
    (1, generate_text(90, 2, "ka"), "ka", "books"),
    (None, generate_text(80, 3), "lo", None),
    (None, None, None, None),
    (2, None, "ka", "web"),
    (3, "", "lo", "empty"),
    (4, " \t\n\r ", None, "web"),
    (5, "12345 !!! \0", "lo", "web"),
    (6, generate_text(60_000, 4, "ka"), "ka", "books"),
    (7, "ka" * 50_000, "ka", "books"),
    (-(1 << 63), "😀 " + generate_text(70, 5), None, "web"),
    ((1 << 63) - 1, generate_text(120, 1), "lo", "books"),
]
