"""Language identification with a byte-level recurrent network.

Each text is split into consecutive windows. A bidirectional network predicts language probabilities
for every byte, and these are averaged over the full text. Fixed-length windows allow thousands of
sequences to be batched into one matrix multiplication, regardless of text length.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm import gru
from turnout.llm.batches import (
    expand_run_lengths,
    flatten_bytes,
    map_texts,
    make_struct_array,
)
from turnout.llm.columns import index_range, pack_row, deterministic_uniform, unpack_row

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BYTES = 64
INFERENCE_BATCH_SIZE = 512
TRAIN_BATCH_SIZE = 96
LEARNING_RATE = 0.03


class LanguageModel(NamedTuple):
    """A trained network and the language for each of its label indices."""

    languages: Sequence[str]
    network: gru.Network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the per-language probabilities of each text, averaged over its bytes."""
        data, offsets = flatten_bytes(texts)
        lengths = np.diff(offsets)
        text_indices, window_indices = expand_run_lengths(-(-lengths // WINDOW_BYTES))
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
            starts = offsets[text_indices[batch]] + window_indices[batch] * WINDOW_BYTES
            token_ids = _extract_windows(data, starts, offsets[text_indices[batch] + 1])
            np.add.at(
                sums,
                text_indices[batch],
                gru.predict_label_probabilities(self.network, token_ids).sum(axis=0).T,
            )
        return np.minimum(sums / np.maximum(lengths, 1)[:, None], 1)


def fit_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    *,
    sample_windows: int = 20_000,
    units: int = 16,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on at most `sample_windows` distinct windows.

    Windows are sampled by hash from anywhere in the texts, so the model depends only on the texts
    and labels, not on row order. Each language is sampled in proportion to the square root of its
    byte count, which boosts low-resource languages without letting a noisy label compete with the
    correct one. Rows with a null label or no letters are ignored. If no rows remain, the model has
    no languages.
    """
    sample = _sample_training_windows(
        labelled, text_col, label_col, sample_windows, seed
    ).toArrow()
    languages, labels = np.unique(
        np.array(sample["lang"], dtype=object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = gru.Network.untrained(len(languages), units, rng)
    if len(labels):
        data, offsets = flatten_bytes(sample["window"].combine_chunks())
        batches = _iter_training_batches(
            _extract_windows(data, offsets[:-1], offsets[1:]), labels, rng
        )
        network = gru.train(network, batches, steps, LEARNING_RATE)
    return LanguageModel(tuple(languages), network)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full text, and its probability `score`.

    Ties resolve to the first language in sorted order. The result is `und` with a score of 0 if the
    text is null or has no letters, or if the model has no languages. Each input row produces one
    output row regardless of text length. Existing `lang_pred` and `score` columns are overwritten.
    """
    packed = _with_prediction(documents, model, text_col)
    return unpack_row(
        packed, lang_pred=F.col("best.language"), score=F.col("best.score")
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    *,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents predicted as a `wanted` language (default: any) with at least `min_score`."""
    is_wanted = F.col("best.language").isin(
        list(model.languages if wanted is None else wanted)
    )
    is_confident = (F.col("best.language") != UNDETERMINED) & (
        F.col("best.score") >= min_score
    )
    return unpack_row(
        _with_prediction(documents, model, text_col).where(is_wanted & is_confident)
    )


def _with_prediction(
    documents: DataFrame, model: LanguageModel, text_col: str
) -> DataFrame:
    prediction = map_texts(
        partial(_predict, model), text_col, "language string, score double"
    )
    return pack_row(documents, best=prediction)


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    scores = np.zeros((len(texts), 1 + len(model.languages)))
    if model.languages:
        has_letters = np.array(pc.match_substring_regex(texts, LETTER_PATTERN))
        scores[has_letters, 1:] = model.probabilities(texts.filter(has_letters))
    languages = pa.array([UNDETERMINED, *model.languages])
    return make_struct_array(
        language=languages.take(scores.argmax(axis=1)), score=scores.max(axis=1)
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    indices = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        indices < text_ends, data.take(indices, mode="clip"), np.intp(gru.PADDING_ID)
    )


def _iter_training_batches(
    token_ids: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random batches, truncating about one window in four to train on short texts too."""
    while True:
        batch_indices = rng.integers(len(labels), size=TRAIN_BATCH_SIZE)
        lengths = rng.integers(1, 4 * WINDOW_BYTES, size=TRAIN_BATCH_SIZE)
        valid_mask = np.arange(WINDOW_BYTES)[:, None] < lengths
        yield np.where(valid_mask, token_ids[:, batch_indices], gru.PADDING_ID), labels[
            batch_indices
        ]


def _sample_training_windows(
    labelled: DataFrame, text_col: str, label_col: str, sample_size: int, seed: int
) -> DataFrame:
    texts = labelled.where(
        F.isnotnull(label_col) & F.col(text_col).rlike(LETTER_PATTERN)
    ).select(
        F.col(label_col).cast("string").alias("lang"),
        F.col(text_col).cast("binary").alias("bytes"),
        F.xxhash64(text_col, F.lit(seed)).alias("seed"),
        F.ceil(F.octet_length(text_col) / WINDOW_BYTES).cast("int").alias("windows"),
    )
    # A language needs at least one sampled window to be learned, so collect at most `sample_size`.
    totals = texts.groupBy("lang").agg(F.sum("windows").alias("total"))
    totals = dict(totals.orderBy(F.desc("total"), "lang").take(sample_size))
    total_weight = sum(total**0.5 for total in totals.values())
    sample_rates = [
        sample_size * total**0.5 / total_weight / total for total in totals.values()
    ]
    sample_rate = F.map_from_arrays(
        F.lit(list(totals)).cast("array<string>"),
        F.lit(sample_rates).cast("array<double>"),
    )[F.col("lang")]
    sampled_indices = F.filter(
        index_range(F.col("windows")),
        lambda i: deterministic_uniform(F.col("seed"), i) < sample_rate,
    )
    window = F.substring("bytes", F.col("at") * WINDOW_BYTES + 1, WINDOW_BYTES)
    return (
        texts.select("lang", "bytes", F.explode(sampled_indices).alias("at"))
        .select("lang", window.alias("window"))
        .distinct()
        .orderBy(F.xxhash64("lang", "window"))
        .limit(sample_size)
    )
