"""Byte-level byte-pair encoding (BPE) and decoding using a given table of merge ranks.

Each task pre-tokenizes a batch of texts into pieces (`turnout.llm.pretokenize`), merges only the
distinct pieces missing from its cache, and gathers the ids with vectorized operations. No shuffle
is needed. No special tokens are added, and any that appear in the input are treated as plain text.
"""

import base64
import hashlib
import heapq
import os
from array import array
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    make_list_array,
    map_texts,
    sizes_to_offsets,
    make_struct_array,
)
from turnout.llm.columns import pack_row, unpack_row
from turnout.llm.pretokenize import PreTokenizer

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
ID_BYTES = 4

# Approximate size limit of each task's merge cache, and the estimated overhead per entry.
CACHE_BYTES = 64 << 20
CACHE_ENTRY_BYTES = 130


class Tokenizer:
    """Byte-level BPE tokenizer. `ranks` maps tokens to ids and must include every single byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each of the 256 bytes."
            )
        self._ranks = dict(ranks)
        self._splitter = PreTokenizer()
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> "Tokenizer":
        """Load a file with one Base64 token and rank per line, by default from `$TOKENIZER_DIR`."""
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        ).read_bytes()
        entries = (line.split() for line in content.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token ids and each token's starting byte offset within the text."""
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = self._splitter.piece_offsets(data, text_offsets)
        pieces = unflatten_bytes(data, piece_offsets).dictionary_encode()
        merged = [
            self._cache.get(piece) or self._merge_and_cache(piece)
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        encoded_pieces = pa.array(merged, pa.large_binary()).take(pieces.indices)
        packed, packed_offsets = flatten_bytes(encoded_pieces)
        ids = packed.view(np.int32)
        list_offsets = (
            packed_offsets[np.searchsorted(piece_offsets, text_offsets)] // ID_BYTES
        )
        starts = sizes_to_offsets(self._token_sizes.take(ids))[:-1]
        starts -= np.repeat(text_offsets[:-1], np.diff(list_offsets))
        return make_list_array(ids, list_offsets), make_list_array(
            starts.astype(np.int32), list_offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null lists stay null; unknown ids raise an error."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("A token id is null or not in the vocabulary.")
        data, token_offsets = flatten_bytes(tokens)
        list_offsets = sizes_to_offsets(np.array(ids.value_lengths().fill_null(0)))
        texts = unflatten_bytes(data, token_offsets[list_offsets]).cast(pa.binary())
        return texts.take(pa.array(np.arange(len(ids)), mask=np.array(ids.is_null())))

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return np.diff(flatten_bytes(self._tokens)[1])

    def _merge_and_cache(self, piece: bytes) -> bytes:
        if self._cached_bytes > CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        self._cache[piece] = packed = array(
            "i", merge_pairs(piece, self._ranks)
        ).tobytes()
        self._cached_bytes += len(piece) + len(packed) + CACHE_ENTRY_BYTES
        return packed


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, and return the token ids.

    A heap of merge candidates keeps this O(n log n) in the length of the piece.
    """
    get_rank, size = ranks.get, len(piece)
    if piece in ranks:
        return [ranks[piece]]
    # Segments are indexed by start offset. An end of 0 marks one merged into its left neighbor.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    candidates = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(candidates)
    while candidates:
        _, start, middle, end = heapq.heappop(candidates)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(candidates, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(candidates, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


def encode_texts(
    documents: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text and add token and checksum columns. Null text is treated as empty.

    - `token_ids` and `n_tokens`: the token ids and their count.
    - `token_starts`: each token's offset in the text's UTF-8 bytes, which maps any token span back
      to the source text.
    - `ids_sha256`: digest of the ids as little-endian 32-bit integers, the format trainers load.
    - `decoded_sha256`: digest of the decoded ids, which must equal the digest of the text.

    Texts are never truncated. Returns one row per input row, overwriting any existing columns with
    these names.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids, starts = tokenizer.encode(texts)
        packed = np.array(ids.values, "<u4").view(np.uint8)
        return make_struct_array(
            ids=ids,
            starts=starts,
            of_ids=_sha256_digests(
                unflatten_bytes(packed, np.array(ids.offsets, np.int64) * ID_BYTES)
            ),
            of_decoded=_sha256_digests(tokenizer.decode(ids)),
        )

    schema = "ids array<int>, starts array<int>, of_ids string, of_decoded string"
    return unpack_row(
        pack_row(documents, tokens=map_texts(encode, text_col, schema)),
        n_tokens=F.size("tokens.ids").cast("long"),
        ids_sha256=F.col("tokens.of_ids"),
        decoded_sha256=F.col("tokens.of_decoded"),
        token_ids=F.col("tokens.ids"),
        token_starts=F.col("tokens.starts"),
    )


def decode_tokens(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column using `Tokenizer.decode`. It is binary, as ids may end mid-character."""

    def decode(batch: pa.Array) -> pa.Array:
        return tokenizer.decode(batch)

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")(ids_col))


def _sha256_digests(values: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value.as_buffer()).hexdigest() for value in values], pa.string()
    )
