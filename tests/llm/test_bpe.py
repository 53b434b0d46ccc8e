import base64
import hashlib
import os
import struct
import sys
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    numbered,
    read_sample_column,
)
from turnout.llm.batches import unflatten_bytes, flatten_bytes
from turnout.llm.bpe import DEFAULT_RANKS_FILE, Tokenizer, decode_tokens, encode_texts
from turnout.llm.pretokenize import PreTokenizer
from turnout.llm.queries import token_checksums

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.lists(
    st.text("''  \n\t\xa0\x1cstrevmldSé7٣!😀", max_size=14), max_size=6
)
SPLITTER = PreTokenizer()


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return load_tiktoken_encoding(DEFAULT_RANKS_FILE)


@settings(max_examples=600, deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_pretokenizer_matches_reference_regex(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    pieces = unflatten_bytes(data, SPLITTER.piece_offsets(data, offsets)).to_pylist()
    assert pieces == [
        piece.encode()
        for text in texts
        for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(texts=EDGE_CASE_TEXTS | st.lists(st.text(), max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, library, texts):
    ids, _ = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_code_point_classification_matches_tiktoken_across_unicode_blocks(
    tokenizer, library
):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert tokenizer.encode(pa.array([text]))[0][0].as_py() == library.encode_ordinary(
        text
    )


def test_matches_tiktoken_with_alternate_vocabulary_and_full_cache(
    monkeypatch, sample_dir
):
    monkeypatch.setattr("turnout.llm.bpe.CACHE_BYTES", 2000)
    name = "byte_bpe_multi_50k.tiktoken"
    texts = read_sample_column(sample_dir, "documents", "text")[:50]
    ids, _ = Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], name)).encode(
        pa.array(texts)
    )
    assert ids.to_pylist() == load_tiktoken_encoding(name).encode_ordinary_batch(texts)


def test_edge_case_texts_round_trip_with_correct_offsets(
    hostile_spark, tokenizer, library
):
    texts = [row[1] for row in EDGE_CASE_ROWS] + ["<|endoftext|>", " " * 5000]
    encoded_df = encode_texts(numbered(hostile_spark, texts), tokenizer)
    for row in decode_tokens(encoded_df, tokenizer).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
        token_lengths = map(len, library.decode_tokens_bytes(row.token_ids))
        assert row.token_starts == list(accumulate(token_lengths, initial=0))[:-1]


def test_decode_propagates_nulls_and_rejects_unknown_ids(tokenizer):
    list_type = pa.list_(pa.int32())
    assert tokenizer.decode(pa.array([None, [], [64]], list_type)).to_pylist() == [
        None,
        b"",
        b"a",
    ]
    for unknown_id in (50_256, -1, None):
        with pytest.raises(IndexError):
            tokenizer.decode(pa.array([[unknown_id]], list_type))


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_token_checksums_match_reference_on_sample_data(spark, sample_dir, library):
    texts = read_sample_column(sample_dir, "documents", "text")
    result_df = token_checksums(spark, sample_dir).cache()
    expected_ids = library.encode_ordinary_batch(texts)
    assert collect_by_doc_id(result_df, "n_tokens") == list(map(len, expected_ids))
    packed_ids = (struct.pack(f"<{len(ids)}I", *ids) for ids in expected_ids)
    assert collect_by_doc_id(result_df, "ids_sha256") == [
        hashlib.sha256(data).hexdigest() for data in packed_ids
    ]
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
    assert collect_by_doc_id(result_df, "decoded_sha256") == digests
    result_df.unpersist()
