"""Helpers for running NumPy code over texts on executors, in batches of bounded byte size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions.columns import evaluate_once
from turnout.llm.columns import empty_if_null

# Small enough to keep a batch's intermediate arrays within tens of megabytes.
BATCH_BYTES = 1 << 20


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `func` to batches of complete texts as an Arrow UDF. Use at most once per `select`.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, _iter_batches(texts))

    return evaluate_once(
        F.arrow_udf(apply, return_type)(F.make_valid_utf8(empty_if_null(text)))
    )


def _iter_batches(texts: pa.Array) -> Iterator[pa.Array]:
    _, offsets = flatten_bytes(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // BATCH_BYTES, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the value offsets."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def make_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_lengths(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]
