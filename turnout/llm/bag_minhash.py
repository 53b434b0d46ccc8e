"""Bags of word shingles, and signatures that estimate their weighted Jaccard similarity.

Based on Ertl, "BagMinHash - Minwise hashing algorithm for weighted sets" (2018). A shingle's weight
is its count, so the discrete weight levels are 1, 2, 3, ... Each level of each shingle has a
Poisson process, seeded only by the shingle, whose points are assigned to random signature
components. Each component keeps its earliest point across the levels up to each shingle's weight.
Two bags therefore match on a component with probability sum(min(weights)) / sum(max(weights)).

Levels are not enumerated individually. A single process covers a range of levels and is split in
half only if its first point is early enough to affect the signature.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from turnout.llm.batches import expand_run_lengths, sizes_to_offsets

NO_POINT_SENTINEL = np.iinfo(np.uint64).max
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Increment and multipliers of the SplitMix64 generator.
GAMMA, MIX_1, MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
POINT_BATCH_SIZE = 8192


class Bags(NamedTuple):
    """Distinct shingles and their counts for a batch of texts, grouped by text index (`owner`)."""

    sizes: np.ndarray
    owner: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "Bags":
        """Hash each window of `width` lowercased words. A shorter or empty text is one shingle."""
        word_hashes, word_counts = _hash_words(texts)
        # Zero-pad each text so that shingles never cross into the next one.
        text_starts = sizes_to_offsets(word_counts + width)
        padded = np.zeros(text_starts[-1], np.uint64)
        text_idx, position = expand_run_lengths(word_counts)
        padded[text_starts[text_idx] + position] = word_hashes

        sizes = np.maximum(word_counts - width + 1, 1)
        text_idx, position = expand_run_lengths(sizes)
        starts = text_starts[text_idx] + position
        shingles = np.zeros(len(text_idx), np.uint64)
        for offset in range(width):
            shingles = shingles * MIX_1 + padded[starts + offset]
        for text_shingles in np.split(shingles, sizes_to_offsets(sizes)[1:-1]):
            text_shingles.sort()
        run_starts = np.flatnonzero(
            (position == 0) | (shingles != np.roll(shingles, 1))
        )
        return cls(
            sizes,
            text_idx[run_starts],
            shingles[run_starts],
            np.diff(run_starts, append=len(shingles)),
        )

    def occurrences(self) -> np.ndarray:
        """Hash each shingle occurrence, so that set overlap of the hashes equals bag overlap."""
        shingle_idx, occurrence_idx = expand_run_lengths(self.weight)
        return _nth_random_output(self.shingle[shingle_idx], occurrence_idx)

    def signatures(self, num_components: int) -> np.ndarray:
        """Compute the signature matrix, with one row of `num_components` values per text."""
        earliest_points = np.full((len(self.sizes), num_components), NO_POINT_SENTINEL)
        # This horizon fills every component for about 95% of bags. The rest retry with it doubled.
        horizon = num_components * (math.log(num_components) + 3) / self.sizes
        while horizon.any():
            _update_earliest_points(
                _find_active_levels(self, horizon), horizon, earliest_points
            )
            horizon *= 2 * (earliest_points == NO_POINT_SENTINEL).any(axis=1)
        return earliest_points


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and return one hash per band."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for component in np.moveaxis(
        signatures.reshape(len(signatures), num_bands, -1), 2, 0
    ):
        keys = _nth_random_output(keys ^ component, 0)
    return keys


class _Processes(NamedTuple):
    """Poisson processes, each covering the weight levels in `(low, low + span]` of one shingle."""

    owner: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    span: np.ndarray
    seed: np.ndarray
    first_point: np.ndarray

    def where(self, condition: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(condition)
        return _Processes(*(values[indices] for values in self))

    def halves(self) -> "_Processes":
        """Split each range: a random half inherits the first point, the other restarts from it."""
        span = self.span // 2
        in_upper = (self.seed & np.uint64(1)).astype(bool)
        inherited = self._replace(
            low=self.low + span * in_upper,
            span=span,
            seed=_nth_random_output(self.seed, 1),
        )
        seed = _nth_random_output(self.seed, 2)
        next_point = self.first_point + _sample_exponential(seed) / span
        restarted = self._replace(
            low=self.low + span * ~in_upper,
            span=span,
            seed=seed,
            first_point=next_point,
        )
        return _concat_processes([inherited, restarted])


def _concat_processes(groups: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*groups)))


def _find_active_levels(bags: Bags, horizon: np.ndarray) -> _Processes:
    """Find the levels up to each shingle's weight whose first point precedes the bag's horizon."""
    # Start from the level ranges 1, 2, 3-4, 5-8, ..., so that most shingles need no split.
    shingle_idx, tier = expand_run_lengths(
        1 + np.ceil(np.log2(bags.weight)).astype(np.int64)
    )
    low = (1 << tier) // 2
    span = np.maximum(low, 1)
    seed = _nth_random_output(bags.shingle[shingle_idx], tier)
    ranges = _Processes(
        bags.owner[shingle_idx],
        bags.weight[shingle_idx],
        low,
        span,
        seed,
        _sample_exponential(seed) / span,
    )
    leaves = []
    while len(ranges.owner):
        is_active = (ranges.low < ranges.weight) & (
            ranges.first_point < horizon[ranges.owner]
        )
        leaves.append(ranges.where(is_active & (ranges.span == 1)))
        ranges = ranges.where(is_active & (ranges.span > 1)).halves()
    return _concat_processes(leaves)


def _update_earliest_points(
    levels: _Processes, horizon: np.ndarray, earliest_points: np.ndarray
) -> None:
    """Sample each level's points up to its bag's horizon and update `earliest_points` in place."""
    num_components = earliest_points.shape[1]
    text_idx = levels.owner
    seed = levels.seed
    time = levels.first_point
    num_drawn = 0
    while len(text_idx):
        count = max(POINT_BATCH_SIZE // len(text_idx), 1)
        hashes = _nth_random_output(
            seed, np.arange(num_drawn, num_drawn + count)[:, None]
        )
        times = np.vstack([time, _sample_exponential(hashes)]).cumsum(axis=0)
        in_horizon = times < horizon[text_idx]
        hashes &= LOW_32_BITS_MASK
        flat_idx = text_idx * num_components + (
            hashes * np.uint64(num_components) >> 32
        ).view(np.int64)
        # Positive floats sort like their bit patterns, so one minimum selects both time and hash.
        points = (
            times[:-1].astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | hashes
        )
        np.minimum.at(
            earliest_points.reshape(-1),
            flat_idx[in_horizon[:-1]],
            points[in_horizon[:-1]],
        )
        active = np.flatnonzero(in_horizon[-1])
        text_idx = text_idx[active]
        seed = seed[active]
        time = times[-1, active]
        num_drawn = num_drawn + count


def _nth_random_output(seeds: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    """Return the `n`-th (zero-based) SplitMix64 output for each seed."""
    bits = seeds + (np.atleast_1d(n).astype(np.uint64) + 1) * GAMMA
    bits = (bits ^ bits >> 30) * MIX_1
    bits = (bits ^ bits >> 27) * MIX_2
    return bits ^ bits >> 31


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    """Convert the high 32 bits to an exponentially distributed waiting time with mean 1."""
    return -np.log(((bits >> 32) + 0.5) / 2.0**32)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_ids = np.array(words.indices)
    is_nonempty = (vocabulary != "")[word_ids]
    counts = np.diff(sizes_to_offsets(is_nonempty)[np.array(word_lists.offsets)])
    return (
        pd.util.hash_array(vocabulary, categorize=False)[word_ids[is_nonempty]],
        counts,
    )
