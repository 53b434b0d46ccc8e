"""Bottom-k sketches: the k smallest shingle hashes of a text, stored as a sorted array.

A sketch is a random sample of a text's distinct shingles, coordinated across texts (Broder,
"On the resemblance and containment of documents", 1997). A sketch with fewer than k hashes holds
the full set, so estimates from such sketches are exact. Otherwise the standard error is about
1 / sqrt(k) or less. Estimates from a null sketch are null.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.columns import SHINGLE_WORDS, let, map_sliding_windows, split_words
from turnout.operators.dedup import top_n_per_key

MAX_HASH = (1 << 63) - 1
HEX_DIGITS_PER_HASH = 16


class BottomK(NamedTuple):
    """Builds and compares sketches. Sketches must share parameters to be compared or merged."""

    k: int = 128
    shingle_words: int = SHINGLE_WORDS

    def sketch(self, text: Column | str) -> Column:
        """Return the sketch of a full text. Text shorter than a shingle counts as one shingle.

        Null text or text without words yields an empty sketch. Identical texts yield identical
        sketches, and duplicate shingles count once. The result is a column expression, so no other
        column is affected.
        """

        def hash_shingles(words: Column) -> Column:
            is_short = F.size(words).between(1, self.shingle_words - 1)
            shingle_hashes = map_sliding_windows(words, self.shingle_words, _hash)
            return F.when(is_short, F.array(_hash(words))).otherwise(shingle_hashes)

        return self._lowest(let(split_words(text), hash_shingles))

    def merge(self, *sketches: Column) -> Column:
        """Merge the sketches of several chunks into a sketch of the union of their shingles.

        The result equals the sketch of the full text if consecutive chunks overlap by
        `shingle_words - 1` words. Otherwise only shingles spanning a chunk boundary are missing.
        """
        return self._lowest(F.concat(*sketches))

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch_col: str
    ) -> DataFrame:
        """Group by `keys` and merge the sketches in `sketch_col`, ignoring null sketches.

        Groups can be arbitrarily large, such as an entire source, because each task emits at most
        k hashes per group.
        """
        hashes = df.select(F.struct(*keys), F.explode_outer(sketch_col)).toDF(
            "group", "hash"
        )
        bottom_k = top_n_per_key(
            hashes.distinct(), ["group"], [F.asc_nulls_last("hash")], self.k, "place"
        )
        merged = bottom_k.groupBy("group").agg(
            F.sort_array(F.collect_list("hash")).alias("hashes")
        )
        return merged.select("group.*", F.col("hashes").alias(sketch_col))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Return 1 if both are empty."""
        intersection_size = F.size(F.array_intersect(left, right))
        union_size = (
            self._comparable(left, right)
            + self._comparable(right, left)
            - intersection_size
        )
        return F.when(union_size == 0, 1.0).otherwise(intersection_size / union_size)

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of `query` shingles in `reference`. Return 1 if `query` is empty.

        The result is null if the reference text is so much longer that no `query` hash falls within
        the range its sketch covers.
        """
        fraction = F.try_divide(
            F.size(F.array_intersect(query, reference)),
            self._comparable(query, reference),
        )
        return F.when((F.size(query) == 0) & reference.isNotNull(), 1.0).otherwise(
            fraction
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Return an unbiased estimate of the distinct shingle count from the k-th smallest hash."""
        estimate = (self.k - 1) * float(MAX_HASH) / self._horizon(sketch)
        return F.when(F.size(sketch) >= self.k, estimate).otherwise(F.size(sketch))

    def _lowest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)

    def _horizon(self, sketch: Column) -> Column:
        """Return the threshold up to which the sketch contains every hash of its text."""
        return F.coalesce(F.get(sketch, self.k - 1), F.lit(MAX_HASH))

    def _comparable(self, sketch: Column, other: Column) -> Column:
        """Count the hashes in `sketch` that are at or below the threshold of `other`."""
        return let(
            self._horizon(other),
            lambda threshold: F.size(F.filter(sketch, lambda x: x <= threshold)),
        )


def to_fingerprint(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    hex_hashes = F.transform(
        sketch, lambda x: F.lpad(F.hex(x), HEX_DIGITS_PER_HASH, "0")
    )
    return F.lower(F.array_join(hex_hashes, ""))


def from_fingerprint(fingerprint: Column) -> Column:
    hex_hashes = F.regexp_extract_all(
        fingerprint, F.lit(f".{{{HEX_DIGITS_PER_HASH}}}"), 0
    )
    return F.transform(hex_hashes, lambda x: F.conv(x, 16, 10).cast("long"))


def _hash(*words: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*words), 1)
