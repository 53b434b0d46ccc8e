"""Near-duplicate detection using BagMinHash LSH and exact verification of candidate pairs.

Two texts match if the weighted Jaccard similarity of their bags of word shingles is at least the
threshold. A duplicate class is a connected component of the match graph. Buckets are never
truncated or naively expanded into all pairs:

1. Exact duplicates are collapsed into one node.
2. Each node is compared with the most central node of each of its buckets. This is linear in the
   bucket size and resolves a group of copies of any size.
3. If a bucket's remaining nodes still span several classes, they may match each other. An exact
   prefix filter generates those candidate pairs, across classes only (Xiao et al., "Efficient
   similarity joins for near duplicate detection", 2008). Boilerplate shared by many texts sorts
   last in the token order and generates no candidates.

The worst case is a large group of texts that are all just below the threshold and whose original
is missing. The filter cannot distinguish those pairs from matches, so most need verification.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.bag_minhash import Bags, compute_band_keys
from turnout.llm.batches import (
    make_list_array,
    map_texts,
    sizes_to_offsets,
    make_struct_array,
)
from turnout.llm.columns import SHINGLE_WORDS, content_hash, pack_row, unpack_row
from turnout.operators.components import connected_components
from turnout.operators.dedup import dedup_first
from turnout.operators.joins import join_null_safe
from turnout.sources.scratch import stage

# Prevents rounding error from rejecting a similarity exactly at the threshold.
FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    A pair of similarity s shares no bucket with probability (1 - s ** band_size) ** bands. With the
    defaults, this false negative rate is 5 in a million at 0.8, and 6 in a billion at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 40
    band_size: int = 6

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count and its LSH bucket key for each band."""
        bags = Bags.of_texts(texts, self.shingle_words)
        band_keys = compute_band_keys(
            bags.signatures(self.bands * self.band_size), self.bands
        )
        buckets = make_list_array(
            band_keys.view(np.int64).ravel(), np.arange(len(texts) + 1) * self.bands
        )
        return make_struct_array(size=bags.sizes, buckets=buckets)

    def spell_out(self, texts: pa.Array) -> pa.Array:
        """Expand each text's bag into a set with one token per shingle occurrence."""
        bags = Bags.of_texts(texts, self.shingle_words)
        return make_list_array(
            bags.occurrences().view(np.int64), sizes_to_offsets(bags.sizes)
        )

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether bags of these sizes that share `overlap` tokens meet the threshold."""
        return overlap >= (self.threshold - FLOAT_TOLERANCE) * (
            size + other_size - overlap
        )


def near_duplicate_classes(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `class_id`: the minimum `key` in the document's class, null only if all keys are null.

    Matching ignores case and the type of whitespace, and treats null text as empty. A text shorter
    than one shingle only matches texts with identical words; long texts are not truncated. Returns
    one row per input row, so duplicate rows share a class and empty input gives empty output. Other
    columns pass through, but an existing `class_id` is overwritten.
    """
    classes = _classes(documents, config, key, text).select("content", "class_id")
    packed = join_null_safe(
        pack_row(documents, content=content_hash(text)), classes, ["content"]
    )
    return unpack_row(packed, class_id=F.col("class_id"))


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per duplicate class: the one with the lowest `key`, nulls last.

    Ties are broken by row content, so the result does not depend on input order.
    Classes are defined as in `near_duplicate_classes`. The input columns are preserved.
    """
    representatives = (
        _classes(documents, config, key, text).where("heads_class").select("holder")
    )
    packed = pack_row(documents, holder=_copy_id(content_hash(text), F.col(key)))
    deduplicated = dedup_first(
        packed, ["holder"], [F.to_json(F.col("row").dropFields(text))]
    )
    return unpack_row(deduplicated.join(representatives, "holder", "left_semi"))


def _copy_id(content: Column, key: Column) -> Column:
    """Build a join key for one copy of a text, avoiding the skew of joining on content alone."""
    return F.concat(content, F.concat_ws("", key.cast("string")).cast("binary"))


def _classes(
    documents: DataFrame, config: SimilarityConfig, key: str, text: str
) -> DataFrame:
    """Return one row per distinct text, with `class_id` and the representative flag `heads_class`."""
    texts = documents.select(content_hash(text), key, text).toDF(
        "content", "key", "text"
    )
    nodes = _build_nodes(texts, config)
    members = _find_shared_bucket_members(nodes)
    bags = _build_token_bags(
        texts, nodes.join(members.select("node").distinct(), "node"), config
    )

    non_leaders = members.where("node != leader")
    leader_pairs = non_leaders.where(
        config.suffices(
            F.least("size", "leader_size"), F.col("size"), F.col("leader_size")
        )
    ).select("node", F.col("leader").alias("other"))
    components = _compute_components(_verified(leader_pairs, bags, config))
    candidate_pairs = _find_cross_component_pairs(
        _find_unresolved_nodes(non_leaders, components).join(bags, "node"), config
    )
    new_edges = stage(_verified(candidate_pairs, bags, config))
    if not new_edges.isEmpty():
        components = _compute_components(new_edges.union(components))

    labelled = _with_component(nodes.drop("buckets"), components)
    min_member = F.min(F.struct(F.isnull("key"), "key", "content"))
    representatives = labelled.groupBy("component").agg(min_member.alias("head"))
    return join_null_safe(labelled, representatives, ["component"]).select(
        "content",
        "holder",
        F.col("head.key").alias("class_id"),
        F.expr("head.content = content").alias("heads_class"),
    )


def _build_nodes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign a node ID to each distinct text. Hashing every copy is cheaper than shuffling texts."""
    signature = map_texts(config.sign, "text", "size long, buckets array<long>")
    return stage(
        texts.select("content", "key", signature.alias("signed"))
        .groupBy("content")
        .agg(F.min("key").alias("key"), F.first("signed").alias("signed"))
        .select(
            "content", "key", "signed.*", F.monotonically_increasing_id().alias("node")
        )
    ).withColumn("holder", _copy_id(F.col("content"), F.col("key")))


def _find_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of every multi-node bucket, each with the bucket's `leader`.

    The leader is the member with the most collisions across all of its buckets. Among edited
    copies, this is the original or the copy closest to it.
    """
    entries = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().where("count > 1")
    members = stage(
        join_null_safe(entries, shared_buckets, ["bucket"])
        .withColumn("met", F.sum("count").over(Window.partitionBy("node")))
        .drop("count")
    )
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("met", "node", "size")).alias("best")
    )
    return stage(
        join_null_safe(members, leaders, ["bucket"]).selectExpr(
            "bucket", "node", "size", "best.node AS leader", "best.size AS leader_size"
        )
    )


def _build_token_bags(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    keyed_texts = texts.select(
        _copy_id(F.col("content"), F.col("key")).alias("holder"), "text"
    )
    node_texts = keyed_texts.join(
        nodes.select("holder", "node"), "holder"
    ).dropDuplicates(["node"])
    tokens = map_texts(config.spell_out, "text", "array<long>")
    return stage(node_texts.select("node", tokens.alias("tokens")))


def _verified(pairs: DataFrame, bags: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the distinct (`node`, `other`) pairs whose exact similarity meets the threshold."""
    overlap = F.size(F.array_intersect("tokens", "other_tokens"))
    return (
        pairs.distinct()
        .join(bags, "node")
        .join(bags.toDF("other", "other_tokens"), "other")
        .where(config.suffices(overlap, F.size("tokens"), F.size("other_tokens")))
        .select("node", "other")
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return stage(connected_components(edges, "node", "other"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _find_unresolved_nodes(non_leaders: DataFrame, components: DataFrame) -> DataFrame:
    """Return nodes sharing a bucket with a node of another class, where neither is the leader."""
    labelled = _with_component(non_leaders.select("bucket", "node"), components)
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    nodes = stage(
        join_null_safe(labelled, bucket_flags.where("mixed"), ["bucket"])
        .select("node", "component")
        .distinct()
    )
    class_sizes = nodes.groupBy("component").agg(F.count("*").alias("class_size"))
    return join_null_safe(nodes, class_sizes, ["component"])


def _find_cross_component_pairs(bags: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return all candidate (`node`, `other`) pairs whose nodes are in different classes.

    With tokens ordered by ascending frequency, the overlap of two bags is bounded by `left`: the
    number of tokens remaining in either bag, starting from their first shared token.
    """
    prefix_index = _build_prefix_index(bags, config)
    size, remaining = F.col("size"), F.col("left")
    # Join a token's largest class only to other classes, so its internal pairs are never generated.
    probes = prefix_index.withColumn("lane", F.col("in_largest_class"))
    join_flags = F.array_distinct(F.array(F.lit(False), ~F.col("in_largest_class")))
    smaller_bag_entries = prefix_index.where(
        config.suffices(remaining, size, size)
    ).select("token", F.explode(join_flags).alias("lane"), F.struct("*").alias("other"))
    return (
        probes.join(smaller_bag_entries, ["token", "lane"])
        .where(
            "component != other.component AND (other.size, other.node) < (size, node)"
        )
        .where(
            config.suffices(F.least(remaining, "other.left"), size, F.col("other.size"))
        )
        .select("node", F.col("other.node").alias("other"))
    )


def _build_prefix_index(bags: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index each bag's tokens that could be the rarest it shares with a match in another class."""
    tokens = bags.select(
        "node",
        "component",
        "class_size",
        F.size("tokens").alias("size"),
        F.explode("tokens").alias("token"),
    )
    cross_class_tokens = (
        tokens.groupBy("token")
        .agg(
            F.count("*").alias("holders"),
            F.max(F.struct("class_size", "component"))["component"].alias(
                "largest_class"
            ),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .where("mixed")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "token")
    return stage(
        join_null_safe(tokens.drop("class_size"), cross_class_tokens, ["token"])
        .withColumn("left", F.row_number().over(frequency_window))
        .where(config.suffices(F.col("left"), F.col("size"), F.col("left")))
        .withColumn("in_largest_class", F.expr("component = largest_class"))
        .select("token", "node", "component", "size", "left", "in_largest_class")
    )
