"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its edges, each node is assigned to its
lowest-ranked candidate cluster, and the edges are rewritten between clusters. The rank is a hash
reseeded per iteration, so any graph, even a long chain, shrinks by a constant fraction each time
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.sources.scratch import stage

# Pickle this module's functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by a member node's ID."""
    remaining_edges = _deduplicate_edges(edges, src_col, dst_col)
    cluster_mappings = []
    while not cluster_mappings or not remaining_edges.isEmpty():
        candidates = remaining_edges.mapInPandas(
            partial(_merge_local_components, seed=len(cluster_mappings)),
            "node bigint, component bigint, rank bigint",
        )
        clusters = stage(
            candidates.groupBy("node").agg(
                F.min_by("component", "rank").alias("component")
            )
        )
        cluster_mappings.append(clusters)
        cluster_edges = remaining_edges.join(
            clusters.toDF("low", "low_cluster"), "low"
        ).join(clusters.toDF("high", "high_cluster"), "high")
        remaining_edges = _deduplicate_edges(
            cluster_edges, "low_cluster", "high_cluster"
        )

    labels = cluster_mappings.pop()
    for clusters in reversed(cluster_mappings):
        labels = clusters.join(
            labels.toDF("component", "merged_into"), "component", "left"
        ).select("node", F.coalesce("merged_into", "component").alias("component"))
    return labels


def _deduplicate_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    undirected = edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.least(src_col, dst_col).alias("low"),
        F.greatest(src_col, dst_col).alias("high"),
    )
    # Sort to co-locate each node's edges so they can be merged in a single batch.
    return stage(undirected.distinct().orderBy("low", "high"))


def _merge_local_components(
    batches: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node in its component within each batch of edges."""
    for edges in batches:
        nodes, endpoints = np.unique(
            edges[["low", "high"]].to_numpy().ravel(), return_inverse=True
        )
        ranks = pd.util.hash_array(pd.util.hash_array(nodes) ^ np.uint64(seed)).view(
            np.int64
        )
        rank_order = np.argsort(ranks)
        positions = np.argsort(rank_order)
        roots = rank_order[
            _min_component_labels(positions[endpoints].reshape(-1, 2), len(nodes))[
                positions
            ]
        ]
        yield pd.DataFrame(
            {"node": nodes, "component": nodes[roots], "rank": ranks[roots]}
        )


def _min_component_labels(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest index in its connected component."""
    labels = np.arange(num_nodes)
    while True:
        roots = labels[edges]
        if (roots[:, 0] == roots[:, 1]).all():
            return labels
        np.minimum.at(labels, roots.max(axis=1), roots.min(axis=1))
        while (labels != labels[labels]).any():
            labels = labels[labels]
