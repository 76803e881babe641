"""Connected components by distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
)

from feedweir.llm.batches import batch_by_weight
from feedweir.llm.hashing import mix64
from feedweir.operators.joins import lookup
from feedweir.sources.scratch import Scratch

EDGES_AT_ONCE = 500_000


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each `node` in `edges` (two long columns) with its `component`, the id of a representative node.

    Each task merges its local edges into trees. Trees from different tasks that share a node form the edges of
    the next iteration, so the edge count never grows. Roots are chosen at random, so even a chain shrinks by a
    constant fraction per iteration. A node is emitted once per tree, regardless of its degree.
    """
    levels: list[tuple[DataFrame, int]] = []
    while True:
        trees_df = edges.mapInArrow(
            partial(_build_spanning_forests, len(levels)), "node long, root long"
        )
        roots_df = trees_df.groupBy("node").agg(collect_set("root").alias("roots"))
        level_df, metrics = scratch.measure(
            roots_df.withColumn("component", array_min("roots")),
            nodes="count(*)",
            shared="count_if(size(roots) > 1)",
        )
        levels.append((level_df.select("node", "component"), metrics["nodes"]))
        if not metrics["shared"]:
            break
        edges = level_df.select(
            "component", explode(array_remove("roots", col("component")))
        )

    labels_df, node_count = levels.pop()
    for level_df, level_node_count in reversed(levels):
        merged_df = lookup(
            level_df,
            labels_df.toDF("component", "merged_into"),
            ["component"],
            table_rows=node_count,
        )
        labels_df = merged_df.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
        node_count = level_node_count
    return labels_df


def _build_spanning_forests(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edge_batches in batch_by_weight(batches, len, EDGES_AT_ONCE):
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in (0, 1) for batch in edge_batches]
        )
        _, first_indices, ranks = np.unique(
            mix64(mix64(endpoints) + seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[_union_find(len(nodes), *ranks.reshape(2, -1))],
            }
        )


def _union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each node in `range(size)`, return the smallest node connected to it by the (`left`, `right`) edges."""
    parent = np.arange(size)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent
