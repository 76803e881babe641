"""Verify candidate pairs against their full shingle sets without enumerating all pairs in a bucket.

Texts that share a bucket are candidates. Only connected components matter, so a pair is skipped only when its
texts are already connected. Comparisons are distributed across tasks in bounded-size tiles, in two passes:

1. Assign each text to one block of its neighbourhood. If there are several blocks, replicate a few anchors to all
   of them, so that a near-duplicate cluster of any size is connected with a single shuffle of its texts.
2. Compare blocks pairwise for buckets that still have unconnected texts in different blocks. Overlapping buckets
   are pooled to fill whole blocks, so a text is shuffled once per block rather than per overlapping neighbourhood.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, expr, lit, when

from feedweir.llm.batches import lengths_to_offsets, batch_by_weight, map_groups
from feedweir.llm.dedup.shingles import shingle_columns
from feedweir.llm.rows import clean_text
from feedweir.operators.joins import broadcast_if_small, lookup
from feedweir.sources.scratch import Scratch

# Approximate number of texts replicated to every block of their neighbourhood, capped at half a block.
ANCHORS = 16
BLOCK_TEXTS = 2_000

# Small tiles are shingled together in batches of roughly this many characters.
_SHINGLE_BATCH_SIZE = 2**16
_ROOTS_SCHEMA = pa.schema(dict.fromkeys(["node", "root", "tile", "block"], pa.int64()))


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two texts match if the Jaccard similarity of their `width`-grams is at least `threshold`.

    `symbols` encodes a batch of texts as concatenated symbol IDs (starting at 1) and a symbol count per text.
    Each task holds the shingles of two blocks, each with roughly `block_bytes` of text.
    """

    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    width: int
    threshold: Fraction
    block_bytes: int


def verify_candidate_pairs(
    candidates: DataFrame, count: int, likeness: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return (`node`, `root`) edges with the same connected components as the verified pairs of all buckets.

    `candidates` has at most `count` rows, each with a unique `node`, its `text`, size in `bytes`, `buckets`,
    and a `neighbourhood` key that tends to be the same for texts with buckets in common.
    """
    # Load is the fraction of a block that a text occupies. Use a decimal so sums are independent of row order.
    load = expr(
        f"CAST(least(1, bytes / {likeness.block_bytes} + 1 / {BLOCK_TEXTS}) AS decimal(7,6))"
    )
    members = candidates.withColumn("load", load)
    # A group is large only if its load exceeds 1, so the total load bounds the number of large groups.
    max_large_groups, entry_count = (
        int(x or 0)
        for x in members.selectExpr("sum(load)", "sum(size(buckets))").first()
    )
    assigned = _assign_blocks(members, "neighbourhood", max_large_groups)
    is_anchor = expr(
        f"slices > 1 AND pmod(xxhash64(node, 1), texts) < least({ANCHORS}, texts / slices / 2)"
    )
    tile_ids = when(is_anchor, _all_blocks("neighbourhood", "slices")).otherwise(
        array("block")
    )
    tiles = assigned.withColumns(
        {"anchor": is_anchor, "side": col("node"), "tile": explode(tile_ids)}
    )
    edges = scratch.keep(_compare(tiles, likeness))

    block_roots = broadcast_if_small(edges.where("tile = block").drop("tile"), count)
    unresolved, bounds = scratch.measure(
        _get_unresolved_members(members.join(block_roots, "node"), entry_count),
        members="sum(size(buckets))",
        load="CAST(sum(load * size(buckets)) AS long)",
    )
    if bounds["members"]:
        pooled = scratch.keep(_split_sparse_pools(unresolved, bounds["load"]))
        tiles = _block_pairs(pooled, bounds["members"], bounds["load"]).join(
            candidates.select("node", "text"), "node"
        )
        edges = edges.union(
            scratch.keep(_compare(tiles.withColumn("anchor", lit(False)), likeness))
        )
    return edges.where("node != root").select("node", "root")


def _all_blocks(group: str, slices: str) -> Column:
    return expr(
        f"transform(sequence(0L, {slices} - 1), slice -> xxhash64({group}, slice))"
    )


def _assign_blocks(members: DataFrame, group: str, max_large_groups: int) -> DataFrame:
    """Hash-partition each group into `slices` blocks based on its total load, and add each member's `block`."""
    sizes = members.groupBy(group).agg(
        expr("CAST(ceil(sum(load)) AS long) AS slices"), F.count("*").alias("texts")
    )
    with_sizes = lookup(
        members, sizes.where("slices > 1"), [group], table_rows=max_large_groups
    ).fillna({"slices": 1})
    return with_sizes.withColumn(
        "block", expr(f"xxhash64({group}, pmod(xxhash64(node), slices))")
    )


def _get_unresolved_members(members: DataFrame, entry_count: int) -> DataFrame:
    """Return members of `buckets` that still have an uncompared, unconnected pair, one row per member and `pool`.

    Each bucket is pooled under its minimum neighbourhood. `blocks` is the block count if the buckets were not pooled.
    """
    entries = members.select(
        "node",
        "root",
        "neighbourhood",
        "load",
        "block",
        explode("buckets").alias("bucket"),
    )
    bucket_stats = entries.groupBy("bucket").agg(
        expr("min(root) < max(root) AND min(block) < max(block) AS open"),
        F.min("neighbourhood").alias("pool"),
        expr("CAST(ceil(sum(load)) AS long) AS blocks"),
    )
    unresolved = lookup(
        entries,
        bucket_stats.where("open").drop("open"),
        ["bucket"],
        "inner",
        entry_count // 2,
    )
    by_pool = unresolved.groupBy("pool", "node", "root", "load")
    return by_pool.agg(
        collect_list("bucket").alias("buckets"), F.sum("blocks").alias("blocks")
    )


def _split_sparse_pools(members: DataFrame, max_large_groups: int) -> DataFrame:
    """Split a `pool` into one pool per bucket when that shuffles less text than pairing all of its blocks."""
    costs = members.groupBy("pool").agg(
        expr("sum(load * blocks) < sum(load) * ceil(sum(load)) AS sparse")
    )
    flagged = lookup(
        members, costs.where("sparse"), ["pool"], table_rows=max_large_groups
    )
    split_sql = (
        "transform(buckets, bucket -> struct(bucket AS pool, array(bucket) AS buckets))"
    )
    return flagged.selectExpr(
        "node",
        "root",
        "load",
        f"inline(if(sparse, {split_sql}, array(struct(pool, buckets))))",
    )


def _block_pairs(members: DataFrame, count: int, max_large_groups: int) -> DataFrame:
    """Replicate each of at most `count` members to every `tile` that pairs its `block` with a block in its pool.

    A large connected component gets dedicated blocks that are never paired with each other, so its members are
    only compared with texts outside the component.
    """
    large_components = (
        members.groupBy("pool", "root")
        .agg((F.sum("load") > 1).alias("connected"))
        .where("connected")
    )
    grouped = lookup(
        members, large_components, ["pool", "root"], table_rows=max_large_groups
    ).fillna({"connected": False})
    grouped = grouped.withColumn(
        "group", expr("xxhash64(pool, if(connected, root, NULL))")
    )
    assigned = _assign_blocks(grouped, "group", max_large_groups)

    groups = assigned.select(
        "pool", col("group").alias("other"), col("slices").alias("other_slices")
    ).distinct()
    pairs = lookup(assigned, groups, ["pool"], "inner", count).where(
        "group != other OR NOT connected"
    )
    return pairs.withColumn(
        "partner", explode(_all_blocks("other", "other_slices"))
    ).selectExpr(
        "node",
        "block",
        "buckets",
        "xxhash64(least(block, partner), greatest(block, partner)) AS tile",
        "if(block = partner, root, block) AS side",
    )


def _compare(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Find the component `root` of each `node` within each `tile`. Texts with the same `side` are not compared."""
    df = tiles.select(
        "tile",
        "block",
        "node",
        "side",
        "anchor",
        "buckets",
        clean_text("text").alias("text"),
    )
    return map_groups(
        df,
        ["tile"],
        partial(_emit_roots, likeness),
        "node long, root long, tile long, block long",
    )


def _emit_roots(
    likeness: SimilarityConfig, tiles: Iterator[list[dict]]
) -> Iterator[pa.RecordBatch]:
    def iter_root_rows() -> Iterator[tuple[int, ...]]:
        for batch in batch_by_weight(
            tiles,
            lambda tile: sum(len(row["text"]) for row in tile),
            _SHINGLE_BATCH_SIZE,
        ):
            # Sort anchors first so they become the component roots.
            batch = [
                sorted(tile, key=lambda row: (not row["anchor"], row["node"]))
                for tile in batch
            ]
            shingle_sets = _ShingleSets(
                [row["text"] for tile in batch for row in tile], likeness
            )
            for tile, start in zip(
                batch, lengths_to_offsets(list(map(len, batch))).tolist(), strict=False
            ):
                yield from _find_tile_roots(tile, partial(shingle_sets.linked, start))

    for rows in batch_by_weight(iter_root_rows(), lambda _: 1, 10_000):
        yield pa.record_batch(list(zip(*rows, strict=True)), _ROOTS_SCHEMA)


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def _find_tile_roots(
    tile: list[dict], find_matches: Callable[[int, list[int]], list[int]]
) -> Iterator[tuple[int, ...]]:
    """Find a tile's connected components with union-find. Sets of texts are stored as integer bitsets."""
    bucket_masks = defaultdict(int)
    side_masks = defaultdict(int)
    parent = list(range(len(tile)))
    component_masks = [1 << index for index in range(len(tile))]

    def find_root(place: int) -> int:
        while parent[place] != place:
            parent[place] = parent[parent[place]]
            place = parent[place]
        return place

    for index, row in enumerate(tile):
        pending, row_bit = 0, 1 << index
        for bucket in row["buckets"]:
            pending |= bucket_masks[bucket]
            bucket_masks[bucket] |= row_bit
        side_masks[row["side"]] |= row_bit
        pending &= ~side_masks[row["side"]]
        # The first candidate is usually enough. Otherwise, grow the batch size exponentially.
        batch_size = 1
        while pending:
            batch = list(islice(_iter_set_bits(pending), batch_size))
            pending = pending & -2 << batch[-1]
            batch_size = 8 * batch_size
            for other in find_matches(index, batch):
                root, child = sorted((find_root(other), find_root(index)))
                parent[child] = root
                component_masks[root] |= component_masks[child]
                pending &= ~component_masks[root]
    return (
        (row["node"], tile[find_root(index)]["node"], row["tile"], row["block"])
        for index, row in enumerate(tile)
    )


class _ShingleSets:
    """Shingle sets for a batch of texts. Shingles are dictionary-encoded rather than hashed to avoid collisions."""

    def __init__(self, texts: list[str], likeness: SimilarityConfig):
        symbols, lengths = likeness.symbols(pa.array(texts, pa.large_string()))
        columns, is_shingle, counts = shingle_columns(symbols, lengths, likeness.width)
        codes = np.zeros(len(columns[0]), np.int64)
        cardinality = 1
        base = int(symbols.max()) + 1
        for column in columns:
            if cardinality * base >= 2**63:
                codes, cardinality = pd.factorize(codes)[0], len(codes)
            codes = codes * base + column
            cardinality = cardinality * base
        codes, distinct = pd.factorize(codes[is_shingle])

        self._marks = np.empty(len(distinct), np.int64)
        self._sets = []
        positions = np.arange(len(codes))
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            text_codes = codes[start:end]
            text_positions = positions[start:end]
            self._marks[text_codes] = text_positions
            self._sets.append(text_codes[self._marks[text_codes] == text_positions])
        self._top, self._bottom = likeness.threshold.as_integer_ratio()

    def linked(self, start: int, place: int, candidate_indices: list[int]) -> list[int]:
        """Return the `candidate_indices` that match the text at index `place`. Indices are relative to `start`."""
        query_set = self._sets[start + place]
        sets = [self._sets[start + index] for index in candidate_indices]
        self._marks[query_set] = marker = -1 - start - place
        sizes = list(map(len, sets))
        overlaps = np.add.reduceat(
            self._marks[np.concatenate(sets)] == marker,
            [0, *accumulate(sizes[:-1])],
            dtype=int,
        )
        return [
            index
            for index, size, overlap in zip(
                candidate_indices, sizes, overlaps.tolist(), strict=True
            )
            if self._bottom * overlap >= self._top * (len(query_set) + size - overlap)
        ]
