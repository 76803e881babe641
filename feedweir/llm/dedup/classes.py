"""Cluster near-duplicate texts: generate candidates, verify pairs, then find connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    first,
    isnotnull,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    shiftright,
    unhex,
    when,
    xxhash64,
)

from feedweir.llm.dedup.buckets import KeysOf, find_shared_buckets
from feedweir.llm.dedup.components import connected_components
from feedweir.llm.dedup.links import SimilarityConfig, verify_candidate_pairs
from feedweir.operators.joins import broadcast_if_small, fits_broadcast, lookup
from feedweir.sources.scratch import Scratch, pin

# Digests per 64-bit word of the Bloom filter. Once the filter reaches its size cap, its false positive rate rises.
DIGESTS_PER_WORD = 8
MAX_FILTER_WORDS = 2**20


def assign_cluster_representatives(
    items: DataFrame,
    keys_of: KeysOf,
    keys: int,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Cluster `items` (`place`, `text`) and return each `place` with `first`, the minimum `place` in its cluster.

    A cluster contains texts that are identical, or connected by pairs that share a key and satisfy `similarity`.
    `keys` is the approximate total key count. Omitted items are singletons. The result reads from `scratch`.
    """
    items = items.select("place", "text", xxhash64("text").alias("digest"))
    candidates_df = _find_candidates(find_shared_buckets(items, keys_of, keys), scratch)

    # The 64-bit digest is only a join key back to the texts. From here on, SHA-256 resolves digest collisions.
    matched_df = _join_candidates(
        items, candidates_df.select("digest", "neighbourhood")
    )
    text_to_compare = when(isnotnull("neighbourhood"), col("text"))
    matched_df = scratch.keep(
        matched_df.withColumns(
            {"fingerprint": unhex(sha2("text", 256)), "text": text_to_compare}
        )
    )
    distinct_df = matched_df.groupBy("digest", "fingerprint").agg(
        F.min("place").alias("first"), first("text").alias("text")
    )
    node_columns = {
        "node": monotonically_increasing_id(),
        "bytes": octet_length("text"),
    }
    texts_df = scratch.keep(
        distinct_df.join(candidates_df, "digest").withColumns(node_columns)
    )
    text_count = texts_df.count()

    edges_df = verify_candidate_pairs(
        texts_df.filter("neighbourhood IS NOT NULL"), text_count, similarity, scratch
    )
    clustered_df = texts_df.join(
        broadcast_if_small(connected_components(edges_df, scratch), text_count),
        "node",
        "left",
    )
    clustered_df = scratch.keep(
        clustered_df.select(
            "fingerprint", "first", coalesce("component", "node").alias("component")
        )
    )
    representatives_df = clustered_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    members_df = lookup(
        matched_df.select("place", "fingerprint"),
        clustered_df.drop("first"),
        ["fingerprint"],
        "inner",
        text_count,
    )
    return lookup(
        members_df, representatives_df, ["component"], "inner", text_count
    ).select("place", "first")


def _find_candidates(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each `digest` with its shared `buckets` and `neighbourhood`, the minimum digest in those buckets."""
    entries = scratch.keep(entries)
    min_digests_df = (
        entries.filter("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(F.min("digest").alias("least"))
    )
    by_digest = lookup(
        entries, min_digests_df, ["bucket"], table_rows=entries.count() // 2
    ).groupBy("digest")
    return scratch.keep(
        by_digest.agg(
            collect_set("bucket").alias("buckets"),
            F.min("least").alias("neighbourhood"),
        )
    )


def _join_candidates(items: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join items to candidates on `digest`. If a shuffle is needed, prefilter the items with a Bloom filter."""
    candidate_count = candidates.count()
    if not fits_broadcast(candidates, candidate_count):
        word_index = pmod(
            shiftright("digest", 18),
            min(candidate_count // DIGESTS_PER_WORD + 1, MAX_FILTER_WORDS),
        )
        bit_mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(digest, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        bloom_filter_df = pin(
            candidates.groupBy(word_index.alias("word")).agg(
                bit_or(bit_mask).alias("bits")
            )
        )
        might_contain = (word_index == col("word")) & (
            bit_mask.bitwiseAND(col("bits")) == bit_mask
        )
        items = items.join(broadcast(bloom_filter_df), might_contain, "left_semi")
    return lookup(items, candidates, ["digest"], "inner", candidate_count)
