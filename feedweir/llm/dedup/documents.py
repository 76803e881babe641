"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for each of its L hash tables. Here m small collections are computed
and each pair of them keys a table, so L = m(m - 1)/2 tables need only O(sqrt(L)) minhashes
(Andoni and Indyk, "Efficient algorithms for substring near neighbor problem", 2006).
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, to_json

from feedweir.llm.batches import lengths_to_offsets, map_texts
from feedweir.llm.dedup.classes import assign_cluster_representatives
from feedweir.llm.dedup.links import SimilarityConfig
from feedweir.llm.dedup.minhash import band_keys, minhash_signatures
from feedweir.llm.dedup.shingles import shingle_columns
from feedweir.llm.hashing import (
    GOLDEN_RATIO_64,
    EncodedWords,
    mix64,
    prefix_hashes,
    dictionary_encode_words,
)
from feedweir.llm.rows import WORD_PATTERN, identity, pack_row, unpack_row
from feedweir.operators.joins import get_earliest_per_key, lookup
from feedweir.sources.scratch import Scratch, pin, releasing_shuffles

HASHES_PER_COLLECTION = 3
BLOCK_BYTES = 4 * 2**20


def min_collections_for_miss_rate(threshold: float, miss_rate: float) -> int:
    """Return the fewest collections for a pair at `threshold` to match in two with probability >= 1 - `miss_rate`."""
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and miss_rate between 0 and 1"
        )
    p_match = threshold**HASHES_PER_COLLECTION
    return next(
        m
        for m in count(2)
        if (1 - p_match) ** m + m * p_match * (1 - p_match) ** (m - 1) <= miss_rate
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the cluster's minimum id) and `kept` (whether the document has that id).

    Shingles are the distinct n-grams of `width` words, after ASCII lowercasing; a shorter document is one shingle.
    Documents match if the Jaccard similarity of their full shingle sets is at least `threshold`. A pair exactly
    at the threshold is missed with probability `miss_rate`, and more similar pairs far less often.

    Null texts and texts without words have no shingles and no matches. Null ids sort last. Duplicate rows get
    the same result, so they may all be `kept`; `drop_near_duplicates` keeps only one of them.
    """
    shingle_count = map_texts(text, partial(_count_distinct_shingles, width), "long")
    packed_df = pack_row(docs, place=identity(doc_id, text), size=shingle_count)
    clustered_df = lookup(
        packed_df,
        _cluster_documents(docs, threshold, width, miss_rate, doc_id, text),
        ["place"],
    )
    component_id = coalesce("first", "place")["id"]
    is_representative = component_id.eqNullSafe(col("place.id"))
    return unpack_row(
        clustered_df,
        n_shingles=col("size"),
        component_id=component_id,
        kept=is_representative,
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the minimum id, per `find_near_duplicates` cluster, plus all rows without words."""
    clusters_df = _cluster_documents(docs, threshold, width, miss_rate, doc_id, text)
    packed_df = pack_row(docs, place=identity(doc_id, text))
    deduped_df = lookup(
        packed_df,
        clusters_df.filter("place != first OR repeats > 1").select("place"),
        ["place"],
        "left_anti",
    )
    duplicate_keys_df = clusters_df.filter("place = first AND repeats > 1").select(
        "place"
    )
    if not duplicate_keys_df.isEmpty():
        tied_df = lookup(packed_df, duplicate_keys_df, ["place"], "left_semi")
        deduped_df = deduped_df.unionByName(
            get_earliest_per_key(tied_df, ["place"], to_json("row"))
        )
    return unpack_row(deduped_df)


def _cluster_documents(
    docs: DataFrame,
    threshold: float,
    width: int,
    miss_rate: float,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return each candidate duplicate's key (`place`), cluster representative (`first`) and row count (`repeats`)."""
    collections = min_collections_for_miss_rate(threshold, miss_rate)
    similarity = SimilarityConfig(
        _encode_words, width, Fraction(str(threshold)), BLOCK_BYTES
    )
    non_blank_df = docs.filter(col(text).rlike(WORD_PATTERN))
    items_df = non_blank_df.select(
        identity(doc_id, text).alias("place"), col(text).alias("text")
    )
    with releasing_shuffles(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        keys_of = partial(_lsh_keys, width, collections)
        clusters_df = assign_cluster_representatives(
            items_df,
            keys_of,
            math.comb(collections, 2) * docs.count(),
            similarity,
            scratch,
        )
        return pin(
            clusters_df.groupBy("place", "first").agg(F.count("*").alias("repeats"))
        )


def _split_words(texts: pa.Array) -> EncodedWords:
    return dictionary_encode_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = _split_words(texts)
    return words.codes + 1, words.counts


def _shingle_hashes(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles, including duplicates, and the shingle count per text."""
    words = _split_words(texts)
    prefixes, offsets = prefix_hashes(words.distinct)
    columns, starts, counts = shingle_columns(
        mix64(prefixes[offsets[1:] - 1])[words.codes], words.counts, width
    )
    return (
        mix64(
            reduce(lambda acc, column: acc * GOLDEN_RATIO_64 + column, columns)[starts]
        ),
        counts,
    )


def _count_distinct_shingles(width: int, texts: pa.Array) -> pa.Array:
    hashes, counts = _shingle_hashes(width, texts)
    sorted_segments = (
        np.sort(hashes[start:end])
        for start, end in pairwise(lengths_to_offsets(counts))
    )
    return pa.array(
        counts
        - [
            np.count_nonzero(segment[1:] == segment[:-1]) for segment in sorted_segments
        ],
        pa.int64(),
    )


def _lsh_keys(width: int, collections: int, texts: pa.Array) -> np.ndarray:
    hashes, counts = _shingle_hashes(width, texts)
    minhashes = minhash_signatures(
        hashes.astype(np.uint32), counts, collections * HASHES_PER_COLLECTION
    )
    collection_keys = band_keys(minhashes, HASHES_PER_COLLECTION)
    left, right = np.triu_indices(collections, 1)
    return mix64(collection_keys[:, left] * GOLDEN_RATIO_64 + collection_keys[:, right])
