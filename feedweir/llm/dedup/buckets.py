"""Find the LSH buckets that are shared by multiple texts.

Each text has dozens of band keys, nearly all unique to it. One row per key would be the largest shuffle of the
job, so tasks shuffle them as sorted binary packs at twelve bytes per key, and only shared keys become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedweir.llm.batches import iter_chunks, batch_by_weight, map_batches, map_groups
from feedweir.llm.rows import clean_text

# Approximate number of keys a task sorts at a time, both before and after the shuffle.
KEYS_AT_ONCE = 1_000_000

# Computing signatures takes many passes over the shingles, which is fast as long as they fit in the CPU cache.
_CACHED_BYTES = 2**18
_PACKED_KEYS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "salt": pa.int64(),
        "keys": pa.binary(),
        "digests": pa.binary(),
    }
)

type KeysOf = Callable[[pa.Array], np.ndarray]


def find_shared_buckets(
    texts: DataFrame, keys_of: KeysOf, total_keys: int
) -> DataFrame:
    """Return `digest` and `bucket` for each key that a text shares with a different text. May contain duplicates.

    `texts` has `text` and its 64-bit `digest`. `keys_of` returns one row of keys per text, about `total_keys`
    overall. Exact duplicates are always reported, with a null bucket if necessary.
    """
    shard_bits = (total_keys // KEYS_AT_ONCE).bit_length() + 1
    pack_keys = partial(_pack_keys, keys_of, shard_bits)
    cleaned_df = texts.select("digest", clean_text("text").alias("text"))
    packed_df = map_batches(
        cleaned_df, pack_keys, "shard long, salt long, keys binary, digests binary"
    )
    return map_groups(
        packed_df, ["shard", "salt"], _emit_collisions, "digest long, bucket long"
    )


def _iter_bucket_entries(
    keys_of: KeysOf, shard_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield [buckets, digests] arrays. A bucket is a shard id plus 32 bits; the lowest bit flags the first band."""
    for batch in batches:
        digests = batch["digest"].to_numpy()
        for texts in iter_chunks(batch["text"], _CACHED_BYTES):
            buckets = (keys_of(texts) >> (33 - shard_bits) << 1).astype(np.int64)
            buckets[:, 0] |= 1
            yield np.stack(
                [buckets.ravel(), np.repeat(digests[: len(texts)], buckets.shape[1])]
            )
            digests = digests[len(texts) :]


def _pack_keys(
    keys_of: KeysOf, shard_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one unsalted entry per bucket for matching across tasks, and all local collisions under a shared salt.

    This limits skew: however large a bucket is, its unsalted task receives at most one entry per sorted batch.
    """
    for chunks in batch_by_weight(
        _iter_bucket_entries(keys_of, shard_bits, batches),
        lambda chunk: chunk.shape[1],
        KEYS_AT_ONCE,
    ):
        buckets, digests = np.concatenate(chunks, axis=1)
        chunks.clear()
        order = np.argsort(buckets)
        buckets, digests = buckets[order], digests[order]
        is_first = np.diff(buckets, prepend=-1) != 0
        is_shared = ~is_first | (np.diff(buckets, append=-1) == 0)
        yield _pack_by_shard(buckets[is_first], digests[is_first], salt=0)
        yield _pack_by_shard(
            buckets[is_shared], digests[is_shared], salt=int(digests.sum()) | 1
        )


def _pack_by_shard(
    buckets: np.ndarray, digests: np.ndarray, salt: int
) -> pa.RecordBatch:
    shards = buckets >> 32
    keys = buckets.astype(np.uint32)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    shard_ranges = list(pairwise([*starts.tolist(), len(shards)]))
    packed = (
        [values[start:end].tobytes() for start, end in shard_ranges]
        for values in (keys, digests)
    )
    return pa.record_batch(
        [shards[starts], [salt] * len(shard_ranges), *packed], _PACKED_KEYS_SCHEMA
    )


def _find_collisions(packs: list[dict]) -> np.ndarray:
    """Return one shard's collisions as a [digests, buckets] array, with bucket -1 if only exact duplicates collide."""
    keys = np.frombuffer(b"".join(pack["keys"] for pack in packs), np.uint32)
    digests = np.frombuffer(b"".join(pack["digests"] for pack in packs), np.int64)
    order = np.argsort(keys)
    keys, digests = keys[order], digests[order]
    collisions = np.flatnonzero(keys[1:] == keys[:-1])
    has_distinct_digests = np.isin(
        keys[collisions],
        keys[collisions][digests[collisions] != digests[collisions + 1]],
    )
    members = np.union1d(
        collisions[has_distinct_digests], collisions[has_distinct_digests] + 1
    )
    duplicates = digests[
        collisions[~has_distinct_digests & (keys[collisions] & 1 == 1)]
    ]
    buckets = keys[members].astype(np.int64) | packs[0]["shard"] << 32
    entries = np.stack(
        [
            np.append(digests[members], duplicates),
            np.append(buckets, np.full(len(duplicates), -1)),
        ]
    )
    return np.delete(
        entries, np.flatnonzero((entries[:, 1:] == entries[:, :-1]).all(axis=0)), axis=1
    )


def _emit_collisions(shards: Iterator[list[dict]]) -> Iterator[pa.RecordBatch]:
    for chunks in batch_by_weight(
        map(_find_collisions, shards), lambda chunk: chunk.shape[1] + 1, 2**16
    ):
        digests, buckets = np.concatenate(chunks, axis=1)
        yield pa.record_batch(
            {"digest": digests, "bucket": pa.array(buckets, mask=buckets < 0)}
        )
