"""Vectorised 64-bit string hashing that is deterministic across processes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedweir.llm.batches import get_bytes_and_offsets, positions_in_segments

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_RATIO_32 = np.uint32(GOLDEN_RATIO_64 >> 32)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixing function."""
    state = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        state ^= state >> shift
        state *= multiplier
    return state ^ (state >> 31)


def prefix_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every byte prefix of each word, and the word offsets. Words must be non-empty."""
    data, offsets = get_bytes_and_offsets(words)
    lengths = np.diff(offsets)
    byte_hashes = mix64(positions_in_segments(lengths) << 8 | data)
    prefix_sums = np.cumsum(byte_hashes)
    return (
        prefix_sums - np.repeat((prefix_sums - byte_hashes)[offsets[:-1]], lengths),
        offsets,
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: the `distinct` words, concatenated `codes` indexing them, and word counts per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def dictionary_encode_words(token_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode tokenised texts, dropping empty tokens."""
    tokens = token_lists.flatten()
    is_nonempty = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    counts = np.bincount(
        pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy(),
        minlength=len(token_lists),
    )
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)
