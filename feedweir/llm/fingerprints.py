"""Document fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last seven bytes triggers a piece boundary about once per block, so an edit only affects nearby
boundaries. Each piece contributes one character to a signature. A fingerprint, `block:signature:signature`, contains
signatures for a block size chosen from the text length and for twice that size. Fingerprints are compared by the
edit distance of their signatures at a common block size.

In repetitive text, the rolling hash triggers on every repetition or on none. Such regions are also split about
once per block, so that their share of the signature is proportional to their share of the text.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from feedweir.llm.batches import get_bytes_and_offsets, iter_chunks, map_texts
from feedweir.llm.hashing import mix64

WINDOW = 7
MIN_BLOCK_SIZE = 3

# The block size doubles until a text's expected piece count is at most this value.
TARGET_PIECES = 64

# Above this piece count, the block size is increased until the whole text fits in the signature.
MAX_PIECES = 2 * TARGET_PIECES

# Force a split when more than this many blocks have no trigger. About 1 in 3,000 pieces is this long by chance.
MAX_PIECE_BLOCKS = 8

# Signatures are unrelated unless they share a substring of this length, capped at a quarter of the shorter signature.
MIN_COMMON_SUBSTRING = 4

_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)
_CHUNK_BYTES = 2**17
_FINGERPRINT = re.compile(
    rf"[1-9][0-9]{{0,18}}(?::[A-Za-z0-9+/]{{0,{MAX_PIECES}}}){{2}}"
)


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic fingerprint of the full text. Null or empty text yields `3::`."""
    return map_texts(text, fingerprints_of, "string")


def fingerprints_of(texts: pa.Array) -> pa.Array:
    """Compute `fingerprint` directly on an Arrow array within a task. The array must not contain nulls."""
    return pa.concat_arrays(
        list(map(_compute_fingerprints, iter_chunks(texts, _CHUNK_BYTES)))
    )


def with_fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a `fingerprint` column without a shuffle."""
    return docs.withColumn("fingerprint", fingerprint(text_col))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score two fingerprints from 0 (unrelated, or no common block size) to 1 (identical).

    Returns null if either value is null or malformed, such as an empty string.
    """

    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(_compare_fingerprints, left_batch.to_pylist(), right_batch.to_pylist()),
            pa.float64(),
        )

    return arrow_udf(compare, "double")(left, right)


def _rolling_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the window ending at each byte. Windows are zero-padded at the start of each text."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    windows = np.ndarray(len(data), ">u8", padded, strides=(1,)) & np.uint64(
        256**WINDOW - 1
    )
    for position in range(WINDOW - 1):
        windows[offsets[:-1][np.diff(offsets) > position] + position] &= np.uint64(
            256 ** (position + 1) - 1
        )
    return mix64(windows)


def _find_trigger_points(
    hashes: np.ndarray, offsets: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that end a piece. The same window cannot trigger again within one block size."""
    triggered = hashes < np.repeat(
        np.uint64(2**64 - 1) // block_sizes.astype(np.uint64), np.diff(offsets)
    )
    positions = np.flatnonzero(triggered)
    positions = positions[hashes[positions].argsort(stable=True)]
    text_ids = offsets.searchsorted(positions, "right") - 1
    is_repeat = (
        (np.diff(hashes[positions]) == 0)
        & (np.diff(text_ids) == 0)
        & (np.diff(positions) < block_sizes[text_ids[1:]])
    )
    for i in (np.flatnonzero(is_repeat) + 1).tolist():
        if positions[i] - positions[i - 1] < block_sizes[text_ids[i]]:
            triggered[positions[i]] = False
            positions[i] = positions[i - 1]
    return triggered


def _fallback_boundaries(
    hashes: np.ndarray, boundary: int, end: int, block_size: int
) -> Iterator[int]:
    """Yield split points between `boundary` and `end`, at local hash minima so that they stay content-defined."""
    while end - boundary > 2 * block_size:
        boundary += (
            block_size
            + hashes[boundary + block_size : boundary + 2 * block_size].argmin()
        )
        yield boundary


def _piece_ends(
    hashes: np.ndarray, offsets: np.ndarray, block_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each piece's last byte and the piece count per text, using each text's block size."""
    is_end = _find_trigger_points(hashes, offsets, block_sizes)
    is_end[offsets[1:][np.diff(offsets) > 0] - 1] = True
    ends = np.flatnonzero(is_end)
    lengths = np.diff(ends, prepend=-1)
    piece_block_sizes = np.repeat(block_sizes, np.diff(ends.searchsorted(offsets)))
    for i in np.flatnonzero(lengths > MAX_PIECE_BLOCKS * piece_block_sizes):
        is_end[
            list(
                _fallback_boundaries(
                    hashes, ends[i] - lengths[i], ends[i], piece_block_sizes[i]
                )
            )
        ] = True
    ends = np.flatnonzero(is_end)
    return ends, np.diff(ends.searchsorted(offsets))


def _signatures(hashes: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> list[str]:
    piece_hashes = np.add.reduceat(hashes, np.append(0, ends + 1)[:-1])
    chars = _ALPHABET[mix64(piece_hashes) % len(_ALPHABET)].tobytes().decode()
    return [
        chars[start:end] for start, end in pairwise([0, *np.cumsum(counts).tolist()])
    ]


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(texts)
    hashes = _rolling_hashes(data, offsets)
    block_sizes = np.full(len(texts), MIN_BLOCK_SIZE)
    while (too_fine := block_sizes * TARGET_PIECES < np.diff(offsets)).any():
        block_sizes[too_fine] *= 2
    while True:
        ends, counts = _piece_ends(hashes, offsets, block_sizes)
        too_coarse = (counts < TARGET_PIECES // 2) & (block_sizes > MIN_BLOCK_SIZE)
        if not too_coarse.any():
            break
        block_sizes[too_coarse] //= 2
    while True:
        coarse_ends, coarse_counts = _piece_ends(hashes, offsets, 2 * block_sizes)
        too_fine = np.maximum(counts, coarse_counts) > MAX_PIECES
        if not too_fine.any():
            break
        block_sizes[too_fine] *= 2
        ends, counts = _piece_ends(hashes, offsets, block_sizes)
    fine = _signatures(hashes, ends, counts)
    coarse = _signatures(hashes, coarse_ends, coarse_counts)
    return pa.array(
        map("{}:{}:{}".format, block_sizes.tolist(), fine, coarse), pa.string()
    )


def _compare_fingerprints(left: str | None, right: str | None) -> float | None:
    if not (_FINGERPRINT.fullmatch(left or "") and _FINGERPRINT.fullmatch(right or "")):
        return None
    if left == right:
        return 1.0
    left_signatures = _parse_fingerprint(left)
    right_signatures = _parse_fingerprint(right)
    # The smallest common block size gives the most precise comparison.
    block_size = min(left_signatures.keys() & right_signatures.keys(), default=None)
    return (
        _signature_similarity(left_signatures[block_size], right_signatures[block_size])
        if block_size
        else 0.0
    )


def _parse_fingerprint(fingerprint: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _signature_similarity(left: str, right: str) -> float:
    min_overlap = min(MIN_COMMON_SUBSTRING, max(min(len(left), len(right)) // 4, 1))
    if not any(
        left[start : start + min_overlap] in right
        for start in range(len(left) - min_overlap + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion edit distance with a bit-parallel longest common subsequence (LCS) algorithm."""
    char_masks = defaultdict(int)
    for position, char in enumerate(left):
        char_masks[char] |= 1 << position
    row = full_mask = (1 << len(left)) - 1
    for char in right:
        matched = row & char_masks[char]
        row = (row + matched | row - matched) & full_mask
    lcs_length = len(left) - row.bit_count()
    return len(left) + len(right) - 2 * lcs_length
