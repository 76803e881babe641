"""MinHash signatures and LSH band keys.

Signatures are computed from `shingles`, the concatenated 32-bit hashes of several sets, and `counts`, the set sizes,
which must be nonzero. The probability that two sets share a MinHash value equals their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from feedweir.llm.batches import lengths_to_offsets
from feedweir.llm.hashing import GOLDEN_RATIO_32, mix64

_EMPTY = np.iinfo(np.uint32).max


def minhash_signatures(
    shingles: np.ndarray, counts: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a row of `num_hashes` independent MinHash values for each set, using one pass per hash."""
    starts = lengths_to_offsets(counts)[:-1]
    permuted = np.empty_like(shingles)
    minima = np.empty((num_hashes, len(counts)), np.uint32)
    for multiplier, minima_row in zip(
        mix64(np.arange(num_hashes)).astype(np.uint32) | 1, minima, strict=True
    ):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts, out=minima_row
        )
    return minima.T


def one_permutation_signatures(
    shingles: np.ndarray, counts: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute `num_hashes` nearly independent MinHash values per set by one-permutation hashing (Shrivastava, 2017).

    Shingles are hashed into bins, and each bin keeps its minimum. Densification fills each empty bin from the first
    non-empty bin in a per-bin probe sequence that is the same for all sets.
    """
    bins = (shingles * GOLDEN_RATIO_32 >> 16) * np.uint32(num_hashes) >> 16
    minima = np.full(len(counts) * num_hashes, _EMPTY, np.uint32)
    np.minimum.at(
        minima,
        np.repeat(np.arange(len(counts)) * num_hashes, counts) + bins,
        shingles >> 1,
    )

    densified = minima.copy()
    empty_indices = np.flatnonzero(minima == _EMPTY)
    empty_bins = empty_indices % num_hashes
    for probe_bins in np.argsort(
        mix64(np.arange(num_hashes * num_hashes)).reshape(num_hashes, num_hashes)
    ).T:
        if not len(empty_indices):
            break
        densified[empty_indices] = probed_values = minima[
            empty_indices - empty_bins + probe_bins[empty_bins]
        ]
        still_empty = np.flatnonzero(probed_values == _EMPTY)
        empty_indices = empty_indices[still_empty]
        empty_bins = empty_bins[still_empty]
    return densified.reshape(len(counts), num_hashes)


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each signature into one LSH key per band of `rows_per_band` values."""
    banded = signatures.reshape(len(signatures), rows_per_band, -1)
    keys = mix64(np.arange(banded.shape[2]))
    for row in range(rows_per_band):
        keys = mix64(keys ^ banded[:, row])
    return keys
