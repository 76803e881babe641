"""Vectorised shingling for batches of texts."""

from __future__ import annotations

import numpy as np


def shingle_columns(
    symbols: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Split texts, given as concatenated nonzero `symbols`, into shingles of length `width`.

    Returns one array per shingle position, a mask of the rows that are valid shingles, and the shingle count per
    text. A non-empty text shorter than `width` is zero-padded to produce one shingle.
    """
    counts = np.maximum(lengths - width + 1, lengths > 0)

    def build_prefix_mask(sizes: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([sizes, lengths + width - sizes]).ravel(),
        )

    is_symbol = build_prefix_mask(lengths)
    padded = np.zeros(len(is_symbol) + width, symbols.dtype)
    padded[: len(is_symbol)][is_symbol] = symbols
    return (
        [padded[shift : shift + len(is_symbol)] for shift in range(width)],
        build_prefix_mask(counts),
        counts,
    )
