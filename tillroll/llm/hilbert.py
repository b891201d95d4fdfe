"""Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

from collections.abc import Sequence

import numpy as np

MAX_INDEX_BITS = 63


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return each point's Hilbert index on a grid of ``2 ** bits`` cells per side, given one array per axis.

    Consecutive indices are adjacent cells, so any contiguous index range covers a compact region.
    """
    axes = np.array(coordinates, np.int64)
    for level in reversed(range(1, bits)):
        # Rotate and reflect the lower bits into the orientation of the sub-cube selected by this level's bits.
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # Interleave the bits and decode the resulting Gray code to get the index.
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
