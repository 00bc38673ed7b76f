"""Sort a bucket of suffixes and compute its longest common prefix (LCP) array."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from clicksieve.llm.arrays import ranges


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically (Bentley and Sedgewick, 1997).

    Each segment of rows with a common prefix is three-way partitioned around a pivot key at the current
    depth. Only the equal partition advances to the next depth, so common prefixes are not compared again.
    All unsorted segments are processed together so that each step is vectorized with NumPy.
    """
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        segment_ids = np.repeat(np.arange(len(starts)), sizes)
        positions = ranges(starts, sizes)
        rows = order[positions]
        pivots = keys[order[starts + rng.integers(sizes)], depths][segment_ids]
        row_keys = keys[rows, depths[segment_ids]]
        partition_ids = 3 * segment_ids + (row_keys >= pivots) + (row_keys > pivots)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = starts[:, None] + np.cumsum(sizes, axis=1) - sizes
        depths = depths[:, None] + [0, 1, 0]
    return order


class SuffixArray:
    """The sort ranks of byte strings, with the longest common prefix length of each string and its predecessor.

    Strings are zero-padded to ``width``, so results are only valid for strings at least as long as the
    queried prefix.
    """

    def __init__(self, strings: Sequence[bytes], width: int) -> None:
        padded = (
            np.array(strings, f"S{width // 8 * 8 + 8}")
            .view(np.uint8)
            .reshape(len(strings), -1)
        )
        order = multikey_quicksort(padded.view(">u8").astype(np.uint64))
        mismatches = padded[order[1:]] != padded[order[:-1]]
        mismatches[:, width] = True
        self.common = np.concatenate([[width], mismatches.argmax(axis=1)])
        self.rank = np.argsort(order)

    def prefix_classes(self, length: int) -> np.ndarray:
        """Return the dense rank of each string's ``length``-byte prefix."""
        return np.cumsum(self.common < length)[self.rank]
