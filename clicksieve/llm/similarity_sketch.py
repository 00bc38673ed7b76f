"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) with LSH banding.

The probability that two sketches match at a coordinate equals the Jaccard similarity of their sets,
and the number of matches obeys Chernoff bounds, as with independent MinHashes. However, a sketch of
size t needs only O(t log t + n) hashes for a set of n elements, rather than t * n.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from clicksieve.llm.arrays import mix64

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 16


def sketch_sets(
    elements: np.ndarray, sizes: np.ndarray, sketch_size: int, seed: int = 0
) -> np.ndarray:
    """Compute one sketch row per set from the sets' concatenated element hashes and their sizes.

    Each round hashes every element to a bin and a value. A bin keeps the minimum value from the earliest
    round that filled it, and a set is finished once all its bins are filled. The first t = ``sketch_size``
    rounds assign bins at random; round t + j assigns every element to bin j, so a non-empty set has no empty bins.
    """
    bins = np.full((len(sizes), sketch_size), _EMPTY_BIN, np.uint64)
    set_ids = np.arange(len(sizes))
    salts = mix64(np.arange(1, 2 * sketch_size + 1, dtype=np.uint64) + (seed << 32))
    for round_index, salt in enumerate(salts):
        if not len(elements):
            break
        hashes = mix64(elements ^ salt)
        if round_index < sketch_size:
            bin_indices = ((hashes & 0xFFFFFF) * sketch_size >> 24).view(np.int64)
        else:
            bin_indices = round_index - sketch_size
        values = hashes >> _ROUND_BITS | round_index << (64 - _ROUND_BITS)
        np.minimum.at(
            bins.ravel(), np.repeat(set_ids * sketch_size, sizes) + bin_indices, values
        )
        unfinished = bins[set_ids].max(axis=1) == _EMPTY_BIN
        elements = elements[np.repeat(unfinished, sizes)]
        set_ids = set_ids[unfinished]
        sizes = sizes[unfinished]
    return bins


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets are a candidate pair if their sketches match on all rows of any band."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, sketch_size: int, max_miss_rate: float
    ) -> Banding:
        """Return the banding with the most rows per band, which minimises false positives.

        The false negative rate for a pair at the similarity threshold must not exceed ``max_miss_rate``.
        """
        for rows in range(sketch_size, 0, -1):
            if (banding := cls(sketch_size // rows, rows)).miss_chance(
                threshold
            ) <= max_miss_rate:
                return banding
        raise ValueError(
            f"{sketch_size} coordinates are too few for a threshold of {threshold}"
        )

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with the given similarity match in no band."""
        return (1 - similarity**self.rows) ** self.bands

    def buckets(self, sketches: np.ndarray) -> np.ndarray:
        """Return the LSH bucket hash for each band of each sketch. The hash also depends on the band index."""
        salted_hashes = mix64(
            sketches + mix64(np.arange(sketches.shape[1], dtype=np.uint64))
        )
        return (
            salted_hashes.reshape(len(sketches), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )
