"""Assign documents to lanes: parallel streams of context windows filled from a shared pool.

Each lane follows the single-stream algorithm. It appends its seed's nearest neighbour among all unassigned
documents, and the document that overflows the window becomes its next seed. The seeds of all lanes are
batched into one search. A lane that exhausts its hits waits for the next search, so it never takes a worse match.
A lane whose seed has no neighbours left is *idle*. It is reseeded with the earliest unassigned document, after
the seeded lanes have had their turn. A turn fills one window, so no lane takes a whole group of duplicates.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

# Takes seeds, a mask of candidate documents and k, and returns the top k candidates for each seed.
Search = Callable[[list[int], np.ndarray, int], list[np.ndarray]]


@dataclass
class _Lane:
    """Lane state. ``seed`` is None when idle; ``barred`` excludes the last seed and the neighbours assigned for it."""

    number: int
    tokens: int = 0
    seed: int | None = None
    barred: list[int] = field(default_factory=list)


class _DocumentPool:
    """Unassigned documents. A text's id is the index of its first copy, and it is available while any copy remains."""

    def __init__(self, contents: np.ndarray) -> None:
        by_content = np.argsort(contents, kind="stable")
        is_duplicate = np.diff(contents[by_content]) == 0
        self.following = np.full(len(contents), -1)
        self.following[by_content[:-1][is_duplicate]] = by_content[1:][is_duplicate]
        self.available = np.ones(len(contents), bool)
        self.available[by_content[1:][is_duplicate]] = False
        self.next_copy = np.arange(len(contents))
        self.left = len(contents)

    def take(self, text_id: int) -> int:
        """Remove the text's earliest unassigned copy from the pool and return its index."""
        doc_index = self.next_copy[text_id]
        self.next_copy[text_id] = self.following[doc_index]
        self.available[text_id] = self.next_copy[text_id] >= 0
        self.left -= 1
        return doc_index


def fill_lanes(
    search: Search,
    lengths: np.ndarray,
    contents: np.ndarray,
    n_lanes: int,
    window_size: int,
    search_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's lane and assignment order. Documents with equal ``contents`` are duplicates."""
    pool = _DocumentPool(contents)
    lanes = [_Lane(number) for number in range(min(n_lanes, len(contents)))]
    lane_by_doc = np.empty(len(contents), np.int32)
    order_by_doc = np.empty(len(contents), np.int64)

    def assign(lane: _Lane, text_id: int, is_neighbour: bool) -> None:
        order = len(contents) - pool.left
        window_offset = lane.tokens % window_size
        doc_index = pool.take(text_id)
        lane_by_doc[doc_index], order_by_doc[doc_index] = lane.number, order
        if (
            not is_neighbour
            or not window_offset
            or window_offset + lengths[doc_index] >= window_size
        ):
            lane.seed, lane.barred = text_id, []
        lane.barred.append(text_id)
        lane.tokens += int(lengths[doc_index])

    def find_first_eligible(lane: _Lane, ids: np.ndarray) -> int | None:
        return next(
            (
                text_id
                for text_id in map(int, ids[pool.available[ids]])
                if text_id not in lane.barred
            ),
            None,
        )

    def fill_window(lane: _Lane, hits: np.ndarray, is_exhaustive: bool) -> bool:
        """Assign the seed's neighbours to the lane. Return False if more search hits are needed."""
        while (nearest := find_first_eligible(lane, hits)) is not None:
            assign(lane, nearest, is_neighbour=True)
            if lane.seed == nearest:
                return True
        if is_exhaustive:
            lane.seed = None
        return is_exhaustive

    def reseed(lane: _Lane, fallback_seeds: np.ndarray, is_exhaustive: bool) -> None:
        """Assign a fallback seed to an idle lane, using an excluded text only if the pool has no other."""
        text_id = find_first_eligible(lane, fallback_seeds)
        if text_id is None and is_exhaustive and pool.left:
            text_id = int(fallback_seeds[pool.available[fallback_seeds]][0])
        if text_id is not None:
            assign(lane, text_id, is_neighbour=False)

    while pool.left:
        queue = deque(sorted(lanes, key=lambda lane: (lane.seed is None, lane.tokens)))
        max_excluded = max(len(lane.barred) for lane in lanes)
        top_k = search_depth + max_excluded
        n_fallbacks = sum(lane.seed is None for lane in lanes) + max_excluded
        fallback_seeds = np.flatnonzero(pool.available)[:n_fallbacks]
        seeds = sorted(
            {*fallback_seeds.tolist(), *(lane.seed for lane in lanes)} - {None}
        )
        results = dict(zip(seeds, search(seeds, pool.available, top_k), strict=True))
        while queue:
            lane = queue.popleft()
            if lane.seed is None:
                reseed(
                    lane,
                    fallback_seeds,
                    is_exhaustive=len(fallback_seeds) < n_fallbacks,
                )
            if (hits := results.get(lane.seed)) is not None and fill_window(
                lane, hits, is_exhaustive=len(hits) < top_k
            ):
                queue.append(lane)
    return lane_by_doc, order_by_doc
