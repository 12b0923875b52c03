"""T-occurrence search over the inverted index of one cell of documents (Li, Lu and Lu, 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from lipomix.llm.arrays import concat_ranges, run_start_mask

# Cost of a binary search relative to a heap operation, as given in the paper.
PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each shingle to a sorted posting list of the ``sets`` that contain it."""

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._n = len(sets)
        self._shingles, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        # Concatenated posting lists; each entry is encoded as list_id * n + set_id.
        self._entries = np.sort(
            list_ids * self._n + np.repeat(np.arange(self._n), self._sizes)
        )
        self._offsets = np.searchsorted(
            self._entries, np.arange(len(self._shingles) + 1) * self._n
        )

    def search(
        self, query: np.ndarray, threshold: Fraction, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the id and overlap of each candidate set that meets ``threshold``, in id order.

        A set sharing T shingles with the query appears in at least T - L posting lists once the L
        longest are excluded. The short lists are merged, and only their matches are looked up in
        the long lists.
        """
        num, denom = threshold.as_integer_ratio()
        required_overlap = -(-num * (len(query) + self._sizes) // (num + denom))
        candidate_mask = candidate_mask & (
            required_overlap <= np.minimum(self._sizes, len(query))
        )
        if not candidate_mask.any():
            return
        min_overlap = int(required_overlap[candidate_mask].min())
        list_ids = np.searchsorted(self._shingles, query)
        list_ids = list_ids[self._shingles.take(list_ids, mode="clip") == query]
        if len(list_ids) < min_overlap:
            return

        lengths = self._offsets[list_ids + 1] - self._offsets[list_ids]
        n_long = min(
            int(min_overlap / (PROBE_COST * math.log2(lengths.max()) + 1)),
            min_overlap - 1,
        )
        short_idx, long_idx = np.split(
            np.argsort(lengths, kind="stable"), [len(list_ids) - n_long]
        )
        entries = self._entries[
            concat_ranges(self._offsets[list_ids[short_idx]], lengths[short_idx])
        ]
        entry_list_ids, set_ids = np.divmod(
            entries[candidate_mask[entries % self._n]], self._n
        )
        starts = np.flatnonzero(run_start_mask(entry_list_ids)).tolist()
        for set_id, overlap in merge_skip(
            set_ids.tolist(), starts, min_overlap - n_long
        ):
            if overlap + n_long >= required_overlap[set_id]:
                probes = list_ids[long_idx] * self._n + set_id
                found = self._entries.take(
                    np.searchsorted(self._entries, probes), mode="clip"
                )
                overlap += int(np.count_nonzero(found == probes))
                if overlap >= required_overlap[set_id]:
                    yield set_id, overlap


def merge_skip(
    values: list[int], starts: list[int], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield each value that occurs in at least ``min_count`` sorted lists, with its count.

    The lists are concatenated in ``values`` at offsets ``starts``. If the smallest value occurs too
    rarely, no value below the ``min_count``-th smallest list head can qualify, so the lists with
    smaller heads skip forward to it.
    """
    stops = [*starts[1:], len(values)]
    heap = [
        (values[start], start, stop) for start, stop in zip(starts, stops, strict=False)
    ]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            yield value, len(popped)
            target = value + 1
        else:
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, pos, stop in popped:
            if (pos := bisect_left(values, target, pos, stop)) < stop:
                heapq.heappush(heap, (values[pos], pos, stop))
