"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008) over the posting lists of one tile of sets."""

import heapq
import math
from bisect import bisect_left

import numpy as np

from tallyhouse.functions.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# The paper's coefficient for the cost of probing a list relative to merging it.
_PROBE_COST = 0.0085


def merge_skip(posting_lists: list[list[int]], threshold: int) -> dict[int, int]:
    """Return the values that occur in at least ``threshold`` of the ascending lists, with their occurrence counts.

    If the smallest head occurs in too few lists, no value below the ``threshold``-th smallest head can qualify
    either, so the lists with smaller heads skip to that value by binary search.
    """
    heap = [
        (values[0], list_id, 0)
        for list_id, values in enumerate(posting_lists)
        if values
    ]
    heapq.heapify(heap)
    counts = {}
    while len(heap) >= threshold:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            counts[min_value], resume_at = len(popped), min_value + 1
        else:
            popped += [heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))]
            resume_at = heap[0][0]
        for _, list_id, position in popped:
            values = posting_lists[list_id]
            position = bisect_left(values, resume_at, position)
            if position < len(values):
                heapq.heappush(heap, (values[position], list_id, position))
    return counts


class InvertedIndex:
    """Finds the sets whose Jaccard similarity to an indexed query set is at least ``percent``.

    Each set is encoded as 64-bit integers: its size, followed by the elements that may also occur in other sets.
    """

    def __init__(self, contents: list[bytes], percent: int):
        sets = [np.frombuffer(content, np.int64) for content in contents]
        indexed_counts = np.array([len(values) - 1 for values in sets])
        elements = np.concatenate([values[1:] for values in sets])
        self._percent = percent
        self._sizes = np.array([values[0] for values in sets])
        self._set_offsets = lengths_to_offsets(indexed_counts)
        _, self._lists_of_sets, self._list_lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self._list_offsets = lengths_to_offsets(self._list_lengths)
        # Flatten the postings as list id * number of sets + set id, so one binary search can probe any list.
        self._postings = np.sort(
            self._lists_of_sets * len(sets) + parent_indices(indexed_counts)
        )
        self._holders = self._postings % len(sets)

    def __call__(self, query: int, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the indices of the sets in ``candidate_mask`` that meet the similarity threshold for set ``query``."""
        size, percent = self._sizes[query], self._percent
        list_ids = self._lists_of_sets[
            self._set_offsets[query] : self._set_offsets[query + 1]
        ]
        list_ids = list_ids[self._list_lengths[list_ids] > 1]
        required_overlap = -(-percent * (size + self._sizes) // (100 + percent))
        candidate_mask = candidate_mask & (
            required_overlap <= np.minimum(self._sizes, len(list_ids))
        )
        if not candidate_mask.any():
            return np.empty(0, int)

        min_overlap = int(required_overlap[candidate_mask].min())
        list_ids = list_ids[np.argsort(-self._list_lengths[list_ids], kind="stable")]
        num_long = min(
            int(
                min_overlap
                / (_PROBE_COST * math.log2(self._list_lengths[list_ids[0]]) + 1)
            ),
            min_overlap - 1,
        )
        counts = merge_skip(
            self._wanted_holders(list_ids[num_long:], candidate_mask),
            min_overlap - num_long,
        )
        candidates, overlap = np.array(list(counts.items()), int).reshape(-1, 2).T
        can_qualify = overlap + num_long >= required_overlap[candidates]
        candidates = candidates[can_qualify]
        overlap = overlap[can_qualify]

        probes = list_ids[:num_long, None] * len(self._sizes) + candidates
        overlap += (
            self._postings[np.searchsorted(self._postings[:-1], probes)] == probes
        ).sum(axis=0)
        return candidates[overlap >= required_overlap[candidates]]

    def _wanted_holders(
        self, list_ids: np.ndarray, candidate_mask: np.ndarray
    ) -> list[list[int]]:
        lengths = self._list_lengths[list_ids]
        set_ids = self._holders[concat_ranges(self._list_offsets[list_ids], lengths)]
        positions = np.flatnonzero(candidate_mask[set_ids])
        values = set_ids[positions].tolist()
        bounds = np.searchsorted(positions, lengths_to_offsets(lengths)).tolist()
        return [
            values[start:end] for start, end in zip(bounds, bounds[1:], strict=False)
        ]
