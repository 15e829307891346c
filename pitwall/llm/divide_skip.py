"""T-occurrence search: find the sets in an inverted index that share at least T elements with a query.

MergeSkip and DivideSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008).
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

# The paper's coefficient that balances the cost of merging against that of probing.
_MERGE_COST = 0.0085


class InvertedIndex:
    """Maps each element to a posting list: the sorted ids of the sets that contain it.

    All posting lists share one sorted array of ``term_id * width + set_id``, so one vectorized search probes many.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
            order
        ]
        elements = elements[order]
        is_new_term = np.append(True, elements[1:] != elements[:-1])
        self._width = len(sets)
        self._elements = elements[is_new_term]
        self._postings = (np.cumsum(is_new_term) - 1) * self._width + set_ids
        self._numbers = set_ids

    def search(
        self, query: np.ndarray, threshold: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of ``eligible`` sets containing at least ``threshold`` query elements."""
        empty = np.zeros(0, np.int64)
        eligible_ids = np.flatnonzero(eligible)
        if not len(eligible_ids):
            return empty, empty
        term_ids = np.searchsorted(self._elements, query)
        keys = (
            term_ids[self._elements.take(term_ids, mode="clip") == query] * self._width
        )
        starts = np.searchsorted(self._postings, keys + eligible_ids[0])
        lengths = (
            np.searchsorted(self._postings, keys + eligible_ids[-1], side="right")
            - starts
        )
        longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        if len(longest_first) < threshold:
            return empty, empty

        # A set cannot reach the threshold from the long lists alone, so those only need probing, not merging.
        num_long = min(
            threshold - 1, int(threshold / (_MERGE_COST * math.log2(lengths.max()) + 1))
        )
        long_indices = longest_first[:num_long]
        short_indices = longest_first[num_long:]
        bounds = zip(
            starts[short_indices].tolist(), (starts + lengths)[short_indices].tolist()
        )
        candidates = list(
            merge_skip(
                [self._numbers[start:end].tolist() for start, end in bounds],
                threshold - num_long,
            )
        )
        set_ids, counts = np.array(candidates, np.int64).reshape(-1, 2).T
        set_ids, counts = set_ids[eligible[set_ids]], counts[eligible[set_ids]]

        probes = np.sort(keys[long_indices])[:, None] + set_ids
        counts += (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        ).sum(axis=0)
        return set_ids[counts >= threshold], counts[counts >= threshold]


def merge_skip(
    posting_lists: list[list[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` in ascending id order for ids in at least ``threshold`` of the sorted posting lists."""
    heap = [
        (postings[0], list_index)
        for list_index, postings in enumerate(posting_lists)
        if postings
    ]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        min_id = heap[0][0]
        popped = []
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap)[1])
        if len(popped) >= threshold:
            yield min_id, len(popped)
            target_id = min_id + 1
        else:
            # No id below the new heap minimum can reach the threshold, so advance all popped lists to it.
            popped += [
                heapq.heappop(heap)[1] for _ in range(threshold - 1 - len(popped))
            ]
            target_id = heap[0][0]
        for list_index in popped:
            postings = posting_lists[list_index]
            if postings[-1] >= target_id:
                heapq.heappush(
                    heap, (postings[bisect_left(postings, target_id)], list_index)
                )
