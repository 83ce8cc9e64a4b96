"""T-occurrence search over inverted lists with DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
import math

import numpy as np

from riskloom.llm.batches import (
    from_blobs,
    offsets_to_parent_indices,
    find_run_offsets,
    to_blobs,
)

# Coefficient from the paper that controls how much of the threshold is assigned to the long lists.
MU = 0.0085
# The heap merge counts set ids in vectorised windows of this width.
MERGE_WINDOW = 1024
# Candidates that can no longer reach their threshold are pruned after this many long lists.
LISTS_PER_PROBE = 32


class InvertedIndex:
    """Maps each token to a posting list: the sorted ids of the sets that contain it.

    Identical posting lists are stored once and weighted by the number of query tokens sharing them.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        run_offsets = find_run_offsets(tokens[order])
        posting_lists = to_blobs(
            offsets_to_parent_indices(offsets)[order], run_offsets
        ).dictionary_encode()
        self.set_count = len(offsets) - 1
        self.tokens = tokens[order[run_offsets[:-1]]]
        self.list_of_token = posting_lists.indices.to_numpy()
        self.entries, self.offsets = from_blobs(posting_lists.dictionary, np.int64)
        self.lengths = np.diff(self.offsets)
        # Flatten all lists into one sorted key array so a single call can probe many of them.
        self.probe_keys = (
            offsets_to_parent_indices(self.offsets) * self.set_count + self.entries
        )

    def search(self, query: np.ndarray, required: np.ndarray) -> np.ndarray:
        """Return each set ``i < len(required)`` with at least ``required[i]`` query tokens."""
        positions = self.tokens.searchsorted(query).clip(max=len(self.tokens) - 1)
        matched_lists = self.list_of_token[positions[self.tokens[positions] == query]]
        if not len(required) or len(matched_lists) < required.min():
            return np.empty(0, np.int64)
        threshold = int(required.min())
        list_ids, weights = np.unique(
            matched_lists.astype(np.int64), return_counts=True
        )
        longest_first = np.argsort(-self.lengths[list_ids], kind="stable")
        list_ids = list_ids[longest_first]
        weights = weights[longest_first]
        long_budget = threshold / (MU * math.log2(self.lengths[list_ids[0]]) + 1)
        n_long = weights.cumsum().searchsorted(min(long_budget, threshold - 1), "right")
        short_threshold = threshold - int(weights[:n_long].sum())
        candidates, counts = self._merge_skip(
            list_ids[n_long:], weights[n_long:], short_threshold, len(required)
        )
        return self._probe(
            list_ids[:n_long],
            weights[:n_long],
            candidates,
            required[candidates] - counts,
        )

    def _merge_skip(
        self, list_ids: np.ndarray, weights: np.ndarray, threshold: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set ids below ``id_limit`` that reach ``threshold``, and their weighted counts.

        Lists are popped from the heap until their total weight reaches the threshold. No id below
        the last popped head can qualify, so all popped lists skip to it by binary search.
        """
        postings = [
            self.entries[self.offsets[idx] : self.offsets[idx + 1]]
            for idx in list_ids.tolist()
        ]
        weights = weights.tolist()
        heap = [
            (int(posting_list[0]), idx)
            for idx, posting_list in enumerate(postings)
            if posting_list[0] < id_limit
        ]
        heapq.heapify(heap)
        set_ids = [np.empty(0, np.int64)]
        counts = [np.empty(0, np.int64)]
        while True:
            popped, popped_weight = [], 0
            while heap and popped_weight < threshold:
                low, idx = heapq.heappop(heap)
                popped.append(idx)
                popped_weight += weights[idx]
            if popped_weight < threshold:
                return np.concatenate(set_ids), np.concatenate(counts)
            high = min(low + MERGE_WINDOW, id_limit)
            while heap and heap[0][0] < high:
                popped.append(heapq.heappop(heap)[1])
            window_counts = np.zeros(high - low, np.int64)
            for idx in popped:
                start, end = postings[idx].searchsorted((low, high))
                window_counts[postings[idx][start:end] - low] += weights[idx]
                if end < len(postings[idx]) and postings[idx][end] < id_limit:
                    heapq.heappush(heap, (int(postings[idx][end]), idx))
            hits = np.flatnonzero(window_counts >= threshold)
            set_ids.append(hits + low)
            counts.append(window_counts[hits])

    def _probe(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        candidates: np.ndarray,
        remaining: np.ndarray,
    ) -> np.ndarray:
        """Return the candidates with at least ``remaining`` matches, probing shorter lists first."""
        for stop in range(len(list_ids), 0, -LISTS_PER_PROBE):
            undecided = np.flatnonzero(
                (remaining > 0) & (remaining <= weights[:stop].sum())
            )
            if not len(undecided):
                break
            batch = slice(max(stop - LISTS_PER_PROBE, 0), stop)
            lookup_keys = list_ids[batch, None] * self.set_count + candidates[undecided]
            is_present = (
                self.probe_keys.take(
                    self.probe_keys.searchsorted(lookup_keys), mode="clip"
                )
                == lookup_keys
            )
            remaining[undecided] -= weights[batch] @ is_present
        return candidates[remaining <= 0]
