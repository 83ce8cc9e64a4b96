"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, some shift below ``PERIOD`` moves both into the cover sample. Once the
sampled suffixes are ranked, two suffixes with the same first ``PERIOD`` bytes can be compared with
one rank lookup each, regardless of the length of their common prefix. Buckets of suffixes can
therefore be sorted one at a time, without holding the full suffix array in memory.
"""

from collections.abc import Iterator

import numpy as np

from riskloom.llm.batches import (
    offsets_to_parent_indices,
    find_run_offsets,
    uint64_window_view,
)

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 64
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
SUFFIXES_PER_BUCKET = 1 << 16


class DifferenceCoverSorter:
    """Sorts the suffixes of ``data``, treating it as infinitely zero-padded.

    Suffixes that are equal after padding sort shortest first, which gives the usual suffix order.
    """

    def __init__(self, data: np.ndarray):
        self.words = uint64_window_view(data, 4 * PERIOD)
        in_cover = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
        in_cover_by_shift = np.lib.stride_tricks.sliding_window_view(in_cover, PERIOD)[
            :PERIOD
        ]
        self.shifts = (in_cover_by_shift[:, None] & in_cover_by_shift).argmax(axis=2)
        self.slots = in_cover[:PERIOD].cumsum() - 1
        period_starts = np.arange(0, len(data) + PERIOD, PERIOD)
        self.ranks = self._rank_sample((period_starts[:, None] + COVER).ravel())

    def buckets(
        self, positions: np.ndarray, max_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield ``positions`` in suffix order, in buckets of at most ``max_size``."""
        stack = [positions] if len(positions) else []
        while stack:
            bucket = stack.pop()
            if len(bucket) <= max_size:
                yield self.sort(bucket)
                continue
            candidates = self.sort(bucket[:: max(len(bucket) // 32, 1)])
            pivot = candidates[len(candidates) // 2]
            blocks = np.split(bucket, range(max_size, len(bucket), max_size))
            is_less = np.concatenate([self._precede(block, pivot) for block in blocks])
            stack += [bucket[~is_less], bucket[is_less]]

    def sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort one bucket by prefix, then quicksort the remaining ties by sample rank."""
        ties = self._sort_by_prefix(positions)
        while len(ties.open):
            comparisons = self._compare_tied(ties.members(), ties.pivots())
            ties.refine((comparisons + 1).astype(np.uint64), 2)
        return ties.items

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the position pairs whose next ``length`` bytes are equal."""
        matching = np.arange(len(left))
        for depth in range(0, length, 8):
            diff_bits = (
                self.words[left[matching] + depth] ^ self.words[right[matching] + depth]
            )
            matching = matching[
                diff_bits >> np.uint64(8 * max(depth + 8 - length, 0)) == 0
            ]
        return np.bincount(matching, minlength=len(left)) > 0

    def _precede(self, positions: np.ndarray, pivot: int) -> np.ndarray:
        """Return a mask of the suffixes that sort before the suffix at ``pivot``."""
        is_less = np.zeros(len(positions), bool)
        tied = np.arange(len(positions))
        for depth in range(0, PERIOD, 8):
            words = self.words[positions[tied] + depth]
            pivot_word = self.words[pivot + depth]
            is_less[tied] = words < pivot_word
            tied = tied[words == pivot_word]
        is_less[tied] = self._compare_tied(positions[tied], pivot) < 0
        return is_less

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes known to share their first ``PERIOD`` bytes, returning -1, 0 or 1."""
        shift = self.shifts[left % PERIOD, right % PERIOD]
        left = self._slot(left + shift)
        right = self._slot(right + shift)
        return np.sign(self.ranks[left] - self.ranks[right])

    def _slot(self, sample_positions: np.ndarray) -> np.ndarray:
        return (
            sample_positions // PERIOD * len(COVER)
            + self.slots[sample_positions % PERIOD]
        )

    def _sort_by_prefix(self, positions: np.ndarray) -> "_Ties":
        ties, depth = _Ties(positions), 0
        while len(ties.open) and depth < PERIOD:
            key_bits = min(ties.free_bits() // 8, PERIOD - depth) * 8
            ties.refine(
                self.words[ties.members() + depth] >> np.uint64(64 - key_bits), key_bits
            )
            depth += key_bits // 8
        return ties

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample by prefix doubling; a shift by whole periods stays in the sample."""
        ties = self._sort_by_prefix(sample)
        stride = len(COVER)
        ranks = np.zeros(len(sample), np.int64)
        ranks[self._slot(ties.items)] = ties.starts + 1
        while len(ties.open):
            tied = ties.open
            slots = self._slot(ties.members()) + stride
            # Ranks keep decreasing past the end of the data, so the shorter suffix sorts first.
            next_ranks = np.where(
                slots < len(ranks), ranks.take(slots, mode="clip"), len(ranks) - slots
            )
            ties.refine(
                (next_ranks + stride).astype(np.uint64),
                (len(ranks) + stride).bit_length(),
            )
            ranks[self._slot(ties.items[tied])] = ties.starts[tied] + 1
            stride *= 2
        return ranks


class _Ties:
    """Partially sorted items. ``open`` holds the indices of the items that are still tied."""

    def __init__(self, items: np.ndarray):
        self.items = items.astype(np.int64)
        self.starts = np.zeros(len(items), np.int64)
        self.open = np.arange(len(items))
        self.runs = np.array([0, len(items)])

    def members(self) -> np.ndarray:
        return self.items[self.open]

    def pivots(self) -> np.ndarray:
        midpoints = self.open[(self.runs[:-1] + self.runs[1:]) // 2]
        return self.items[midpoints].repeat(np.diff(self.runs))

    def free_bits(self) -> int:
        return 64 - len(self.runs).bit_length()

    def refine(self, keys: np.ndarray, key_bits: int) -> None:
        """Sort each run of ties by ``keys`` of width ``key_bits``, and split it where they differ."""
        keys = (
            offsets_to_parent_indices(self.runs).astype(np.uint64)
            << np.uint64(key_bits)
            | keys
        )
        if (keys[1:] < keys[:-1]).any():
            order = np.argsort(keys)
            self.items[self.open], keys = self.members()[order], keys[order]
        run_offsets = find_run_offsets(keys)
        run_lengths = np.diff(run_offsets)
        self.starts[self.open] = self.open[run_offsets[:-1]].repeat(run_lengths)
        self.open = self.open[(run_lengths > 1).repeat(run_lengths)]
        self.runs = np.concatenate([[0], run_lengths[run_lengths > 1].cumsum()])
