"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007).

A key with count c is inserted once for each level from 1 to 1 + floor(log2 c). Probing successive
levels until the first miss recovers its quantised count, which is never underestimated. All bits
of a probe fall in the same 64-bit word, so each probe costs one memory access.
"""

from typing import NamedTuple

import numpy as np

from riskloom.llm.words import mix64

BITS_PER_PROBE = 5
MAX_LEVEL = 63


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit keys into shards, so that sorted keys stay sorted across shards."""
    return ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.int64
    )


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a shard's bit array (64-bit words) from distinct keys, sized by its entry count."""
    levels = np.frexp(counts)[1]
    words = np.zeros(
        int(levels.sum(dtype=np.int64)) * bits_per_entry // 64 + 1, np.uint64
    )
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_probe(keys, level, np.uint64(len(words))))
    return words


class LogFrequencyFilter(NamedTuple):
    """A filter with some or all of its ``shards`` shards loaded.

    ``held`` lists the loaded shard ids. Their bit arrays are concatenated in ``words`` and
    delimited by ``offsets``.
    """

    words: np.ndarray
    offsets: np.ndarray
    held: np.ndarray
    shards: int

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the midpoint of its level; 0 if its shard is not loaded."""
        return levels_to_mean_counts(self.levels(keys))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of consecutive levels that contain each key, as ``uint8``."""
        levels = np.zeros(len(keys), np.uint8)
        shard_ids = assign_shards(keys, self.shards)
        active = np.flatnonzero(np.isin(shard_ids, self.held))
        shard_idx = self.held.searchsorted(shard_ids[active])
        starts = self.offsets[shard_idx]
        sizes = np.diff(self.offsets).astype(np.uint64)[shard_idx]
        for level in range(1, MAX_LEVEL + 1):
            word_idx, masks = _probe(keys[active], level, sizes)
            is_present = self.words[starts + word_idx] & masks == masks
            active = active[is_present]
            starts = starts[is_present]
            sizes = sizes[is_present]
            if not len(active):
                break
            levels[active] = level
        return levels


def levels_to_mean_counts(levels: np.ndarray) -> np.ndarray:
    """Return the mean of the range of counts that each level represents."""
    return np.where(levels > 0, np.ldexp(np.float64(0.75), levels) - 0.5, 0)


def _probe(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key at the given level."""
    hashes = mix64(keys + np.uint64(level))
    masks = np.zeros(len(keys), np.uint64)
    for shift in np.arange(BITS_PER_PROBE, dtype=np.uint64) * np.uint64(6):
        masks |= np.uint64(1) << (hashes >> shift & np.uint64(63))
    return ((hashes >> np.uint64(32)) * shard_sizes >> np.uint64(32)).astype(
        np.int64
    ), masks
