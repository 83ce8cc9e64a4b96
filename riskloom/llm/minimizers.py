"""Split texts into segments whose windows share one minimizer (Schleimer et al., 2003)."""

from typing import NamedTuple

import numpy as np
import xxhash

from riskloom.llm.batches import find_run_offsets, uint64_window_view
from riskloom.llm.words import HASH_MULTIPLIER

# Windows processed per block, sized so that repeated passes stay in the CPU cache.
BLOCK_WINDOWS = 1 << 15
POSITION_BITS = np.uint64(32)


class Segments(NamedTuple):
    """Per-segment arrays: text index, byte offset and size, anchor hash and content hash."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Segments:
    """Group each text's consecutive sliding windows of ``window_size`` bytes by their anchor.

    A window's anchor (minimizer) is its ``anchor_size``-byte substring with the smallest hash, with
    ties going to the leftmost. It depends only on the window's content.
    """
    # Find runs over the concatenated texts, then drop the windows that cross a text boundary.
    run_starts = [np.zeros(1, np.int64)]
    anchors = [np.full(1, -1)]
    for block_start in range(0, len(data) - window_size + 1, BLOCK_WINDOWS):
        minimizers = _find_minimizers(
            data[block_start : block_start + BLOCK_WINDOWS + window_size - 1],
            window_size,
            anchor_size,
        )
        starts = find_run_offsets(minimizers)[:-1]
        run_starts.append(starts + block_start)
        anchors.append(minimizers[starts].astype(np.int64) + block_start)
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    change_points = find_run_offsets(anchors)[:-1]
    run_starts = run_starts[change_points]
    anchors = anchors[change_points]
    stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([run_starts, offsets, stops]))
    text_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
    in_text = boundaries[:-1] < stops[text_indices]
    text_indices = text_indices[in_text]
    starts = boundaries[:-1][in_text]
    ends = boundaries[1:][in_text] + window_size - 1
    anchors = anchors[run_starts.searchsorted(starts, "right") - 1]
    content = data.tobytes()
    hashes = _hash_slices(content, anchors, anchors + anchor_size), _hash_slices(
        content, starts, ends
    )
    return Segments(
        text_indices, starts - offsets[text_indices], ends - starts, *hashes
    )


def _find_minimizers(
    data: np.ndarray, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return each window's anchor position, computing hashes and sliding minima by doubling."""
    covered_bytes = min(anchor_size, 8)
    keys = uint64_window_view(data)[: len(data) - covered_bytes + 1] >> np.uint64(
        64 - 8 * covered_bytes
    )
    keys *= HASH_MULTIPLIER
    while covered_bytes < anchor_size:
        step = min(covered_bytes, anchor_size - covered_bytes)
        keys = (keys[:-step] ^ keys[step:] >> np.uint64(7)) * HASH_MULTIPLIER
        covered_bytes += step
    keys = keys >> POSITION_BITS << POSITION_BITS | np.arange(
        len(keys), dtype=np.uint64
    )
    while covered_bytes < window_size:
        step = min(covered_bytes - anchor_size + 1, window_size - covered_bytes)
        keys = np.minimum(keys[:-step], keys[step:])
        covered_bytes += step
    return keys.astype(np.uint32)


def _hash_slices(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    slices = (content[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(starts)
    ).view(np.int64)
