"""Compute 64-bit hashes of the words and word shingles in a chunk of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from riskloom.llm.batches import (
    byte_view,
    iter_chunk_slices,
    offsets_of,
    concat_ranges,
    uint64_window_view,
)

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Spans up to this size use vectorized hashing; longer ones are hashed individually.
SHORT_SPAN_BYTES = 48
# Sized so that a block of text and its intermediate arrays fit in the CPU cache.
CACHE_BLOCK_BYTES = 1 << 17
WHITE_SPACE = b" \t\n\v\f\r"


def hash_values(values: pa.Array) -> np.ndarray:
    """Hash each string or binary value."""
    blobs = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, blobs), np.uint64, len(blobs))


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on all input bits."""
    for _ in range(2):
        keys = (keys ^ (keys >> np.uint64(32))) * HASH_MULTIPLIER
    return keys ^ (keys >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans, eight bytes at a time."""
    windows = uint64_window_view(data)

    def update_hashes(
        hashes: np.ndarray, positions: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        excess_bits = np.maximum(64 - 8 * remaining, 0).view(np.uint64)
        return mix64(hashes ^ windows[positions] >> excess_bits)

    hashes = update_hashes(sizes.view(np.uint64) * HASH_MULTIPLIER, starts, sizes)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, SHORT_SPAN_BYTES, 8):
        hashes[pending] = update_hashes(
            hashes[pending], starts[pending] + offset, sizes[pending] - offset
        )
        pending = pending[sizes[pending] > offset + 8]
    for i in pending.tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return hashes


def hash_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, and the per-text offsets.

    Texts are ASCII-lowercased and split into words on the ASCII ``separators``.
    """
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    hashes = [np.empty(0, np.uint64)]
    counts = [np.empty(0, np.int64)]
    for rows in iter_chunk_slices(texts, CACHE_BLOCK_BYTES):
        data, offsets = byte_view(texts[rows])
        normalized = b" ".join([b"", *np.split(data, offsets[1:-1]), b""]).translate(
            translation_table
        )
        data = np.frombuffer(normalized, np.uint8)
        offsets = offsets + np.arange(len(offsets))
        starts, ends = (np.flatnonzero(np.diff(data == ord(" "))) + 1).reshape(-1, 2).T
        hashes.append(hash_spans(data, starts, ends - starts))
        counts.append(np.diff(starts.searchsorted(offsets)))
    return np.concatenate(hashes), offsets_of(np.concatenate(counts))


def count_values_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each segment's sorted distinct values, their counts, and the per-segment offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    bounds = np.flatnonzero(is_run_start)
    return values[bounds[:-1]], np.diff(bounds), bounds.searchsorted(offsets)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct ``width``-word shingle hashes, and the per-text offsets.

    A text with fewer words yields a single shingle of all its words; one with no words yields none.
    """
    word_hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    # Zero-pad each text so that its shingles do not extend into the next one.
    padded = np.insert(word_hashes, offsets[1:].repeat(width), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        shingles += padded[shift : shift + len(shingles)]
        shingles *= HASH_MULTIPLIER
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    positions = concat_ranges(
        offsets[:-1] + width * np.arange(len(word_counts)), shingle_counts
    )
    distinct, _, set_offsets = count_values_per_segment(
        shingles[positions], offsets_of(shingle_counts)
    )
    return distinct, set_offsets
