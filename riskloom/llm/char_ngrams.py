"""Hashed character n-grams of a chunk of texts, and their TF-IDF weights."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import to_code_points, offsets_of, offsets_to_parent_indices
from riskloom.llm.words import count_values_per_segment

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3
# Counting n-grams uses about 50 times the chunk size in memory.
CHUNK_BYTES = 1 << 20

SPACE_CODE_POINT = ord(" ")
# An odd multiplier with well-distributed bits, near 2**32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramCounts(NamedTuple):
    """Each text's sorted distinct ``features`` and their ``counts``, delimited by ``offsets``."""

    features: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "NgramCounts":
        """Count the n-grams in each run of lower-cased letters, space-padded on both sides."""
        code_points, offsets, has_letter = _normalise_to_code_points(texts)
        is_space = code_points == SPACE_CODE_POINT
        hashes = np.zeros(len(code_points), np.uint32)
        keys = np.empty((len(code_points), MAX_NGRAM_LENGTH), np.uint32)
        crosses_space = np.zeros(len(code_points), bool)
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes ^ hashes >> np.uint32(15) ^ np.roll(code_points, -shift)
            ) * HASH_MULTIPLIER
            ends_in_space = np.roll(is_space, -shift)
            is_invalid = crosses_space | (
                is_space & ends_in_space if shift < 2 else False
            )
            keys[:, shift] = np.where(
                is_invalid, NUM_FEATURES, hashes >> np.uint32(32 - FEATURE_BITS)
            )
            crosses_space |= ends_in_space & (shift > 0)
        features, counts, offsets = count_values_per_segment(
            keys.ravel(), offsets * MAX_NGRAM_LENGTH
        )
        is_valid = features < NUM_FEATURES
        offsets = offsets_of(is_valid)[offsets]
        return cls(
            features[is_valid].view(np.int32), counts[is_valid], offsets, has_letter
        )

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return the (1 + ln count) * idf weight of each feature, L2-normalised per text."""
        weights = (1 + np.log(self.counts)) * idf[self.features]
        doc_indices = offsets_to_parent_indices(self.offsets)
        return weights / np.sqrt(np.bincount(doc_indices, weights**2))[doc_indices]


def _normalise_to_code_points(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised code points, their offsets, and whether each text contains a letter."""
    code_points, offsets = to_code_points(texts)
    char_map = np.full(code_points.max(initial=0) + 1, SPACE_CODE_POINT, np.uint32)
    is_letter = np.zeros(len(char_map), bool)
    for code in np.flatnonzero(np.bincount(code_points)).tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            char_map[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"
    has_letter = np.diff(offsets_of(is_letter[code_points])[offsets]) > 0
    normalised = np.insert(
        char_map[code_points], offsets.repeat(2)[1:-1], SPACE_CODE_POINT
    )
    return normalised, offsets + 2 * np.arange(len(offsets)), has_letter
