"""Tests for word hashing against a regex-based reference tokenizer."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.words import hash_words
from tests.llm.corpora import split_ascii_words

TEXT_FRAGMENTS = [*" \t\n\x0b\x0c\r\x00\x1f\xa0aAéÉ", "abcdefg", "x" * 24]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))


@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    assert np.diff(offsets).tolist() == [len(split_ascii_words(text)) for text in texts]
    words = [word for text in texts for word in split_ascii_words(text)]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
