"""Tests for trie-based token counting against brute-force segmentation."""

import math
from functools import cache
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.batches import CHUNK_BYTES, to_code_points
from riskloom.llm.queries import COUNTING_MODEL, get_tokenizer_path
from riskloom.llm.token_counts import TrieSegmenter, UnigramVocabulary, count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_random_text
from tests.support import get_physical_plan

VOCABULARIES = st.dictionaries(
    st.text("abé", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
)


def iter_segmentations(word, scores, unknown_score):
    """Yield the negated score and token count of every possible segmentation of a word."""
    if not word:
        yield 0, 0
        return
    prefixes = [
        (n, scores[word[:n]], 1) for n in range(1, len(word) + 1) if word[:n] in scores
    ]
    for size, score, num_tokens in [
        *prefixes,
        (1, unknown_score, len(word[0].encode())),
    ]:
        for loss, count in iter_segmentations(word[size:], scores, unknown_score):
            yield loss - score, count + num_tokens


def segment(scores, words):
    segmenter = TrieSegmenter(UnigramVocabulary(scores))
    return segmenter.segment(*to_code_points(pa.array(words, pa.string())))


@given(VOCABULARIES, st.lists(st.text("abé😀", max_size=7)))
def test_trie_finds_optimal_segmentation(scores, words):
    actual = segment(scores, words)
    expected = [
        min(iter_segmentations(word, scores, min(scores.values()) - 10))
        for word in words
    ]
    assert list(zip(-actual.scores, actual.counts)) == expected


def test_shared_prefix_is_scored_once():
    words = ["train", "training", "trains", "tra", "train"]
    assert segment({"a": -1.0}, words).nodes == len("training") + 1


def test_very_long_word_is_counted_without_truncation(spark):
    vocabulary = UnigramVocabulary({"▁a": -1.0, "aa": -1.0, "a": -1.5})
    row = count_tokens(
        make_documents_df(spark, [(1, "a" * 204_799)]), vocabulary
    ).first()
    assert (row.n_pre_tokens, row.n_tokens) == (200, 102_400)


def test_counts_full_documents_without_shuffle(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path(COUNTING_MODEL)
    )
    assert math.fsum(map(math.exp, vocabulary.scores.values())) == pytest.approx(1)
    unknown_score = min(vocabulary.scores.values()) - 10
    best_segmentation = cache(
        lambda word: min(
            iter_segmentations(f"▁{word}", vocabulary.scores, unknown_score)
        )
    )
    rows = [
        (1, "the cat  sat\non it "),
        (2, make_random_text(Random(0), 20_000, "et")),
        *EDGE_CASE_ROWS,
    ]
    counts_df = count_tokens(make_documents_df(spark, rows), vocabulary)
    assert "Exchange" not in get_physical_plan(counts_df)
    for row, (_, text) in zip(counts_df.collect(), rows, strict=True):
        segmentations = (
            [best_segmentation(word) for word in text.split(" ")] if text else []
        )
        assert (row.n_pre_tokens, row.n_tokens) == (
            len(segmentations),
            sum(count for _, count in segmentations),
        )
        assert row.log_probability == pytest.approx(
            -sum(loss for loss, _ in segmentations)
        )
    assert (
        count_tokens(make_documents_df(spark, [(1, None)]), vocabulary).first().n_tokens
        == 0
    )
    assert count_tokens(make_documents_df(spark, []), vocabulary).collect() == []


def test_counts_are_correct_when_batch_spans_multiple_chunks(spark):
    rows = [(1, "b " * (CHUNK_BYTES // 2)), (2, "a a"), (3, ""), (4, "é")]
    counts_df = count_tokens(
        make_documents_df(spark, rows).coalesce(1), UnigramVocabulary({"▁a": -1.0})
    )
    assert [row.n_tokens for row in counts_df.drop("text").collect()[1:]] == [2, 0, 5]
