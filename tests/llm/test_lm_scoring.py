"""Test the log-frequency Bloom filter and the language model against exact counts."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from riskloom.llm.bloom import LogFrequencyFilter, build_shard
from riskloom.llm.lm_scoring import BloomLanguageModel, NgramSettings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    split_ascii_words,
    make_random_text,
)
from tests.support import assert_same_rows


def middle_of_level(count):
    return 0.75 * 2 ** int(count).bit_length() - 0.5 if count else 0


def make_corpus():
    rng = Random(1)
    texts = [make_random_text(rng, size, "abC") for size in (*range(1, 60), 20_000)]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    counts = rng.zipf(1.7, len(keys))
    bit_array = build_shard(keys, counts, bits_per_entry=12)
    bloom = LogFrequencyFilter(
        bit_array, np.array([0, len(bit_array)]), np.array([0]), 1
    )
    errors = bloom.counts(keys) - list(map(middle_of_level, counts))
    assert errors.min() == 0
    assert (errors > 0).mean() < 0.02 and (bloom.counts(absent_keys) > 0).mean() < 0.02


def test_scores_match_exact_counts_with_oversized_filter(spark):
    train_rows = make_corpus()[::2]
    tokenized_docs = [[*split_ascii_words(text), None] for _, text in train_rows]
    unigrams = Counter(token for tokens in tokenized_docs for token in tokens)
    bigrams = Counter(
        pair for tokens in tokenized_docs for pair in pairwise(["", *tokens])
    )
    smoothed_total = unigrams.total() + len(unigrams) + 1

    def interpolated_prob(prev_token, token):
        unigram_count = min(middle_of_level(unigrams[token]), unigrams.total())
        context_count = (
            middle_of_level(unigrams[prev_token]) if prev_token else len(tokenized_docs)
        )
        bigram_count = min(
            middle_of_level(bigrams[prev_token, token]), unigram_count, context_count
        )
        weight = 0.4 * context_count / (context_count + 8)
        return (1 - weight) * (
            unigram_count + 1
        ) / smoothed_total + weight * bigram_count / (context_count or 1)

    settings = NgramSettings(bits_per_entry=4096, shard_bytes=1000)
    model = BloomLanguageModel.fit(make_documents_df(spark, train_rows), settings)
    rows = model.score(make_documents_df(spark, make_corpus())).collect()
    assert (model.train_tokens, len(rows)) == (unigrams.total(), len(make_corpus()))
    for row in rows:
        tokens = [*split_ascii_words(row.text), None]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in unigrams for t in tokens),
        )
        base_score = sum(
            math.log10((unigrams[token] + 1) / smoothed_total) for token in tokens
        )
        score = sum(
            math.log10(interpolated_prob(*pair)) for pair in pairwise(["", *tokens])
        )
        assert (row.base_score, row.score) == pytest.approx((base_score, score))


def test_filter_preserves_magnitude_of_large_counts():
    counts = 2 ** np.arange(50)
    keys = np.random.default_rng(0).integers(0, 2**64, len(counts), np.uint64)
    bit_array = build_shard(keys, counts, bits_per_entry=4096)
    bloom = LogFrequencyFilter(
        bit_array, np.array([0, len(bit_array)]), np.array([0]), 1
    )
    assert bloom.counts(keys).tolist() == list(map(middle_of_level, counts))


# With one byte of text per shard, most shards are empty.
@pytest.mark.parametrize("training_rows, shard_bytes", [(40, 500), (3, 1)])
def test_scores_match_with_and_without_broadcast(
    spark, without_broadcasts, training_rows, shard_bytes
):
    docs_df = make_documents_df(spark, make_corpus()).selectExpr("*", "1 AS block")
    settings = NgramSettings(order=3, shard_bytes=shard_bytes, block_bytes=5000)
    model = BloomLanguageModel.fit(docs_df.limit(training_rows), settings)
    assert model.shards > 1
    assert_same_rows(model.score(docs_df, max_broadcast_bytes=0), model.score(docs_df))
    assert (
        model.score(make_documents_df(spark, []), max_broadcast_bytes=0).collect() == []
    )


def test_word_order_affects_score_but_not_base_score(spark):
    text = make_random_text(Random(2), 30)
    model = BloomLanguageModel.fit(make_documents_df(spark, [(1, text)] * 20))
    rows = [(1, text), (2, " ".join(reversed(text.split())))]
    original_row, reversed_row = sorted(
        model.score(make_documents_df(spark, rows)).collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score > reversed_row.score


def test_empty_training_set_gives_no_known_tokens_and_zero_scores(spark):
    model = BloomLanguageModel.fit(make_documents_df(spark, []))
    rows = model.score(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert {(row.n_known, row.score) for row in rows} == {(0, 0)}
    assert model.score(make_documents_df(spark, [])).collect() == []
