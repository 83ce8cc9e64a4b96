"""Test language identification: n-gram features, FTRL training and held-out accuracy."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.char_ngrams import NgramCounts
from riskloom.llm.ftrl import Ftrl, fit_temperature, log_softmax
from riskloom.llm.language_id import LanguageIdentifier
from riskloom.sources.tables import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_random_text

# Synthetic languages that share an alphabet but differ in letter frequencies.
ALPHABETS = {"aa": "aaaabcde", "bb": "abbbbcde", "cc": "abccccde"}
LABELLED_SCHEMA = "text string, lang string"


def make_labelled_rows(seed, rows_per_language):
    rng = Random(seed)
    return [
        (make_random_text(rng, 25, ALPHABETS[lang]), lang)
        for lang in list(ALPHABETS) * rows_per_language
    ]


@pytest.fixture(scope="module")
def training_rows():
    return [
        *make_labelled_rows(1, 120),
        (None, "zz"),
        ("abc", None),
        ("", "aa"),
        *[("a a", "aa")] * 50,
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    identifier = LanguageIdentifier(texts_per_language=100, shard_texts=90)
    return identifier.fit(create_small_df(spark, training_rows, LABELLED_SCHEMA))


@given(st.lists(st.text("aBé 1.", max_size=12), min_size=1, max_size=5))
def test_ngrams_do_not_cross_word_or_text_boundaries(texts):
    ngram_counts = NgramCounts.of(pa.array(texts))
    for text, counts in zip(
        texts, np.split(ngram_counts.counts, ngram_counts.offsets[1:-1])
    ):
        words = [f" {word} " for word in regex.findall(r"\p{L}+", text.lower())]
        ngrams = Counter(
            w[i : i + n]
            for w in words
            for n in (1, 2, 3)
            for i in range(len(w) - n + 1)
        )
        del ngrams[" "]
        assert sorted(counts) == sorted(ngrams.values())


def test_l1_penalty_zeroes_uninformative_feature():
    learner = Ftrl(alpha=0.5, l1=2.0)
    state = np.zeros((3, 2, 2))
    learner.learn(
        state, [(np.array([n % 2, 2]), np.ones(2), n % 2) for n in range(200)]
    )
    assert np.sign(learner.weights(state)).tolist() == [[1, -1], [-1, 1], [0, 0]]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    noisy_prefix_text = "e " * 500 + make_random_text(Random(3), 30_000, "bbba")
    texts, labels = zip(*make_labelled_rows(2, 60), (noisy_prefix_text, "bb"))
    rows = sorted(model.predict(make_documents_df(spark, enumerate(texts))).collect())
    is_correct = [row.lang_pred == label for row, label in zip(rows, labels)]
    assert np.mean(is_correct) >= 0.97 and is_correct[-1]
    assert np.mean([row.score for row in rows]) == pytest.approx(
        np.mean(is_correct), abs=0.07
    )


def test_fit_is_independent_of_row_order(spark, model, training_rows):
    identifier = LanguageIdentifier(texts_per_language=100, shard_texts=90)
    refit_model = identifier.fit(
        create_small_df(spark, training_rows[::-1], LABELLED_SCHEMA).repartition(5)
    )
    assert (
        np.array_equal(refit_model.weights, model.weights)
        and refit_model.temperature == model.temperature
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, "12 😀 \u0301"), (2, "bbb abb bbbd")]
    )
    for row in model.predict(docs_df).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (ALPHABETS if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    identified_df = model.keep_identified(docs_df.filter("doc_id IN (1, 2, 9001)"))
    assert identified_df.columns == docs_df.columns and [
        row.doc_id for row in identified_df.collect()
    ] == [2]
    assert model.predict(make_documents_df(spark, [])).collect() == []


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(spark):
    model = LanguageIdentifier().fit(create_small_df(spark, [], LABELLED_SCHEMA))
    docs_df = make_documents_df(spark, [(1, "word"), (2, None)])
    assert {(row.lang_pred, row.score) for row in model.predict(docs_df).collect()} == {
        ("und", 0)
    }
    assert [row.doc_id for row in model.keep_identified(docs_df).collect()] == [1]
