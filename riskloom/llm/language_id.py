"""Identify languages by logistic regression on TF-IDF weights of character n-grams."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import batches
from riskloom.llm.batches import Columns, offsets_to_parent_indices
from riskloom.llm.char_ngrams import CHUNK_BYTES, NUM_FEATURES, NgramCounts
from riskloom.llm.frames import text_or_empty, deterministic_uniform, unique_column_name
from riskloom.llm.ftrl import Ftrl, fit_temperature, log_softmax
from riskloom.session import broadcast_by_value
from riskloom.sources.storage import checkpoint
from riskloom.sources.tables import collect_bounded, create_small_df

UNDETERMINED_LANGUAGE = "und"
# Together with the fixed feature count, this bounds the size of the broadcast model.
MAX_LANGUAGES = 256
# Every Nth sampled text is held out for temperature calibration.
CALIBRATION_STRIDE = 5


class LanguageModel(NamedTuple):
    """Sparse classifier. ``rows`` maps each feature to a row of ``weights``; row 0 is all zeros."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its calibrated probability ``score``, based only on the full text.

        Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the
        model had no training data. Ties between languages are broken alphabetically.
        """
        schema = "lang_pred string, score double"
        return self._annotate(docs, text_col, LanguageModel._judge, schema)

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Drop rows that contain no letters or whose confidence score is below ``min_score``.

        A model with no languages skips the score check and only drops rows without letters.
        """
        flag_col = unique_column_name(docs, "_accepted")

        def flag_accepted(model: LanguageModel, ngrams: NgramCounts) -> Columns:
            is_confident = model._judge(ngrams)["score"] >= min_score
            return {
                flag_col: ngrams.has_letter & (is_confident | (not model.languages))
            }

        return (
            self._annotate(docs, text_col, flag_accepted, f"{flag_col} boolean")
            .filter(flag_col)
            .drop(flag_col)
        )

    def calibrated(self, holdout: DataFrame) -> "LanguageModel":
        """Return a copy with the temperature fitted on a bounded ``text`` and ``label`` sample."""

        def compute_logits(model: LanguageModel, ngrams: NgramCounts) -> Columns:
            return {"logits": list(model._logits(ngrams))}

        scored = self._annotate(holdout, "text", compute_logits, "logits array<double>")
        rows = sorted(scored.select("label", "logits").collect())
        logits = np.reshape(
            [row.logits for row in rows], (len(rows), len(self.languages))
        )
        labels = np.array([row.label for row in rows], int)
        return self._replace(temperature=fit_temperature(logits, labels))

    def _annotate(
        self,
        docs: DataFrame,
        text_col: str,
        compute_columns: Callable[..., Columns],
        schema: str,
    ) -> DataFrame:
        broadcast_model = broadcast_by_value(docs.sparkSession, self)

        def process_chunk(texts: pa.Array) -> Columns:
            return compute_columns(broadcast_model.value, NgramCounts.of(texts))

        text = F.make_valid_utf8(text_or_empty(text_col))
        return batches.with_batch_columns(
            docs, process_chunk, schema, text, limit=CHUNK_BYTES
        )

    def _logits(self, ngrams: NgramCounts) -> np.ndarray:
        values = ngrams.tf_idf(self.idf)
        weight_rows = self.rows[ngrams.features]
        doc_indices = offsets_to_parent_indices(ngrams.offsets)
        n_docs = len(ngrams.has_letter)
        class_logits = [
            np.bincount(doc_indices, values * weights[weight_rows], n_docs)
            for weights in self.weights.T
        ]
        return np.column_stack(class_logits)

    def _judge(self, ngrams: NgramCounts) -> Columns:
        is_classifiable = ngrams.has_letter & bool(self.languages)
        log_probs = log_softmax(self._logits(ngrams) / self.temperature)
        class_names = np.array([*self.languages, UNDETERMINED_LANGUAGE], object)
        return {
            "lang_pred": class_names[
                np.where(is_classifiable, log_probs.argmax(axis=1), -1)
            ],
            "score": np.where(is_classifiable, np.exp(log_probs.max(axis=1)), 0.0),
        }


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trains a language classifier, ignoring rows with a null text or label.

    Inverse document frequencies are computed over all remaining rows. The classifier is fitted on
    at most ``texts_per_language`` distinct, untruncated texts per language, sampled by hash. Shards
    of about ``shard_texts`` texts train in parallel, and their states are averaged after each epoch.
    """

    texts_per_language: int = 1500
    shard_texts: int = 1000
    epochs: int = 2
    learner: Ftrl = Ftrl()
    text_col: str = "text"
    label_col: str = "lang"

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Train and calibrate a model. The result is deterministic and independent of row order."""
        text = F.make_valid_utf8(F.col(self.text_col)).alias("text")
        labelled = docs.select(text, F.col(self.label_col).alias("lang")).dropna()
        label_counts = sorted(
            collect_bounded(labelled.groupBy("lang").count(), MAX_LANGUAGES, "labels")
        )
        if not label_counts:
            return LanguageModel(
                [], np.ones(NUM_FEATURES), np.zeros(NUM_FEATURES, int), np.zeros((1, 1))
            )
        idf = _compute_idf(labelled, sum(count for _, count in label_counts))
        sample = self._sample(labelled, label_counts)
        is_holdout = F.col("place") % CALIBRATION_STRIDE == 0
        features, weights = self._train(
            sample.filter(~is_holdout), idf, len(label_counts)
        )
        is_nonzero = weights.any(axis=1)
        weight_rows = np.zeros(NUM_FEATURES, np.int32)
        weight_rows[features[is_nonzero]] = np.arange(is_nonzero.sum()) + 1
        weights = np.vstack([np.zeros(len(label_counts)), weights[is_nonzero]]).astype(
            np.float32, order="F"
        )
        model = LanguageModel(
            [language for language, _ in label_counts], idf, weight_rows, weights
        )
        return model.calibrated(sample.filter(is_holdout))

    def _sample(
        self, labelled: DataFrame, label_counts: list[tuple[str, int]]
    ) -> DataFrame:
        """Draw a stratified sample and number each language's texts from 1.

        Only about twice the target sample size is shuffled.
        """
        fractions = create_small_df(
            labelled.sparkSession,
            (
                (language, label, 2 * self.texts_per_language / n)
                for label, (language, n) in enumerate(label_counts)
            ),
            "lang string, label int, share double",
        )
        sampled = labelled.withColumn("draw", deterministic_uniform("text")).join(
            F.broadcast(fractions), "lang"
        )
        sampled = (
            sampled.filter("draw < share").select("label", "draw", "text").distinct()
        )
        row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
        ranked = sampled.select("label", row_number.alias("place"), "text")
        return checkpoint(ranked.filter(F.col("place") <= self.texts_per_language))

    def _train(
        self, sample: DataFrame, idf: np.ndarray, n_classes: int
    ) -> list[np.ndarray]:
        """Return the features present in the sample and their trained weights."""
        n_shards = max(math.ceil(sample.count() / self.shard_texts), 1)
        sharded = sample.withColumn(
            "shard", F.pmod(F.xxhash64("place"), F.lit(n_shards))
        )
        features = np.empty(0, np.int32)
        state = np.empty((0, 2, n_classes), np.float32)
        for _ in range(self.epochs):
            broadcast_state = broadcast_by_value(
                sample.sparkSession, (idf, features, state)
            )
            updates = batches.map_groups(
                sharded,
                ["shard"],
                lambda batch, broadcast_state=broadcast_state: self._learn_shard(
                    batch, *broadcast_state.value
                ),
                "shard long, features binary, change binary",
            )
            updates = sorted(updates.collect())
            features_by_shard = [
                np.frombuffer(update.features, np.int32) for update in updates
            ]
            if not len(features):
                features = np.unique(np.concatenate([features, *features_by_shard]))
                state = np.zeros((len(features), 2, n_classes), np.float32)
            for shard_features, update in zip(features_by_shard, updates):
                delta = np.frombuffer(update.change, np.float32).reshape(
                    -1, 2, n_classes
                )
                state[features.searchsorted(shard_features)] += delta / len(updates)
        return [features, self.learner.weights(state)]

    def _learn_shard(
        self,
        batch: pa.RecordBatch,
        idf: np.ndarray,
        features: np.ndarray,
        state: np.ndarray,
    ) -> Columns:
        """Train one epoch on a shard, interleaving its languages, and return the state delta."""
        batch = batch.sort_by([("place", "ascending"), ("label", "ascending")])
        doc_features, doc_values = [], []
        for chunk in batches.iter_text_chunks([batch], CHUNK_BYTES):
            ngrams = NgramCounts.of(chunk["text"])
            doc_features += np.split(ngrams.features, ngrams.offsets[1:-1])
            doc_values += np.split(ngrams.tf_idf(idf), ngrams.offsets[1:-1])
        shard_features = np.unique(np.concatenate(doc_features))
        initial_state = np.zeros((len(shard_features), *state.shape[1:]))
        if len(features):
            initial_state += state[features.searchsorted(shard_features)]
        updated_state = initial_state.copy()
        labels = batch["label"].to_numpy()
        self.learner.learn(
            updated_state,
            zip(map(shard_features.searchsorted, doc_features), doc_values, labels),
        )
        delta = (updated_state - initial_state).astype(np.float32).tobytes()
        return {
            "shard": batch["shard"][:1],
            "features": [shard_features.tobytes()],
            "change": [delta],
        }


def _compute_idf(texts: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_freqs(record_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for chunk in batches.iter_text_chunks(record_batches, CHUNK_BYTES):
            doc_freqs += np.bincount(
                NgramCounts.of(chunk["text"]).features, minlength=NUM_FEATURES
            )
        yield {
            "feature": np.flatnonzero(doc_freqs),
            "holders": doc_freqs[doc_freqs > 0],
        }

    partial_counts = batches.map_batches(
        texts.select("text"), count_doc_freqs, "feature int, holders long"
    )
    features, doc_freqs = (
        partial_counts.groupBy("feature").sum("holders").toArrow().columns
    )
    doc_freqs = np.bincount(features.to_numpy(), doc_freqs.to_numpy(), NUM_FEATURES)
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)
