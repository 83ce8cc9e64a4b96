"""BM25 retrieval: corpus-wide term statistics and a per-shard inverted index."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import batches
from riskloom.llm.batches import (
    Columns,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from riskloom.llm.words import WHITE_SPACE, count_values_per_segment, hash_words

# Words are hashed into this many buckets, bounding the statistics regardless of vocabulary size.
NUM_TERM_BUCKETS = 1 << 20
# Standard BM25 parameters: term frequency saturation and length normalisation strength.
K1, B = 1.2, 0.75
DENSE_POSTINGS_FRACTION = 1 / 16
TERM_STAT_COLUMNS = ("texts", "words", "topic_texts", "topic_bytes")


class TermCounts(NamedTuple):
    """Each document's sorted distinct terms and their frequencies, delimited by ``offsets``."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TermCounts":
        """Count the lower-cased tokens of each text, split on ASCII whitespace and punctuation."""
        hashes, offsets = hash_words(texts, WHITE_SPACE + string.punctuation.encode())
        return cls(
            *count_values_per_segment(
                (hashes & np.uint64(NUM_TERM_BUCKETS - 1)).astype(np.int32), offsets
            )
        )

    def topics(self) -> np.ndarray:
        """Return each document's topic: its smallest hashed term (a MinHash).

        Two documents share a topic with probability equal to their Jaccard similarity.
        """
        min_terms = np.append(self.terms, 0)[self.offsets[:-1]]
        return np.where(np.diff(self.offsets) > 0, min_terms, 0)


class CorpusStatistics(NamedTuple):
    """The IDF of each term, the mean document length in words, and the total bytes per topic."""

    idf: np.ndarray
    mean_length: float
    topic_bytes: np.ndarray

    @classmethod
    def gather(cls, df: DataFrame) -> "CorpusStatistics":
        """Aggregate the whole ``text`` column, collecting at most ``NUM_TERM_BUCKETS`` rows."""
        schema = ", ".join(
            ["term int", *(f"{name} long" for name in TERM_STAT_COLUMNS)]
        )
        partial_df = batches.map_batches(
            df.select("text"), _aggregate_term_stats, schema
        )
        totals = (
            partial_df.groupBy("term")
            .agg(*(F.sum(c).alias(c) for c in TERM_STAT_COLUMNS))
            .toArrow()
        )
        doc_freqs, term_freqs, topic_doc_counts, topic_bytes = (
            np.bincount(
                totals["term"].to_numpy(), totals[c].to_numpy(), NUM_TERM_BUCKETS
            )
            for c in TERM_STAT_COLUMNS
        )
        num_docs = topic_doc_counts.sum()
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
            np.float32
        )
        return cls(idf, max(term_freqs.sum(), 1) / max(num_docs, 1), topic_bytes)


class ShardIndex:
    """An inverted index that retrieves each of its documents at most once.

    A posting list that covers more than ``DENSE_POSTINGS_FRACTION`` of the documents is stored as
    a dense row with one impact score per document.
    """

    def __init__(self, counts: TermCounts, corpus_stats: CorpusStatistics):
        doc_indices = offsets_to_parent_indices(counts.offsets)
        num_docs = len(counts.offsets) - 1
        length_ratios = (
            np.bincount(doc_indices, counts.counts, num_docs) / corpus_stats.mean_length
        )
        saturation = (
            (K1 + 1)
            * counts.counts
            / (counts.counts + K1 * (1 - B + B * length_ratios)[doc_indices])
        )
        impacts = corpus_stats.idf[counts.terms] * saturation
        # Sorting terms with their indices packed into the low bits is faster than an argsort.
        packed = np.sort(
            counts.terms.astype(np.int64) << 32 | np.arange(len(doc_indices))
        )
        order = packed & 0xFFFFFFFF
        list_offsets = find_run_offsets(packed >> 32)
        list_ids = np.empty(len(order), np.int64)
        list_ids[order] = offsets_to_parent_indices(list_offsets)
        is_dense = np.diff(list_offsets) > DENSE_POSTINGS_FRACTION * num_docs
        dense_postings = np.flatnonzero(is_dense[list_ids])
        self._texts = doc_indices[order]
        self._impacts = impacts[order]
        self._rows = (is_dense.cumsum() - 1)[list_ids[dense_postings]]
        self._dense = np.zeros((is_dense.sum(), num_docs), np.float32)
        self._dense[self._rows, doc_indices[dense_postings]] = impacts[dense_postings]
        self._starts = list_offsets[list_ids]
        self._sizes = (np.diff(list_offsets) * ~is_dense)[list_ids]
        self._offsets = counts.offsets
        self._row_offsets = dense_postings.searchsorted(counts.offsets)
        self._penalties = np.zeros(num_docs)
        self._left = num_docs

    def take(self, doc_idx: int) -> None:
        """Mark a document as used, excluding it from later queries."""
        self._penalties[doc_idx] = -np.inf
        self._left -= 1

    def neighbours(self, query_idx: int) -> Iterator[int]:
        """Yield unused documents by descending BM25 score, marking each as used.

        The query consists of all terms of document ``query_idx``. Ties go to the lower index, so
        documents that share no term with the query come last, in index order.
        """
        term_slice = slice(self._offsets[query_idx], self._offsets[query_idx + 1])
        postings = concat_ranges(self._starts[term_slice], self._sizes[term_slice])
        dense_rows = self._rows[
            self._row_offsets[query_idx] : self._row_offsets[query_idx + 1]
        ]
        scores = self._penalties + self._dense.take(dense_rows, axis=0).sum(axis=0)
        scores += np.bincount(
            self._texts[postings], self._impacts[postings], len(scores)
        )
        while self._left:
            best_idx = int(scores.argmax())
            scores[best_idx] = -np.inf
            self.take(best_idx)
            yield best_idx


def _aggregate_term_stats(rows: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = {name: np.zeros(NUM_TERM_BUCKETS, np.int64) for name in TERM_STAT_COLUMNS}
    for chunk in batches.iter_text_chunks(rows):
        counts = TermCounts.of(chunk["text"])
        sizes = (
            pc.binary_length(chunk["text"]).to_numpy().astype(np.int64)
            + batches.ROW_OVERHEAD_BYTES
        )
        np.add.at(totals["texts"], counts.terms, 1)
        np.add.at(totals["words"], counts.terms, counts.counts)
        np.add.at(totals["topic_texts"], counts.topics(), 1)
        np.add.at(totals["topic_bytes"], counts.topics(), sizes)
    seen_terms = np.flatnonzero(totals["texts"] | totals["topic_texts"])
    yield {"term": seen_terms} | {
        name: values[seen_terms] for name, values in totals.items()
    }
