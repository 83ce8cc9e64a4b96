"""Count tokens under a unigram model, using a trie to score common prefixes only once."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import batches
from riskloom.llm.batches import (
    Columns,
    to_code_points,
    offsets_of,
    offsets_to_parent_indices,
    concat_ranges,
)
from riskloom.llm.frames import text_or_empty
from riskloom.session import broadcast_by_value

# SentencePiece's marker for the space before a word.
WORD_START = "▁"
# Longer runs without a space are split into several pre-tokens, which bounds the trie depth.
MAX_PRE_TOKEN_CHARS = 1024
# An out-of-vocabulary character scores this much less than the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
CODE_POINT_BITS = 21
# The first code points that take one, two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their natural log-probabilities."""

    scores: Mapping[str, float]

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the vocabulary of a SentencePiece model, excluding special pieces.

        Unigram scores are used unchanged. BPE scores are integers that only rank the pieces, so
        they are converted to log-probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in piece_ids}
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            normaliser = math.fsum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * normaliser)
                for rank, piece in enumerate(ranked, 1)
            }
        return cls(scores)


class Segmentations(NamedTuple):
    """The token count and log-probability of each pre-token, and the total number of trie nodes."""

    counts: np.ndarray
    scores: np.ndarray
    nodes: int


class _TrieLevel(NamedTuple):
    """The trie nodes at one depth, with each prefix's best forward score and token count.

    ``offsets`` delimits each node's partial piece matches. Each match has a state in the vocabulary
    trie, and the score and token count of the ancestor node where it started.
    """

    scores: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    states: np.ndarray
    start_scores: np.ndarray
    start_counts: np.ndarray


class TrieSegmenter:
    """Inserts pre-tokens into a trie level by level, scoring each node once from its parent.

    A pre-token's count is read from its terminal node. Score ties are broken by fewest tokens.
    """

    def __init__(self, vocabulary: UnigramVocabulary):
        prefixes = {
            piece[:end] for piece in vocabulary.scores for end in range(len(piece) + 1)
        }
        # This state order keeps the incoming edge keys sorted, which allows binary search.
        states = {
            p: i
            for i, p in enumerate(sorted(prefixes | {""}, key=lambda p: (len(p), p)))
        }
        edges = (
            states[p[:-1]] << CODE_POINT_BITS | ord(p[-1]) if p else -1 for p in states
        )
        self._edges = np.fromiter(edges, np.int64)
        self._piece_scores = np.array(
            [vocabulary.scores.get(p, -math.inf) for p in states]
        )
        self._unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> Segmentations:
        """Find the best segmentation of each pre-token in ``code_points``, split at ``offsets``."""
        lengths = np.diff(offsets)
        zero = np.zeros(1, np.int64)
        counts = np.zeros(len(lengths), np.int64)
        scores = np.zeros(len(lengths))
        level = _TrieLevel(zero * 0.0, zero, np.array([0, 1]), zero, zero * 0.0, zero)
        n_nodes = 0
        active = np.flatnonzero(lengths)
        nodes = np.zeros(len(active), np.int64)
        for depth in range(lengths.max(initial=0)):
            edge_keys = nodes << CODE_POINT_BITS | code_points[offsets[active] + depth]
            edges, nodes = np.unique(edge_keys, return_inverse=True)
            level = self._children(level, *np.divmod(edges, 1 << CODE_POINT_BITS))
            is_terminal = lengths[active] == depth + 1
            finished = active[is_terminal]
            terminals = nodes[is_terminal]
            counts[finished], scores[finished] = (
                level.counts[terminals],
                level.scores[terminals],
            )
            active = active[~is_terminal]
            nodes = nodes[~is_terminal]
            n_nodes = n_nodes + len(edges)
        return Segmentations(counts, scores, n_nodes)

    def _children(
        self, level: _TrieLevel, parents: np.ndarray, code_points: np.ndarray
    ) -> _TrieLevel:
        n_matches = np.diff(level.offsets)[parents]
        matches = concat_ranges(level.offsets[parents], n_matches)
        nodes = np.arange(len(parents)).repeat(n_matches)
        edge_keys = level.states[matches] << CODE_POINT_BITS | code_points[nodes]
        states = self._edges.searchsorted(edge_keys)
        has_edge = self._edges.take(states, mode="clip") == edge_keys
        matches = matches[has_edge]
        nodes = nodes[has_edge]
        states = states[has_edge]
        start_scores = level.start_scores[matches]
        start_counts = level.start_counts[matches]

        unknown_scores = level.scores[parents] + self._unknown
        match_scores = self._piece_scores[states]
        match_scores += start_scores
        scores = unknown_scores.copy()
        np.maximum.at(scores, nodes, match_scores)
        counts = level.counts[parents] + np.searchsorted(
            UTF8_LENGTH_BOUNDARIES, code_points, "right"
        )
        counts[unknown_scores < scores] = np.iinfo(np.int64).max
        is_best = match_scores == scores[nodes]
        np.minimum.at(counts, nodes[is_best], start_counts[is_best] + 1)

        offsets = offsets_of(np.bincount(nodes, minlength=len(parents)))
        field_pairs = zip((states, start_scores, start_counts), (0, scores, counts))
        match_fields = (
            np.insert(existing, offsets[1:], new) for existing, new in field_pairs
        )
        return _TrieLevel(
            scores, counts, offsets + np.arange(len(offsets)), *match_fields
        )


def count_tokens(
    docs_df: DataFrame, vocabulary: UnigramVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_pre_tokens``, plus ``n_tokens`` and ``log_probability`` of the best segmentation.

    A pre-token starts at the beginning of the text and at every space. An out-of-vocabulary
    character counts as one token per UTF-8 byte. A null or empty text has no tokens. Rows are
    processed independently, without a shuffle, so duplicate rows get the same counts.
    """
    segmenter = broadcast_by_value(docs_df.sparkSession, TrieSegmenter(vocabulary))

    def count_batch(texts: pa.Array) -> Columns:
        word_lists = pc.split_pattern(texts, " ")
        is_non_empty = pc.binary_length(texts).to_numpy() > 0
        words = word_lists.flatten().dictionary_encode()
        code_points, offsets = to_code_points(words.dictionary)
        code_points = np.insert(code_points, offsets[:-1], ord(WORD_START))
        offsets += np.arange(len(offsets))
        n_pre_tokens = -(-np.diff(offsets) // MAX_PRE_TOKEN_CHARS)
        starts = offsets[:-1].repeat(
            n_pre_tokens
        ) + MAX_PRE_TOKEN_CHARS * concat_ranges(0 * n_pre_tokens, n_pre_tokens)
        segmentations = segmenter.value.segment(
            code_points, np.append(starts, len(code_points))
        )
        text_indices = offsets_to_parent_indices(word_lists.offsets.to_numpy())
        word_ids = words.indices.to_numpy()

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            word_sums = np.add.reduceat(values, offsets_of(n_pre_tokens)[:-1])
            text_sums = np.bincount(text_indices, word_sums[word_ids], len(texts))
            return np.where(is_non_empty, text_sums, 0).astype(values.dtype)

        return {
            "n_pre_tokens": sum_per_text(np.ones_like(starts)),
            "n_tokens": sum_per_text(segmentations.counts),
            "log_probability": sum_per_text(segmentations.scores),
        }

    schema = "n_pre_tokens long, n_tokens long, log_probability double"
    return batches.with_batch_columns(
        docs_df, count_batch, schema, F.make_valid_utf8(text_or_empty(text_col))
    )
