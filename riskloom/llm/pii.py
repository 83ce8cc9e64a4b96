"""Find and redact personal data: loose generators propose spans, and boosted trees choose."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import batches
from riskloom.llm.batches import Columns
from riskloom.llm.frames import deterministic_uniform, unique_column_name
from riskloom.llm.pii_features import extract_features
from riskloom.llm.pii_spans import (
    PREFILTER_PATTERN,
    PII_KINDS,
    SPANS_SCHEMA,
    Span,
    find_candidate_spans,
    strict_spans,
)
from riskloom.ml.boosting import Sample, SampleTrees
from riskloom.ml.learners import BoostingSettings

BOOSTING_SETTINGS = BoostingSettings(
    max_depth=6, learning_rate=0.3, tree_count=40, min_leaf_rows=10, column_fraction=0.5
)
# The share of labelled texts that is held back to calibrate probabilities and thresholds.
CALIBRATION_FRACTION = 0.3
CANDIDATES_PER_BLOCK = 8192


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with Platt's scaling of their log-odds, and a probability threshold per kind.

    Spans that the strict rules prove are always kept. A candidate is added if it reaches its
    threshold and overlaps nothing chosen before it; the likelier goes first, then the longer, then
    the earlier. Every row is judged by itself, without a shuffle. A null text has no spans.
    """

    trees: SampleTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls, labelled: DataFrame, precision: float = 0.97, max_candidates: int = 50_000
    ) -> "PiiDetector":
        """Learn from rows of ``text`` and its true ``spans``.

        At most ``max_candidates`` of their candidates are used, chosen by hash. Each kind gets the
        lowest threshold, one half at least, at which its held-back candidates reach ``precision``.
        """
        texts = labelled.select(
            "text", "spans", deterministic_uniform("text").alias("draw")
        )
        schema = "draw double, features array<float>, label boolean"
        rows = batches.map_batches(
            texts.dropna(subset="text"), _label_candidates, schema
        )
        rows = (
            rows.orderBy(F.xxhash64("draw", "features"), "label")
            .limit(max_candidates)
            .toArrow()
        )
        held_back = rows["draw"].to_numpy() < CALIBRATION_FRACTION
        if held_back.all() or not held_back.any():
            raise ValueError(
                "too few labelled texts hold a candidate to both fit and calibrate"
            )
        values, labels = np.stack(rows["features"].to_numpy()), rows["label"].to_numpy()
        trees = Sample.of(values[~held_back], labels[~held_back]).fit(
            BOOSTING_SETTINGS, seed=0
        )
        log_odds, labels = trees.log_odds(values[held_back]), labels[held_back]
        slope, intercept = _fit_platt_scaling(log_odds, labels)
        chances = _sigmoid(slope * log_odds + intercept)
        kinds = values[held_back, 0]
        thresholds = {
            kind: _find_precision_threshold(
                chances[kinds == code], labels[kinds == code], precision
            )
            for code, kind in enumerate(PII_KINDS)
        }
        return cls(trees, slope, intercept, thresholds)

    def detect(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the ``strict_spans`` and all ``spans``, in code points, by start and then kind."""
        schema = f"strict_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
        return batches.with_batch_columns(
            docs, self._find, schema, F.make_valid_utf8(F.col(text_col))
        )

    def redact(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace each span in the text by its kind, as in ``[EMAIL]``. A null text stays null."""
        name = unique_column_name(docs, "_redacted")

        def redacted(texts: pa.Array) -> Columns:
            found = zip(texts, self._find(texts)["spans"])
            return {
                name: [
                    redact_spans(text.as_py(), spans) if spans else None
                    for text, spans in found
                ]
            }

        text = F.make_valid_utf8(F.col(text_col))
        changed = batches.with_batch_columns(docs, redacted, f"{name} string", text)
        return changed.withColumn(text_col, F.coalesce(name, text_col)).drop(name)

    def probabilities(self, candidates: Iterable[tuple[str, Span]]) -> np.ndarray:
        """Return the calibrated chance that each span of a text is personal data."""
        values = np.array(
            [extract_features(text, span) for text, span in candidates], np.float32
        )
        return _sigmoid(self.slope * self.trees.log_odds(values) + self.intercept)

    def _find(self, chunk: pa.Array) -> Columns:
        suspects = np.flatnonzero(
            pc.match_substring_regex(chunk, PREFILTER_PATTERN).fill_null(False)
        )
        texts = dict(zip(suspects.tolist(), chunk.take(suspects).to_pylist()))
        accepted = {row: [] for row in texts}
        proposed = (
            (row, span)
            for row, text in texts.items()
            for span in find_candidate_spans(text)
        )
        for block in batched(proposed, CANDIDATES_PER_BLOCK):
            chances = self.probabilities((texts[row], span) for row, span in block)
            for (row, span), chance in zip(block, chances.tolist()):
                if chance >= self.thresholds[span.kind]:
                    accepted[row].append(
                        (-chance, span.start - span.end, span.start, span)
                    )
        strict = [[]] * len(chunk)
        spans = [[]] * len(chunk)
        for row, text in texts.items():
            strict[row] = strict_spans(text)
            best_first = (span for *_, span in sorted(accepted[row]))
            spans[row] = _merge_non_overlapping(strict[row], best_first, len(text))
        return {"strict_spans": strict, "spans": spans}


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace spans, sorted by start, with their kinds. Overlapping ones get the first's kind."""
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def _merge_non_overlapping(
    kept: list[Span], offered: Iterable[Span], length: int
) -> list[Span]:
    taken, chosen = np.zeros(length, bool), list(kept)
    for span in kept:
        taken[span.start : span.end] = True
    for span in offered:
        if not taken[span.start : span.end].any():
            taken[span.start : span.end] = True
            chosen.append(span)
    return sorted(chosen, key=Span.order)


def _label_candidates(rows: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def examples() -> Iterator[tuple]:
        for row in (
            row for chunk in batches.iter_text_chunks(rows) for row in chunk.to_pylist()
        ):
            true = {Span(**span) for span in row["spans"] or ()}
            for span in find_candidate_spans(row["text"]):
                yield row["draw"], extract_features(row["text"], span), span in true

    for block in batched(examples(), CANDIDATES_PER_BLOCK):
        draws, features, labels = zip(*block)
        yield {
            "draw": draws,
            "features": list(np.array(features, np.float32)),
            "label": labels,
        }


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit slope and intercept by Newton's method, to labels smoothed as by one more of each."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([log_odds, np.ones(len(labels))])
    line = np.zeros(2)
    for _ in range(25):
        chances = _sigmoid(inputs @ line)
        curvature = (inputs.T * chances * (1 - chances)) @ inputs + 1e-6 * np.eye(2)
        line -= np.linalg.solve(curvature, inputs.T @ (chances - targets))
    return line.tolist()


def _find_precision_threshold(
    chances: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest cut from one half up that is precise enough, or else infinity."""
    for cut in np.linspace(0.5, 1, 100, endpoint=False).tolist():
        if (chances >= cut).any() and labels[chances >= cut].mean() >= precision:
            return cut
    return np.inf
