"""Enrich or score streaming loan requests with exactly-once semantics.

The state store retains every request ID for deduplication. History features are aggregated once,
at stream startup. Results are written to append-only tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.evaluation import DECISION_THRESHOLD
from riskloom.plans import forms
from riskloom.plans.model import PROBABILITY, DefaultModel
from riskloom.sources.storage import checkpoint
from riskloom.sources.tables import append_batch
from riskloom.streaming.runner import start_batches

FEATURE_TABLE = "request_features"
DECISION_TABLE = "request_decisions"


def enrich_requests(
    requests_df: DataFrame,
    history_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each valid request with its applicant's 34 history features."""
    history = forms.HistoryFeatureLookup(requests_df.sparkSession, history_dir, "final")

    def enrich_batch(validated_df: DataFrame) -> DataFrame:
        return history.extend(
            validated_df.filter("is_valid").select(*forms.REQUEST_KEYS)
        )

    return _start_request_query(
        requests_df, enrich_batch, output_dir, FEATURE_TABLE, interval
    )


def decide_requests(
    requests_df: DataFrame,
    model: DefaultModel,
    history_dir: str,
    output_dir: str,
    threshold: float = DECISION_THRESHOLD,
    interval: str | None = None,
    history: forms.HistoryFeatureLookup | None = None,
) -> StreamingQuery:
    """Append one decision per request: ``accept``, ``reject`` or ``invalid``.

    Pass ``history`` to reuse model features that were already aggregated from ``history_dir``.
    """
    history = history or forms.HistoryFeatureLookup(
        requests_df.sparkSession, history_dir, model.feature_set
    )

    def decide_batch(validated_df: DataFrame) -> DataFrame:
        scored_df = model.score(history.extend(forms.to_applications(validated_df)))
        return forms.decisions(
            validated_df, scored_df.select(*forms.REQUEST_KEYS, PROBABILITY), threshold
        )

    return _start_request_query(
        requests_df, decide_batch, output_dir, DECISION_TABLE, interval
    )


def _start_request_query(
    requests_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
    table: str,
    interval: str | None,
) -> StreamingQuery:
    """Append transformed new requests to ``table``, and invalid ones to ``<table>_invalid``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = checkpoint(batch_df)
        append_batch(
            forms.invalid_requests(validated_df),
            output_dir,
            f"{table}_invalid",
            batch_id,
        )
        append_batch(transform(validated_df), output_dir, table, batch_id)

    return start_batches(
        forms.validate_requests(requests_df), write_batch, output_dir, table, interval
    )
