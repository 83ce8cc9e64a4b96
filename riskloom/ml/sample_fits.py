"""Compare many boosted models cheaply: each is fitted in one task and scored on all held-out rows.

Each fit uses a bounded sample of its fold's training rows, so any number of fits can run in one
Spark job. Preprocessing, held-out scoring and the final saved model use the full data.
"""

from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, wait
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.ml.boosting import Sample, SampleTrees
from riskloom.ml.examples import EXAMPLE_LABEL, FEATURES, PreparedDataset
from riskloom.ml.learners import BoostingSettings
from riskloom.ml.validation import Score, mean_auc, score_predictions
from riskloom.operators.reshape import to_matrix, union_with_label
from riskloom.session import (
    map_concurrently,
    map_in_tasks,
    run_concurrently,
    broadcast_by_value,
    submit_action,
)
from riskloom.sources.storage import checkpoint

# Maximum number of labelled rows per fit during a hyperparameter search.
SAMPLE_ROWS = 30_000
# Maximum number of speculative fits. Candidates predicted further ahead are rarely requested.
EARLY_FITS = 3


def sample_by_key_hash(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Return the ``num_rows`` rows whose unique keys have the smallest hashes.

    The threshold is computed from the hashes alone. Sorting full rows would send ``num_rows`` of
    them from every partition to a single task.
    """
    hashes_df = df.select(F.xxhash64(key).alias("draw")).orderBy("draw").limit(num_rows)
    return df.filter(F.xxhash64(key) <= hashes_df.agg(F.max("draw")).first()[0])


def broadcast_training_sample(
    dataset: PreparedDataset, max_rows: int = SAMPLE_ROWS
) -> Broadcast:
    """Bin and broadcast the ``max_rows`` training rows whose keys have the smallest hashes."""
    train_df = dataset.training
    key = train_df.columns[0]
    features = vector_to_array(FEATURES, "float32").alias(FEATURES)
    sample_df = (
        sample_by_key_hash(train_df, key, max_rows)
        .orderBy(F.xxhash64(key), key)
        .limit(max_rows)
    )
    table = sample_df.select(features, EXAMPLE_LABEL).toArrow()
    matrix = to_matrix(table[FEATURES].combine_chunks(), len(dataset.inputs))
    sample = Sample.of(matrix, table[EXAMPLE_LABEL].to_numpy(), balanced=True)
    return broadcast_by_value(train_df.sparkSession, sample)


class SampledFolds:
    """The training sample and all held-out rows of each fold."""

    def __init__(self, folds: Sequence[PreparedDataset], max_rows: int = SAMPLE_ROWS):
        held_out_df = union_with_label(
            {i: fold.held_out for i, fold in enumerate(folds)}, "fold"
        )
        features = vector_to_array(FEATURES, "float32").alias(FEATURES)
        self.samples, self.held_out = run_concurrently(
            lambda: map_concurrently(
                lambda fold: broadcast_training_sample(fold, max_rows), folds
            ),
            lambda: checkpoint(
                held_out_df.select("fold", EXAMPLE_LABEL, features).hint("rebalance")
            ),
        )
        self._expected: Iterable[BoostingSettings] = ()
        self._early: dict[tuple[BoostingSettings, int], Future] = {}

    def expect(self, candidates: Iterable[BoostingSettings]) -> None:
        """Register the settings likely to follow the next evaluation, in order.

        A fit uses only one core per fold, so the next evaluation fits these speculatively on the
        idle cores. Scoring, whose cost grows with the data, is deferred until they are requested.
        """
        self._expected = candidates

    def finish(self) -> None:
        """Wait for the unused speculative fits and discard their results."""
        wait(self._early.values())
        self._early.clear()

    def validation_auc(self, settings: BoostingSettings, seed: int) -> float | None:
        """Fit every fold with these settings, and return the mean held-out AUC."""
        future = self._early.pop((settings, seed), None) or submit_action(
            self.fit, settings, seed
        )
        self._fit_early(seed)
        return mean_auc(
            score for (score,) in self.scores([[model] for model in future.result()])
        )

    def fit(self, settings: BoostingSettings, seed: int) -> list[SampleTrees]:
        """Fit one model on each fold's sample, each in a separate Spark task."""
        return map_in_tasks(
            lambda sample: sample.value.fit(settings, seed), self.samples
        )

    def scores(self, models: Sequence[Sequence[SampleTrees]]) -> list[list[Score]]:
        """Score each fold's models on its held-out rows in a single pass."""
        broadcast_models = broadcast_by_value(self.held_out.sparkSession, models)
        offsets = [0, *accumulate(map(len, models))]

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for fold in np.unique(batch["fold"]).tolist():
                    rows = batch.filter(batch["fold"].to_numpy() == fold)
                    features = to_matrix(rows[FEATURES], len(rows[FEATURES][0]))
                    for position, model in enumerate(
                        broadcast_models.value[fold], offsets[fold]
                    ):
                        columns = np.full(len(rows), position), model.log_odds(features)
                        names = ["position", "value", EXAMPLE_LABEL]
                        yield pa.record_batch(
                            [*columns, rows[EXAMPLE_LABEL].cast("int32")], names
                        )

        schema = f"position long, value double, {EXAMPLE_LABEL} int"
        scores = score_predictions(
            self.held_out.mapInArrow(predict, schema), offsets[-1]
        )
        return [scores[start:stop] for start, stop in pairwise(offsets)]

    def _fit_early(self, seed: int) -> None:
        """Start speculative fits, always reserving enough cores for one on-demand fit."""
        num_cores = self.held_out.sparkSession.sparkContext.defaultParallelism
        max_speculative = min(max(num_cores // len(self.samples) - 1, 0), EARLY_FITS)
        candidates, self._expected = self._expected, ()
        for settings in islice(candidates, max_speculative):
            num_running = sum(not future.done() for future in self._early.values())
            if num_running < max_speculative and (settings, seed) not in self._early:
                self._early[settings, seed] = submit_action(self.fit, settings, seed)
