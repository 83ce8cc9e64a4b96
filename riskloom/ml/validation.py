"""Cross-validation with all preprocessing fitted separately for each fold.

MLlib's ``CrossValidator`` would refit the preprocessing for every parameter set and reports no
training scores. Here each fold's feature vectors are materialised once and reused across learners.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame

from riskloom.ml.examples import EXAMPLE_LABEL, PreparedDataset, Preprocessor
from riskloom.ml.learners import with_probability
from riskloom.operators.rank_sums import rank_sums
from riskloom.operators.reshape import union_with_label
from riskloom.session import map_concurrently

# MLlib caches four bytes per feature value during training. Data that spills to disk is reread
# for every tree level, so concurrent fits share a budget of this many values per core.
CACHED_VALUES_PER_CORE = 128_000_000
# Cached vectors hold doubles, so they use as much memory as this many fits.
VECTOR_MEMORY_FACTOR = 2


class Score(NamedTuple):
    """A row count and a model's exact ROC AUC on those rows; ``None`` if a class is missing."""

    rows: int = 0
    auc: float | None = None


class FoldScore(NamedTuple):
    """The training and validation scores of one fold's model."""

    fit: Score
    validation: Score


def prepare_folds(
    df: DataFrame, preprocessor: Preprocessor, num_folds: int = 3
) -> list[PreparedDataset]:
    """Prepare one dataset per stratified fold. Folds are deterministic given the data and seed."""
    conditions = preprocessor.folds(df, num_folds)
    return map_concurrently(
        lambda condition: preprocessor.examples(df, condition), conditions
    )


def prepare_shared_folds(
    dfs: Sequence[DataFrame], preprocessor: Preprocessor, num_folds: int = 3
) -> list[Sequence[PreparedDataset]]:
    """Prepare folds for each DataFrame, fitting the preprocessing only once per fold.

    The DataFrames must hold the same rows and differ only in columns that no stage is fitted on.
    """

    def prepare_fold(is_training: Column) -> list[PreparedDataset]:
        fitted = preprocessor.fitted_on(dfs[0].filter(is_training))
        return map_concurrently(lambda df: fitted.examples(df, is_training), dfs)

    return list(
        zip(*map_concurrently(prepare_fold, preprocessor.folds(dfs[0], num_folds)))
    )


def cross_validate(
    folds: Sequence[PreparedDataset], learner: Estimator
) -> list[FoldScore]:
    """Fit the learner on all folds concurrently and score each training and validation split."""
    models = fit_folds(folds, learner)
    model_splits = [
        (m, split) for m, f in zip(models, folds) for split in (f.training, f.held_out)
    ]
    scores = score_models(model_splits)
    return [FoldScore(*pair) for pair in zip(scores[::2], scores[1::2])]


def cross_validate_all(
    experiments: Sequence[tuple[Sequence[PreparedDataset], Sequence[Estimator]]],
) -> list[list[list[FoldScore]]]:
    """Cross-validate each ``(folds, learners)`` experiment, as concurrently as memory allows.

    Training vectors are scanned three times per fit and once more for scoring, and every scan
    deserialises them. They are therefore cached, unless that needs over half of the memory budget.
    """
    capacity = max_concurrent_validations(folds for folds, _ in experiments)
    max_cached_experiments = min(
        capacity // (2 * VECTOR_MEMORY_FACTOR), len(experiments)
    )
    max_learners = (
        capacity // max_cached_experiments - VECTOR_MEMORY_FACTOR
        if max_cached_experiments
        else capacity
    )

    def run_experiment(
        experiment: tuple[Sequence[PreparedDataset], Sequence[Estimator]],
    ) -> list[list[FoldScore]]:
        folds, learners = experiment
        cached_dfs = [fold.training for fold in folds] if max_cached_experiments else []
        try:
            map_concurrently(
                lambda df: df.persist(StorageLevel.MEMORY_ONLY).count(), cached_dfs
            )
            return map_concurrently(
                partial(cross_validate, folds), learners, max_learners
            )
        finally:
            for df in cached_dfs:
                df.unpersist()

    return map_concurrently(run_experiment, experiments, max(max_cached_experiments, 1))


def validation_auc(
    folds: Sequence[PreparedDataset], learner: Estimator
) -> float | None:
    """Return the mean held-out AUC, without the cost of scoring the training rows."""
    models = fit_folds(folds, learner)
    return mean_auc(
        score_models([(model, fold.held_out) for model, fold in zip(models, folds)])
    )


def fit_folds(
    folds: Sequence[PreparedDataset], learner: Estimator
) -> list[Transformer]:
    """Fit a copy of the learner on the training split of every fold."""
    max_workers = max_concurrent_fits(folds)
    return map_concurrently(
        lambda fold: learner.copy().fit(fold.training), folds, max_workers
    )


def max_concurrent_fits(folds: Sequence[PreparedDataset]) -> int:
    """Return how many concurrent fits on these folds the memory budget allows (at least one)."""
    cores = folds[0].training.sparkSession.sparkContext.defaultParallelism
    values_per_fit = max(fold.size * len(fold.inputs) for fold in folds)
    return max(cores * CACHED_VALUES_PER_CORE // values_per_fit, 1)


def max_concurrent_validations(fold_sets: Iterable[Sequence[PreparedDataset]]) -> int:
    """Return how many concurrent cross-validations the memory budget allows (at least one)."""
    return max(min(max_concurrent_fits(folds) // len(folds) for folds in fold_sets), 1)


def score_models(
    model_datasets: Sequence[tuple[Transformer, DataFrame]],
) -> list[Score]:
    """Score each model on its own feature vectors, in a single query."""
    predictions = {
        position: with_probability(model, features_df, "value").select(
            "value", EXAMPLE_LABEL
        )
        for position, (model, features_df) in enumerate(model_datasets)
    }
    return score_predictions(
        union_with_label(predictions, "position"), len(model_datasets)
    )


def score_predictions(predictions_df: DataFrame, num_models: int) -> list[Score]:
    """Score the labelled predictions in ``value`` for each ``position`` below ``num_models``."""
    rank_sum_rows = rank_sums(predictions_df, EXAMPLE_LABEL).collect()
    scores = {
        row.position: Score(row.positives + row.negatives, row.auc)
        for row in rank_sum_rows
    }
    return [scores.get(position, Score()) for position in range(num_models)]


def mean_auc(scores: Iterable[Score]) -> float | None:
    """Return the mean of the defined AUCs, or ``None`` if there are none."""
    aucs = [score.auc for score in scores if score.auc is not None]
    return fmean(aucs) if aucs else None
