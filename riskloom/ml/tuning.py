"""Sequential Bayesian optimisation of gradient boosting hyperparameters.

The initial trials are sampled uniformly. Each later trial maximises the expected improvement under
a Gaussian process fitted to the completed trials (Snoek, Larochelle and Adams, 2012).
"""

import json
import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from riskloom.ml.learners import BoostingSettings
from riskloom.ml.sample_fits import SAMPLE_ROWS
from riskloom.session import map_concurrently
from riskloom.sources.storage import (
    iter_committed_versions,
    join_path,
    commit_version,
    write_text,
)

ObjectiveFn = Callable[[BoostingSettings], float | None]
PrefetchFn = Callable[[Iterator[BoostingSettings]], None]

NUM_TRIALS = 30
NUM_RANDOM_TRIALS = 10
# Each guided trial picks the highest expected improvement among this many random candidates.
CANDIDATES_PER_GUIDED_TRIAL = 4_000
# Kernel length scale as a fraction of each range, and noise variance relative to the signal.
LENGTH_SCALE, NOISE = 0.6, 0.05

log = logging.getLogger(__name__)


class ParamRange(NamedTuple):
    """The inclusive range of a hyperparameter, integer-valued if ``low`` is an ``int``."""

    low: float
    high: float
    log_scale: bool = False

    def at(self, fraction: float) -> float:
        """Map ``fraction`` from the unit interval to a value in the range."""
        if isinstance(self.low, int):
            return min(self.low + int(fraction * (self.high - self.low + 1)), self.high)
        if self.log_scale:
            return self.low * (self.high / self.low) ** float(fraction)
        return self.low + (self.high - self.low) * float(fraction)


SEARCH_SPACE = {
    "max_depth": ParamRange(3, 10),
    "learning_rate": ParamRange(0.01, 1.0, log_scale=True),
    "tree_count": ParamRange(50, 300),
    "min_leaf_rows": ParamRange(1, 100),
    "row_fraction": ParamRange(0.1, 1.0),
    "column_fraction": ParamRange(0.1, 1.0),
}


class Trial(NamedTuple):
    """Evaluated hyperparameters and their score, which is ``None`` if undefined."""

    settings: BoostingSettings
    score: float | None


class Search(NamedTuple):
    """The search space, trial budget and maximum number of labelled training rows per trial."""

    space: Mapping[str, ParamRange] = SEARCH_SPACE
    trials: int = NUM_TRIALS
    random_trials: int = NUM_RANDOM_TRIALS
    sample_rows: int = SAMPLE_ROWS

    def run(
        self, objective: ObjectiveFn, seed: int, prefetch: PrefetchFn | None = None
    ) -> list[Trial]:
        """Maximise ``objective`` with concurrent random trials, then sequential guided trials.

        Before each guided trial, ``prefetch`` receives the settings likely to be tried after it.
        This is only a hint: every guided trial is chosen from the actual scores of all earlier ones.
        """
        rng = np.random.default_rng(seed)

        def run_trial(point: np.ndarray) -> Trial:
            settings = self._settings(point)
            trial = Trial(settings, objective(settings))
            log.info("finished %s", trial)
            return trial

        points = list(rng.random((self.random_trials, len(self.space))))[: self.trials]
        trials = map_concurrently(run_trial, points)
        candidate_sets = rng.random(
            (self.trials - len(trials), CANDIDATES_PER_GUIDED_TRIAL, len(self.space))
        )
        for step in range(len(candidate_sets)):
            next_points = _predict_next_points(
                points, [trial.score or 0.0 for trial in trials], candidate_sets[step:]
            )
            points.append(next(next_points))
            if prefetch:
                prefetch(map(self._settings, next_points))
            trials.append(run_trial(points[-1]))
        return trials

    def _settings(self, point: np.ndarray) -> BoostingSettings:
        values = (
            bounds.at(fraction) for bounds, fraction in zip(self.space.values(), point)
        )
        return BoostingSettings(**dict(zip(self.space, values)))


def with_score_cache(
    spark: SparkSession, cache_dir: str, objective: ObjectiveFn
) -> ObjectiveFn:
    """Wrap ``objective`` with a persistent score cache in ``cache_dir``.

    Trials are deterministic given the seed and scores, so a restarted search resumes where it stopped.
    """
    paths = [version.path for version in iter_committed_versions(spark, cache_dir)]
    records = (
        [json.loads(line) for (line,) in spark.read.text(paths).collect()]
        if paths
        else []
    )
    scores = {BoostingSettings(**settings): score for settings, score in records}

    def cached_objective(settings: BoostingSettings) -> float | None:
        if settings not in scores:
            scores[settings] = objective(settings)
            record = json.dumps([asdict(settings), scores[settings]])
            commit_version(
                spark,
                cache_dir,
                lambda path: write_text(spark, join_path(path, "trial"), record),
            )
        return scores[settings]

    return cached_objective


def get_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the highest-scoring trial, breaking ties in favour of the earliest."""
    return max(trials, key=lambda trial: trial.score or 0.0)


def _predict_next_points(
    observed: Sequence[np.ndarray], scores: Sequence[float], candidate_sets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the next point, then speculative ones, assuming each scores its posterior mean."""
    observed = np.array(observed)
    scores = np.array(scores)
    for candidates in candidate_sets:
        point = candidates[_expected_improvement(observed, scores, candidates).argmax()]
        yield point
        weights = np.linalg.solve(
            _covariance(observed), _matern_kernel(point[None], observed)[0]
        )
        posterior_mean = scores.mean() + weights @ (scores - scores.mean())
        observed = np.vstack([observed, point])
        scores = np.append(scores, posterior_mean)


def _expected_improvement(
    observed: np.ndarray, scores: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    scores = (scores - scores.mean()) / (scores.std() or 1.0)
    cross_covariance = _matern_kernel(candidates, observed)
    weights = np.linalg.solve(_covariance(observed), cross_covariance.T).T
    posterior_std = np.sqrt(
        np.maximum(1 - (weights * cross_covariance).sum(axis=1), 1e-12)
    )
    z_scores = (weights @ scores - scores.max()) / posterior_std
    normal = NormalDist()
    return posterior_std * np.array(
        [z * normal.cdf(z) + normal.pdf(z) for z in z_scores]
    )


def _covariance(observed: np.ndarray) -> np.ndarray:
    return _matern_kernel(observed, observed) + NOISE * np.eye(len(observed))


def _matern_kernel(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    distance = (
        math.sqrt(5)
        * np.linalg.norm(points_a[:, None] - points_b, axis=2)
        / LENGTH_SCALE
    )
    return (1 + distance + distance**2 / 3) * np.exp(-distance)
