"""Tests that screening candidate split features reduces work without changing the fitted trees."""

import numpy as np
import pytest

from riskloom.ml.boosting import Sample
from riskloom.ml.learners import BoostingSettings
from riskloom.ml.split_screen import NUM_BINS, BinCounter, SplitScreen


def make_synthetic_dataset(num_rows):
    """Build a noisy, imbalanced dataset with duplicate, negated, rounded and constant features."""
    rng = np.random.default_rng(num_rows)
    features = rng.normal(size=(num_rows, 20))
    labels = (features[:, 0] - features[:, 1] + rng.normal(size=num_rows) > 2).astype(
        int
    )
    edge_cases = [
        features[:, :2],
        -features[:, :2],
        features[:, :4].round(),
        np.zeros((num_rows, 1)),
    ]
    return Sample.of(np.hstack([features, *edge_cases]), labels, balanced=True)


@pytest.mark.parametrize("size", [1, 3, 200, 5_000])
@pytest.mark.parametrize(
    "settings",
    [
        BoostingSettings(tree_count=8),
        BoostingSettings(10, 1.0, 12, min_leaf_rows=1, column_fraction=1.0),
        BoostingSettings(
            7, 0.05, 8, min_leaf_rows=4, row_fraction=0.4, column_fraction=0.6
        ),
        BoostingSettings(
            9, 0.9, 8, min_leaf_rows=2, row_fraction=0.1, column_fraction=0.1
        ),
    ],
)
def test_screened_trees_match_exhaustive_split_search(size, settings, monkeypatch):
    screened = make_synthetic_dataset(size).fit(settings, seed=3)
    monkeypatch.setattr(
        SplitScreen, "contenders", lambda *args: np.ones(args[-1].shape, bool)
    )
    np.testing.assert_equal(
        tuple(screened), tuple(make_synthetic_dataset(size).fit(settings, seed=3))
    )


def test_screening_prunes_most_features_before_exact_evaluation(monkeypatch):
    def record_candidates(*args):
        candidate_masks.append(original_method(*args))
        return candidate_masks[-1]

    candidate_masks = []
    original_method = SplitScreen.contenders
    monkeypatch.setattr(SplitScreen, "contenders", record_candidates)
    make_synthetic_dataset(5_000).fit(
        BoostingSettings(5, tree_count=5, column_fraction=1.0), seed=3
    )
    assert 0 < np.concatenate(candidate_masks).mean() < 0.2


@pytest.mark.parametrize("step", [1, 2, 7])
@pytest.mark.parametrize("inputs", [[4], [7, 2], [28, 0, 25]])
def test_histograms_sum_each_row_once(step, inputs):
    codes = make_synthetic_dataset(5_000).codes
    weights = np.arange(5_000.0)
    rows = np.arange(0, 5_000, step)
    expected = [
        np.bincount(codes[rows, feature], weights[rows], NUM_BINS) for feature in inputs
    ]
    counter = BinCounter(codes)
    np.testing.assert_array_equal(
        counter.sums(rows, weights, np.array(inputs)), expected
    )
    np.testing.assert_array_equal(counter.sums(rows, weights, None)[inputs], expected)


@pytest.mark.parametrize("step", [1, 2])
def test_sparse_feature_histograms_scan_only_rows_outside_default_bin(
    step, monkeypatch
):
    rng = np.random.default_rng(1)
    rows = np.arange(0, 5_000, step)
    is_non_default = rng.random((5_000, 4)) < [0, 0.001, 0.05, 0.1]
    codes = np.where(
        is_non_default, rng.integers(0, NUM_BINS, (5_000, 4)), [0, 31, 7, 0]
    )
    weights = rng.integers(-(2**38), 2**38, 5_000).astype(float)
    expected = [
        np.bincount(column[rows], weights[rows], NUM_BINS) for column in codes.T
    ]
    counter = BinCounter(codes.astype(np.uint8))
    monkeypatch.delattr(counter, "high")
    np.testing.assert_array_equal(counter.sums(rows, weights, None), expected)


@pytest.mark.parametrize("inputs", [[1], [0, 1, 5, 24, 28], list(range(28, -1, -1))])
@pytest.mark.parametrize("column_fraction", [0.3, 1.0])
def test_reusing_bin_counter_produces_identical_trees(inputs, column_fraction):
    dataset = make_synthetic_dataset(5_000)
    inputs = np.array(inputs)
    settings = BoostingSettings(5, tree_count=4, column_fraction=column_fraction)
    subset = dataset.with_inputs(inputs)
    shared_counter = BinCounter(dataset.codes).with_inputs(inputs)
    np.testing.assert_equal(
        tuple(subset.fit(settings, 3, shared_counter)), tuple(subset.fit(settings, 3))
    )
