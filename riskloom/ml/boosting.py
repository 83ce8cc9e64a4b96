"""Gradient-boosted trees fitted in memory, in a single task, on a bounded sample of labelled rows.

MLlib launches a Spark job for every level of every tree, which suits a final model but is too slow
for the hundreds of fits in a search. This implementation follows MLlib's algorithm (32 quantile
bins, variance splits, log-loss residuals), so hyperparameters tuned here carry over.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from riskloom.ml.learners import BoostingSettings
from riskloom.ml.split_screen import (
    NUM_BINS,
    CACHE_BLOCK_VALUES,
    BinCounter,
    SplitScreen,
)

# Approximate fraction of a node's rows that go to its smaller child.
SMALLER_CHILD_FRACTION = 0.25


class SampleTrees(NamedTuple):
    """A tree ensemble stored as flat node arrays.

    A row moves to ``child``, or to ``child + 1`` if its value of feature ``input`` exceeds
    ``threshold``. A leaf is its own child. ``importance`` has one entry per feature.
    """

    input: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    margin: np.ndarray
    roots: np.ndarray
    depth: int
    importance: np.ndarray

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for each row of a feature matrix."""
        result = np.empty(len(values))
        block_size = max(CACHE_BLOCK_VALUES // len(self.roots), 1)
        for start in range(0, len(values), block_size):
            block = np.ascontiguousarray(values[start : start + block_size])
            row_offsets = np.arange(len(block))[:, None] * block.shape[1]
            nodes = self.roots
            for _ in range(self.depth):
                feature_values = block.take(row_offsets + self.input.take(nodes))
                nodes = self.child.take(nodes) + (
                    feature_values > self.threshold.take(nodes)
                )
            result[start : start + block_size] = 2 * self.margin.take(nodes).sum(
                axis=-1
            )
        return result


class Sample(NamedTuple):
    """Binned training rows with 0/1 labels.

    ``codes`` holds each value's bin index: the number of its feature's ``edges`` below the value.
    """

    codes: np.ndarray
    edges: np.ndarray
    labels: np.ndarray
    class_weights: np.ndarray

    @classmethod
    def of(
        cls, values: np.ndarray, labels: np.ndarray, balanced: bool = False
    ) -> "Sample":
        """Bin each column of ``values`` by quantile, or by distinct value if cardinality is low.

        If ``balanced``, both classes get the same total weight.
        """
        codes = np.empty(values.shape, np.uint8)
        edges = np.full((values.shape[1], NUM_BINS), np.inf)
        for i, column in enumerate(values.T):
            uniques, counts = np.unique(column.astype(float), return_counts=True)
            cuts = np.arange(len(uniques) - 1)
            if len(uniques) > NUM_BINS:
                quantiles = counts.cumsum().searchsorted(
                    len(column) * np.arange(1, NUM_BINS) / NUM_BINS
                )
                cuts = np.unique(quantiles.clip(max=cuts[-1]))
            edges[i, : len(cuts)] = (uniques[cuts] + uniques[cuts + 1]) / 2
            codes[:, i] = edges[i].searchsorted(column)
        weights = len(labels) / 2 / np.bincount(labels, minlength=2).clip(min=1)
        return cls(
            codes, edges, labels.astype(np.int64), weights if balanced else np.ones(2)
        )

    def with_inputs(self, features: np.ndarray) -> "Sample":
        """Return a sample with only the features at the given indices."""
        return self._replace(
            codes=self.codes.take(features, axis=1), edges=self.edges[features]
        )

    def fit(
        self, settings: BoostingSettings, seed: int, counter: BinCounter | None = None
    ) -> SampleTrees:
        """Fit the first tree to the labels, and each subsequent tree to the pseudo-residuals.

        Fits on the same ``codes`` can share a ``counter``.
        """
        rng = np.random.default_rng(seed)
        signs = 2.0 * self.labels - 1
        margins = np.zeros(len(signs))
        targets = signs
        tree_weight = 1.0
        trees = []
        counter = counter or BinCounter(self.codes)
        for _ in range(settings.tree_count):
            rows = np.flatnonzero(rng.random(len(signs)) < settings.row_fraction)
            tree = self._grow(rows, targets, settings, rng, counter)
            trees.append(tree._replace(margin=tree_weight * tree.margin))
            margins += trees[-1].margin.take(_leaves(tree, counter))
            targets = 2 * (signs - np.tanh(margins))
            tree_weight = settings.learning_rate
        roots = np.cumsum([0, *(len(tree.child) for tree in trees[:-1])])
        nodes = (
            tree._replace(child=tree.child + root)[:4]
            for tree, root in zip(trees, roots)
        )
        features, bins, children, node_margins = map(np.concatenate, zip(*nodes))
        importance = sum(tree.importance for tree in trees)
        thresholds = self.edges[features, bins]
        depth = max(tree.depth for tree in trees)
        return SampleTrees(
            features, thresholds, children, node_margins, roots, depth, importance
        )

    def _grow(
        self,
        rows: np.ndarray,
        targets: np.ndarray,
        settings: BoostingSettings,
        rng: np.random.Generator,
        counter: BinCounter,
    ) -> SampleTrees:
        """Grow one regression tree level by level on binned features, with a row group per node."""
        num_features = self.codes.shape[1]
        weights = self.class_weights.take(self.labels)
        residuals = weights * targets
        min_rows = settings.min_leaf_rows
        max_depth = settings.max_depth
        subtract = (
            max_depth * settings.column_fraction
            > 1 + (max_depth - 1) * SMALLER_CHILD_FRACTION
        )
        screen = SplitScreen(
            counter, self.labels, self.class_weights, residuals, min_rows, subtract
        )
        # Pack weight and weighted residual into a complex number to gather and sum both in one pass.
        packed = np.empty(len(residuals), complex)
        packed.real, packed.imag = weights, residuals
        groups, level_start, levels = [rows], 0, []
        while num_nodes := len(groups):
            totals = np.array(
                [
                    packed.take(group).cumsum()[-1] if len(group) else 0j
                    for group in groups
                ]
            )
            weight_sums = totals.real
            residual_sums = totals.imag
            features = np.zeros(num_nodes, int)
            bins = np.zeros(num_nodes, int)
            gains = np.zeros(num_nodes)
            can_split = np.array([len(group) >= 2 * min_rows for group in groups])
            if len(levels) < max_depth and can_split.any():
                sampled_features = rng.random((can_split.sum(), num_features)).argsort(
                    axis=1
                )
                sampled_features = sampled_features[
                    :, : math.ceil(settings.column_fraction * num_features)
                ]
                features[can_split], bins[can_split], gains[can_split] = (
                    _find_best_splits(
                        [groups[node] for node in np.flatnonzero(can_split)],
                        sampled_features,
                        screen.contenders(groups, can_split, sampled_features),
                        partial(self._gains, counter, residuals, min_rows),
                    )
                )
            is_split = gains > 1e-12 * weight_sums
            left_offsets = 2 * (is_split.cumsum() - 1)
            child = level_start + np.where(
                is_split, num_nodes + left_offsets, np.arange(num_nodes)
            )
            margin = residual_sums / np.maximum(weight_sums, 1e-300)
            bins[~is_split], gains[~is_split] = NUM_BINS - 1, 0
            levels.append((features, bins, child, margin, gains))
            parents, groups, level_start = groups, [], level_start + num_nodes
            for node in np.flatnonzero(is_split).tolist():
                is_right = counter.column(features[node]).take(parents[node]) > int(
                    bins[node]
                )
                groups += [
                    parents[node].take(mask.nonzero()[0])
                    for mask in (~is_right, is_right)
                ]
            screen.descend(is_split)
        *node_arrays, gains = map(np.concatenate, zip(*levels))
        importance = np.bincount(node_arrays[0], gains, num_features) / (
            gains.sum() or 1
        )
        return SampleTrees(*node_arrays, np.zeros(1, int), len(levels) - 1, importance)

    def _gains(
        self,
        counter: BinCounter,
        residuals: np.ndarray,
        min_rows: int,
        groups: Sequence[np.ndarray],
        features: np.ndarray,
    ) -> np.ndarray:
        """Return the gain of splitting each group of rows at every bin of its feature."""
        if len(groups) == 1:
            rows = groups[0]
            hist_indices = 2 * counter.column(features[0]).take(
                rows
            ) + self.labels.take(rows)
        else:
            rows, sizes = np.concatenate(groups), [len(rows) for rows in groups]
            bins = counter.low.take(counter.starts(features).repeat(sizes) + rows)
            hist_offsets = (np.arange(len(features)) * 2 * NUM_BINS).repeat(sizes)
            hist_indices = hist_offsets + 2 * bins + self.labels.take(rows)
        counts, sums = (
            np.bincount(hist_indices, weights, len(features) * NUM_BINS * 2).reshape(
                -1, NUM_BINS, 2
            )
            for weights in (None, residuals.take(rows))
        )

        def sum_sides(
            hist: np.ndarray, weight_0: float = 1, weight_1: float = 1
        ) -> tuple[np.ndarray, ...]:
            left = (weight_0 * hist[..., 0] + weight_1 * hist[..., 1]).cumsum(axis=1)
            return left, left[..., -1:] - left

        (left_weight, right_weight), (left_sum, right_sum) = sum_sides(
            counts, *self.class_weights
        ), sum_sides(sums)
        return np.divide(
            (left_sum * right_weight - right_sum * left_weight) ** 2,
            left_weight * right_weight * (left_weight + right_weight),
            out=np.zeros_like(left_weight),
            where=np.minimum(*sum_sides(counts)) >= min_rows,
        )


def _find_best_splits(
    groups: Sequence[np.ndarray],
    sampled_features: np.ndarray,
    candidate_mask: np.ndarray,
    compute_gains: Callable[[Sequence[np.ndarray], np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature, bin and gain of each node's best split. Ties go to the first sampled."""
    bins = np.zeros(sampled_features.shape, int)
    gains = np.zeros(sampled_features.shape)
    nodes, positions = np.nonzero(candidate_mask)
    costs = np.array([len(rows) + NUM_BINS for rows in groups])[nodes]
    batch_starts = np.flatnonzero(
        np.diff(costs.cumsum() // CACHE_BLOCK_VALUES, prepend=-1)
    )
    for start, stop in pairwise([*batch_starts, len(nodes)]):
        batch = nodes[start:stop], positions[start:stop]
        exact_gains = compute_gains(
            [groups[node] for node in batch[0]], sampled_features[batch]
        )
        bins[batch], gains[batch] = exact_gains.argmax(axis=1), exact_gains.max(axis=1)
    best = np.arange(len(sampled_features)), gains.argmax(axis=1)
    return sampled_features[best], bins[best], gains[best]


def _leaves(tree: SampleTrees, counter: BinCounter) -> np.ndarray:
    """Return the leaf index in a single tree for each row of ``counter``."""
    rows = np.arange(len(counter.codes))
    feature_offsets = counter.starts(tree.input)
    nodes = tree.roots
    for _ in range(tree.depth):
        bins = counter.low.take(feature_offsets.take(nodes) + rows)
        nodes = tree.child.take(nodes) + (bins > tree.threshold.take(nodes))
    return nodes
