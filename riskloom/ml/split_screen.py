"""Prune features that cannot provide a node's best split, before computing exact gains.

Each row's count, label and quantised gradient are bit-packed into one integer (``tallies``). One
histogram therefore holds all three, and a node's histogram is its parent's minus its sibling's.
The quantisation error of a gain is bounded, and every feature within that bound of the best is
kept.
"""

import copy
from collections.abc import Sequence

import numpy as np

NUM_BINS = 32
# Values processed per block, small enough to fit in the CPU cache.
CACHE_BLOCK_VALUES = 1 << 14
# Minimum row count at which it is faster to process two features at once in a joint histogram.
PAIRED_HISTOGRAM_MIN_ROWS = 1_500
# Approximate cost of one sparse entry, relative to one row in a paired histogram.
SPARSE_ENTRY_COST = 3
# Doubles sum integers of up to 53 bits exactly, and quantisation may double a gradient.
TALLY_BITS = 51


class BinCounter:
    """Builds histograms that sum an integer weight per row by feature and bin.

    Many features are sparse, with one dominant bin, such as 0 for everyone without a card. Only
    the rows outside that bin are indexed, and its sum is derived by subtracting from the total.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = np.ascontiguousarray(codes)
        self.inputs = np.arange(codes.shape[1])
        self.low = codes.T.astype(np.uint16, order="C")
        self.high = self.low * NUM_BINS
        counts = np.array(
            [np.bincount(column, minlength=NUM_BINS) for column in self.low]
        )
        self.usual = counts.argmax(axis=1)
        self.unusual_rows = len(codes) - counts.max(axis=1)
        self.listed = {}
        for feature in self.inputs[self._is_sparse(self.inputs, len(codes))].tolist():
            rows = np.flatnonzero(self.low[feature] != int(self.usual[feature]))
            self.listed[feature] = (
                rows,
                self.low[feature, rows].astype(np.intp) + feature * NUM_BINS,
            )

    def with_inputs(self, features: np.ndarray) -> "BinCounter":
        """Return a view restricted to the given feature indices, without copying the bin codes."""
        subset = copy.copy(self)
        subset.inputs = self.inputs[features]
        return subset

    def column(self, feature: int) -> np.ndarray:
        """Return the bin codes of one feature."""
        return self.low[self.inputs[feature]]

    def starts(self, features: np.ndarray) -> np.ndarray:
        """Return the offset of each feature's bin codes in the flattened ``low`` array."""
        return self.inputs[features] * len(self.codes)

    def sums(
        self, rows: np.ndarray, weights: np.ndarray, features: np.ndarray | None
    ) -> np.ndarray:
        """Return a histogram per feature (all if None) over ``rows``, which must be ascending."""
        use_all_features = features is None and len(self.inputs) == len(self.low)
        weights = weights.take(rows)
        features = self.inputs if features is None else self.inputs[features]
        if len(rows) < PAIRED_HISTOGRAM_MIN_ROWS:
            codes = self.codes.take(rows, axis=0)
            if use_all_features:
                return self._singly(codes, weights)[features]
            return self._singly(codes.take(features, axis=1), weights)
        is_sparse = self._is_sparse(features, len(rows))
        sums = np.empty((len(features), NUM_BINS))
        for mask, build_histograms in (
            (is_sparse, self._from_lists),
            (~is_sparse, self._in_pairs),
        ):
            if mask.any():
                sums[mask] = build_histograms(rows, weights, features[mask].tolist())
        return sums

    def _is_sparse(self, features: np.ndarray, num_rows: int) -> np.ndarray:
        return (
            SPARSE_ENTRY_COST * self.unusual_rows[features]
            < num_rows + PAIRED_HISTOGRAM_MIN_ROWS
        )

    def _from_lists(
        self, rows: np.ndarray, weights: np.ndarray, features: list[int]
    ) -> np.ndarray:
        dense_weights = np.zeros(len(self.codes))
        dense_weights[rows] = weights
        sums = np.zeros(len(self.low) * NUM_BINS)
        for feature in features:
            sparse_rows, flat_bins = self.listed[feature]
            np.add.at(sums, flat_bins, dense_weights.take(sparse_rows))
        sums = sums.reshape(-1, NUM_BINS)[features]
        sums[np.arange(len(features)), self.usual[features]] = weights.sum() - sums.sum(
            axis=1
        )
        return sums

    def _in_pairs(
        self, rows: np.ndarray, weights: np.ndarray, features: list[int]
    ) -> np.ndarray:
        num_pairs = (len(features) + 1) // 2
        use_all_rows = len(rows) == len(self.codes)
        joint_sums = np.empty((num_pairs, NUM_BINS * NUM_BINS))
        sums = np.empty((len(features), NUM_BINS))
        for pair, (first, second) in enumerate(
            zip(features[:num_pairs], features[-num_pairs:])
        ):
            joint_bins = self.high[first] + self.low[second]
            joint_bins = joint_bins if use_all_rows else joint_bins.take(rows)
            joint_sums[pair] = np.bincount(
                joint_bins.astype(np.intp), weights, NUM_BINS * NUM_BINS
            )
        joint_sums = joint_sums.reshape(num_pairs, NUM_BINS, NUM_BINS)
        sums[:num_pairs], sums[-num_pairs:] = (
            joint_sums @ np.ones(NUM_BINS),
            np.ones(NUM_BINS) @ joint_sums,
        )
        return sums

    @staticmethod
    def _singly(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        num_features = codes.shape[1]
        offsets = np.arange(num_features) * NUM_BINS
        sums = np.zeros(num_features * NUM_BINS)
        block_size = max(CACHE_BLOCK_VALUES // num_features, 4 * NUM_BINS)
        for start in range(0, len(codes), block_size):
            flat_bins = (codes[start : start + block_size] + offsets).ravel()
            sums += np.bincount(
                flat_bins,
                weights[start : start + block_size].repeat(num_features),
                len(sums),
            )
        return sums.reshape(num_features, NUM_BINS)


class SplitScreen:
    """Screens the candidate split features of one tree, level by level.

    A split must leave at least ``min_leaf_rows`` rows in each child. With ``use_subtraction``,
    histograms are built for all features, but only for the smaller of two siblings. Otherwise each
    node builds histograms for just its sampled features.
    """

    def __init__(
        self,
        counter: BinCounter,
        labels: np.ndarray,
        class_weights: np.ndarray,
        gradients: np.ndarray,
        min_leaf_rows: int,
        use_subtraction: bool,
    ):
        self.counter = counter
        self.class_weights = class_weights
        self.least = min_leaf_rows
        self.subtract = use_subtraction
        self.label_bit = len(labels).bit_length()
        self.pull_bit = self.label_bit + int(labels.sum()).bit_length()
        max_abs_sum = (np.abs(gradients).sum() + abs(gradients.sum())) / 2
        self.unit = (max_abs_sum or 1.0) * 2.0 ** (self.pull_bit - TALLY_BITS)
        quantized = np.rint(gradients / self.unit)
        self.tallies = quantized * 2.0**self.pull_bit + ((labels << self.label_bit) + 1)
        self.histograms = self.parents = None

    def contenders(
        self,
        node_rows: Sequence[np.ndarray],
        is_splittable: np.ndarray,
        sampled_features: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the sampled features that may give each splittable node's best split."""
        nodes = np.flatnonzero(is_splittable)
        if self.subtract:
            self.histograms = self._all_inputs(node_rows, is_splittable)
            histograms = self.histograms[nodes[:, None], sampled_features]
        else:
            histograms = np.array(
                [
                    self.counter.sums(node_rows[n], self.tallies, features)
                    for n, features in zip(nodes, sampled_features)
                ]
            )
        block_size = max(CACHE_BLOCK_VALUES // histograms[0].size, 1)
        blocks = (
            histograms[start : start + block_size]
            for start in range(0, len(histograms), block_size)
        )
        return np.concatenate([self._near_best(block) for block in blocks])

    def descend(self, is_split: np.ndarray) -> None:
        """Advance to the next level, recording the split nodes as its parents."""
        self.parents = np.flatnonzero(is_split)

    def _all_inputs(
        self, node_rows: Sequence[np.ndarray], is_splittable: np.ndarray
    ) -> np.ndarray:
        if self.histograms is None:
            return self.counter.sums(node_rows[0], self.tallies, None)[None]
        histograms = np.empty((len(node_rows), *self.histograms.shape[1:]))
        for pair in np.flatnonzero(is_splittable[::2] | is_splittable[1::2]).tolist():
            smaller, larger = sorted(
                (2 * pair, 2 * pair + 1), key=lambda node: len(node_rows[node])
            )
            histograms[smaller] = self.counter.sums(
                node_rows[smaller], self.tallies, None
            )
            np.subtract(
                self.histograms[self.parents[pair]],
                histograms[smaller],
                out=histograms[larger],
            )
        return histograms

    def _near_best(self, histograms: np.ndarray) -> np.ndarray:
        """Return a mask of the features that score within the quantisation error of the best.

        A feature's score is the square root of its best gain per unit weight, in quantisation
        steps. Quantisation shifts either child's mean by at most half a step divided by the
        smaller class weight, and the same bound applies to the score.
        """
        cumulative = histograms.astype(np.int64).cumsum(axis=2)
        left_gradient = (cumulative >> self.pull_bit).astype(float)
        left_count = cumulative & ((1 << self.label_bit) - 1)
        left_positives = (cumulative & ((1 << self.pull_bit) - 1)) >> self.label_bit
        left_weight = (
            self.class_weights[0] * (left_count - left_positives)
            + self.class_weights[1] * left_positives
        )
        left_gradient -= left_weight * (
            left_gradient[:, :1, -1:] / left_weight[:, :1, -1:]
        )
        is_valid = (left_count >= self.least) & (
            left_count <= left_count[:, :1, -1:] - self.least
        )
        weight_product = np.maximum(
            left_weight * (left_weight[:, :1, -1:] - left_weight), 1e-30
        )
        scores = np.sqrt(
            (left_gradient * left_gradient * is_valid / weight_product).max(axis=2)
        )
        threshold = (
            scores.max(axis=1, keepdims=True) * (1 - 1e-6)
            - 1 / self.class_weights.min()
        )
        return (scores >= threshold) & is_valid.any(axis=2)
