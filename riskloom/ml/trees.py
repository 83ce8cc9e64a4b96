"""Feature importance and per-row SHAP explanations for saved gradient-boosted trees.

Contributions are exact Shapley values of the log-odds. A feature outside the coalition follows both
branches of a split, weighted by their training row counts (Lundberg, Erion and Lee, 2018).
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.ml.examples import FEATURES
from riskloom.operators.ordering import with_rank
from riskloom.operators.reshape import to_matrix
from riskloom.sources.storage import join_path
from riskloom.sources.tables import collect_bounded, create_small_df

# Size limit, as the leaves are broadcast. The search space's largest model has about 600,000 nodes.
MAX_NODES = 1_000_000

# For each feature on the path to a leaf: its index, the interval (low, high] that reaches the leaf,
# and its cover fraction (the fraction of training rows that pass its splits). The last element is
# the leaf's log-odds.
Leaf = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float]


class TreeEnsemble:
    """A boosted model with the node table that MLlib wrote when it was saved to ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        model: GBTClassificationModel,
        path: str,
        inputs: Sequence[str],
    ):
        self.model = model
        self.inputs = inputs
        self.nodes = spark.read.parquet(join_path(path, "data")).selectExpr(
            "treeID AS tree",
            "nodeData.id AS node",
            "nodeData.prediction AS prediction",
            "nodeData.rawCount AS size",
            "nodeData.leftChild AS left_child",
            "nodeData.rightChild AS right_child",
            "nodeData.split.featureIndex AS position",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        )

    def importance(self) -> DataFrame:
        """Rank every feature by split count, and report its share of the total gain."""
        gain_shares = self.model.featureImportances.toArray().tolist()
        features_df = create_small_df(
            self.nodes.sparkSession,
            zip(range(len(gain_shares)), self.inputs, gain_shares),
            "position int, feature string, gain_share double",
        )
        report_df = features_df.join(
            self.nodes.groupBy("position").count(), "position", "left"
        ).selectExpr("feature", "coalesce(count, 0) AS split_count", "gain_share")
        ranked_df = with_rank(
            report_df, {"split_count": "desc", "feature": "asc"}, "importance_rank"
        )
        return ranked_df.select("importance_rank", *report_df.columns)

    def explain(self, df: DataFrame) -> DataFrame:
        """Add per-feature ``contributions`` and a ``base_value``, which sum to the log-odds."""
        leaves = self._leaves()
        broadcast_leaves = df.sparkSession.sparkContext.broadcast(leaves)
        num_features = len(self.inputs)

        @F.arrow_udf("array<double>")
        def contributions(rows: pa.Array) -> pa.Array:
            values = compute_shapley_values(
                to_matrix(rows, num_features), broadcast_leaves.value
            )
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * num_features, values.ravel()
            )

        base_value = math.fsum(
            value * cover_fractions.prod() for *_, cover_fractions, value in leaves
        )
        explained_df = df.withColumn(
            "contributions", contributions(vector_to_array(FEATURES))
        )
        return explained_df.withColumn("base_value", F.lit(base_value))

    def _leaves(self) -> list[Leaf]:
        rows = collect_bounded(self.nodes, MAX_NODES, "tree nodes")
        nodes = {(row.tree, row.node): row for row in rows}
        # MLlib's margin is half the log-odds.
        weights = enumerate(2 * weight for weight in self.model.treeWeights)
        return [
            leaf
            for tree, w in weights
            for leaf in _iter_leaves(nodes, nodes[tree, 0], w, {})
        ]


def compute_shapley_values(features: np.ndarray, leaves: Sequence[Leaf]) -> np.ndarray:
    """Return the Shapley value of every feature for each row of a batch.

    A leaf contributes its value times one factor per feature on its path: an indicator of whether
    the row passes that feature's splits if it is in the coalition, and its cover fraction if not.
    A feature's Shapley value for such a product is the integral of a polynomial in the other
    features' inclusion probability, which Gauss-Legendre quadrature evaluates exactly. Rows with
    the same indicator pattern reuse the result.
    """
    columns = np.ascontiguousarray(features.T)
    shap_values = np.zeros_like(columns)
    max_path_length = max(len(leaf[0]) for leaf in leaves)
    points, weights = np.polynomial.legendre.leggauss(max_path_length // 2 + 1)
    inclusion_probs = (points + 1) / 2
    weights = weights / 2
    for indices, lows, highs, cover_fractions, value in leaves:
        bits = np.arange(len(indices))[:, None]
        on_path = (columns[indices] > lows[:, None]) & (
            columns[indices] <= highs[:, None]
        )
        patterns, pattern_indices = np.unique(
            (on_path << bits).sum(axis=0), return_inverse=True
        )
        deltas = ((patterns >> bits) & 1) - cover_fractions[:, None]
        factors = cover_fractions[:, None, None] + deltas[:, :, None] * inclusion_probs
        integrals = (factors.prod(axis=0) / factors * weights).sum(axis=2)
        shap_values[indices] += (value * deltas * integrals)[:, pattern_indices]
    return shap_values.T


def _iter_leaves(
    nodes: Mapping[tuple[int, int], Row],
    node: Row,
    weight: float,
    path: Mapping[int, tuple],
) -> Iterator[Leaf]:
    if node.left_child < 0:
        lows, highs, cover_fractions = np.array(list(path.values())).reshape(-1, 3).T
        yield np.array(
            list(path), dtype=int
        ), lows, highs, cover_fractions, weight * node.prediction
        return
    low, high, cover_fraction = path.get(node.position, (-math.inf, math.inf, 1.0))
    child_bounds = (low, min(high, node.threshold)), (max(low, node.threshold), high)
    for child_id, bounds in zip((node.left_child, node.right_child), child_bounds):
        child = nodes[node.tree, child_id]
        path_entry = {node.position: (*bounds, cover_fraction * child.size / node.size)}
        yield from _iter_leaves(nodes, child, weight, {**path, **path_entry})
