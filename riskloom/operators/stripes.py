"""Quantile binning: divide numeric columns into value ranges with similar row counts."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of bin edges across all columns. They are collected and broadcast, at 9 bytes each.
MAX_EDGES = 8_000_000
# Sampling this many rows per bin keeps bin sizes within about 20% of their target.
SAMPLES_PER_BIN = 32


class QuantileBins:
    """At most ``count + 1`` quantile bins per column, fitted on a sample of ``pack_columns`` rows.

    Equal values always share a bin. A value frequent enough to fill a bin, such as 0 in a sparse
    feature, gets its own single-value (*flat*) bin. Instances can be used on executors.
    """

    def __init__(self, sample_df: DataFrame, column_count: int, count: int):
        if column_count * count > MAX_EDGES:
            raise ValueError(f"more than {MAX_EDGES} stripe edges")
        positions, quantiles = (
            array.to_numpy()
            for array in _select_bin_edges(sample_df, count).toArrow().columns
        )
        column_edges, flat_masks = [], []
        for column_index in range(column_count):
            edges, edge_counts = np.unique(
                quantiles[positions == column_index], return_counts=True
            )
            heavy_hitters = edges[edge_counts > 1]
            column_edges.append(np.union1d(edges, np.nextafter(heavy_hitters, -np.inf)))
            flat_masks.append(
                np.append(np.isin(column_edges[-1], heavy_hitters), False)
            )
        self.column_count = column_count
        self.most_per_column = max(map(len, flat_masks))
        self._upper_edges = sample_df.sparkSession.sparkContext.broadcast(column_edges)
        self._flat = sample_df.sparkSession.sparkContext.broadcast(flat_masks)

    def flat(self, column_index: int) -> np.ndarray:
        """Return a boolean mask of the column's single-value bins."""
        return self._flat.value[column_index]

    def of(self, column_index: int, values: np.ndarray) -> np.ndarray:
        """Return the 0-based bin index of each of a column's values, or -1 for NaN."""
        bin_indices = np.searchsorted(self._upper_edges.value[column_index], values)
        return np.where(np.isnan(values), -1, bin_indices)


def _select_bin_edges(sample_df: DataFrame, count: int) -> DataFrame:
    """Select ``count`` evenly spaced quantiles from each column of the sample."""
    column_window = Window.partitionBy("position")
    return (
        sample_df.selectExpr("posexplode_outer(values) AS (position, value)")
        .dropna()
        .withColumn("place", F.row_number().over(column_window.orderBy("value")))
        .withColumn("size", F.count("*").over(column_window))
        .filter(f"place * {count}L div size > (place - 1) * {count}L div size")
        .select("position", "value")
    )
