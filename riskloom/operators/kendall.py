"""Kendall's tau-b for many column pairs, without a self-join.

Each column is split into quantile bins (*stripes*) with similar row counts. Any two rows then
either share a bin in at least one of the two columns, or fall in different bins in both.

* Rows in different bins in both columns are ordered by bin index alone. Each task counts its rows
  on the 2D grid of bins, and only those counts are shuffled.
* Rows that share a bin are shuffled to the same task, once per column rather than once per column
  pair, and their concordant and discordant pairs are counted there in O(m log m).

A value frequent enough to fill a bin, such as the 0 of a sparse feature, gets a single-value
(*flat*) bin. Its rows are all tied, so they are only counted and never shuffled to a single task.
The approximation uses a finer grid, skips the second step and bounds the resulting error.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quote
from riskloom.operators.columns import with_expressions
from riskloom.operators.kendall_sums import (
    SUM_COLUMNS,
    Pairs,
    band_sums,
    sums_between_stripes,
    sums_within_stripes,
)
from riskloom.operators.pair_counts import tied_pairs
from riskloom.operators.reshape import (
    column_name_at,
    pack_columns,
    repartition_to_cores,
)
from riskloom.operators.stripes import MAX_EDGES, SAMPLES_PER_BIN, QuantileBins
from riskloom.sources.tables import create_small_df

# Rows that a task sorts at a time, and the maximum number of grid cells it holds in memory.
STRIPE_ROWS = 40_000
BAND_CELLS = 2_000_000
# Between these bin counts a finer grid is cheaper than sorting, so bins are made ten times smaller.
FEWEST_STRIPES, CHEAP_STRIPES = 4, 64

APPROXIMATE_STRIPES = 128
APPROXIMATE_TOLERANCE = 0.03

# Counts of row pairs whose order the grid cannot resolve in the first column, the second, or either.
_UNRESOLVED_PAIR_COLUMNS = ("hidden_a", "hidden_b", "hidden_either")


def round_to_float(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns to 32-bit floats so that sums differing only by rounding error compare as ties."""
    return with_expressions(df, {name: f"float({quote(name)})" for name in columns})


def kendall_matrix(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Compute the exact tau-b of every column pair; ``column_a`` sorts first by code point."""
    return kendall_pairs(df, list(combinations(sorted(columns), 2)))


def kendall_pairs(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    rows_per_bin: int = STRIPE_ROWS,
    max_band_cells: int = BAND_CELLS,
) -> DataFrame:
    """Compute each pair's ``row_count`` and exact ``tau`` over rows where both values are non-null.

    ``tau`` is null if either column is constant over those rows. ``df`` is scanned four times, so
    it should be materialised.
    """
    columns, index_pairs = _index_pair_columns(pairs)
    packed_df = df.select(pack_columns(columns))
    num_rows = df.count()
    target_bins = max(
        num_rows / rows_per_bin,
        min(10 * num_rows / rows_per_bin, CHEAP_STRIPES),
        FEWEST_STRIPES,
    )
    num_bins = min(math.ceil(target_bins), MAX_EDGES // len(columns))
    sample_df = packed_df.filter(F.rand(0) * num_rows < num_bins * SAMPLES_PER_BIN)
    bins = QuantileBins(sample_df, len(columns), num_bins)
    packed_df = repartition_to_cores(packed_df)
    between_df = sums_between_stripes(
        packed_df, bins, index_pairs, max_band_cells, band_sums, SUM_COLUMNS
    )
    is_float32 = all(dtype == "float" for name, dtype in df.dtypes if name in columns)
    # If MAX_EDGES caps the bin count, bins get too large for one task and are processed in chunks.
    num_chunks = max(math.ceil(num_rows / num_bins / rows_per_bin), 1)
    within_df = sums_within_stripes(
        packed_df, bins, index_pairs, num_chunks, np.float32 if is_float32 else float
    )
    return _aggregate_by_pair(between_df.union(within_df), pairs).selectExpr(
        "column_a",
        "column_b",
        "bigint(row_count) AS row_count",
        "try_divide(net_pairs, sqrt(untied_a * untied_b)) AS tau",
    )


def approximate_kendall_matrix(
    df: DataFrame,
    columns: Iterable[str],
    key: str,
    tolerance: float = APPROXIMATE_TOLERANCE,
    num_bins: int = APPROXIMATE_STRIPES,
) -> DataFrame:
    """Compute ``row_count`` and a ``tau_estimate`` guaranteed to be within ``tolerance`` of tau.

    All rows are counted on a fixed-size grid. The grid cannot order rows that share a bin, but the
    number of such row pairs bounds the error. Column pairs whose bound exceeds ``tolerance`` fall
    back to the exact computation. Sampling by a hash of ``key`` makes the grid deterministic.
    """
    pairs = list(combinations(sorted(columns), 2))
    columns, index_pairs = _index_pair_columns(pairs)
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(df.count(), 1)))
    sample_df = df.filter(hash_bucket < num_bins * SAMPLES_PER_BIN).select(
        pack_columns(columns)
    )
    bins = QuantileBins(sample_df, len(columns), num_bins)

    def compute_sums_with_bounds(
        counts: np.ndarray, pair: int, is_top: bool
    ) -> tuple[float, ...]:
        flat_a, flat_b = map(bins.flat, index_pairs[pair])
        counts = counts[: len(flat_a), : len(flat_b)]
        unresolved_a = tied_pairs(counts[~flat_a].sum(axis=1))
        unresolved_b = tied_pairs(counts[:, ~flat_b].sum(axis=0))
        # Row pairs within one cell are either double-counted above or known ties in a flat bin.
        overcount = tied_pairs(counts[~(flat_a[:, None] & flat_b)])
        return (
            *band_sums(counts, pair, is_top),
            unresolved_a,
            unresolved_b,
            unresolved_a + unresolved_b - overcount,
        )

    packed_df = repartition_to_cores(df.select(pack_columns(columns)))
    grid_cells = (num_bins + 1) ** 2
    sums_df = sums_between_stripes(
        packed_df,
        bins,
        index_pairs,
        grid_cells,
        compute_sums_with_bounds,
        SUM_COLUMNS + _UNRESOLVED_PAIR_COLUMNS,
    )
    min_denominator = "sqrt(untied_a * untied_b)"
    max_denominator = "sqrt((untied_a + hidden_a) * (untied_b + hidden_b))"
    estimate = f"try_divide(net_pairs, {min_denominator})"
    error_bound = (
        f"try_divide(hidden_either, {min_denominator})"
        f" + abs({estimate}) * (1 - try_divide({min_denominator}, {max_denominator}))"
    )
    estimates_df = _aggregate_by_pair(sums_df, pairs).selectExpr(
        "column_a",
        "column_b",
        "bigint(row_count)",
        estimate,
        f"{max_denominator} = 0 OR {error_bound} <= {tolerance} AS is_certain",
    )
    results = estimates_df.collect()
    accepted_df = create_small_df(
        df.sparkSession,
        (row[:-1] for row in results if row.is_certain),
        "column_a string, column_b string, row_count bigint, tau_estimate double",
    )
    fallback_pairs = sorted(row[:2] for row in results if not row.is_certain)
    return (
        accepted_df.union(kendall_pairs(df, fallback_pairs))
        if fallback_pairs
        else accepted_df
    )


def _index_pair_columns(pairs: Sequence[tuple[str, str]]) -> tuple[list[str], Pairs]:
    columns = sorted({name for pair in pairs for name in pair})
    return columns, [(columns.index(a), columns.index(b)) for a, b in pairs]


def _aggregate_by_pair(
    sums_df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Aggregate partial sums by pair and add its column names; pairs without rows get zeros."""
    measures = sums_df.columns[1:]
    zeros_df = sums_df.sparkSession.range(len(pairs), numPartitions=1).selectExpr(
        "id", *["0D"] * len(measures)
    )
    totals_df = (
        sums_df.union(zeros_df)
        .groupBy("pair")
        .agg(*(F.sum(m).alias(m) for m in measures))
    )
    columns_a, columns_b = zip(*pairs)
    return totals_df.withColumns(
        {
            "column_a": column_name_at(columns_a, "pair"),
            "column_b": column_name_at(columns_b, "pair"),
        }
    )
