"""The two distributed passes used by ``kendall``.

Both read ``pack_columns`` rows and return additive partial sums per column pair. Both shuffle
binary blocks, one per task batch and group, rather than one record per row and pair.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.operators.pair_counts import (
    net_pairs_of_rows,
    net_pairs_of_table,
    untied_pairs,
)
from riskloom.operators.reshape import to_matrix
from riskloom.operators.stripes import QuantileBins

# Rows with both values non-null; concordant minus discordant pairs; untied pairs in each column.
SUM_COLUMNS = ("row_count", "net_pairs", "untied_a", "untied_b")
# Number of values a task buffers before counting cells, and before emitting an output batch.
CHUNK_VALUES, BLOCK_VALUES = 16_000_000, 1_000_000

_BLOCK_SCHEMA = "group long, block binary"

Pairs = Sequence[tuple[int, int]]


def sums_between_stripes(
    packed_df: DataFrame,
    bins: QuantileBins,
    pairs: Pairs,
    max_band_cells: int,
    summarise: Callable[[np.ndarray, int, bool], tuple[float, ...]],
    measures: Sequence[str],
) -> DataFrame:
    """Build each pair's contingency table of quantile bins (stripes) and summarise it by band.

    A band holds as many adjacent bins of the first column as fit into ``max_band_cells``. If the
    table has several bands, the next level treats each band as one bin, up to a top level with a
    single band. Every pair of rows in different bins is counted in exactly one band.
    """
    width = bins.most_per_column
    height = max(min(max_band_cells // width, width), 2)
    num_bands = math.ceil(width / height)
    num_levels = next(level for level in range(1, 64) if height**level >= width)

    def assign_bins(batch: pa.RecordBatch) -> np.ndarray:
        columns = enumerate(to_matrix(batch.column(0), bins.column_count).T)
        return np.array(
            [bins.of(column, values) for column, values in columns], dtype=np.int32
        )

    def iter_cell_counts(chunk: np.ndarray) -> Iterator[np.ndarray]:
        not_null = chunk >= 0
        for pair, (a, b) in enumerate(pairs):
            both_not_null = not_null[a] & not_null[b]
            x = chunk[a][both_not_null].astype(np.int64)
            y = chunk[b][both_not_null]
            for level in range(num_levels):
                cells, counts = _count_cells(x // height**level * width + y)
                first_band = (pair * num_levels + level) * num_bands
                yield np.array([first_band * height * width + cells, counts])

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_matrices(map(assign_bins, batches), CHUNK_VALUES):
            for cells, counts in _coalesce_matrices(
                iter_cell_counts(chunk), BLOCK_VALUES
            ):
                groups, cells = np.divmod(cells, height * width)
                yield _pack_blocks(
                    groups, np.column_stack([cells, counts]).astype(np.int32)
                )

    def aggregate_band(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pair, level = divmod(key[0].as_py() // num_bands, num_levels)
        table = np.zeros(height * width)
        for batch in batches:
            cells, counts = _unpack_blocks(batch, np.int32, 2).T
            table += np.bincount(cells, counts, len(table))
        sums = summarise(table.reshape(height, width), pair, level == num_levels - 1)
        yield _build_sums_batch([(pair, *sums)], measures)

    blocks_df = packed_df.mapInArrow(count_cells, _BLOCK_SCHEMA)
    return blocks_df.groupBy("group").applyInArrow(
        aggregate_band, _build_sums_schema(measures)
    )


def band_sums(table: np.ndarray, pair: int, is_top: bool) -> tuple[float, ...]:
    """Summarise one band. Only the top band covers every row once and the whole second column."""
    row_count, untied_b = (
        (table.sum(), untied_pairs(table.sum(axis=0))) if is_top else (0.0, 0.0)
    )
    return (
        row_count,
        net_pairs_of_table(table),
        untied_pairs(table.sum(axis=1)),
        untied_b,
    )


def sums_within_stripes(
    packed_df: DataFrame,
    bins: QuantileBins,
    pairs: Pairs,
    num_buckets: int,
    dtype: type,
) -> DataFrame:
    """Count the pairs of rows that fall in the same non-constant quantile bin (stripe).

    Bins of a pair's first column compare the second column's values. Bins of the second compare
    the first column's bin indices, which excludes rows that share a bin in both columns.

    A bin's rows are hashed into ``num_buckets``, and each task processes one or two buckets. Pairs
    within a bucket are counted ``num_buckets - 1`` times by the two-bucket tasks, so the
    single-bucket task subtracts the overcount. Rows are shuffled as ``dtype``, which must
    represent their values exactly.
    """
    column_count = bins.column_count
    pairs_by_column = defaultdict(list)
    for pair, (a, b) in enumerate(pairs):
        pairs_by_column[a].append((pair, b, True))
        pairs_by_column[b].append((pair, a, False))

    def partition_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch.column(0), column_count).astype(dtype, copy=False)
            bucket = (
                _hash_rows(values) % num_buckets
                if num_buckets > 1
                else np.zeros(len(values), int)
            )
            for column, other in product(range(column_count), range(num_buckets)):
                bin_ids = bins.of(column, values[:, column])
                tile = (
                    bin_ids * num_buckets + np.minimum(bucket, other)
                ) * num_buckets + np.maximum(bucket, other)
                indices = np.flatnonzero((bin_ids >= 0) & ~bins.flat(column)[bin_ids])
                indices = indices[np.argsort(tile[indices])]
                yield _pack_blocks(
                    tile[indices] * column_count + column, values[indices]
                )

    def aggregate_tile(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        tile, column = divmod(key[0].as_py(), column_count)
        weight = (
            2.0 - num_buckets
            if tile // num_buckets % num_buckets == tile % num_buckets
            else 1.0
        )
        values = np.ascontiguousarray(
            _unpack_blocks(blocks, dtype, column_count).T, float
        )
        ranks = _dense_ranks(values[column])
        sums = []
        for pair, other_column, is_first in pairs_by_column[column]:
            not_null = ~np.isnan(values[other_column])
            x = ranks[not_null]
            y = values[other_column][not_null]
            y = _dense_ranks(y) if is_first else bins.of(other_column, y)
            untied = weight * untied_pairs(np.bincount(x))
            untied_a, untied_b = (untied, 0.0) if is_first else (0.0, untied)
            sums.append(
                (pair, 0.0, weight * net_pairs_of_rows(x, y), untied_a, untied_b)
            )
        return pa.Table.from_batches([_build_sums_batch(sums, SUM_COLUMNS)])

    blocks_df = packed_df.mapInArrow(partition_rows, _BLOCK_SCHEMA)
    return blocks_df.groupBy("group").applyInArrow(
        aggregate_tile, _build_sums_schema(SUM_COLUMNS)
    )


def _coalesce_matrices(
    matrices: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Stack consecutive matrices horizontally until they hold at least ``min_size`` values."""
    buffer, buffered_size = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        buffered_size += matrix.size
        if buffered_size >= min_size:
            yield np.hstack(buffer)
            buffer, buffered_size = [], 0
    if buffer:
        yield np.hstack(buffer)


def _hash_rows(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, values), np.int64, len(values))


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _count_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and their counts, avoiding a sort for dense tables."""
    if cells.max(initial=0) >= len(cells):
        return np.unique(cells, return_counts=True)
    counts = np.bincount(cells)
    nonzero_cells = np.flatnonzero(counts)
    return nonzero_cells, counts[nonzero_cells]


def _pack_blocks(groups: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Serialize records sorted by group into one binary block per group, shuffled as one row."""
    keys, starts = np.unique(groups, return_index=True)
    offsets = np.append(starts, len(groups)) * records.shape[1] * records.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(records.tobytes()),
    ]
    blocks = pa.Array.from_buffers(pa.binary(), len(keys), buffers)
    return pa.record_batch(
        [pa.array(keys, pa.int64()), blocks], names=["group", "block"]
    )


def _unpack_blocks(
    blocks: pa.RecordBatch | pa.Table, dtype: type, width: int
) -> np.ndarray:
    return np.frombuffer(b"".join(blocks.column("block").to_pylist()), dtype).reshape(
        -1, width
    )


def _build_sums_schema(measures: Sequence[str]) -> str:
    return ", ".join(["pair long", *(f"{name} double" for name in measures)])


def _build_sums_batch(sums: Sequence[tuple], measures: Sequence[str]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column) for column in zip(*sums)], names=["pair", *measures]
    )
