"""Sorting, top-k and running totals that avoid shuffling a whole group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.storage import checkpoint

RANGE_ID = "_range"
SortOrder = Mapping[str, str]

_SORT_FUNCTIONS = {"asc": F.asc_nulls_last, "desc": F.desc_nulls_last}


def build_sort_keys(order: SortOrder) -> list[Column]:
    """Convert ``{column: "asc" or "desc"}`` into sort keys that put nulls last."""
    return [_SORT_FUNCTIONS[direction](column) for column, direction in order.items()]


def sort_rows(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort by one or more columns in either direction, nulls last."""
    return df.orderBy(*build_sort_keys(order))


def cluster_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by ``keys`` before writing.

    Downstream partial aggregation then eliminates most rows before the shuffle, and a scan for one
    key can skip most row groups. Adaptive query execution splits a skewed key across many tasks.
    """
    return df.hint("rebalance", keys[0]).sortWithinPartitions(*keys)


def with_rank(report_df: DataFrame, order: SortOrder, rank_col: str) -> DataFrame:
    """Add a 1-based row number. Uses a single partition, so only for results of bounded size."""
    return report_df.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*build_sort_keys(order)))
    )


def top_k(df: DataFrame, order: SortOrder, k: int, rank_col: str = "rank") -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    return with_rank(sort_rows(df, order).limit(k), order, rank_col).select(
        rank_col, *df.columns
    )


def with_range_ids(
    df: DataFrame, group_keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition the rows into similar sizes and add the partition ID as ``RANGE_ID``.

    The boundaries are resampled on each execution, so checkpoint the result before reusing it.
    """
    partitioned_df = df.repartitionByRange(*group_keys, *build_sort_keys(order))
    return partitioned_df.withColumn(RANGE_ID, F.spark_partition_id())


def with_running_totals(
    df: DataFrame, group_keys: Sequence[str], order: SortOrder, measures: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<measure>`` and the group's ``total_<measure>``.

    A window over a group would sort all of it in one task. Instead, each range partition is summed
    independently and offset by the totals of the preceding ranges. ``group_keys`` must not be
    null, and ``order`` must uniquely order the rows within a group.
    """
    partitioned_df = checkpoint(with_range_ids(df, group_keys, order))
    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy(RANGE_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums_df = partitioned_df.groupBy(*group_keys, RANGE_ID).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets_df = sums_df.select(
        *group_keys,
        RANGE_ID,
        *(
            F.sum(name).over(preceding_window).alias(f"running_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in measures),
    )
    running_window = (
        Window.partitionBy(*group_keys, RANGE_ID)
        .orderBy(*build_sort_keys(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(offsets_df, [*group_keys, RANGE_ID])
        .withColumns(
            {
                f"running_{name}": F.zeroifnull(f"running_{name}")
                + F.sum(name).over(running_window)
                for name in measures
            }
        )
        .drop(RANGE_ID)
    )
