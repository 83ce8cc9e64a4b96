"""Exact rank statistics of numeric columns against a binary (0/1) label.

ROC AUC, the Mann-Whitney test and Kendall's tau against the label all derive from one statistic:
the number of concordant minus discordant (positive, negative) row pairs. It is computed from
counts per distinct value, so row pairs are never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ordering import RANGE_ID, with_range_ids
from riskloom.operators.reshape import melt_by_position, with_column_names

CountConditions = dict[str, Column] | None


def count_labels_by_value(
    melted_df: DataFrame, label_col: str, tallies: CountConditions = None
) -> DataFrame:
    """Aggregate rows of ``position``, ``value`` and label into class counts per distinct value.

    ``tallies`` maps output column names to additional conditions counted in the same pass.
    """
    class_conditions = {
        "positives": F.col(label_col) == 1,
        "negatives": F.col(label_col) == 0,
    }
    count_exprs = (
        F.count_if(condition).alias(name)
        for name, condition in (class_conditions | (tallies or {})).items()
    )
    return (
        melted_df.filter("value IS NOT NULL")
        .groupBy("position", "value")
        .agg(*count_exprs)
    )


def rank_sums(
    melted_df: DataFrame, label_col: str, tallies: CountConditions = None
) -> DataFrame:
    """Aggregate rows of ``position``, ``value`` and label into rank statistics per position.

    ``auc`` and ``tau`` (tau-b) are null unless both classes are present; ``tau`` is also null if
    all values are equal. Summaries of adjacent values are mergeable, so aggregation runs in two
    stages: first within range partitions of bounded size, then across them.
    """
    row_count = "double(positives + negatives)"
    counts_df = count_labels_by_value(melted_df, label_col, tallies)
    per_value_df = with_range_ids(counts_df, ["position"], {"value": "asc"}).selectExpr(
        "*",
        "1L AS distinct_count",
        "0D AS net_pairs",
        f"{row_count} * ({row_count} - 1) / 2 AS tied_pairs",
        f"{row_count} * ({row_count} * {row_count} - 1) AS tie_cubes",
    )
    per_range_df = _merge_summaries(per_value_df, ["position", RANGE_ID], "value")
    untied_pairs = (
        f"if(distinct_count > 1, {row_count} * ({row_count} - 1) / 2 - tied_pairs, 0)"
    )
    return _merge_summaries(per_range_df, ["position"], RANGE_ID).selectExpr(
        "*",
        "0.5 + try_divide(net_pairs, 2 * double(positives) * negatives) AS auc",
        f"try_divide(net_pairs, sqrt({untied_pairs} * positives * negatives)) AS tau",
    )


def column_rank_sums(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Return ``rank_sums`` per ``column_name``, over the rows where the column is not null."""
    sums_df = rank_sums(melt_by_position(df, columns, [label_col]), label_col)
    return with_column_names(
        sums_df, columns, zero=["positives", "negatives", "distinct_count"]
    )


def _merge_summaries(
    summaries_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge summaries of disjoint value ranges, adding the pairs that span two ranges."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    concordant = positives.cast("double") * (
        F.sum(negatives).over(running_window) - negatives
    )
    discordant = negatives.cast("double") * (
        F.sum(positives).over(running_window) - positives
    )
    adjusted_df = summaries_df.withColumn(
        "net_pairs", F.col("net_pairs") + concordant - discordant
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in summaries_df.columns
        if name not in (*keys, order_col)
    )
    return adjusted_df.groupBy(*keys).agg(*sum_exprs)
