"""Profile many columns at once. The number of Spark jobs is independent of the column count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import literal, quote
from riskloom.operators.columns import column_names
from riskloom.operators.ordering import with_rank
from riskloom.operators.reshape import (
    aggregate_columns,
    melt_by_position,
    column_name_at,
    with_column_names,
    union_all,
)
from riskloom.sources.tables import create_small_df

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error of about 0.02%.
PERCENTILE_SKETCH_SIZE = 16_384
PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's type, non-null count, exact distinct count and numeric range."""
    integer_cols = column_names(df, "integer")
    real_cols = column_names(df, "real")
    other_cols = column_names(df, skip=integer_cols + real_cols)
    columns_by_type = {
        "bigint": integer_cols,
        "double": real_cols,
        "string": other_cols,
    }
    stats_df = union_all(
        _compute_value_stats(df, columns, dtype)
        for dtype, columns in columns_by_type.items()
        if columns
    )
    types_df = create_small_df(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    count_cols = ["row_count", "non_null_count", "distinct_count"]
    return types_df.join(stats_df, "column_name", "left").fillna(0, count_cols)


def approximate_profile(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count and percentiles in one pass, shuffling only sketches."""
    numeric_cols = set(column_names(df, "numeric"))

    def build_stat_exprs(name: str) -> dict[str, str]:
        column = quote(name)
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        sketch = f"kll_sketch_agg_double(double({column}), {PERCENTILE_SKETCH_SIZE})"
        quantiles = (
            f"kll_sketch_get_quantile_double({sketch}, {literal(PERCENTILES.values())})"
        )
        percentiles = (
            f"if(count({column}) > 0, {quantiles}, NULL)"
            if name in numeric_cols
            else "NULL"
        )
        distinct_estimate = (
            f"hll_sketch_estimate(hll_sketch_agg({hashed}, {DISTINCT_SKETCH_BITS}))"
        )
        return {
            "non_null_count": f"count({column})",
            "distinct_estimate": distinct_estimate,
            "percentiles": f"CAST({percentiles} AS array<double>)",
        }

    report_df = aggregate_columns(
        df, {name: build_stat_exprs(name) for name in df.columns}
    )
    percentiles = {
        label: F.get("percentiles", index) for index, label in enumerate(PERCENTILES)
    }
    return report_df.withColumns(percentiles).drop("percentiles")


def count_matches(
    df: DataFrame, conditions: Mapping[str, str], prefix: str = "hit"
) -> DataFrame:
    """Return the count and percentage of rows that match each column's condition."""
    counts_df = aggregate_columns(
        df,
        {
            column: {"hits": f"count_if({condition})", "total": "count(*)"}
            for column, condition in conditions.items()
        },
    )
    return counts_df.selectExpr(
        "column_name",
        f"hits AS {prefix}_count",
        f"try_divide(100 * hits, total) AS {prefix}_percent",
    )


def missing_report(df: DataFrame, only_gaps: bool = False) -> DataFrame:
    """Count the nulls in each column and rank the columns by descending null count."""
    counts_df = count_matches(
        df, {name: f"{quote(name)} IS NULL" for name in df.columns}, "missing"
    )
    report_df = with_rank(
        counts_df, {"missing_count": "desc", "column_name": "asc"}, "missing_rank"
    )
    return report_df.filter("missing_count > 0") if only_gaps else report_df


def count_missing_by_category(
    df: DataFrame, column: str, category_col: str
) -> DataFrame:
    """Count the rows where ``column`` is null for each non-null value of ``category_col``."""
    missing_df = df.filter(F.isnull(column) & F.isnotnull(category_col))
    return missing_df.groupBy(category_col).agg(F.count("*").alias("missing_rows"))


def value_frequencies(
    df: DataFrame, columns: Sequence[str], dtype: str = "string"
) -> DataFrame:
    """Count each non-null value, with its percentage of non-null rows and of all rows."""
    counts_df = _count_values(df, columns, dtype).filter("value IS NOT NULL")
    totals_df = aggregate_columns(
        df,
        {
            name: {"known": f"count({quote(name)})", "total": "count(*)"}
            for name in columns
        },
    )
    # Safe to broadcast: the totals have one row per column, regardless of table size.
    joined_df = counts_df.withColumn("column_name", column_name_at(columns)).join(
        F.broadcast(totals_df), "column_name"
    )
    return joined_df.selectExpr(
        "column_name",
        "value AS level_value",
        "copies AS row_count",
        "100 * copies / known AS percent_of_known",
        "100 * copies / total AS percent_of_all",
    )


def top_value_share(df: DataFrame) -> DataFrame:
    """Return the percentage of each column's non-null rows that hold its most frequent value."""
    counts_df = _count_values(df, df.columns, "string").filter("value IS NOT NULL")
    top_percent = F.expr("100 * max(copies) / sum(copies) AS top_value_percent")
    return with_column_names(
        counts_df.groupBy("position").agg(top_percent), df.columns, zero=[]
    )


def category_entropy(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's Shannon entropy, in nats and normalized for its number of levels.

    A level's probability is its fraction of all rows, so nulls lower every probability.
    """
    entropy_df = (
        _count_values(df, columns, "string")
        .selectExpr(
            "position", "copies", "if(value IS NULL, NULL, copies) AS level_rows"
        )
        .groupBy("position")
        .agg(
            F.expr("count(level_rows) AS level_count"),
            F.expr(
                "(sum(level_rows) * ln(sum(copies)) - sum(level_rows * ln(level_rows)))"
                " / sum(copies) AS entropy"
            ),
        )
    )
    return with_column_names(
        entropy_df, columns, zero=["level_count", "entropy"]
    ).selectExpr(
        "*",
        "if(level_count > 1, entropy / ln(level_count), entropy) AS normalized_entropy",
    )


def find_discrete_columns(
    df: DataFrame, columns: Sequence[str], limit: int = 30
) -> list[str]:
    """List the numeric columns with at most ``limit`` distinct values and a range within ``limit``.

    Values are first hashed into a 64-bit bitmap, whose bit count is a lower bound on the distinct
    count. This rules out continuous columns without shuffling and counting their values.
    """
    prefilter_df = (
        melt_by_position(df, columns)
        .dropna()
        .groupBy("position")
        .agg(
            F.expr("max(value) - min(value) AS span"),
            F.expr("bit_count(bit_or(shiftleft(1L, hash(value) & 63))) AS bits"),
        )
    )
    excluded = {
        row.position
        for row in prefilter_df.collect()
        if max(row.span, row.bits) > limit
    }
    candidates = [
        name for position, name in enumerate(columns) if position not in excluded
    ]
    cardinality_df = (
        melt_by_position(df, candidates).dropna().distinct().groupBy("position").count()
    )
    counts = dict(cardinality_df.collect())
    return [
        name
        for position, name in enumerate(candidates)
        if counts.get(position, 0) <= limit
    ]


def label_rate_by_value(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Return each value's frequency and positive label rate, along with the overall rate."""
    counts_df = (
        melt_by_position(df, columns, [label_col])
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .agg(F.count("*").alias("row_count"), F.sum(label_col).alias("positives"))
        .withColumn("column_name", column_name_at(columns))
    )
    overall_rate = {"overall": f"avg({quote(label_col)})"}
    totals_df = aggregate_columns(
        df,
        {
            name: {"known": f"count({quote(name)})", **overall_rate}
            for name in [*columns, label_col]
        },
    )
    # Safe to broadcast: the totals have one row per column, regardless of table size.
    return counts_df.join(F.broadcast(totals_df), "column_name").selectExpr(
        "column_name",
        "value AS column_value",
        "row_count",
        "100 * row_count / known AS share_percent",
        "100 * positives / row_count AS positive_percent",
        "100 * overall AS overall_percent",
    )


def _count_values(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    melted_df = melt_by_position(df, columns, dtype=dtype)
    return melted_df.groupBy("position", "value").agg(F.count("*").alias("copies"))


def _compute_value_stats(
    df: DataFrame, columns: Sequence[str], dtype: str
) -> DataFrame:
    numeric_expr = "double(NULL)" if dtype == "string" else "double(value)"
    stats_df = (
        _count_values(df, columns, dtype)
        .groupBy("position")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(copies) FILTER (WHERE value IS NOT NULL) AS non_null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr(f"min({numeric_expr}) AS min_value"),
            F.expr(f"max({numeric_expr}) AS max_value"),
        )
    )
    return stats_df.withColumn("column_name", column_name_at(columns)).drop("position")
