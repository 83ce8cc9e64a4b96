"""Chi-square tests and Cramer's V between categorical columns."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.distributions import chi_square_p_value
from riskloom.functions.sql import array_expr, literal, quote
from riskloom.operators.reshape import column_name_at
from riskloom.sources.storage import checkpoint
from riskloom.sources.tables import create_small_df

SIGNIFICANCE_LEVEL = 0.05
PAIR_COLUMNS = ["column_a", "column_b"]

Pairs = Sequence[tuple[str, str]]


def contingency_counts(df: DataFrame, pairs: Pairs) -> DataFrame:
    """Cross-tabulate every column pair in one shuffle, using rows where both values are non-null."""
    columns = sorted({name for pair in pairs for name in pair})
    indices_a, indices_b = (
        [columns.index(name) for name in side] for side in zip(*pairs)
    )
    values_expr = array_expr(f"string({quote(name)})" for name in columns)
    counts_df = (
        df.selectExpr(f"{values_expr} AS texts")
        .selectExpr("texts", f"explode(sequence(0, {len(pairs) - 1})) AS pair")
        .selectExpr(
            "pair",
            f"texts[{literal(indices_a)}[pair]] AS value_a",
            f"texts[{literal(indices_b)}[pair]] AS value_b",
        )
        .dropna()
        .groupBy("pair", "value_a", "value_b")
        .agg(F.count("*").alias("row_count"))
    )
    name_cols = [
        column_name_at(side, "pair").alias(name)
        for side, name in zip(zip(*pairs), PAIR_COLUMNS)
    ]
    return counts_df.select(*name_cols, "value_a", "value_b", "row_count")


def chi_square_tests(
    counts_df: DataFrame, pairs: Pairs, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test materialised ``contingency_counts`` for independence, without continuity correction.

    ``cramers_v`` is null unless the p-value is below ``alpha``. Empty cells are never generated:
    each contributes its expected count, and their sum is derived from the marginal totals.
    """
    margin_a_df = counts_df.groupBy(*PAIR_COLUMNS, "value_a").agg(
        F.sum("row_count").alias("rows_a")
    )
    margin_b_df = counts_df.groupBy(*PAIR_COLUMNS, "value_b").agg(
        F.sum("row_count").alias("rows_b")
    )
    totals_df = margin_b_df.groupBy(*PAIR_COLUMNS).agg(
        F.sum("rows_b").alias("total"), F.count("*").alias("levels_b")
    )
    expected = "(double(rows_a) * rows_b / total)"
    contributions_df = (
        counts_df.join(margin_b_df, [*PAIR_COLUMNS, "value_b"])
        .join(margin_a_df, [*PAIR_COLUMNS, "value_a"])
        # Safe to broadcast: one row per column pair, regardless of the input size.
        .join(F.broadcast(totals_df), PAIR_COLUMNS)
        .groupBy(*PAIR_COLUMNS, "value_a", "rows_a", "total", "levels_b")
        .agg(
            F.expr(
                f"sum(pow(row_count - {expected}, 2) / {expected}) AS from_filled_cells"
            ),
            F.expr(
                "double(rows_a) * (total - sum(rows_b)) / total AS from_empty_cells"
            ),
        )
    )
    stats_df = contributions_df.groupBy(*PAIR_COLUMNS).agg(
        F.expr("max(total) AS row_count"),
        F.expr("sum(from_filled_cells + from_empty_cells) AS chi_square"),
        F.expr("(count(*) - 1) * (max(levels_b) - 1) AS degrees_of_freedom"),
        F.expr("least(count(*), max(levels_b)) - 1 AS smaller_side"),
    )
    pairs_df = create_small_df(
        counts_df.sparkSession, pairs, "column_a string, column_b string"
    )
    cramers_v = F.expr("sqrt(try_divide(chi_square, double(row_count) * smaller_side))")
    return (
        pairs_df.join(stats_df, PAIR_COLUMNS, "left")
        .fillna(0)
        .withColumn("chi_square", F.expr("if(degrees_of_freedom = 0, 0, chi_square)"))
        .withColumn("p_value", chi_square_p_value("chi_square", "degrees_of_freedom"))
        .withColumn("cramers_v", F.when(F.col("p_value") < alpha, cramers_v))
        .drop("smaller_side")
    )


def chi_square(
    df: DataFrame, pairs: Pairs, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Cross-tabulate the given column pairs and test each for independence."""
    return chi_square_tests(checkpoint(contingency_counts(df, pairs)), pairs, alpha)


def cramers_v_matrix(
    df: DataFrame, columns: Sequence[str], alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test every ordered column pair, including the diagonal, by mirroring the upper triangle."""
    triangle_df = chi_square(df, list(combinations_with_replacement(columns, 2)), alpha)
    orderings_expr = (
        "array_distinct(array(array(column_a, column_b), array(column_b, column_a)))"
    )
    return triangle_df.withColumn(
        "names", F.explode(F.expr(orderings_expr))
    ).selectExpr(
        "names[0] AS column_a",
        "names[1] AS column_b",
        *triangle_df.drop(*PAIR_COLUMNS).columns,
    )


def flag_pairs(matrix_df: DataFrame, metric: str, threshold: float = 0.5) -> DataFrame:
    """Return the unordered pairs whose ``metric`` is ``high`` in magnitude or ``undefined``."""
    finding = F.when(F.isnull(metric), "undefined").when(
        F.abs(metric) >= threshold, "high"
    )
    return (
        matrix_df.filter("column_a < column_b")
        .select(*PAIR_COLUMNS, metric, finding.alias("finding"))
        .filter(F.isnotnull("finding"))
    )
