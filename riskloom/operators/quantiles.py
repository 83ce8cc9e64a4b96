"""Compute exact or approximate medians of many columns at once."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import literal, quote
from riskloom.operators.reshape import aggregate_columns, melt_by_position

# Maximum number of values per column that a single task sorts to find an exact median.
MAX_BRACKET_VALUES = 1_000_000
# A sketch's relative rank error is at most 1 / SKETCH_ACCURACY, a tenth of one quantile step.
SKETCH_ACCURACY = 10_000
SKETCH_STEPS = 1_000

Bracket = tuple[float, float]


def exact_medians(
    df: DataFrame, columns: Sequence[str], max_bracket_values: int = MAX_BRACKET_VALUES
) -> dict[str, float | None]:
    """Return each column's exact median, or ``None`` if it has no non-null values.

    Spark's ``median`` collects a whole column in one task. Instead, quantile sketches narrow a
    bracket around each column's median, by a factor of over a hundred per pass, until it holds at
    most ``max_bracket_values``. Clamping the other values to the bracket's bounds leaves the
    median unchanged, and only counts of the remaining distinct values are shuffled.
    """
    melted_df = melt_by_position(df, columns).filter("value IS NOT NULL")
    brackets: list[Bracket] = [(-math.inf, math.inf)] * len(columns)
    bracket_size = df.count()
    while bracket_size > max(max_bracket_values, 10):
        sketches = _sketch_brackets(melted_df, brackets)
        for sketch in sketches:
            brackets[sketch.position] = _narrow_bracket(
                brackets[sketch.position], sketch
            )
        # A narrowed bracket spans at most seven quantile steps plus a few values.
        bracket_size = (
            7 * max((sketch.inside for sketch in sketches), default=0) // SKETCH_STEPS
            + 6
        )

    counts_df = (
        _with_bracket_bounds(melted_df, brackets)
        .groupBy("position", F.expr("greatest(low, least(high, value))").alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    column_window = Window.partitionBy("position")
    middle_values_df = (
        counts_df.withColumn(
            "through", F.sum("copies").over(column_window.orderBy("value"))
        )
        .withColumn("total", F.sum("copies").over(column_window))
        .filter("2 * through >= total AND 2 * (through - copies) <= total")
    )
    medians = dict(middle_values_df.groupBy("position").avg("value").collect())
    return {name: medians.get(position) for position, name in enumerate(columns)}


def approximate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_count``, ``missing_count`` and approximate ``median`` per column in one pass."""
    return aggregate_columns(
        df,
        {
            name: {
                "value_count": f"count({quote(name)})",
                "missing_count": f"count(*) - count({quote(name)})",
                "median": f"percentile_approx(double({quote(name)}), 0.5, {SKETCH_ACCURACY})",
            }
            for name in columns
        },
    )


def _with_bracket_bounds(
    melted_df: DataFrame, brackets: Sequence[Bracket]
) -> DataFrame:
    lower_bounds, upper_bounds = zip(*brackets)
    return melted_df.selectExpr(
        "*",
        f"{literal(lower_bounds)}[position] AS low",
        f"{literal(upper_bounds)}[position] AS high",
    )


def _sketch_brackets(melted_df: DataFrame, brackets: Sequence[Bracket]) -> list[Row]:
    """Per column, count values at or below the lower bound and sketch those strictly inside."""
    inside_expr = "if(value > low AND value < high, value, NULL)"
    probabilities = literal(step / SKETCH_STEPS for step in range(SKETCH_STEPS + 1))
    return (
        _with_bracket_bounds(melted_df, brackets)
        .groupBy("position")
        .agg(
            F.expr("count(*) AS total"),
            F.expr("count_if(value <= low) AS below"),
            F.expr(f"count({inside_expr}) AS inside"),
            F.expr(
                f"percentile_approx({inside_expr}, {probabilities}, {SKETCH_ACCURACY}) AS steps"
            ),
        )
        .collect()
    )


def _narrow_bracket(bracket: Bracket, sketch: Row) -> Bracket:
    """Return bounds guaranteed to enclose both middle values, allowing for sketch error."""
    if not sketch.inside:
        return bracket
    median_rank = min(max(sketch.total / 2 - sketch.below, 0), sketch.inside)
    lower_step = math.floor((median_rank - 2) / sketch.inside * SKETCH_STEPS) - 2
    upper_step = math.ceil((median_rank + 2) / sketch.inside * SKETCH_STEPS) + 2
    return (
        sketch.steps[lower_step] if lower_step >= 0 else bracket[0],
        sketch.steps[upper_step] if upper_step <= SKETCH_STEPS else bracket[1],
    )
