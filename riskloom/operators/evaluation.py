"""Evaluate risk scores against a binary label and compute profit by approval threshold.

A score is a column in which larger values mean higher risk. Rows with a null score are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import array_expr, literal, quote, struct_expr
from riskloom.operators.ordering import with_running_totals, with_rank
from riskloom.operators.rank_sums import column_rank_sums, count_labels_by_value
from riskloom.operators.reshape import (
    aggregate_columns,
    melt_by_position,
    column_name_at,
)

DECISION_THRESHOLD = 0.5


def roc_auc(df: DataFrame, scores: Sequence[str], label: str) -> DataFrame:
    """Compute the exact ROC AUC of each score; ties count as one half."""
    return column_rank_sums(df, scores, label).selectExpr(
        "column_name AS score_name", "positives", "negatives", "auc"
    )


def roc_curve(df: DataFrame, scores: Sequence[str], label: str) -> DataFrame:
    """Compute each score's ROC curve at every distinct threshold, with point 0 at the origin."""
    counts_df = count_labels_by_value(
        melt_by_position(df, scores, [label]), label
    ).withColumn("points", F.lit(1))
    points_df = with_running_totals(
        counts_df, ["position"], {"value": "desc"}, ["points", "positives", "negatives"]
    ).withColumn("column_name", column_name_at(scores))
    origins_df = aggregate_columns(
        df,
        {
            score: {
                "running_points": "0L",
                "running_positives": "0L",
                "running_negatives": "0L",
                "total_positives": f"count({quote(score)}) FILTER (WHERE {quote(label)} = 1)",
                "total_negatives": f"count({quote(score)}) FILTER (WHERE {quote(label)} = 0)",
            }
            for score in scores
        },
    )
    return points_df.unionByName(origins_df, allowMissingColumns=True).selectExpr(
        "column_name AS score_name",
        "running_points AS point_no",
        "value AS threshold",
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
        "try_divide(running_positives, total_positives) AS tpr",
        "try_divide(running_negatives, total_negatives) AS fpr",
    )


def confusion_matrix(
    df: DataFrame,
    scores: Sequence[str],
    label: str,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute each score's confusion matrix, predicting class 1 strictly above ``threshold``."""

    def build_outcomes_expr(score: str) -> str:
        predicted_class = f"int({quote(score)} > {literal(threshold)})"
        return array_expr(
            struct_expr(
                {
                    "true_class": str(actual),
                    "predicted_class": str(predicted),
                    "row_count": (
                        f"count_if({quote(label)} = {actual} AND {predicted_class} = {predicted})"
                    ),
                }
            )
            for actual in (0, 1)
            for predicted in (0, 1)
        )

    counts_df = aggregate_columns(
        df, {score: {"outcomes": build_outcomes_expr(score)} for score in scores}
    )
    return counts_df.selectExpr("column_name AS score_name", "inline(outcomes)")


def profit_curve(
    df: DataFrame, score: str, gain: Column, num_steps: int = 100
) -> DataFrame:
    """Compute the total ``gain`` of approving the rows scoring at or below each threshold.

    Thresholds are ``step_no * (1 / num_steps)``, from 0 to just under 1. A single pass buckets
    each row by the first threshold that approves it, so the running sums span only those buckets.
    ``is_best`` marks the lowest threshold that maximises the gain.
    """
    step_size = literal(1 / num_steps)
    # Floating-point rounding can put the estimated step off by one, so compare thresholds exactly.
    first_step_expr = (
        f"near - int(risk <= (near - 1) * {step_size}) + int(risk > near * {step_size})"
    )
    loans_df = (
        df.select(F.col(score).alias("risk"), gain.cast("double").alias("gain"))
        .dropna()
        .selectExpr("*", f"ceil(greatest(0, least(risk, 1)) * {num_steps}) AS near")
        .selectExpr(
            f"greatest(0, least({first_step_expr}, {num_steps})) AS step_no",
            "1 AS loans",
            "gain",
        )
    )
    all_steps_df = df.sparkSession.range(num_steps + 1, numPartitions=1).selectExpr(
        "id", "0", "0D"
    )
    totals_df = (
        loans_df.union(all_steps_df)
        .groupBy(F.col("step_no").cast("int").alias("step_no"))
        .agg(F.sum("loans").alias("loans"), F.sum("gain").alias("gain"))
    )
    step_window = Window.orderBy("step_no")
    approved_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rejected_window = step_window.rowsBetween(1, Window.unboundedFollowing)
    curve_df = totals_df.select(
        "step_no",
        F.expr(f"step_no * {step_size}").alias("threshold"),
        F.sum("loans").over(approved_window).alias("approved_count"),
        F.sum("gain").over(approved_window).alias("approved_gain"),
        F.sum("gain").over(rejected_window).alias("rejected_gain"),
    ).filter(F.col("step_no") < num_steps)
    ranked_df = with_rank(
        curve_df, {"approved_gain": "desc", "step_no": "asc"}, "is_best"
    )
    return ranked_df.withColumn("is_best", F.col("is_best") == 1)
