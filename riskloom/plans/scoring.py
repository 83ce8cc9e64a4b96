"""Apply a saved model: scoring, explanations, feature importance and profit by threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import literal
from riskloom.ml.examples import FEATURES
from riskloom.operators.evaluation import profit_curve
from riskloom.operators.ordering import top_k
from riskloom.operators.reshape import column_name_at, pack_columns
from riskloom.plans.evaluation import loan_profit
from riskloom.plans.model import PREDICTION, PROBABILITY, DefaultModel
from riskloom.plans.training import PREDICTION_COLUMNS, train_default_model
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.sources.storage import checkpoint, resolve_work_dir
from riskloom.sources.tables import read_table, write_table

NUM_TOP_INPUTS = 20
NUM_WATERFALL_INPUTS = 9
OTHER_INPUTS_LABEL = "(all other inputs)"
GAIN_COL = "loan_gain"


def score_applications(
    model: DefaultModel, applications: DataFrame, history_dir: str, output_dir: str
) -> DataFrame:
    """Join history features, score the applications, then write and return the ``scores`` table."""
    scored_df = model.score(model.add_history(applications, history_dir))
    return write_table(
        scored_df.select(APPLICANT_ID, PROBABILITY, PREDICTION), output_dir, "scores"
    )


def compute_contributions(
    model: DefaultModel, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Score rows that already have history features and compute per-feature contributions.

    The ``values`` and ``contributions`` arrays have one element per model input.
    """
    scored_df = model.score(table).select(
        *keys, PROBABILITY, FEATURES, pack_columns(model.inputs)
    )
    return model.trees(table.sparkSession).explain(scored_df).drop(FEATURES)


def explode_contributions(
    model: DefaultModel, explained_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Explode the output of ``compute_contributions`` into one row per key and feature."""
    exploded_df = explained_df.selectExpr(
        *keys,
        "base_value",
        PROBABILITY,
        "posexplode_outer(arrays_zip(`values`, contributions)) AS (position, input)",
    )
    return exploded_df.select(
        *keys,
        column_name_at(model.inputs).alias("feature"),
        F.col("input.values").alias("feature_value"),
        F.col("input.contributions").alias("contribution"),
        "base_value",
        PROBABILITY,
    )


def sort_by_abs_contribution(model: DefaultModel) -> Column:
    """Return an array of a row's features, sorted by descending absolute contribution, then name."""
    struct_sql = (
        "struct(-abs(effect) AS weakness, name AS feature, effect AS contribution)"
    )
    array_sql = f"zip_with(contributions, {literal(model.inputs)}, (effect, name) -> {struct_sql})"
    return F.sort_array(F.expr(array_sql))


def build_waterfall(
    model: DefaultModel,
    explained_df: DataFrame,
    keys: Sequence[str],
    top_n: int = NUM_WATERFALL_INPUTS,
) -> DataFrame:
    """Build waterfall steps that accumulate from the base value to each row's log-odds.

    The ``top_n`` features by absolute contribution get one step each. A final step sums the rest.
    """
    remaining_sql = f"slice(steps.contribution, {top_n + 1}, {len(model.inputs)})"
    step_arrays_df = explained_df.withColumn(
        "steps", sort_by_abs_contribution(model)
    ).selectExpr(
        *keys,
        "base_value",
        f"array_append(slice(steps.feature, 1, {top_n}), {literal(OTHER_INPUTS_LABEL)}) AS names",
        f"array_append(slice(steps.contribution, 1, {top_n}), {_array_sum_sql(remaining_sql, '0D')}) AS effects",
    )
    steps_df = step_arrays_df.selectExpr(
        "*", "posexplode_outer(names) AS (position, feature)"
    )
    return steps_df.selectExpr(
        *keys,
        "position + 1 AS step_no",
        "feature",
        "effects[position] AS contribution",
        f"{_array_sum_sql('slice(effects, 1, position + 1)', 'base_value')} AS log_odds",
    )


def explain_applications(
    model: DefaultModel, applications: DataFrame, history_dir: str, output_dir: str
) -> DataFrame:
    """Write and return the ``contributions`` of every feature to each application's log-odds."""
    explained_df = compute_contributions(
        model, model.add_history(applications, history_dir), [APPLICANT_ID]
    )
    contributions_df = explode_contributions(model, explained_df, [APPLICANT_ID])
    return write_table(contributions_df, output_dir, "contributions")


def score_holdout(model: DefaultModel, test: DataFrame) -> DataFrame:
    """Score labelled rows and checkpoint the predictions, feature vectors and profit per loan."""
    scored_df = model.score(test.withColumn(GAIN_COL, loan_profit()))
    return checkpoint(scored_df.select(*PREDICTION_COLUMNS, GAIN_COL, FEATURES))


def get_top_features_by_importance(
    spark: SparkSession, model: DefaultModel
) -> DataFrame:
    """Return the top features by split count."""
    return (
        model.trees(spark)
        .importance()
        .filter(F.col("importance_rank") <= NUM_TOP_INPUTS)
    )


def get_top_features_by_contribution(
    model: DefaultModel, holdout_df: DataFrame
) -> DataFrame:
    """Return the top features by mean absolute contribution, with their rank by split count."""
    trees = model.trees(holdout_df.sparkSession)
    mean_contributions_df = (
        trees.explain(holdout_df.select(FEATURES))
        .selectExpr("posexplode_outer(contributions) AS (position, contribution)")
        .groupBy("position")
        .agg(
            F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
            F.count("*").alias("explained_rows"),
        )
        .withColumn("feature", column_name_at(model.inputs))
        .join(trees.importance(), "feature")
        .select("feature", "mean_abs_contribution", "importance_rank", "explained_rows")
    )
    sort_order = {"mean_abs_contribution": "desc", "feature": "asc"}
    return top_k(mean_contributions_df, sort_order, NUM_TOP_INPUTS, "contribution_rank")


def score_new_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the untuned model, then reload it and score the new applications."""
    output_dir = resolve_work_dir(spark, output_dir)
    _, model = train_default_model(spark, data_dir, output_dir)
    applications = read_table(spark, data_dir, "new_applications")
    return score_applications(model, applications, data_dir, output_dir)


def explain_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the untuned model, then explain its prediction for each new application."""
    output_dir = resolve_work_dir(spark, output_dir)
    _, model = train_default_model(spark, data_dir, output_dir)
    applications = read_table(spark, data_dir, "new_applications")
    return explain_applications(model, applications, data_dir, output_dir)


def feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the untuned model and return its top 20 features by split count."""
    _, model = train_default_model(spark, data_dir, resolve_work_dir(spark, output_dir))
    return get_top_features_by_importance(spark, model)


def explanation_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the untuned model and return its top 20 features by contribution on the holdout set."""
    experiment, model = train_default_model(
        spark, data_dir, resolve_work_dir(spark, output_dir)
    )
    return get_top_features_by_contribution(
        model, score_holdout(model, experiment.test)
    )


def model_profit_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the untuned model and compare holdout profit per threshold with approving all loans."""
    output_dir = resolve_work_dir(spark, output_dir)
    experiment, model = train_default_model(spark, data_dir, output_dir)
    predictions_df = score_holdout(model, experiment.test).drop(FEATURES)
    saved_df = write_table(predictions_df, output_dir, "hold_out_predictions")
    return profit_curve(saved_df, PROBABILITY, F.col(GAIN_COL)).selectExpr(
        "step_no",
        "threshold",
        "approved_count",
        "approved_gain",
        "0 - rejected_gain AS gain_over_approve_all",
        "is_best",
    )


def _array_sum_sql(values: str, start: str) -> str:
    return f"aggregate({values}, {start}, (total, value) -> total + value)"
