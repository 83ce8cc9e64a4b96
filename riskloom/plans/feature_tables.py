"""Build feature tables by joining applications with aggregated history features."""

from collections.abc import Collection

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from riskloom.ml.stage import Stage, param
from riskloom.operators.columns import column_names
from riskloom.operators.joins import SkewAwareLookup, align_features, left_join_features
from riskloom.operators.reshape import melt, repartition_to_cores
from riskloom.plans import rules
from riskloom.plans.recipes import (
    BUREAU_FINAL,
    PREVIOUS_FINAL,
    feature_names,
    get_recipes,
)
from riskloom.sources.schemas import APPLICANT_ID, APPLICANT_HISTORY_TABLES, LABEL
from riskloom.sources.storage import require_distinct_dirs, resolve_work_dir
from riskloom.sources.tables import read_table, read_tables, write_table, write_tables


def build_feature_blocks(
    spark: SparkSession,
    history_dir: str,
    feature_set: str,
    batch: DataFrame | None = None,
    features: Collection[str] | None = None,
) -> list[DataFrame]:
    """Aggregate each history table to one row per applicant, limited to ``features`` if given.

    If the applicant IDs in ``batch`` are small enough to broadcast, history is filtered to those
    applicants on read. Otherwise all history is aggregated, which is cheaper than shuffling raw
    rows.
    """
    batch_lookup = (
        SkewAwareLookup(batch.select(APPLICANT_ID), APPLICANT_ID)
        if batch is not None
        else None
    )
    feature_blocks = []
    for recipe in get_recipes(feature_set, features):
        history_df = read_table(spark, history_dir, recipe.table)
        if batch_lookup and batch_lookup.is_small:
            history_df = batch_lookup.keep_matching(history_df)
        feature_blocks.append(recipe(history_df))
    return feature_blocks


def with_history_features(
    applications: DataFrame,
    history_dir: str,
    feature_set: str = "final",
    is_batch: bool = False,
    features: Collection[str] | None = None,
) -> DataFrame:
    """Join history features to labelled or unlabelled applications, filling missing ones with 0.

    Set ``is_batch`` when the applications cover only a small part of the stored history.
    """
    batch = applications if is_batch else None
    feature_blocks = build_feature_blocks(
        applications.sparkSession, history_dir, feature_set, batch, features
    )
    return left_join_features(applications, feature_blocks, APPLICANT_ID)


class HistoryJoiner(Transformer, Stage):
    """Transformer that applies ``with_history_features`` as the first stage of batch scoring."""

    historyDir = param("historyDir", "folder that holds the history tables")
    featureSet = param("featureSet", "name of the set of history features to add")
    features = param(
        "features", "the only features of that set to add, or None for all"
    )
    DEFAULTS = {"features": None}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        history_dir = self["historyDir"]
        feature_set = self["featureSet"]
        return with_history_features(
            dataset, history_dir, feature_set, is_batch=True, features=self["features"]
        )


def build_feature_table(
    applications: DataFrame,
    history_dir: str,
    output_dir: str,
    feature_set: str = "final",
    features: Collection[str] | None = None,
) -> DataFrame:
    """Write the applications with their history features for reuse in training and scoring."""
    features_df = with_history_features(
        repartition_to_cores(applications), history_dir, feature_set, features=features
    )
    return write_table(features_df, output_dir, f"feature_table_{feature_set}")


def feature_table_final(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the production feature table and return each application's label and 34 features."""
    applications = read_table(spark, data_dir, "applications")
    features_df = build_feature_table(
        applications, data_dir, resolve_work_dir(spark, output_dir)
    )
    return features_df.select(APPLICANT_ID, LABEL, *feature_names("final"))


def feature_table_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all 431 candidate features and return one row per application and feature."""
    applications = read_table(spark, data_dir, "applications")
    features_df = build_feature_table(
        applications, data_dir, resolve_work_dir(spark, output_dir), "wide"
    )
    return melt(
        features_df,
        feature_names("wide"),
        [APPLICANT_ID, LABEL],
        "feature",
        "feature_value",
    )


def applicant_features(
    spark: SparkSession,
    data_dir: str,
    feature_set: str = "final",
    batch: DataFrame | None = None,
) -> DataFrame:
    """Return a feature lookup table of applicants with history, for enriching incoming requests."""
    return align_features(
        build_feature_blocks(spark, data_dir, feature_set, batch), APPLICANT_ID
    )


def history_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each history table filtered to new applicants and return their installment payments."""
    output_dir = resolve_work_dir(spark, output_dir)
    require_distinct_dirs(spark, data_dir, output_dir)
    batch_lookup = SkewAwareLookup(
        read_table(spark, data_dir, "new_applications").select(APPLICANT_ID),
        APPLICANT_ID,
    )
    history_tables = read_tables(spark, data_dir, APPLICANT_HISTORY_TABLES)
    filtered_tables = {
        name: batch_lookup.keep_matching(history_df)
        for name, history_df in history_tables.items()
    }
    return write_tables(filtered_tables, output_dir)["installments_payments"]


def application_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 affordability and score features for each application."""
    applications = rules.nullify_employment_placeholder(
        read_table(spark, data_dir, "applications")
    )
    credit_total_dfs = [
        recipe(read_table(spark, data_dir, recipe.table)).select(APPLICANT_ID, feature)
        for recipe, feature in zip(
            (PREVIOUS_FINAL, BUREAU_FINAL), rules.TOTAL_CREDIT_FEATURES
        )
    ]
    input_df = left_join_features(applications, credit_total_dfs, APPLICANT_ID)
    ratios_df = rules.add_application_ratios(input_df)
    return ratios_df.select(
        APPLICANT_ID, *column_names(ratios_df, skip=input_df.columns)
    )
