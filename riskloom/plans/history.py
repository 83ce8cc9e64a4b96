"""Per-applicant and per-loan features computed from individual history tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.categories import (
    MAX_LEVELS,
    compute_level_shares,
    build_level_table,
    one_hot_encode,
    read_vocabulary,
)
from riskloom.operators.reshape import melt, union_with_label
from riskloom.operators.rollup import Recipe, get_latest_per_key
from riskloom.plans import recipes
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID
from riskloom.sources.storage import resolve_work_dir
from riskloom.sources.tables import read_table, read_tables, write_table


def get_latest_status(snapshots: DataFrame) -> DataFrame:
    """Return each loan's latest month and status from batch or streaming monthly snapshots."""
    latest_df = get_latest_per_key(
        snapshots, [LOAN_ID, APPLICANT_ID], "name_contract_status", "months_balance"
    )
    return latest_df.toDF(LOAN_ID, APPLICANT_ID, "last_month", "last_status")


def latest_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each loan and credit card from its latest monthly snapshot."""
    tables = read_tables(spark, data_dir, ["pos_cash_balance", "credit_card_balance"])
    return union_with_label(
        {name: get_latest_status(df) for name, df in tables.items()}, "source_table"
    )


def installment_loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's schedule changes, first and last payment, shortfall and lateness."""
    recipe = recipes.INSTALLMENT_EXPLORATORY
    return recipe.units(read_table(spark, data_dir, recipe.table))


def category_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each applicant's previous applications by level for four categorical columns.

    Also writes the levels learned from the data and the one-hot encoding of each application.
    Above ``MAX_LEVELS`` levels, the encoding is written in sparse form, one row per nonzero entry.
    """
    columns = list(recipes.PREVIOUS_LEVELS)
    previous_df = read_table(spark, data_dir, "previous_application").select(
        LOAN_ID, APPLICANT_ID, *columns
    )
    output_dir = resolve_work_dir(spark, output_dir)
    levels_df = write_table(
        build_level_table(previous_df, columns), output_dir, "category_levels"
    )
    if levels_df.count() <= MAX_LEVELS:
        write_table(
            one_hot_encode(previous_df, read_vocabulary(levels_df)),
            output_dir,
            "category_indicators",
        )
    else:
        long_df = melt(
            previous_df,
            columns,
            [LOAN_ID, APPLICANT_ID],
            value="level_value",
            dtype="string",
        )
        sparse_indicators_df = long_df.join(
            levels_df, ["column_name", "level_value"]
        ).drop("level_value")
        write_table(sparse_indicators_df, output_dir, "sparse_category_indicators")
    return compute_level_shares(previous_df, APPLICANT_ID, columns, levels_df)


def card_features_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 212 candidate card features and return one row per applicant and feature."""
    return _write_and_melt_features(spark, data_dir, output_dir, recipes.CARD_WIDE)


def card_features_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production card feature: the past year's sum of receivable-to-payment ratios."""
    return _run_recipe(spark, data_dir, recipes.CARD_FINAL)


def card_features_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 exploratory card features, computed after filling missing values with 0."""
    return _run_recipe(spark, data_dir, recipes.CARD_EXPLORATORY)


def previous_features_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 61 candidate features for previous applications and return them in long format."""
    return _write_and_melt_features(spark, data_dir, output_dir, recipes.PREVIOUS_WIDE)


def previous_features_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten production features for each applicant's previous applications."""
    return _run_recipe(spark, data_dir, recipes.PREVIOUS_FINAL)


def previous_features_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 52 exploratory features for previous applications."""
    return _run_recipe(spark, data_dir, recipes.PREVIOUS_EXPLORATORY)


def bureau_features_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 84 candidate features for active and closed loans; return them in long format."""
    return _write_and_melt_features(spark, data_dir, output_dir, recipes.BUREAU_WIDE)


def bureau_features_any_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 84 candidate bureau features computed over all loans, regardless of status."""
    return _run_recipe(spark, data_dir, recipes.BUREAU_WIDE_ANY_STATUS)


def bureau_features_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 11 production features for each applicant's active credit bureau loans."""
    return _run_recipe(spark, data_dir, recipes.BUREAU_FINAL)


def bureau_features_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 46 exploratory features for active and closed credit bureau loans."""
    return _run_recipe(spark, data_dir, recipes.BUREAU_EXPLORATORY)


def installment_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 35 candidate features for shortfall, lateness, schedule changes and payment amount."""
    return _run_recipe(spark, data_dir, recipes.INSTALLMENT_WIDE)


def installment_features_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten production features for each applicant's repayment timeliness."""
    return _run_recipe(spark, data_dir, recipes.INSTALLMENT_FINAL)


def installment_features_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 27 exploratory repayment features."""
    return _run_recipe(spark, data_dir, recipes.INSTALLMENT_EXPLORATORY)


def installment_lateness_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two windowed lateness features, with window bounds applied to lateness itself."""
    return _run_recipe(spark, data_dir, recipes.INSTALLMENT_LATENESS_BANDS)


def pos_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 39 candidate features for term, remaining installments, arrears and latest status."""
    return _run_recipe(spark, data_dir, recipes.POS_WIDE)


def pos_features_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's mean and total term of point-of-sale and cash loans."""
    return _run_recipe(spark, data_dir, recipes.POS_FINAL)


def pos_features_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 22 exploratory features for point-of-sale and cash loans."""
    return _run_recipe(spark, data_dir, recipes.POS_EXPLORATORY)


def _run_recipe(spark: SparkSession, data_dir: str, recipe: Recipe) -> DataFrame:
    return recipe(read_table(spark, data_dir, recipe.table))


def _write_and_melt_features(
    spark: SparkSession, data_dir: str, output_dir: str | None, recipe: Recipe
) -> DataFrame:
    features_df = _run_recipe(spark, data_dir, recipe)
    materialized_df = write_table(
        features_df, resolve_work_dir(spark, output_dir), f"{recipe.table}_features"
    )
    return melt(
        materialized_df,
        recipe.feature_names,
        [APPLICANT_ID],
        "feature",
        "feature_value",
    )
