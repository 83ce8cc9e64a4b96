"""Exploratory data analysis jobs, one per table. Each runs on full or sampled data.

Each history job writes the table's profiling reports, aggregates it into a medium-sized feature
set, and computes the correlations among those features and with the default label.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import association, kendall, profiling
from riskloom.operators.columns import get_categorical_columns, column_names
from riskloom.operators.joins import left_join_features
from riskloom.operators.rank_sums import column_rank_sums
from riskloom.operators.reshape import union_with_label
from riskloom.operators.rollup import Recipe
from riskloom.plans import profiles, recipes
from riskloom.plans.rules import nullify_employment_placeholder
from riskloom.session import map_concurrently
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.sources.storage import resolve_work_dir
from riskloom.sources.tables import read_table, write_table


class ExplorationConfig(NamedTuple):
    """Feature recipe and table-specific reports for a history table.

    Missing-value, histogram and correlation reports are always written and are not listed here.
    """

    recipe: Recipe
    reports: dict[str, Callable[[DataFrame], DataFrame]]


_FREQUENCY_REPORTS = {"frequencies": profiles.category_frequencies}

EXPLORATION_CONFIGS = {
    "bureau": ExplorationConfig(recipes.BUREAU_EXPLORATORY, _FREQUENCY_REPORTS),
    "previous_application": ExplorationConfig(
        recipes.PREVIOUS_EXPLORATORY, _FREQUENCY_REPORTS
    ),
    "installments_payments": ExplorationConfig(
        recipes.INSTALLMENT_EXPLORATORY,
        {
            "gap_frequencies": profiles.gap_frequencies,
            "gap_histograms": profiles.gap_histograms,
        },
    ),
    "pos_cash_balance": ExplorationConfig(
        recipes.POS_EXPLORATORY,
        _FREQUENCY_REPORTS | {"statuses_without_term": profiles.statuses_without_term},
    ),
    "credit_card_balance": ExplorationConfig(
        recipes.CARD_EXPLORATORY, _FREQUENCY_REPORTS
    ),
}


def write_history_reports(
    table_name: str, applications: DataFrame, history_dir: str, output_dir: str
) -> DataFrame:
    """Write all reports for a history table concurrently and return its correlation matrix."""
    recipe, extra_reports = EXPLORATION_CONFIGS[table_name]
    history_df = read_table(applications.sparkSession, history_dir, table_name)
    labels_df = applications.select(APPLICANT_ID, LABEL)

    def write_report(name: str, report_df: DataFrame) -> DataFrame:
        return write_table(report_df, output_dir, f"{table_name}_{name}")

    def compute_correlations(history_df: DataFrame) -> DataFrame:
        features_df = write_report(
            "labelled_features",
            left_join_features(labels_df, [recipe(history_df)], APPLICANT_ID),
        )
        columns = [*recipe.feature_names, LABEL]
        matrix_df = kendall.kendall_matrix(
            kendall.round_to_float(features_df, columns), columns
        )
        return matrix_df.drop("row_count")

    report_builders = {
        "correlations": compute_correlations,
        "missing": profiling.missing_report,
        "histograms": profiles.numeric_histograms,
        **extra_reports,
    }
    return map_concurrently(
        lambda name: write_report(name, report_builders[name](history_df)),
        report_builders,
    )[0]


def write_screening_report(applications: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the column screening report for labelled applications."""
    report_df = screen_columns(nullify_employment_placeholder(applications))
    return write_table(report_df, output_dir, "applications_screening")


def screen_columns(applications: DataFrame) -> DataFrame:
    """Report each column's missing rate, cardinality and association with the default label.

    Numeric columns use Kendall's tau-b. Categorical columns use Cramer's V, if statistically
    significant, and also report their entropy.
    """
    categorical_columns = get_categorical_columns(applications, "flag_")
    numeric_columns = column_names(
        applications, "numeric", skip=[APPLICANT_ID, LABEL, *categorical_columns]
    )
    chi_square_df = association.chi_square(
        applications, [(name, LABEL) for name in categorical_columns]
    )
    stats_by_kind = {
        "category": profiling.category_entropy(applications, categorical_columns)
        .join(chi_square_df.withColumnRenamed("column_a", "column_name"), "column_name")
        .selectExpr(
            "column_name",
            "level_count AS distinct_count",
            "entropy",
            "cramers_v AS association",
        ),
        "numeric": column_rank_sums(applications, numeric_columns, LABEL).selectExpr(
            "column_name", "distinct_count", "tau AS association"
        ),
    }
    report_df = union_with_label(stats_by_kind, "kind").join(
        profiling.missing_report(applications), "column_name"
    )
    return report_df.select(
        "column_name",
        "kind",
        "missing_percent",
        "distinct_count",
        "entropy",
        "association",
    )


def explore_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen every application column to inform feature selection."""
    applications = read_table(spark, data_dir, "applications")
    return write_screening_report(applications, resolve_work_dir(spark, output_dir))


def explore_bureau(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile credit bureau loans and return the correlations of their 46 features."""
    return _explore_history_table(spark, data_dir, output_dir, "bureau")


def explore_previous_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile previous applications and return the correlations of their 52 features."""
    return _explore_history_table(spark, data_dir, output_dir, "previous_application")


def explore_installments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile installments and payment gaps, and return the correlations of their 27 features."""
    return _explore_history_table(spark, data_dir, output_dir, "installments_payments")


def explore_pos_cash(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile point-of-sale and cash loans and return the correlations of their 22 features."""
    return _explore_history_table(spark, data_dir, output_dir, "pos_cash_balance")


def explore_credit_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile credit card balances and return the correlations of their 40 features."""
    return _explore_history_table(spark, data_dir, output_dir, "credit_card_balance")


def _explore_history_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table_name: str
) -> DataFrame:
    applications = read_table(spark, data_dir, "applications")
    return write_history_reports(
        table_name, applications, data_dir, resolve_work_dir(spark, output_dir)
    )
