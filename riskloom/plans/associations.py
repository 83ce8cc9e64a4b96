"""Association tests and correlations among application columns, history features and default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import association, inference, kendall
from riskloom.operators.columns import get_categorical_columns, column_names
from riskloom.operators.ordering import with_rank
from riskloom.operators.rank_sums import rank_sums
from riskloom.operators.reshape import (
    melt_by_position,
    with_column_names,
    repartition_to_cores,
    union_with_label,
)
from riskloom.plans.feature_tables import build_feature_table, with_history_features
from riskloom.plans.recipes import feature_names
from riskloom.plans.roles import CATEGORY, HOUSING, NUMERIC, EXTERNAL_SCORES
from riskloom.plans.rules import nullify_employment_placeholder
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.sources.storage import resolve_work_dir
from riskloom.sources.tables import read_table, write_table

# Feature values within this distance of 0 are floating-point error from sums that cancel out.
ZERO_TOLERANCE = 1e-9


def chi_square_vs_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test each categorical column for independence from default and write contingency counts."""
    pairs = [(column, LABEL) for column in CATEGORY]
    counts_df = association.contingency_counts(
        read_table(spark, data_dir, "applications"), pairs
    )
    stored_df = write_table(
        counts_df, resolve_work_dir(spark, output_dir), "contingency_counts"
    )
    tests_df = association.chi_square_tests(stored_df, pairs)
    return tests_df.withColumnRenamed("column_a", "column_name").drop("column_b")


def cramers_v_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full Cramér's V matrix of significant associations between categorical columns."""
    categorical_df = repartition_to_cores(
        read_table(spark, data_dir, "applications").select(*CATEGORY)
    )
    return association.cramers_v_matrix(categorical_df, CATEGORY).drop(
        "degrees_of_freedom", "p_value"
    )


def correlated_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categorical column pairs that are highly associated or not significantly associated."""
    return association.flag_pairs(cramers_v_matrix(spark, data_dir), "cramers_v")


def application_hypothesis_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare defaulters with non-defaulters on every application column.

    Numeric columns use Welch's t-test and the Mann-Whitney test. Categorical columns and flags use
    the chi-square test, with Cramér's V as the effect size. ``significant`` applies the Holm
    correction for multiple testing.
    """
    applications_df = _read_applications(spark, data_dir)
    categorical_cols = get_categorical_columns(applications_df, "flag_")
    numeric_cols = column_names(
        applications_df, "numeric", skip=[APPLICANT_ID, LABEL, *categorical_cols]
    )
    chi_square_df = association.chi_square(
        applications_df, [(name, LABEL) for name in categorical_cols]
    )
    results_by_test = {
        "welch_t": inference.welch_tests(applications_df, numeric_cols, LABEL),
        "mann_whitney": inference.mann_whitney_tests(
            applications_df, numeric_cols, LABEL
        ),
        "chi_square": chi_square_df.selectExpr(
            "column_a AS column_name",
            "row_count",
            "if(degrees_of_freedom > 0, chi_square, NULL) AS statistic",
            "double(degrees_of_freedom) AS degrees_of_freedom",
            "if(degrees_of_freedom > 0, sqrt(chi_square / row_count), NULL) AS effect_size",
            "if(degrees_of_freedom > 0, p_value, NULL) AS p_value",
        ),
    }
    return inference.holm_adjust(
        union_with_label(results_by_test, "test_name")
    ).selectExpr(
        "column_name",
        "test_name",
        "row_count",
        "statistic",
        "degrees_of_freedom",
        "effect_size",
        "p_value",
        "adjusted_p_value",
        f"coalesce(adjusted_p_value < {association.SIGNIFICANCE_LEVEL}, false) AS significant",
    )


def application_kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact Kendall rank correlations among the numeric application columns and default."""
    columns = [*NUMERIC, "cnt_fam_members", "obs_30_cnt_social_circle", LABEL]
    return kendall.kendall_matrix(_read_applications(spark, data_dir), columns)


def approx_kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the numeric and housing columns for redundancy, estimating tau-b to within 0.03."""
    applications_df = _read_applications(spark, data_dir)
    return kendall.approximate_kendall_matrix(
        applications_df, NUMERIC + HOUSING, APPLICANT_ID
    )


def correlated_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of deployed history features with high correlation or zero variance."""
    feature_cols = feature_names("final")
    features_df = build_feature_table(
        _read_labels(spark, data_dir), data_dir, resolve_work_dir(spark)
    )
    matrix_df = kendall.kendall_matrix(
        kendall.round_to_float(features_df, feature_cols), feature_cols
    )
    return association.flag_pairs(matrix_df, "tau")


def wide_feature_target_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidate history features by their absolute rank correlation with default."""
    feature_cols = feature_names("wide")
    melted_df = melt_by_position(
        with_history_features(_read_labels(spark, data_dir), data_dir, "wide"),
        feature_cols,
        [LABEL],
    )
    rounded_df = melted_df.withColumns(
        {
            "is_nonzero": F.abs("value") > ZERO_TOLERANCE,
            "value": F.col("value").cast("float"),
        }
    )
    rank_sums_df = rank_sums(
        rounded_df, LABEL, tallies={"nonzero_count": F.col("is_nonzero")}
    )
    report_df = with_column_names(
        rank_sums_df, feature_cols, zero=["nonzero_count"]
    ).selectExpr(
        "column_name AS feature",
        "nonzero_count",
        "tau",
        "round(abs(tau), 9) AS strength",
    )
    ranked_df = with_rank(
        report_df, {"strength": "desc", "feature": "asc"}, "strength_rank"
    )
    return ranked_df.drop("strength")


def mean_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate and mean external scores per organization type, with 95% CIs."""
    applications_df = read_table(spark, data_dir, "applications").filter(
        F.isnotnull("organization_type")
    )
    return inference.mean_intervals(
        applications_df, ["organization_type"], [LABEL, *EXTERNAL_SCORES]
    )


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_employment_placeholder(read_table(spark, data_dir, "applications"))


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications").select(APPLICANT_ID, LABEL)
