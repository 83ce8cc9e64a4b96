"""Data-quality and distribution reports over the source tables."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import literal
from riskloom.operators import profiling
from riskloom.operators.cleaning import is_in_expr, is_outside_expr
from riskloom.operators.columns import get_categorical_columns, column_names
from riskloom.operators.histograms import histogram
from riskloom.operators.ordering import sort_rows, top_k
from riskloom.operators.reshape import union_with_label
from riskloom.plans import rules
from riskloom.session import map_concurrently
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    BUREAU_LOAN_ID,
    LABEL,
    LOAN_ID,
    SOURCE_TABLES,
)
from riskloom.sources.tables import read_table, read_tables

HISTORY_BINS = 50
PAYMENT_DIFF_BINS = 25
CLASS_BINS = 10
PAYMENT_DIFF_KINDS = ("amount", "days")
TOP_AMOUNTS_LIMIT = 20

# Thresholds for dropping a column. The top-value percentage is relative to non-null rows.
MAX_MISSING_PERCENT = 99
MAX_TOP_VALUE_PERCENT = 99.7

# Entity tables have one row per application or loan; event tables have one per month or payment.
ENTITY_TABLES = ("applications", "previous_application", "bureau")
EVENT_TABLES = tuple(name for name in SOURCE_TABLES if name not in ENTITY_TABLES)


def numeric_histograms(history: DataFrame) -> DataFrame:
    """Compute a histogram for each numeric column of a history table, excluding keys and flags."""
    columns = column_names(history, "numeric", skip_prefix=("sk_id", "nflag"))
    return histogram(history, columns, HISTORY_BINS)


def category_frequencies(table: DataFrame) -> DataFrame:
    """Compute value frequencies for every string column and ``nflag`` column."""
    return profiling.value_frequencies(table, get_categorical_columns(table, "nflag_"))


def statuses_without_term(snapshots: DataFrame) -> DataFrame:
    """Count the loan snapshots with a null term, grouped by contract status."""
    return profiling.count_missing_by_category(
        snapshots, "cnt_instalment", "name_contract_status"
    )


def gap_frequencies(payments: DataFrame) -> DataFrame:
    """Count each distinct amount and day difference between scheduled and raw payments."""
    return profiling.value_frequencies(
        _compute_raw_payment_diffs(payments), PAYMENT_DIFF_KINDS, "double"
    ).selectExpr(
        "column_name AS gap_kind",
        "level_value AS gap_value",
        "row_count",
        "percent_of_all",
    )


def gap_histograms(payments: DataFrame) -> DataFrame:
    """Compute histograms of the amount and day differences between scheduled and raw payments."""
    histogram_df = histogram(
        _compute_raw_payment_diffs(payments), PAYMENT_DIFF_KINDS, PAYMENT_DIFF_BINS
    )
    return histogram_df.withColumnRenamed("column_name", "gap_kind")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, non-null count, exact distinct count and range of every source column."""
    return _build_report_per_table(
        spark, data_dir, SOURCE_TABLES, profiling.column_profile
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts and percentiles for the largest history tables."""
    return _build_report_per_table(
        spark, data_dir, EVENT_TABLES, profiling.approximate_profile
    )


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value count of each source column, ranked within its table."""
    return _build_report_per_table(
        spark, data_dir, SOURCE_TABLES, profiling.missing_report
    )


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentinel values, out-of-bounds values and missing-value codes in the raw tables."""
    tables = read_tables(spark, data_dir, ENTITY_TABLES)

    def build_sentinel_checks(columns: Iterable[str]) -> dict[str, tuple[str, str]]:
        return {
            name: ("placeholder", is_in_expr(name, [rules.DAYS_PLACEHOLDER]))
            for name in columns
        }

    def build_bounds_checks(bounds: dict) -> dict[str, tuple[str, str]]:
        return {
            name: ("out_of_bounds", is_outside_expr(name, bounds[name]))
            for name in bounds
        }

    def build_missing_code_checks(table: str) -> dict[str, tuple[str, str]]:
        columns = column_names(tables[table], "string")
        return {
            name: ("hidden_missing", is_in_expr(name, rules.MISSING_VALUE_CODES))
            for name in columns
        }

    checks = {
        "applications": build_sentinel_checks(rules.APPLICATION_PLACEHOLDER_COLUMNS)
        | build_missing_code_checks("applications"),
        "previous_application": build_sentinel_checks(
            rules.PREVIOUS_PLACEHOLDER_COLUMNS
        )
        | build_bounds_checks(rules.PREVIOUS_BOUNDS)
        | build_missing_code_checks("previous_application"),
        "bureau": build_bounds_checks(rules.BUREAU_BOUNDS),
    }
    reports = {name: _count_anomalies(tables[name], checks[name]) for name in tables}
    return union_with_label(reports, "table_name")


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each value in every categorical source column."""
    table_names = [name for name in SOURCE_TABLES if name != "installments_payments"]
    return _build_report_per_table(spark, data_dir, table_names, category_frequencies)


def category_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entropy of each categorical and flag column, to identify near-constant ones."""

    def compute_entropy(table: DataFrame) -> DataFrame:
        return profiling.category_entropy(
            table, get_categorical_columns(table, ("flag_", "nflag_"))
        )

    return _build_report_per_table(spark, data_dir, ENTITY_TABLES, compute_entropy)


def columns_to_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mostly null or near-constant columns, with the reason for dropping each."""
    missing_df = _build_report_per_table(
        spark, data_dir, ENTITY_TABLES, profiling.missing_report
    )
    top_values_df = _build_report_per_table(
        spark, data_dir, ENTITY_TABLES, profiling.top_value_share
    )
    report_df = missing_df.join(top_values_df, ["table_name", "column_name"], "left")
    reason = F.when(
        F.col("missing_percent") > MAX_MISSING_PERCENT, "mostly_missing"
    ).when(F.col("top_value_percent") > MAX_TOP_VALUE_PERCENT, "nearly_constant")
    return report_df.select(
        "table_name",
        "column_name",
        reason.alias("reason"),
        "missing_percent",
        "top_value_percent",
    ).filter(F.isnotnull("reason"))


def payment_gap_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scheduled-versus-actual payment difference, to validate the imputation rule."""
    return gap_frequencies(read_table(spark, data_dir, "installments_payments"))


def payment_gap_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of scheduled-versus-actual payment differences, in amount and in days."""
    return gap_histograms(read_table(spark, data_dir, "installments_payments"))


def missing_term_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null loan terms by contract status, to trace their source."""
    return statuses_without_term(read_table(spark, data_dir, "pos_cash_balance"))


def snapshots_without_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots with a null term for inspection, sorted by loan, then latest first."""
    snapshots = read_table(spark, data_dir, "pos_cash_balance").filter(
        F.isnull("cnt_instalment")
    )
    return sort_rows(snapshots, {LOAN_ID: "asc", "months_balance": "desc"})


def history_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of every numeric measure in the applicant history tables."""
    return _build_report_per_table(
        spark, data_dir, APPLICANT_HISTORY_TABLES, numeric_histograms
    )


def histogram_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10-bin histogram of each continuous application column per target class."""
    applications = read_table(spark, data_dir, "applications")
    excluded_columns = [APPLICANT_ID, LABEL, *_find_discrete_columns(applications)]
    continuous_columns = column_names(applications, "numeric", skip=excluded_columns)
    return histogram(applications, continuous_columns, CLASS_BINS, by=[LABEL]).drop(
        "density"
    )


def target_rate_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share and default rate of every value of each discrete application column."""
    applications = read_table(spark, data_dir, "applications")
    rates_df = profiling.label_rate_by_value(
        applications, _find_discrete_columns(applications), LABEL
    )
    return rates_df.withColumnRenamed("positive_percent", "default_percent")


def largest_bureau_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 raw values of each bureau amount, to help choose outlier bounds."""
    bureau = read_table(spark, data_dir, "bureau")

    def get_top_amounts(column: str) -> DataFrame:
        amounts_df = bureau.select(
            BUREAU_LOAN_ID, APPLICANT_ID, F.col(column).alias("amount")
        )
        sort_order = {"amount": "desc", BUREAU_LOAN_ID: "asc"}
        return top_k(
            amounts_df.filter(F.isnotnull("amount")),
            sort_order,
            TOP_AMOUNTS_LIMIT,
            "amount_rank",
        )

    columns = [name for name in rules.BUREAU_BOUNDS if name.startswith("amt_")]
    return union_with_label(
        {column: get_top_amounts(column) for column in columns}, "column_name"
    )


def _build_report_per_table(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    reports = map_concurrently(
        lambda name: report_fn(read_table(spark, data_dir, name)), table_names
    )
    return union_with_label(dict(zip(table_names, reports)), "table_name")


def _count_anomalies(table: DataFrame, checks: dict[str, tuple[str, str]]) -> DataFrame:
    anomaly_types = {
        column: anomaly_type for column, (anomaly_type, _) in checks.items()
    }
    conditions = {column: condition for column, (_, condition) in checks.items()}
    return profiling.count_matches(table, conditions).selectExpr(
        "column_name",
        f"{literal(anomaly_types)}[column_name] AS anomaly",
        "hit_count",
        "hit_percent",
    )


def _compute_raw_payment_diffs(payments: DataFrame) -> DataFrame:
    diffs_df = rules.add_payment_diffs(payments)
    return diffs_df.select(*column_names(diffs_df, prefix="diff_")).toDF(
        *PAYMENT_DIFF_KINDS
    )


def _find_discrete_columns(applications: DataFrame) -> list[str]:
    numeric_columns = column_names(applications, "numeric", skip=[APPLICANT_ID, LABEL])
    return profiling.find_discrete_columns(applications, numeric_columns)
