"""Jobs that clean the source tables and derive row-level measures."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import column_names
from riskloom.plans import rules
from riskloom.plans.roles import HOUSING
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID
from riskloom.sources.storage import resolve_work_dir
from riskloom.sources.tables import read_table, write_table


def clean_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned applications and return them without the housing and document columns."""
    cleaned_df = rules.clean_application_rows(
        read_table(spark, data_dir, "applications")
    )
    stored_df = write_table(
        cleaned_df, resolve_work_dir(spark, output_dir), "clean_applications"
    )
    return stored_df.select(
        *column_names(stored_df, skip_prefix="flag_document_", skip=HOUSING)
    )


def clean_previous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previous applications without placeholders, seller area outliers or unused columns."""
    return rules.clean_previous_rows(
        read_table(spark, data_dir, "previous_application")
    )


def clean_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bureau loans with out-of-range values set to null and rare credit types grouped."""
    return rules.clean_bureau_rows(read_table(spark, data_dir, "bureau"))


def clean_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with missing values imputed, plus the shortfall and days paid early."""
    payments_df = read_table(spark, data_dir, "installments_payments")
    return rules.add_payment_diffs(rules.fill_missing_payments(payments_df))


def card_monthly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived measures for each monthly credit card snapshot."""
    return rules.add_card_measures(
        read_table(spark, data_dir, "credit_card_balance")
    ).select(
        LOAN_ID,
        APPLICANT_ID,
        "months_balance",
        "total_drawing_sum",
        "tot_cnt_drawing",
        "balance_limit_ratio",
        "ratio_dpd_def_dpd",
        "amt_interest_receivable",
        "payment_receivable_ratio",
    )
