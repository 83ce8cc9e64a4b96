"""The lender's row-level cleaning rules and derived measures for each source table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.formulas import (
    RATIO_EPSILON,
    days_to_years,
    difference,
    safe_divide,
    number,
    row_mean,
    row_product,
    row_sum,
)
from riskloom.operators.cleaning import (
    collapse_categories,
    fill_from_columns,
    nullify_outliers,
    nullify_sentinels,
)
from riskloom.operators.columns import drop_columns
from riskloom.plans.roles import EXTERNAL_SCORES, UNUSED

# Sentinel for "not applicable" in day-offset columns, e.g. ``days_employed`` for a pensioner.
DAYS_PLACEHOLDER = 365243
# Codes for "unknown" and "not applicable". They are kept as regular category values.
MISSING_VALUE_CODES = ("XNA", "XAP")

APPLICATION_PLACEHOLDER_COLUMNS = ("days_employed",)
APPLICATION_YEAR_COLUMNS = (
    "days_birth",
    "days_employed",
    "days_registration",
    "days_id_publish",
)

PREVIOUS_PLACEHOLDER_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)
PREVIOUS_BOUNDS = {"sellerplace_area": (None, 3_000_000)}
# Columns that are mostly null, high-cardinality or too uniformly distributed to be useful.
PREVIOUS_UNUSED_COLUMNS = (
    "rate_interest_primary",
    "rate_interest_privileged",
    "name_cash_loan_purpose",
    "name_goods_category",
    "name_seller_industry",
    "weekday_appr_process_start",
)

# Valid (min, max) ranges for day offsets and amounts.
BUREAU_BOUNDS = {
    "days_credit_enddate": (-15_000, 15_000),
    "days_enddate_fact": (-15_000, 15_000),
    "days_credit_update": (-15_000, 15_000),
    "amt_credit_max_overdue": (-1e8, 1e8),
    "amt_credit_sum": (-1e8, 1e8),
    "amt_credit_sum_debt": (-5e7, 5e7),
}
COMMON_CREDIT_TYPES = (
    "Consumer credit",
    "Credit card",
    "Car loan",
    "Microloan",
    "Mortgage",
)
OTHER_CREDIT_TYPE = "OTHER"

# History features that total the prior credit from this lender and from other lenders.
TOTAL_CREDIT_FEATURES = (
    "previous_diff_credit_down_payment_sum",
    "bureau_active_amt_credit_sum_sum",
)


def nullify_employment_placeholder(applications: DataFrame) -> DataFrame:
    """Replace the ``days_employed`` sentinel for non-working applicants with null."""
    return nullify_sentinels(
        applications, APPLICATION_PLACEHOLDER_COLUMNS, DAYS_PLACEHOLDER
    )


def clean_application_rows(applications: DataFrame) -> DataFrame:
    """Nullify the employment sentinel, convert four day offsets to years and drop unused columns."""
    year_exprs = {name: days_to_years(name) for name in APPLICATION_YEAR_COLUMNS}
    return drop_columns(
        nullify_employment_placeholder(applications).withColumns(year_exprs), UNUSED
    )


def add_application_ratios(applications: DataFrame) -> DataFrame:
    """Add affordability ratios and aggregates of the external scores.

    ``ratio_total_credit_income`` is added only if all ``TOTAL_CREDIT_FEATURES`` columns exist.
    """
    income, credit = "amt_income_total", "amt_credit"
    annuity, goods = "amt_annuity", "amt_goods_price"
    ratios = {
        "income_children_ratio": safe_divide(income, "cnt_children"),
        "credit_income_ratio": safe_divide(credit, income),
        "credit_annuity_ratio": safe_divide(credit, annuity),
        "annuity_income_ratio": safe_divide(annuity, income),
        "income_annuity_diff": difference(income, annuity),
        "credit_goods_ratio": safe_divide(credit, goods),
        "credit_goods_diff": difference(credit, goods) + RATIO_EPSILON,
        "goods_income_ratio": safe_divide(goods, income),
        "avg_ext_source": row_mean(*EXTERNAL_SCORES),
        "harm_avg_ext_source": safe_divide(
            row_product(*EXTERNAL_SCORES), row_sum(*EXTERNAL_SCORES), guard=0.001
        ),
        "avg_60_obs_def": row_mean(
            "obs_60_cnt_social_circle", "def_60_cnt_social_circle"
        ),
        "ration_employed_age": F.try_divide(
            number("days_birth"), number("days_employed")
        ),
    }
    if set(TOTAL_CREDIT_FEATURES) <= set(applications.columns):
        ratios["ratio_total_credit_income"] = safe_divide(
            row_sum(credit, *TOTAL_CREDIT_FEATURES), income
        )
    return applications.withColumns(ratios)


def clean_previous_rows(previous: DataFrame) -> DataFrame:
    """Nullify day sentinels and ``sellerplace_area`` outliers, and drop unused columns."""
    cleaned_df = nullify_sentinels(
        previous, PREVIOUS_PLACEHOLDER_COLUMNS, DAYS_PLACEHOLDER
    )
    return drop_columns(
        nullify_outliers(cleaned_df, PREVIOUS_BOUNDS), PREVIOUS_UNUSED_COLUMNS
    )


def add_previous_measures(previous: DataFrame) -> DataFrame:
    """Add credit amount differences (e.g. requested minus offered), interest and loan duration."""
    total_payments = row_product("cnt_payment", "amt_annuity")
    return previous.withColumns(
        {
            "amt_missing_credit": difference("amt_application", "amt_credit"),
            "amt_credit_goods_diff": difference("amt_goods_price", "amt_credit"),
            "diff_credit_down_payment": difference("amt_credit", "amt_down_payment"),
            "amt_interest_loan": difference(total_payments, "amt_credit"),
            "loans_duration": difference("days_termination", "days_first_due"),
        }
    )


def clean_bureau_rows(bureau: DataFrame) -> DataFrame:
    """Nullify out-of-bounds days and amounts, and collapse rare credit types into one category."""
    cleaned_df = nullify_outliers(bureau, BUREAU_BOUNDS)
    return collapse_categories(
        cleaned_df, "credit_type", COMMON_CREDIT_TYPES, OTHER_CREDIT_TYPE
    )


def add_bureau_measures(bureau: DataFrame) -> DataFrame:
    """Add each loan's planned and actual duration, and its debt burden ratios."""
    credit = "amt_credit_sum"
    planned_days = difference("days_credit_enddate", "days_credit")
    return bureau.withColumns(
        {
            "credit_duration": planned_days,
            "effective_credit_duration": difference("days_enddate_fact", "days_credit"),
            "ratio_annuity_amt_credit": safe_divide("amt_annuity", credit),
            "ratio_current_debt_credit": safe_divide("amt_credit_sum_debt", credit),
            "ratio_cnt_prolonged_duration": safe_divide(
                "cnt_credit_prolong", planned_days
            ),
            "ratio_amt_credit_limit": safe_divide(credit, "amt_credit_sum_limit"),
            "ration_sum_overdue_credit": safe_divide("amt_credit_sum_overdue", credit),
        }
    )


def fill_missing_payments(payments: DataFrame) -> DataFrame:
    """Impute null payment amounts and days, assuming the payment was made as scheduled."""
    fallback_columns = {
        "amt_payment": "amt_instalment",
        "days_entry_payment": "days_instalment",
    }
    return fill_from_columns(payments, fallback_columns)


def add_payment_diffs(payments: DataFrame) -> DataFrame:
    """Add scheduled minus actual amount (positive if underpaid) and day (negative if late)."""
    return payments.withColumns(
        {
            "diff_amt_instalment_payment": difference("amt_instalment", "amt_payment"),
            "diff_days_instalment_payment": difference(
                "days_instalment", "days_entry_payment"
            ),
        }
    )


def add_arrears_ratio(snapshots: DataFrame) -> DataFrame:
    """Add the ratio of days past due excluding small debts to total days past due."""
    return snapshots.withColumn(
        "ratio_dpd_def_dpd", safe_divide("sk_dpd_def", "sk_dpd")
    )


def add_card_measures(cards: DataFrame) -> DataFrame:
    """Add monthly drawing totals, credit utilisation, the arrears ratio and receivable measures."""
    drawing_suffixes = [
        f"drawings{channel}_current" for channel in ("_atm", "", "_other", "_pos")
    ]
    receivable = "amt_total_receivable"
    return add_arrears_ratio(cards).withColumns(
        {
            "total_drawing_sum": row_sum(
                *(f"amt_{suffix}" for suffix in drawing_suffixes)
            ),
            "tot_cnt_drawing": row_sum(
                *(f"cnt_{suffix}" for suffix in drawing_suffixes),
                "cnt_instalment_mature_cum",
            ),
            "balance_limit_ratio": safe_divide(
                "amt_balance", "amt_credit_limit_actual"
            ),
            "amt_interest_receivable": difference(
                receivable, "amt_receivable_principal"
            ),
            "payment_receivable_ratio": safe_divide(
                receivable, "amt_payment_total_current"
            ),
        }
    )
