"""DuckDB SQL reference queries for ``history``, implemented independently of the recipes."""

from riskloom.plans.cleaning_sql import (
    CARD_MEASURE_COLUMNS,
    CLEAN_BUREAU,
    CLEAN_INSTALLMENTS,
    CLEAN_PREVIOUS_APPLICATIONS,
)
from riskloom.plans.recipes import CARD_STATUSES, POS_STATUSES, PREVIOUS_LEVELS

_MONTH_WINDOWS = {
    "_ever": "true",
    "_last_year": "months_balance >= -12 AND months_balance <= -1",
    "_last_3_months": "months_balance >= -2",
}
_DAY_WINDOWS = {
    "_ever": "true",
    "_last_year": "days_entry_payment >= -365 AND days_entry_payment <= -92",
    "_last_3_months": "days_entry_payment > -92",
}
_NO_WINDOW = {"": "true"}
_SQL_FUNCTIONS = {
    "sum": "sum",
    "mean": "avg",
    "min": "min",
    "max": "max",
    "std": "stddev_samp",
}


def _build_aggregates(
    functions: str,
    columns: str,
    prefix: str = "",
    windows: dict = _NO_WINDOW,
    fill: bool = False,
) -> dict[str, str]:
    """Map feature names to SQL aggregates for each window, column and function.

    ``functions`` and ``columns`` are whitespace-separated names.
    """
    return {
        f"{prefix}{column}{window}_{function}": (
            f"coalesce({_SQL_FUNCTIONS[function]}({column}) FILTER (WHERE {condition}),"
            f" {0 if fill or function == 'sum' else 'NULL'})::DOUBLE"
        )
        for window, condition in windows.items()
        for column in columns.split()
        for function in functions.split()
    }


def _group_by(source_sql: str, keys: str, *aggregates: dict[str, str]) -> str:
    select_list = ", ".join(
        f"{sql} AS {name}" for exprs in aggregates for name, sql in exprs.items()
    )
    return f"SELECT {keys}, {select_list} FROM ({source_sql}) GROUP BY {keys}"


def _group_by_loan(source_sql: str, *aggregates: dict[str, str]) -> str:
    return _group_by(source_sql, "sk_id_prev, sk_id_curr", *aggregates)


def _group_by_applicant(source_sql: str, *aggregates: dict[str, str]) -> str:
    return _group_by(source_sql, "sk_id_curr", *aggregates)


def _build_level_aggregates(
    functions: str, category_expr: str, levels: tuple[str, ...], prefix: str
) -> dict[str, str]:
    return {
        f"{prefix}{level}_{function}": (
            f"{_SQL_FUNCTIONS[function]}(CASE WHEN replace(lower({category_expr}), ' ', '_') = '{level}'"
            " THEN 1 ELSE 0 END)::DOUBLE"
        )
        for level in levels
        for function in functions.split()
    }


def _rank_by_recency(snapshot_table: str) -> str:
    return f"""
    SELECT *, row_number() OVER (
        PARTITION BY sk_id_prev, sk_id_curr
        ORDER BY months_balance DESC NULLS LAST, name_contract_status DESC NULLS LAST) AS age
    FROM {snapshot_table}
    """


def unpivot_features(source_sql: str, keys: str = "sk_id_curr") -> str:
    """Return SQL that unpivots all non-key columns, keeping nulls."""
    return f"""
    SELECT * FROM ({source_sql})
    UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS(* EXCLUDE ({keys}))))
    """


_LAST_STATUS = {"last_status": "max(name_contract_status) FILTER (WHERE age = 1)"}

POS_LOAN_STATUS, CARD_STATUS = (f"""
    SELECT sk_id_prev, sk_id_curr, months_balance AS last_month, name_contract_status AS last_status
    FROM ({_rank_by_recency(table)}) WHERE age = 1
    """ for table in ("pos_cash_balance", "credit_card_balance"))

LATEST_LOAN_STATUS = f"""
SELECT 'pos_cash_balance' AS source_table, * FROM ({POS_LOAN_STATUS})
UNION ALL SELECT 'credit_card_balance', * FROM ({CARD_STATUS})
"""

CATEGORY_ROLLUP = f"""
SELECT sk_id_curr, column_name, level_value,
    (dense_rank() OVER (PARTITION BY column_name ORDER BY level_value) - 1)::INT AS level_index,
    count(*) AS level_count, count(*) / max(own_rows) AS level_share
FROM (SELECT *, count(*) OVER (PARTITION BY sk_id_curr) AS own_rows FROM previous_application)
UNPIVOT (level_value FOR column_name IN ({", ".join(PREVIOUS_LEVELS)}))
GROUP BY sk_id_curr, column_name, level_value
"""

# Credit cards

_CARD_TOTALS = "total_drawing_sum tot_cnt_drawing amt_balance amt_payment_total_current amt_total_receivable"
_CARD_REPAYMENT = "payment_receivable_ratio amt_interest_receivable"
_ARREARS = "sk_dpd sk_dpd_def ratio_dpd_def_dpd"


def _card_features_sql(
    table: str, card_aggregates: dict[str, str], over_cards: str, over_levels: str
) -> str:
    source_sql = f"SELECT *, {CARD_MEASURE_COLUMNS} FROM ({_rank_by_recency(table)})"
    return _group_by_applicant(
        _group_by_loan(source_sql, card_aggregates, _LAST_STATUS),
        _build_aggregates(over_cards, " ".join(card_aggregates), "cre_bal_"),
        _build_level_aggregates(
            over_levels, "last_status", CARD_STATUSES, "cre_bal_last_status_cre_"
        ),
    )


CARD_CANDIDATE_TABLE = _card_features_sql(
    "credit_card_balance",
    _build_aggregates(
        "sum mean",
        f"{_CARD_TOTALS} {_CARD_REPAYMENT}",
        windows=_MONTH_WINDOWS,
        fill=True,
    )
    | _build_aggregates(
        "max mean", f"{_ARREARS} balance_limit_ratio", windows=_MONTH_WINDOWS, fill=True
    ),
    over_cards="mean sum max",
    over_levels="sum mean",
)

CARD_FEATURES_WIDE = unpivot_features(CARD_CANDIDATE_TABLE)

CARD_FEATURES_EXPLORATORY = _card_features_sql(
    """(SELECT name_contract_status, coalesce(COLUMNS(* EXCLUDE name_contract_status), 0)
    FROM credit_card_balance)""",
    _build_aggregates("sum", _CARD_TOTALS, windows=_MONTH_WINDOWS, fill=True)
    | _build_aggregates("max", _ARREARS, windows=_MONTH_WINDOWS, fill=True)
    | _build_aggregates(
        "mean",
        f"balance_limit_ratio {_CARD_REPAYMENT}",
        windows=_MONTH_WINDOWS,
        fill=True,
    ),
    over_cards="mean",
    over_levels="sum",
)

CARD_FEATURES_FINAL = _group_by_applicant(
    _group_by_loan(
        f"SELECT *, {CARD_MEASURE_COLUMNS} FROM credit_card_balance WHERE {_MONTH_WINDOWS['_last_year']}",
        _build_aggregates("sum", "payment_receivable_ratio", windows=_MONTH_WINDOWS),
    ),
    _build_aggregates(
        "sum", "payment_receivable_ratio_last_year_sum", "credit_balance_"
    ),
)

# Previous applications

_PREVIOUS_ROWS = f"""
SELECT *,
    amt_application - amt_credit AS amt_missing_credit,
    amt_goods_price - amt_credit AS amt_credit_goods_diff,
    amt_credit - amt_down_payment AS diff_credit_down_payment,
    cnt_payment * amt_annuity - amt_credit AS amt_interest_loan,
    days_termination - days_first_due AS loans_duration
FROM ({CLEAN_PREVIOUS_APPLICATIONS})
"""
_PREVIOUS_COUNTS = [
    _build_level_aggregates(
        "sum", f"replace({column}, ':', '')", levels, f"previous_pre_{column}_"
    )
    for column, levels in PREVIOUS_LEVELS.items()
]
_PREVIOUS_AMOUNTS = "amt_credit_goods_diff diff_credit_down_payment amt_interest_loan"

PREVIOUS_CANDIDATE_TABLE = _group_by_applicant(
    _PREVIOUS_ROWS,
    _build_aggregates(
        "sum mean max", f"amt_credit amt_annuity {_PREVIOUS_AMOUNTS}", "previous_"
    ),
    _build_aggregates("sum mean", "amt_missing_credit", "previous_"),
    _build_aggregates("mean min", "days_first_due days_decision", "previous_"),
    _build_aggregates("mean max", "days_termination", "previous_"),
    _build_aggregates("mean min max", "loans_duration", "previous_"),
    *_PREVIOUS_COUNTS,
)

PREVIOUS_FEATURES_WIDE = unpivot_features(PREVIOUS_CANDIDATE_TABLE)

PREVIOUS_FEATURES_EXPLORATORY = _group_by_applicant(
    _PREVIOUS_ROWS,
    _build_aggregates("sum mean max", "amt_annuity", "previous_"),
    _build_aggregates(
        "sum mean", f"amt_missing_credit {_PREVIOUS_AMOUNTS}", "previous_"
    ),
    _build_aggregates("mean min", "days_decision", "previous_"),
    _build_aggregates("mean max", "days_termination loans_duration", "previous_"),
    *_PREVIOUS_COUNTS,
)

PREVIOUS_FEATURES_FINAL = _group_by_applicant(
    _PREVIOUS_ROWS,
    _build_aggregates(
        "sum", "amt_annuity amt_credit_goods_diff diff_credit_down_payment", "previous_"
    ),
    _build_aggregates(
        "mean", "amt_missing_credit diff_credit_down_payment", "previous_"
    ),
    _build_aggregates("mean", "amt_interest_loan days_termination", "previous_"),
    _build_aggregates("max", "amt_credit_goods_diff loans_duration", "previous_"),
    _build_aggregates("min", "loans_duration", "previous_"),
)

# Credit bureau records (loans from other lenders)

_BUREAU_ROWS = f"""
SELECT *,
    days_credit_enddate - days_credit AS credit_duration,
    days_enddate_fact - days_credit AS effective_credit_duration,
    amt_annuity / nullif(amt_credit_sum + 1e-4, 0) AS ratio_annuity_amt_credit,
    amt_credit_sum_debt / nullif(amt_credit_sum + 1e-4, 0) AS ratio_current_debt_credit,
    cnt_credit_prolong / nullif(credit_duration + 1e-4, 0) AS ratio_cnt_prolonged_duration,
    amt_credit_sum / nullif(amt_credit_sum_limit + 1e-4, 0) AS ratio_amt_credit_limit,
    amt_credit_sum_overdue / nullif(amt_credit_sum + 1e-4, 0) AS ration_sum_overdue_credit,
    (credit_type = 'Consumer credit')::INT AS credit_type_consumer_credit,
    (credit_type = 'Credit card')::INT AS credit_type_credit_card,
    (credit_type = 'Car loan')::INT AS credit_type_car_loan,
    (credit_type = 'Microloan')::INT AS credit_type_microloan,
    (credit_type = 'Mortgage')::INT AS credit_type_mortgage,
    (credit_type = 'OTHER')::INT AS credit_type_other
FROM ({CLEAN_BUREAU})
"""
_BUREAU_DURATIONS = "credit_duration effective_credit_duration"
_BUREAU_RATIOS = """ratio_annuity_amt_credit ratio_current_debt_credit ratio_cnt_prolonged_duration
    ratio_amt_credit_limit ration_sum_overdue_credit"""
_BUREAU_TYPES = """credit_type_consumer_credit credit_type_credit_card credit_type_car_loan
    credit_type_microloan credit_type_mortgage credit_type_other"""
_BUREAU_SEGMENTS = {
    "active": "credit_active = 'Active'",
    "closed": "credit_active = 'Closed'",
}
_BUREAU_CANDIDATES = {
    "min max mean": f"days_credit {_BUREAU_DURATIONS}",
    "sum max std": "amt_credit_sum",
    "sum max": "amt_credit_sum_debt",
    "mean max": _BUREAU_RATIOS,
    "sum mean max": _BUREAU_TYPES,
}


def _bureau_features_sql(
    columns_by_functions: dict[str, str], segments: dict[str, str]
) -> str:
    aggregates = (
        _build_aggregates(
            functions, columns, f"bureau_{segment}_", {"": condition}, fill=True
        )
        for segment, condition in segments.items()
        for functions, columns in columns_by_functions.items()
    )
    return _group_by_applicant(
        f"{_BUREAU_ROWS} WHERE {' OR '.join(segments.values())}", *aggregates
    )


BUREAU_CANDIDATE_TABLE = _bureau_features_sql(_BUREAU_CANDIDATES, _BUREAU_SEGMENTS)

BUREAU_FEATURES_WIDE = unpivot_features(BUREAU_CANDIDATE_TABLE)

BUREAU_FEATURES_ANY_STATUS = _bureau_features_sql(
    _BUREAU_CANDIDATES, dict.fromkeys(_BUREAU_SEGMENTS, "true")
)

BUREAU_FEATURES_EXPLORATORY = _bureau_features_sql(
    {
        "min max": "days_credit",
        "sum max": "amt_credit_sum amt_credit_sum_debt",
        "mean min max": _BUREAU_DURATIONS,
        "mean": _BUREAU_RATIOS,
        "sum": _BUREAU_TYPES,
    },
    _BUREAU_SEGMENTS,
)

BUREAU_FEATURES_FINAL = _bureau_features_sql(
    {
        "min max": "days_credit",
        "max sum": "amt_credit_sum",
        "mean min max": "effective_credit_duration",
        "mean max": "ratio_current_debt_credit ratio_amt_credit_limit",
    },
    {"active": _BUREAU_SEGMENTS["active"]},
)

# Installment payments

_PAYMENT_DIFF_SUMS = _build_aggregates(
    "sum",
    "diff_amt_instalment_payment diff_days_instalment_payment",
    windows=_DAY_WINDOWS,
)

INSTALLMENT_LOAN_SUMMARY = _group_by_loan(
    CLEAN_INSTALLMENTS,
    {
        "num_instalment_version_nunique": "count(DISTINCT num_instalment_version)",
        "num_instalment_number_max": "coalesce(max(num_instalment_number), 0)",
    },
    _build_aggregates("min max", "days_entry_payment", fill=True),
    _build_aggregates("mean max", "amt_payment", fill=True),
    _PAYMENT_DIFF_SUMS,
)

INSTALLMENT_FEATURES_WIDE = _group_by_applicant(
    INSTALLMENT_LOAN_SUMMARY,
    _build_aggregates("mean sum max", " ".join(_PAYMENT_DIFF_SUMS), "instal_"),
    _build_aggregates(
        "mean sum max",
        "num_instalment_version_nunique num_instalment_number_max",
        "instal_",
    ),
    _build_aggregates(
        "mean max min std", "days_entry_payment_max days_entry_payment_min", "instal_"
    ),
    _build_aggregates("mean max std", "amt_payment_mean", "instal_"),
)

INSTALLMENT_FEATURES_EXPLORATORY = _group_by_applicant(
    INSTALLMENT_LOAN_SUMMARY,
    _build_aggregates(
        "mean sum",
        " ".join([*_PAYMENT_DIFF_SUMS, "num_instalment_version_nunique"]),
        "instal_",
    ),
    _build_aggregates("mean sum max", "num_instalment_number_max", "instal_"),
    _build_aggregates(
        "mean max min", "days_entry_payment_max days_entry_payment_min", "instal_"
    ),
    _build_aggregates("mean max", "amt_payment_mean amt_payment_max", "instal_"),
)

INSTALLMENT_FEATURES_FINAL = _group_by_applicant(
    INSTALLMENT_LOAN_SUMMARY,
    _build_aggregates(
        "mean sum max", "diff_days_instalment_payment_ever_sum", "instal_"
    ),
    _build_aggregates("mean", "diff_days_instalment_payment_last_year_sum", "instal_"),
    _build_aggregates(
        "mean", "diff_days_instalment_payment_last_3_months_sum", "instal_"
    ),
    _build_aggregates("mean", "num_instalment_number_max", "instal_"),
    _build_aggregates("max", "days_entry_payment_max", "instal_"),
    _build_aggregates("std", "days_entry_payment_min", "instal_"),
    _build_aggregates("mean max", "amt_payment_mean", "instal_"),
)

_LATENESS_SUMS = _build_aggregates(
    "sum",
    "diff_days_instalment_payment",
    windows={
        "_last_year": "diff_days_instalment_payment BETWEEN -365 AND -92",
        "_last_3_months": "diff_days_instalment_payment > -92",
    },
)

INSTALLMENT_LATENESS_BANDS = _group_by_applicant(
    _group_by_loan(CLEAN_INSTALLMENTS, _LATENESS_SUMS),
    _build_aggregates("mean", " ".join(_LATENESS_SUMS), "instal_"),
)

# Point-of-sale and cash loans


def _pos_features_sql(
    arrears_aggregates: dict[str, str], over_arrears: str, over_terms: str
) -> str:
    source_sql = f"""SELECT *, sk_dpd_def / (sk_dpd + 1e-4) AS ratio_dpd_def_dpd
    FROM ({_rank_by_recency("pos_cash_balance")})"""
    term_aggregates = _build_aggregates("max", "cnt_instalment") | _build_aggregates(
        "min", "cnt_instalment_future"
    )
    return _group_by_applicant(
        _group_by_loan(source_sql, arrears_aggregates, term_aggregates, _LAST_STATUS),
        _build_level_aggregates(
            "sum", "last_status", POS_STATUSES, "pos_cash_last_status_pos_"
        ),
        _build_aggregates(over_arrears, " ".join(arrears_aggregates), "pos_cash_"),
        _build_aggregates(over_terms, " ".join(term_aggregates), "pos_cash_"),
    )


_MAX_ARREARS = _build_aggregates("max", _ARREARS, windows=_MONTH_WINDOWS, fill=True)

POS_FEATURES_WIDE = _pos_features_sql(
    _MAX_ARREARS
    | _build_aggregates("mean", "ratio_dpd_def_dpd", windows=_MONTH_WINDOWS, fill=True),
    over_arrears="sum mean",
    over_terms="mean sum max",
)

POS_FEATURES_EXPLORATORY = _pos_features_sql(
    _MAX_ARREARS, over_arrears="mean", over_terms="mean sum"
)

POS_FEATURES_FINAL = _group_by_applicant(
    _group_by_loan(
        "FROM pos_cash_balance", _build_aggregates("max", "cnt_instalment", fill=True)
    ),
    _build_aggregates("mean sum", "cnt_instalment_max", "pos_cash_"),
)
