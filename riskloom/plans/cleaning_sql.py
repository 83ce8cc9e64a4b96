"""DuckDB reference queries for ``cleaning``."""

from riskloom.plans.roles import CATEGORY, NUMERIC

APPLICATIONS_IN_YEARS = """
SELECT * REPLACE (
    -nullif(days_employed, 365243) / 365 AS days_employed,
    -days_birth / 365 AS days_birth,
    -days_registration / 365 AS days_registration,
    -days_id_publish / 365 AS days_id_publish)
FROM {table}
"""

CLEAN_APPLICATIONS = f"""
SELECT sk_id_curr, target, {", ".join(NUMERIC + CATEGORY)}
FROM ({APPLICATIONS_IN_YEARS.format(table="applications")})
"""

CLEAN_PREVIOUS_APPLICATIONS = """
SELECT * EXCLUDE (
    rate_interest_primary, rate_interest_privileged, name_cash_loan_purpose, name_goods_category,
    name_seller_industry, weekday_appr_process_start
) REPLACE (
    nullif(days_first_drawing, 365243) AS days_first_drawing,
    nullif(days_first_due, 365243) AS days_first_due,
    nullif(days_last_due_1st_version, 365243) AS days_last_due_1st_version,
    nullif(days_last_due, 365243) AS days_last_due,
    nullif(days_termination, 365243) AS days_termination,
    CASE WHEN sellerplace_area <= 3000000 THEN sellerplace_area END AS sellerplace_area)
FROM previous_application
"""

CLEAN_BUREAU = """
SELECT * REPLACE (
    CASE WHEN abs(days_credit_enddate) <= 15000 THEN days_credit_enddate END AS days_credit_enddate,
    CASE WHEN abs(days_enddate_fact) <= 15000 THEN days_enddate_fact END AS days_enddate_fact,
    CASE WHEN abs(days_credit_update) <= 15000 THEN days_credit_update END AS days_credit_update,
    CASE WHEN abs(amt_credit_max_overdue) <= 1e8 THEN amt_credit_max_overdue END
        AS amt_credit_max_overdue,
    CASE WHEN abs(amt_credit_sum) <= 1e8 THEN amt_credit_sum END AS amt_credit_sum,
    CASE WHEN abs(amt_credit_sum_debt) <= 5e7 THEN amt_credit_sum_debt END AS amt_credit_sum_debt,
    CASE WHEN credit_type IN ('Consumer credit', 'Credit card', 'Car loan', 'Microloan', 'Mortgage')
        THEN credit_type ELSE 'OTHER' END AS credit_type)
FROM bureau
"""

CLEAN_INSTALLMENTS = """
SELECT *,
    amt_instalment - amt_payment AS diff_amt_instalment_payment,
    days_instalment - days_entry_payment AS diff_days_instalment_payment
FROM (
    SELECT * REPLACE (
        coalesce(amt_payment, amt_instalment) AS amt_payment,
        coalesce(days_entry_payment, days_instalment) AS days_entry_payment)
    FROM installments_payments)
"""

CARD_MEASURE_COLUMNS = """
    amt_drawings_atm_current + amt_drawings_current + amt_drawings_other_current
        + amt_drawings_pos_current AS total_drawing_sum,
    cnt_drawings_atm_current + cnt_drawings_current + cnt_drawings_other_current
        + cnt_drawings_pos_current + cnt_instalment_mature_cum AS tot_cnt_drawing,
    amt_balance / nullif(amt_credit_limit_actual + 1e-4, 0) AS balance_limit_ratio,
    sk_dpd_def / (sk_dpd + 1e-4) AS ratio_dpd_def_dpd,
    amt_total_receivable - amt_receivable_principal AS amt_interest_receivable,
    amt_total_receivable / nullif(amt_payment_total_current + 1e-4, 0) AS payment_receivable_ratio
"""

CARD_MONTHLY_MEASURES = f"""
SELECT sk_id_prev, sk_id_curr, months_balance, {CARD_MEASURE_COLUMNS} FROM credit_card_balance
"""
