"""DuckDB SQL equivalents of the queries in ``feature_tables``."""

from riskloom.plans import history_sql

_FINAL_BLOCKS = (
    history_sql.CARD_FEATURES_FINAL,
    history_sql.PREVIOUS_FEATURES_FINAL,
    history_sql.BUREAU_FEATURES_FINAL,
    history_sql.INSTALLMENT_FEATURES_FINAL,
    history_sql.POS_FEATURES_FINAL,
)
_WIDE_BLOCKS = (
    history_sql.CARD_CANDIDATE_TABLE,
    history_sql.PREVIOUS_CANDIDATE_TABLE,
    history_sql.BUREAU_CANDIDATE_TABLE,
    history_sql.INSTALLMENT_FEATURES_WIDE,
    history_sql.POS_FEATURES_WIDE,
)


def _join_feature_blocks(applicants_sql: str, feature_blocks: tuple[str, ...]) -> str:
    join_clauses = " ".join(
        f"LEFT JOIN ({block}) USING (sk_id_curr)" for block in feature_blocks
    )
    return f"SELECT coalesce(COLUMNS(*), 0) FROM (SELECT * FROM ({applicants_sql}) {join_clauses})"


FEATURE_TABLE_FINAL = _join_feature_blocks(
    "SELECT sk_id_curr, target FROM applications", _FINAL_BLOCKS
)

CANDIDATE_TABLE = _join_feature_blocks(
    "SELECT sk_id_curr, target FROM applications", _WIDE_BLOCKS
)

FEATURE_TABLE_WIDE = history_sql.unpivot_features(CANDIDATE_TABLE, "sk_id_curr, target")

APPLICANT_FEATURES = _join_feature_blocks(
    " UNION ".join(f"SELECT sk_id_curr FROM ({block})" for block in _FINAL_BLOCKS),
    _FINAL_BLOCKS,
)

NEW_APPLICANT_PAYMENTS = """
SELECT * FROM installments_payments WHERE sk_id_curr IN (SELECT sk_id_curr FROM new_applications)
"""

RATIO_COLUMNS = """
    amt_income_total / nullif(cnt_children + 1e-4, 0) AS income_children_ratio,
    amt_credit / nullif(amt_income_total + 1e-4, 0) AS credit_income_ratio,
    amt_credit / nullif(amt_annuity + 1e-4, 0) AS credit_annuity_ratio,
    amt_annuity / nullif(amt_income_total + 1e-4, 0) AS annuity_income_ratio,
    amt_income_total - amt_annuity AS income_annuity_diff,
    amt_credit / nullif(amt_goods_price + 1e-4, 0) AS credit_goods_ratio,
    amt_credit - amt_goods_price + 1e-4 AS credit_goods_diff,
    amt_goods_price / nullif(amt_income_total + 1e-4, 0) AS goods_income_ratio,
    (ext_source_1 + ext_source_2 + ext_source_3) / 3 AS avg_ext_source,
    ext_source_1 * ext_source_2 * ext_source_3
        / nullif(ext_source_1 + ext_source_2 + ext_source_3 + 1e-3, 0) AS harm_avg_ext_source,
    (obs_60_cnt_social_circle + def_60_cnt_social_circle) / 2 AS avg_60_obs_def,
    days_birth / nullif(nullif(days_employed, 365243), 0) AS ration_employed_age,
    (amt_credit + previous_diff_credit_down_payment_sum + bureau_active_amt_credit_sum_sum)
        / nullif(amt_income_total + 1e-4, 0) AS ratio_total_credit_income
"""

APPLICATION_RATIOS = f"""
SELECT sk_id_curr, {RATIO_COLUMNS} FROM applications JOIN ({FEATURE_TABLE_FINAL}) USING (sk_id_curr)
"""
