"""Compare every query expressible in SQL with its DuckDB reference on deliberately dirty data."""

import pytest

from riskloom.plans import (
    associations,
    associations_sql,
    cleaning,
    cleaning_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    feature_tables,
    feature_tables_sql,
    forms,
    forms_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    preprocessing,
    preprocessing_sql,
    profiles,
    profiles_sql,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql

REFERENCE_SQL = {
    cleaning.clean_applications: cleaning_sql.CLEAN_APPLICATIONS,
    cleaning.clean_previous_applications: cleaning_sql.CLEAN_PREVIOUS_APPLICATIONS,
    cleaning.clean_bureau: cleaning_sql.CLEAN_BUREAU,
    cleaning.clean_installments: cleaning_sql.CLEAN_INSTALLMENTS,
    cleaning.card_monthly_measures: cleaning_sql.CARD_MONTHLY_MEASURES,
    history.category_rollup: history_sql.CATEGORY_ROLLUP,
    history.latest_loan_status: history_sql.LATEST_LOAN_STATUS,
    history.installment_loan_summary: history_sql.INSTALLMENT_LOAN_SUMMARY,
    history.card_features_wide: history_sql.CARD_FEATURES_WIDE,
    history.card_features_final: history_sql.CARD_FEATURES_FINAL,
    history.card_features_exploratory: history_sql.CARD_FEATURES_EXPLORATORY,
    history.previous_features_wide: history_sql.PREVIOUS_FEATURES_WIDE,
    history.previous_features_final: history_sql.PREVIOUS_FEATURES_FINAL,
    history.previous_features_exploratory: history_sql.PREVIOUS_FEATURES_EXPLORATORY,
    history.bureau_features_wide: history_sql.BUREAU_FEATURES_WIDE,
    history.bureau_features_any_status: history_sql.BUREAU_FEATURES_ANY_STATUS,
    history.bureau_features_final: history_sql.BUREAU_FEATURES_FINAL,
    history.bureau_features_exploratory: history_sql.BUREAU_FEATURES_EXPLORATORY,
    history.installment_features_wide: history_sql.INSTALLMENT_FEATURES_WIDE,
    history.installment_features_final: history_sql.INSTALLMENT_FEATURES_FINAL,
    history.installment_features_exploratory: history_sql.INSTALLMENT_FEATURES_EXPLORATORY,
    history.installment_lateness_bands: history_sql.INSTALLMENT_LATENESS_BANDS,
    history.pos_features_wide: history_sql.POS_FEATURES_WIDE,
    history.pos_features_final: history_sql.POS_FEATURES_FINAL,
    history.pos_features_exploratory: history_sql.POS_FEATURES_EXPLORATORY,
    feature_tables.feature_table_final: feature_tables_sql.FEATURE_TABLE_FINAL,
    feature_tables.feature_table_wide: feature_tables_sql.FEATURE_TABLE_WIDE,
    feature_tables.applicant_features: feature_tables_sql.APPLICANT_FEATURES,
    feature_tables.history_lookup: feature_tables_sql.NEW_APPLICANT_PAYMENTS,
    feature_tables.application_ratios: feature_tables_sql.APPLICATION_RATIOS,
    ingest.narrow_types: ingest_sql.NARROW_TYPES,
    ingest.class_weights_and_baseline: ingest_sql.CLASS_WEIGHTS_AND_BASELINE,
    ingest.history_coverage: ingest_sql.HISTORY_COVERAGE,
    deliveries.parse_bureau_csv: deliveries_sql.PARSED_LINES,
    deliveries.infer_csv_types: deliveries_sql.FIELD_TYPES,
    deliveries.merge_bureau_delivery: deliveries_sql.MERGED_LOANS,
    deliveries.refresh_bureau_features: deliveries_sql.REFRESHED_FEATURES,
    profiles.column_profile: profiles_sql.COLUMN_PROFILE,
    profiles.missing_report: profiles_sql.MISSING_REPORT,
    profiles.anomaly_report: profiles_sql.ANOMALY_REPORT,
    profiles.value_frequencies: profiles_sql.VALUE_FREQUENCIES,
    profiles.category_entropy: profiles_sql.CATEGORY_ENTROPY,
    profiles.columns_to_drop: profiles_sql.COLUMNS_TO_DROP,
    profiles.payment_gap_frequencies: profiles_sql.PAYMENT_GAP_FREQUENCIES,
    profiles.payment_gap_histograms: profiles_sql.PAYMENT_GAP_HISTOGRAMS,
    profiles.missing_term_by_status: profiles_sql.MISSING_TERM_BY_STATUS,
    profiles.snapshots_without_term: profiles_sql.SNAPSHOTS_WITHOUT_TERM,
    profiles.history_histograms: profiles_sql.HISTORY_HISTOGRAMS,
    profiles.histogram_by_target: profiles_sql.HISTOGRAM_BY_TARGET,
    profiles.target_rate_by_value: profiles_sql.TARGET_RATE_BY_VALUE,
    profiles.largest_bureau_amounts: profiles_sql.LARGEST_BUREAU_AMOUNTS,
    associations.chi_square_vs_target: associations_sql.CHI_SQUARE_VS_TARGET,
    associations.cramers_v_matrix: associations_sql.CRAMERS_V_MATRIX,
    associations.correlated_category_pairs: associations_sql.CORRELATED_CATEGORY_PAIRS,
    associations.wide_feature_target_ranking: associations_sql.WIDE_FEATURE_TARGET_RANKING,
    exploration.explore_applications: exploration_sql.APPLICATION_SCREENING,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.profit_curve: evaluation_sql.PROFIT_CURVE,
    preprocessing.impute_median: preprocessing_sql.MEDIAN_FILLED_VALUES,
    preprocessing.impute_mode: preprocessing_sql.MODE_FILLED_CATEGORIES,
    preprocessing.scale_housing: preprocessing_sql.STANDARDISED_HOUSING,
    preprocessing.polynomial_features: preprocessing_sql.POLYNOMIAL_FEATURES,
    preprocessing.ordinal_encode: preprocessing_sql.ORDINAL_CODES,
    preprocessing.target_encode: preprocessing_sql.TARGET_CODES,
    forms.validate_form_requests: forms_sql.VALIDATED_REQUESTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, rough_dir, query):
    result_df = query(spark, rough_dir)
    plan = get_physical_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert_same_rows(result_df, run_sql(REFERENCE_SQL[query], rough_dir))
