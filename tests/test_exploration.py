"""Tests that the exploration jobs write their reports and match brute-force correlations."""

import numpy as np
import pytest

from riskloom.plans import exploration, history_sql
from riskloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    lookup_pair_values,
    brute_force_taus,
    run_sql,
    to_pandas,
)

JOBS = {
    "bureau": (exploration.explore_bureau, history_sql.BUREAU_FEATURES_EXPLORATORY),
    "previous_application": (
        exploration.explore_previous_applications,
        history_sql.PREVIOUS_FEATURES_EXPLORATORY,
    ),
    "installments_payments": (
        exploration.explore_installments,
        history_sql.INSTALLMENT_FEATURES_EXPLORATORY,
    ),
    "pos_cash_balance": (
        exploration.explore_pos_cash,
        history_sql.POS_FEATURES_EXPLORATORY,
    ),
    "credit_card_balance": (
        exploration.explore_credit_cards,
        history_sql.CARD_FEATURES_EXPLORATORY,
    ),
}
TABLE_SPECIFIC_REPORTS = {
    "installments_payments": ["gap_frequencies", "gap_histograms"],
    "pos_cash_balance": ["frequencies", "statuses_without_term"],
}


@pytest.mark.parametrize("table", JOBS)
def test_history_exploration(spark, rough_dir, tmp_path, table):
    job, features_sql = JOBS[table]
    correlations = to_pandas(job(spark, rough_dir, str(tmp_path)))

    features_df = read_table(spark, str(tmp_path), f"{table}_labelled_features")
    labelled_sql = f"""SELECT coalesce(COLUMNS(*), 0) FROM (
    FROM (SELECT sk_id_curr, target FROM applications)
    LEFT JOIN ({features_sql}) USING (sk_id_curr))"""
    assert_same_rows(features_df, run_sql(labelled_sql, rough_dir))

    taus = brute_force_taus(to_pandas(features_df.drop("sk_id_curr")).astype("float32"))
    assert len(correlations) == len(taus) * (len(taus) - 1) // 2
    np.testing.assert_allclose(
        correlations.tau, lookup_pair_values(taus, correlations), atol=1e-12
    )

    for report in [
        "missing",
        "histograms",
        *TABLE_SPECIFIC_REPORTS.get(table, ["frequencies"]),
    ]:
        assert not read_table(spark, str(tmp_path), f"{table}_{report}").isEmpty()
