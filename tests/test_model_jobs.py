"""Tests for the untuned model and the jobs that use it, trained once on the large dataset."""

import numpy as np
import pytest

from riskloom.ml.learners import build_gbt_classifier
from riskloom.plans import forms, forms_sql, scoring
from riskloom.plans.feature_tables import HistoryJoiner
from riskloom.plans.model import DefaultModel
from riskloom.plans.preprocessing import build_preprocessor
from riskloom.plans.roles import EXTERNAL_SCORES
from riskloom.plans.training import (
    PREDICTION_COLUMNS,
    DEFAULT_BOOSTING_SETTINGS,
    train_default_model,
)
from riskloom.sources.tables import read_table
from riskloom.streaming import requests
from riskloom.streaming.runner import read_file_stream
from tests.support import assert_same_rows, brute_force_auc, run_sql, to_pandas


@pytest.fixture(scope="module")
def trained(spark, large_dir, tmp_path_factory):
    return train_default_model(
        spark, large_dir, str(tmp_path_factory.mktemp("trained"))
    )


@pytest.fixture(scope="module")
def predictions(trained):
    experiment, model = trained
    return model.score(experiment.table).select(*PREDICTION_COLUMNS).toArrow()


@pytest.fixture(autouse=True)
def train_only_once(trained, monkeypatch):
    for module in (scoring, forms):
        monkeypatch.setattr(module, "train_default_model", lambda *_: trained)


def assert_contributions_add_up(pdf, key):
    totals = pdf.groupby(key).agg(
        total=("contribution", "sum"),
        p=("default_probability", "max"),
        inputs=("feature", "nunique"),
    )
    assert pdf.base_value.nunique() == 1 and totals.inputs.sum() == len(pdf)
    log_odds = np.log(totals.p / (1 - totals.p))
    np.testing.assert_allclose(
        pdf.base_value[0] + totals.total, log_odds, rtol=0, atol=1e-9
    )


def test_model_meets_auc_and_recall_thresholds_on_holdout(predictions):
    pdf = to_pandas(predictions)
    test_pdf = pdf[pdf.split == "test"]
    assert len(test_pdf) == len(pdf) - len(pdf) * 4 // 5
    assert brute_force_auc(test_pdf.target, test_pdf.default_probability) >= 0.70
    assert test_pdf.predicted_class[test_pdf.target == 1].mean() >= 0.2
    assert pdf.default_probability.between(0, 1).all()
    assert (pdf.predicted_class == (pdf.default_probability > 0.5)).all()


def test_retrained_model_matches_reloaded_model(trained, predictions, tmp_path):
    experiment, loaded = trained
    examples = build_preprocessor().examples(experiment.train.repartition(5))
    classifier = build_gbt_classifier(DEFAULT_BOOSTING_SETTINGS, experiment.seed).fit(
        examples.training
    )
    history_joiner = HistoryJoiner(featureSet="final")
    retrained = DefaultModel.save(
        str(tmp_path), history_joiner, examples.preprocessing, classifier
    )
    assert retrained.inputs == loaded.inputs and not {"sk_id_curr", "target"} & set(
        retrained.inputs
    )
    assert_same_rows(
        retrained.score(experiment.table).select(*PREDICTION_COLUMNS),
        predictions,
        1e-12,
    )


def test_new_applications_are_scored_and_explained(spark, large_dir, trained):
    scores_df = scoring.score_new_applications(spark, large_dir)
    applications_df = read_table(spark, large_dir, "new_applications")
    pdf = to_pandas(applications_df.join(scores_df, "sk_id_curr", "full"))
    assert len(pdf) == applications_df.count() and pdf.default_probability.notna().all()
    assert all(pdf.default_probability.corr(pdf[name]) < 0 for name in EXTERNAL_SCORES)

    explained_df = scoring.explain_predictions(spark, large_dir)
    assert explained_df.count() == len(pdf) * len(trained[1].inputs)
    assert_contributions_add_up(to_pandas(explained_df), "sk_id_curr")
    probabilities_df = explained_df.select(
        "sk_id_curr", "default_probability"
    ).distinct()
    assert_same_rows(probabilities_df, scores_df.drop("predicted_class"))


def test_external_scores_rank_high_by_split_count_and_contribution(
    spark, large_dir, trained
):
    by_splits = to_pandas(
        scoring.feature_importance(spark, large_dir).orderBy("importance_rank")
    )
    assert by_splits.importance_rank.tolist() == list(range(1, 21))
    assert by_splits.split_count.is_monotonic_decreasing
    assert by_splits.feature.str.contains("ext_source").any()

    summary_df = scoring.explanation_summary(spark, large_dir)
    by_contribution = to_pandas(summary_df.orderBy("contribution_rank"))
    assert by_contribution.contribution_rank.tolist() == list(range(1, 21))
    assert by_contribution.mean_abs_contribution.is_monotonic_decreasing
    assert by_contribution.feature[:3].str.contains("ext_source").any()
    assert (by_contribution.explained_rows == trained[0].test.count()).all()
    merged = by_contribution.merge(by_splits, on="feature")
    assert (merged.importance_rank_x == merged.importance_rank_y).all()


def test_profit_curve_uses_raw_holdout_values(spark, large_dir, predictions):
    loans = to_pandas(
        run_sql("FROM applications WHERE amt_credit IS NOT NULL", large_dir)
    )
    loans = loans.merge(to_pandas(predictions).query("split == 'test'"))
    interest_rate = loans.name_contract_type.map(
        {"Cash loans": 0.12, "Revolving loans": 0.2}
    ).fillna(0)
    loss_rate = loans.name_contract_type.map(
        {"Cash loans": 0.5, "Revolving loans": 0.05}
    ).fillna(1)
    gains = loans.amt_credit * np.where(loans.target == 0, interest_rate, -loss_rate)
    curve = to_pandas(
        scoring.model_profit_threshold(spark, large_dir).orderBy("step_no")
    )
    for step in curve.itertuples():
        approved_gains = gains[loans.default_probability <= step.step_no * 0.01]
        expected = (
            len(approved_gains),
            approved_gains.sum(),
            approved_gains.sum() - gains.sum(),
        )
        assert step[3:6] == pytest.approx(expected, abs=1e-3)
    assert curve.step_no[curve.is_best].tolist() == [curve.approved_gain.idxmax()]


def test_form_decisions_are_explained_and_match_in_batch_and_streaming(
    spark, large_dir, trained, tmp_path
):
    batch_df = forms.decide_form_requests(spark, large_dir, str(tmp_path))
    columns = ["request_id", "sk_id_curr", "is_valid"]
    validated = run_sql(forms_sql.VALIDATED_REQUESTS, large_dir)
    assert_same_rows(batch_df.select(columns), validated.select(columns))
    pdf = to_pandas(batch_df).set_index("request_id").sort_index()
    expected_decisions = np.where(pdf.default_probability > 0.5, "reject", "accept")
    assert (pdf.decision == np.where(pdf.is_valid, expected_decisions, "invalid")).all()
    assert (pdf.default_probability.notna() == pdf.is_valid).all()
    assert (
        read_table(spark, str(tmp_path), "invalid_requests").count()
        == (~pdf.is_valid).sum()
    )

    contributions = to_pandas(
        read_table(spark, str(tmp_path), "decision_contributions")
    )
    assert_contributions_add_up(contributions, "request_id")
    ranked = contributions.assign(
        weakness=-contributions.contribution.abs()
    ).sort_values(["weakness", "feature"])
    assert ranked.groupby("request_id").feature.first().equals(pdf.top_feature.dropna())

    landing_dir = str(tmp_path / "arrivals")
    read_table(spark, large_dir, "form_requests").repartition(2).write.parquet(
        landing_dir
    )
    stream_df = read_file_stream(spark, landing_dir, "form_requests", files_per_batch=1)
    requests.decide_requests(
        stream_df, trained[1], large_dir, str(tmp_path)
    ).awaitTermination()
    sink_df = read_table(spark, str(tmp_path), requests.DECISION_TABLE)
    assert_same_rows(sink_df.drop("submitted_at"), batch_df.drop("top_feature"))


def test_waterfall_accumulates_from_base_value_to_score(spark, tiny_dir, tmp_path):
    steps = to_pandas(
        forms.decision_waterfall(spark, tiny_dir, str(tmp_path)).orderBy("step_no")
    )
    contributions = to_pandas(
        read_table(spark, str(tmp_path), "decision_contributions")
    )
    assert len(steps) == 10 * contributions.request_id.nunique()
    for request_id, group in contributions.groupby("request_id"):
        group = group.assign(weakness=-group.contribution.abs()).sort_values(
            ["weakness", "feature"]
        )
        running_totals = (group.base_value + group.contribution.cumsum()).tolist()
        actual = steps[steps.request_id == request_id]
        assert actual.feature.tolist() == [
            *group.feature[:9],
            scoring.OTHER_INPUTS_LABEL,
        ]
        assert actual.log_odds.tolist() == pytest.approx(
            [*running_totals[:9], running_totals[-1]]
        )
