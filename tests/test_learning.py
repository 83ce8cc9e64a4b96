"""Tests for cross-validation, feature elimination, tuning and SHAP values on synthetic data."""

import math
import threading
import time
from dataclasses import asdict, replace
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from riskloom.ml.encoders import OrdinalEncoder, TargetEncoder
from riskloom.ml.examples import CODE_FOLD, WEIGHT, InputAssembler, Preprocessor
from riskloom.ml.imputers import NumericImputer
from riskloom.ml.learners import (
    BoostingSettings,
    MajorityClassifier,
    build_gbt_classifier,
    build_random_forest,
    with_probability,
)
from riskloom.ml.sample_fits import SampledFolds, broadcast_training_sample
from riskloom.ml.trees import TreeEnsemble
from riskloom.ml.tuning import SEARCH_SPACE, Search, get_best_trial, with_score_cache
from riskloom.ml.validation import (
    Score,
    cross_validate,
    fit_folds,
    prepare_folds,
    prepare_shared_folds,
    validation_auc,
)
from riskloom.sources.storage import checkpoint
from tests.support import assert_same_rows, brute_force_auc, to_pandas

SMALL_BOOSTING_SETTINGS = BoostingSettings(
    max_depth=2, tree_count=3, learning_rate=0.3, column_fraction=1.0
)
ASSEMBLER = InputAssembler(skipCols=["key", "y"])
BASIC_PREPROCESSOR = Preprocessor(Pipeline(stages=[ASSEMBLER]), "key", "y", seed=1)


@pytest.fixture(scope="module")
def rows(spark):
    rng, size = np.random.default_rng(5), 1_500
    pdf = pd.DataFrame(rng.normal(size=(size, 12)), columns=["a", "b", *"cdefghijkl"])
    pdf["y"] = (pdf.a - pdf.b + 0.5 * rng.normal(size=size) > 1.5).astype("int32")
    pdf.loc[rng.random(size) < 0.1, "b"] = np.nan
    return spark.createDataFrame(pa.Table.from_pandas(pdf.reset_index(names="key")))


@pytest.fixture(scope="module")
def folds(rows):
    return prepare_folds(rows, BASIC_PREPROCESSOR)


@pytest.fixture(scope="module")
def everything(rows):
    return BASIC_PREPROCESSOR.examples(rows)


def test_class_weights_are_balanced(everything):
    weight_by_class = dict(everything.training.groupBy("label").sum(WEIGHT).collect())
    assert weight_by_class == pytest.approx({0: 750, 1: 750})


def test_holdout_rows_do_not_leak_into_preprocessing(rows):
    pipeline = Pipeline(stages=[NumericImputer(inputCols=["b"]), ASSEMBLER])
    preprocessor = Preprocessor(pipeline, "key", "y", seed=1)
    is_training = F.col("key") < 700
    modified_df = rows.withColumn("b", F.when(is_training, F.col("b")).otherwise(99))
    expected_df, actual_df = (
        preprocessor.examples(df, is_training).training for df in (rows, modified_df)
    )
    assert expected_df.collect() == actual_df.collect()


def test_cross_fitting_prevents_target_leakage_from_unique_categories(rows):
    df = rows.selectExpr("key", "y", "string(key) AS name")
    encoder = TargetEncoder(
        inputCols=["name"], keyCol="key", labelCol="y", foldCol=CODE_FOLD
    )
    preprocessor = Preprocessor(
        Pipeline(stages=[encoder, ASSEMBLER]), "key", "y", 1, cross_fit=True
    )
    examples = preprocessor.examples(df)
    train_rows = examples.training.collect()
    auc = brute_force_auc(
        [row.label for row in train_rows], [row.features[0] for row in train_rows]
    )
    assert auc == pytest.approx(0.5, abs=0.02)
    encoded_df = examples.preprocessing.transform(df).select("key", "name")
    assert_same_rows(encoded_df, df.selectExpr("key", "double(y) AS name"))


def test_fold_scores_are_exact_and_beat_baseline(folds):
    classifier = build_gbt_classifier(SMALL_BOOSTING_SETTINGS, seed=1)
    scores = cross_validate(folds, classifier)
    assert [(train.rows, holdout.rows) for train, holdout in scores] == [
        (1_000, 500)
    ] * 3
    assert all(holdout.auc > 0.85 for _, holdout in scores)
    scored_df = with_probability(
        classifier.fit(folds[0].training), folds[0].held_out, "p"
    )
    holdout_pdf = to_pandas(scored_df.select("label", "p"))
    assert scores[0].validation.auc == pytest.approx(
        brute_force_auc(holdout_pdf.label, holdout_pdf.p)
    )
    assert validation_auc(folds, build_random_forest(seed=1, tree_count=20)) > 0.85
    assert validation_auc(folds, MajorityClassifier()) == 0.5


def test_model_is_independent_of_core_count(rows, monkeypatch):
    def fit_and_predict(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        train_df = BASIC_PREPROCESSOR.examples(rows).training
        assert train_df.rdd.getNumPartitions() > 2
        model = build_gbt_classifier(
            replace(SMALL_BOOSTING_SETTINGS, row_fraction=0.5), seed=1
        ).fit(train_df)
        return with_probability(model, train_df, "p").select("key", "p")

    monkeypatch.setattr("riskloom.ml.examples.SMALL_TASK_VALUES", 4_000)
    assert_same_rows(fit_and_predict(2), fit_and_predict(16))


def test_single_task_trees_match_mllib_when_bins_are_exact(rows):
    examples = BASIC_PREPROCESSOR.examples(
        rows.selectExpr("key", "y", *(f"round(2 * {c}) {c}" for c in "abcd"))
    )
    settings = replace(SMALL_BOOSTING_SETTINGS, max_depth=3, tree_count=5)
    model = build_gbt_classifier(settings, seed=1).fit(examples.training)
    scored_rows = with_probability(model, examples.training, "p").collect()
    trees = broadcast_training_sample(examples).value.fit(settings, seed=1)
    log_odds = trees.log_odds(np.array([row.features for row in scored_rows]))
    np.testing.assert_allclose(
        1 / (1 + np.exp(-log_odds)), [row.p for row in scored_rows]
    )


def test_sampled_fit_computes_exact_auc_on_full_holdout(folds):
    sampled_folds = SampledFolds(folds, max_rows=400)
    assert [len(sample.value.labels) for sample in sampled_folds.samples] == [400] * 3
    expected_aucs = []
    for fold, sample in zip(folds, sampled_folds.samples):
        labels, features = zip(*fold.held_out.select("label", "features").collect())
        log_odds = sample.value.fit(SMALL_BOOSTING_SETTINGS, seed=1).log_odds(
            np.array(features)
        )
        expected_aucs.append(brute_force_auc(labels, log_odds))
    assert sampled_folds.validation_auc(
        SMALL_BOOSTING_SETTINGS, seed=1
    ) == pytest.approx(np.mean(expected_aucs))


def test_search_is_deterministic_stays_in_bounds_and_improves_score(spark):
    def objective(settings):
        errors = math.log10(settings.learning_rate / 0.05), settings.max_depth / 8 - 1
        return 1 - sum(error**2 for error in errors) / 10

    trials = Search().run(objective, seed=42)
    assert len(trials) == 30 and trials == Search().run(objective, seed=42)
    for trial in trials:
        for name, value in asdict(trial.settings).items():
            assert SEARCH_SPACE[name].low <= value <= SEARCH_SPACE[name].high
    best = get_best_trial(trials)
    assert best.score > get_best_trial(trials[:5]).score
    assert (
        7 <= best.settings.max_depth <= 9 and 0.03 < best.settings.learning_rate < 0.08
    )


def test_search_is_not_biased_by_training_cost(spark):
    def noise_objective(settings):
        return settings.learning_rate * 1e9 % 1

    searches = [Search(trials=20).run(noise_objective, seed) for seed in range(12)]
    tree_counts = np.array(
        [[trial.settings.tree_count for trial in trials] for trials in searches]
    )
    assert (
        155 < tree_counts[:, :10].mean() < 195
        and 145 < tree_counts[:, 10:].mean() < 205
    )


def test_resumed_search_skips_completed_trials(spark, tmp_path):
    evaluated_settings = []

    def objective(settings):
        evaluated_settings.append(settings)
        return settings.row_fraction

    Search(trials=7).run(with_score_cache(spark, str(tmp_path), objective), seed=1)
    resumed_trials = Search(trials=9).run(
        with_score_cache(spark, str(tmp_path), objective), seed=1
    )
    assert len(evaluated_settings) == 9
    assert resumed_trials == Search(trials=9).run(objective, seed=1)


def test_contributions_match_brute_force_shapley_values(spark, rows, tmp_path):
    examples = BASIC_PREPROCESSOR.examples(
        rows.selectExpr("key", "y", "a", "b", "c", "0 AS unused")
    )
    settings = BoostingSettings(
        max_depth=5, tree_count=3, min_leaf_rows=5, column_fraction=1.0
    )
    model = build_gbt_classifier(settings, seed=1).fit(examples.training)
    model.save(str(tmp_path / "trees"))
    trees = TreeEnsemble(spark, model, str(tmp_path / "trees"), examples.inputs)
    nodes = {(node.tree, node.node): node for node in trees.nodes.collect()}

    def compute_expectation(node, values, coalition):
        if node.left_child < 0:
            return node.prediction
        children = [
            nodes[node.tree, child] for child in (node.left_child, node.right_child)
        ]
        if node.position in coalition:
            return compute_expectation(
                children[int(values[node.position] > node.threshold)], values, coalition
            )
        return (
            sum(
                child.size * compute_expectation(child, values, coalition)
                for child in children
            )
            / node.size
        )

    def compute_log_odds(values, coalition):
        weights = enumerate(model.treeWeights)
        return 2 * sum(
            w * compute_expectation(nodes[tree, 0], values, coalition)
            for tree, w in weights
        )

    explained_df = trees.explain(
        with_probability(model, examples.training.where("key < 12"), "p")
    )
    for row in explained_df.collect():
        expected = np.zeros(4)
        for order in permutations(range(4)):
            marginal_gains = np.diff(
                [compute_log_odds(row.features, order[:count]) for count in range(5)]
            )
            expected[list(order)] += marginal_gains / math.factorial(4)
        np.testing.assert_allclose(row.contributions, expected, atol=1e-12)
        assert row.contributions[3] == 0
        assert row.base_value == pytest.approx(compute_log_odds(row.features, ()))
        total = row.base_value + sum(row.contributions)
        assert total == pytest.approx(math.log(row.p / (1 - row.p)))

    importance = to_pandas(trees.importance()).set_index("feature")
    assert importance.split_count.sum() == sum(
        node.left_child >= 0 for node in nodes.values()
    )
    assert importance.gain_share.sum() == pytest.approx(1)
    assert importance.loc["unused"].tolist() == [4, 0, 0]


def test_encodings_share_one_float_checkpoint_and_match_separate_runs(
    rows, monkeypatch
):
    def build_cross_fit_preprocessor(*stages):
        pipeline = Pipeline(
            stages=[NumericImputer(inputCols=["c"]), *stages, ASSEMBLER]
        )
        return Preprocessor(pipeline, "key", "y", seed=1, cross_fit=True)

    def record_and_checkpoint(df):
        checkpoint_dtypes.append(dict(df.dtypes)["features"])
        return checkpoint(df)

    input_df = rows.selectExpr(
        "key", "y", "b", "string(nullif(key % 7, 3)) AS kind", "b AS c"
    )
    encodings = [
        [OrdinalEncoder(inputCols=["kind"], keyCol="key")],
        [
            TargetEncoder(
                inputCols=["kind"], keyCol="key", labelCol="y", foldCol=CODE_FOLD
            )
        ],
    ]
    checkpoint_dtypes = []
    is_training = F.col("key") < 1_000
    monkeypatch.setattr("riskloom.ml.examples.checkpoint", record_and_checkpoint)
    shared_examples = build_cross_fit_preprocessor().examples_per_encoding(
        input_df, is_training, ["kind"], encodings
    )
    assert checkpoint_dtypes == ["array<float>"]
    for actual, stages in zip(shared_examples, encodings, strict=True):
        standalone = build_cross_fit_preprocessor(*stages).examples(
            input_df, is_training
        )
        assert actual.inputs == standalone.inputs == ["b", "kind", "c"]
        assert actual.training.collect() == standalone.training.collect()
        recomputed_df = actual.preprocessing.transform(input_df.where(~is_training))
        expected = dict(recomputed_df.select("key", "features").collect())
        assert dict(actual.held_out.select("key", "features").collect()) == expected


def test_folds_exceeding_cache_budget_are_fitted_sequentially(folds, monkeypatch):
    class ThreadIdClassifier(MajorityClassifier):
        def _fit(self, dataset):
            time.sleep(0.3)
            return threading.get_ident()

    assert len(set(fit_folds(folds, ThreadIdClassifier()))) > 1
    monkeypatch.setattr("riskloom.ml.validation.CACHED_VALUES_PER_CORE", 1)
    assert len(set(fit_folds(folds, ThreadIdClassifier()))) == 1


def test_shared_folds_fit_preprocessing_once_per_fold(rows):
    class CountingImputer(NumericImputer):
        def _fit(self, dataset):
            fit_row_counts.append(dataset.count())
            return super()._fit(dataset)

    fit_row_counts = []
    narrow_df = rows.select("key", "y", "b")
    pipeline = Pipeline(stages=[CountingImputer(inputCols=["b"]), ASSEMBLER])
    preprocessor = Preprocessor(pipeline, "key", "y", seed=1)
    narrow_folds, wide_folds = prepare_shared_folds([narrow_df, rows], preprocessor)
    assert (
        fit_row_counts == [1_000] * 3
        and [fold.inputs for fold in narrow_folds] == [["b"]] * 3
    )
    for shared, standalone in zip(
        wide_folds, prepare_folds(rows, preprocessor), strict=True
    ):
        assert shared.training.collect() == standalone.training.collect()
        assert shared.held_out.collect() == standalone.held_out.collect()


def test_lookahead_predicts_many_guided_trials_without_changing_results(spark):
    def objective(settings):
        return (
            -(math.log10(settings.learning_rate / 0.05) ** 2) - settings.max_depth / 8
        )

    hints = []
    trials = Search().run(
        objective, 42, lambda candidates: hints.append(next(candidates, None))
    )
    assert trials == Search().run(objective, 42) and len(hints) == 20
    assert sum(hint == trial.settings for hint, trial in zip(hints, trials[11:])) >= 8


@pytest.mark.parametrize(("cores", "early"), [(4, 0), (6, 1), (12, 3), (96, 3)])
def test_speculative_fits_run_once_on_idle_cores_and_are_scored_on_demand(
    folds, monkeypatch, cores, early
):
    class SpySampledFolds(SampledFolds):
        def fit(self, settings, seed):
            fitted_tree_counts.append(settings.tree_count)
            return super().fit(settings, seed)

        def scores(self, models):
            scored_tree_counts.append(len(models[0][0].roots))
            return [[Score(1, len(trees.roots) / 10)] for (trees,) in models]

    monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
    fitted_tree_counts = []
    scored_tree_counts = []
    sampled_folds = SpySampledFolds(folds, max_rows=400)
    first, *upcoming = (
        replace(SMALL_BOOSTING_SETTINGS, tree_count=count) for count in range(1, 7)
    )
    sampled_folds.expect(upcoming)
    aucs = [
        sampled_folds.validation_auc(settings, seed=1)
        for settings in (first, upcoming[0])
    ]
    sampled_folds.finish()
    assert aucs == pytest.approx([0.1, 0.2]) and scored_tree_counts == [1, 2]
    assert sorted(fitted_tree_counts) == list(range(1, 2 + max(early, 1)))
