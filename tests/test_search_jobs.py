"""End-to-end tests for the model search jobs, using small budgets and the small dataset."""

import threading

import numpy as np
import pytest
from pyspark.ml import Pipeline

from riskloom.ml.examples import InputAssembler, Preprocessor
from riskloom.ml.learners import BoostingSettings, build_gbt_classifier
from riskloom.ml.tuning import SEARCH_SPACE, ParamRange, Search
from riskloom.ml.validation import cross_validate, cross_validate_all, prepare_folds
from riskloom.plans import training
from riskloom.plans.feature_tables import with_history_features
from riskloom.plans.history_sql import POS_FEATURES_WIDE
from riskloom.plans.preprocessing import get_required_history_features
from riskloom.sources.tables import read_table, write_table
from tests.support import assert_same_rows, get_physical_plan, to_pandas

POS_CASH_FEATURE = "pos_cash_cnt_instalment_max_sum"
STUMP_SETTINGS = BoostingSettings(max_depth=1, tree_count=3, min_leaf_rows=2)
SHORT_SEARCH = Search(
    SEARCH_SPACE | {"tree_count": ParamRange(2, 4), "max_depth": ParamRange(1, 3)},
    trials=3,
    random_trials=2,
)


def test_feature_selection_prunes_unused_history_tables_and_columns(spark, tiny_dir):
    applications_df = read_table(spark, tiny_dir, "applications").select("sk_id_curr")
    features = get_required_history_features(
        ["ext_source_2", "ratio_total_credit_income", POS_CASH_FEATURE]
    )
    df = with_history_features(applications_df, tiny_dir, "wide", features=features)
    scanned_tables = {
        path.rpartition("/")[2].removesuffix(".parquet") for path in df.inputFiles()
    }
    assert scanned_tables == {
        "applications",
        "previous_application",
        "bureau",
        "pos_cash_balance",
    }
    assert len(df.columns) == 4 and "sk_dpd" not in get_physical_plan(df)
    assert_same_rows(
        df, with_history_features(applications_df, tiny_dir, "wide").select(df.columns)
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return folds and all examples for a small dataset where only ``signal`` predicts the label."""
    noise_exprs = (f"hash(id, {i}) AS noise_{i}" for i in range(7))
    df = spark.range(600).selectExpr(
        "id", "int(id % 10 = 0) AS y", "id % 10 + hash(id) % 3 AS signal", *noise_exprs
    )
    preprocessor = Preprocessor(
        Pipeline(stages=[InputAssembler(skipCols=["id", "y"])]), "id", "y", seed=1
    )
    return prepare_folds(df, preprocessor), preprocessor.examples(df)


@pytest.mark.parametrize(("values_per_core", "is_cached"), [(10**8, True), (1, False)])
def test_estimators_share_cached_vectors_only_within_cache_budget(
    planted, monkeypatch, values_per_core, is_cached
):
    class SpyPipeline(Pipeline):
        def _fit(self, dataset):
            cached_flags.append(dataset.storageLevel.useMemory)
            return super()._fit(dataset)

    cached_flags, (folds, _), classifier = (
        [],
        planted,
        build_gbt_classifier(STUMP_SETTINGS, seed=1),
    )
    monkeypatch.setattr(
        "riskloom.ml.validation.CACHED_VALUES_PER_CORE", values_per_core
    )
    (scores,) = cross_validate_all([(folds, [SpyPipeline(stages=[classifier])] * 2)])
    assert cached_flags == [is_cached] * 6
    assert not any(fold.training.storageLevel.useMemory for fold in folds)
    assert scores == [cross_validate(folds, classifier)] * 2
