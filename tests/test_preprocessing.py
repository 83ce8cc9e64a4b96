"""Tests for preprocessing stages: worked examples, high cardinality, leakage and persistence."""

import re

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from riskloom.ml.encoders import OrdinalEncoder, TargetEncoder
from riskloom.ml.examples import MISSING_INPUT_SENTINEL, InputAssembler
from riskloom.ml.imputers import ModeImputer, NumericImputer
from riskloom.ml.numeric import PolynomialProducts, PrincipalComponents, Standardizer
from riskloom.ml.stage import load_model, save_model
from riskloom.plans import cleaning_sql, preprocessing, preprocessing_sql
from riskloom.plans.roles import CATEGORY, HOUSING
from riskloom.sources.tables import create_small_df
from tests.support import assert_same_rows, get_physical_plan, run_sql, to_pandas

KEYS = ["source_table", "sk_id_curr"]
ENCODERS = [(OrdinalEncoder, {}), (TargetEncoder, {"labelCol": "y", "foldCol": "fold"})]


def fit_transform_values(estimator, train_df, test_df=None):
    return [
        row.x
        for row in estimator.fit(train_df).transform(test_df or train_df).collect()
    ]


@pytest.fixture(scope="module")
def housing_by_numpy(rough_dir):
    """Return reference PCA loadings, explained variance ratios and scores computed with NumPy."""
    scaled = to_pandas(
        run_sql(preprocessing_sql.STANDARDISED_HOUSING, rough_dir)
    ).set_index(KEYS)
    eigenvalues, eigenvectors = np.linalg.eigh(scaled.loc["applications"].cov())
    variance_ratios = eigenvalues[::-1] / eigenvalues.sum()
    eigenvectors = eigenvectors[:, ::-1]
    n_components = 1 + np.argmax(variance_ratios.cumsum() > 0.9)
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(len(HOUSING))]
    )
    loadings = pd.DataFrame(
        eigenvectors[:, :n_components], HOUSING, range(1, n_components + 1)
    )
    return loadings, variance_ratios[:n_components], (scaled @ loadings).sort_index()


@pytest.mark.parametrize(
    ("strategy", "fill"), [("median", 2.5), ("approximate_median", 2), ("mean", 4)]
)
def test_numeric_imputer_strategies(spark, strategy, fill):
    df = create_small_df(spark, zip([1, 2, 3, 10, None]), "x int")
    assert (
        fit_transform_values(NumericImputer(inputCols=["x"], strategy=strategy), df)[-1]
        == fill
    )


def test_mode_imputer_breaks_ties_by_sort_order(spark):
    df = create_small_df(spark, zip(["a", "B", None, None, "a", "B", None]), "x string")
    assert fit_transform_values(ModeImputer(inputCols=["x"]), df)[-1] == "B"


def test_standardizer_uses_population_stddev(spark):
    scaler = Standardizer(inputCols=["x"])
    assert fit_transform_values(
        scaler, create_small_df(spark, zip([2, 4]), "x int")
    ) == [-1, 1]
    assert fit_transform_values(
        scaler, create_small_df(spark, zip([0.1] * 3), "x double")
    ) == [0, 0, 0]


def test_pca_centres_scores_and_omits_zero_variance_components(spark):
    df = create_small_df(
        spark, [(10, 20, 5), (13, 24, 5), (16, 28, 5)], "a int, b int, flat int"
    )
    scores_df = PrincipalComponents(inputCols=df.columns).fit(df).transform(df)
    assert scores_df.columns == ["pca_1"]
    assert [row.pca_1 for row in scores_df.collect()] == pytest.approx([-5, 0, 5])
    assert PrincipalComponents(inputCols=["flat"]).fit(df).transform(df).columns == [
        "a",
        "b",
    ]


def test_polynomial_products_include_all_terms_up_to_degree(spark):
    df = create_small_df(spark, [(2, 3)], "a int, b int")
    assert PolynomialProducts(inputCols=df.columns, degree=3).transform(
        df
    ).first().asDict() == {
        **{"a": 2, "b": 3, "a_pow2": 4, "a_b": 6, "b_pow2": 9},
        **{"a_pow3": 8, "a_pow2_b": 12, "a_b_pow2": 18, "b_pow3": 27},
    }


def test_assembler_selects_feature_columns_and_outputs_finite_values(spark):
    rows = [(1, 0, "text", None, 1e300, float("nan"))]
    df = create_small_df(
        spark, rows, "key int, _fold int, t string, a double, b double, c double"
    )
    assembler = InputAssembler(skipCols=["key"]).fit(df)
    assert assembler["inputCols"] == ["a", "b", "c"]
    vector = assembler.transform(df).first().features
    assert list(vector) == pytest.approx(
        [MISSING_INPUT_SENTINEL, 1e38, MISSING_INPUT_SENTINEL]
    )


def test_target_encoder_matches_worked_example(spark):
    train_df = create_small_df(
        spark, zip("aaabbb", [1, 1, 0, 0, 0, 0]), "x string, y int"
    )
    test_df = create_small_df(
        spark, zip(["a", "b", "new", None], range(4)), "x string, y int"
    )
    encoded = fit_transform_values(
        TargetEncoder(inputCols=["x"], labelCol="y", keyCol="y"), train_df, test_df
    )
    assert encoded == pytest.approx([7 / 12, 0, 1 / 3, 1 / 3])


@pytest.mark.parametrize(("encoder", "options"), ENCODERS)
def test_join_fallback_matches_in_memory_encoding(spark, tmp_path, encoder, options):
    skewed_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 > 0 THEN string(id * 7 % 1300 div 4) END"
    df = spark.range(1_200).selectExpr(
        "id",
        f"{skewed_expr} AS many",
        "if(id % 2 = 0, repeat('long', 3000), 'short') AS pasted",
        "if(id % 4 = 0, NULL, 'yes') AS few",
        "int(id % 7 < 2) AS y",
        "int(id % 5) AS fold",
    )
    train_df = df.where("id < 150")
    options = options | {"inputCols": ["many", "pasted", "few"], "keyCol": "id"}
    save_model(encoder(**options, maxHeldLevels=6).fit(train_df), str(tmp_path))
    fallback_model = load_model(spark, str(tmp_path))
    assert fallback_model["joinedCols"] == ["many", "pasted"]

    truncated_df = df.withColumn("pasted", df.pasted.substr(1, 4))
    expected_df = (
        encoder(**options).fit(truncated_df.where("id < 150")).transform(truncated_df)
    )
    assert "Join" not in get_physical_plan(expected_df)
    assert_same_rows(fallback_model.transform(df), expected_df)


@pytest.mark.parametrize(("encoder", "options"), ENCODERS)
def test_encoder_fit_avoids_sorting_full_vocabulary_in_one_task(
    spark, monkeypatch, encoder, options
):
    train_df = spark.range(500).selectExpr(
        "id", "string(id) AS x", "int(id % 2) AS y", "0 AS fold"
    )
    original_collect = type(train_df).collect
    plans = []

    def record_and_collect(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(train_df), "collect", record_and_collect)
    encoder(inputCols=["x"], keyCol="id", **options).fit(train_df)
    assert re.search("WindowGroupLimit.*Partial", plans[-1])


def test_cross_fitted_encoding_uses_only_out_of_fold_rows(spark, rough_dir):
    encoded = to_pandas(preprocessing.target_encode_crossfit(spark, rough_dir))
    encoded = encoded.set_index("sk_id_curr")
    raw = to_pandas(run_sql("FROM applications", rough_dir)).set_index("sk_id_curr")
    raw = raw.loc[encoded.index]
    for fold in range(5):
        in_fold = raw[encoded.fold == fold]
        out_of_fold = raw[encoded.fold != fold]
        mean = out_of_fold.target.mean()
        variance = out_of_fold.target.var(ddof=0)
        for column in CATEGORY:
            by_level = out_of_fold.target.groupby(out_of_fold[column].fillna("<null>"))
            weight = (
                by_level.size()
                * variance
                / (by_level.size() * variance + by_level.var(ddof=0))
            )
            encodings = weight * by_level.mean() + (1 - weight) * mean
            expected = in_fold[column].fillna("<null>").map(encodings).fillna(mean)
            np.testing.assert_allclose(
                encoded.loc[in_fold.index, column], expected, atol=1e-12
            )


def test_approximate_median_fill_values_are_saved(spark, rough_dir, tmp_path):
    report = preprocessing.approx_median_fit(spark, rough_dir, str(tmp_path)).collect()
    query = cleaning_sql.APPLICATIONS_IN_YEARS.format(table="applications")
    pdf = to_pandas(run_sql(query, rough_dir))
    saved_fill_values = load_model(spark, str(tmp_path / "fitted"))["fillValues"]
    assert len(report) == 68 and saved_fill_values == {
        row.column_name: row.fill_value for row in report
    }
    for name, count, missing_count, fill_value in report:
        values = pdf[name].dropna()
        assert (count, missing_count, fill_value is None) == (
            len(values),
            len(pdf) - count,
            values.empty,
        )
        if count:
            assert (
                max((values < fill_value).sum(), (values > fill_value).sum())
                <= 0.501 * count + 1
            )


def test_housing_loadings_match_numpy(spark, rough_dir, housing_by_numpy):
    loadings, variance_ratios, _ = housing_by_numpy
    actual = to_pandas(preprocessing.housing_components(spark, rough_dir))
    matrix = actual.pivot(index="column_name", columns="component", values="loading")
    np.testing.assert_allclose(matrix.loc[list(HOUSING)], loadings, atol=1e-8)
    np.testing.assert_allclose(
        actual.groupby("component").explained_ratio.mean(), variance_ratios
    )


def test_housing_scores_match_numpy(spark, rough_dir, housing_by_numpy):
    actual = to_pandas(preprocessing.housing_component_scores(spark, rough_dir))
    scores = actual.pivot(index=KEYS, columns="component", values="score")
    np.testing.assert_allclose(scores, housing_by_numpy[2], atol=1e-7)


def test_model_inputs_match_sql_and_numpy(spark, rough_dir, housing_by_numpy):
    inputs = preprocessing.model_input_table(spark, rough_dir).toArrow()
    is_component = pc.starts_with(inputs["feature"], "pca_housing_")
    expected = run_sql(preprocessing_sql.MODEL_INPUTS_WITHOUT_HOUSING, rough_dir)
    assert len(expected["feature"].unique()) == 115
    assert_same_rows(inputs.filter(pc.invert(is_component)), expected)

    actual = to_pandas(inputs.filter(is_component))
    scores = actual.pivot(index=KEYS, columns="feature", values="feature_value")
    expected_scores = housing_by_numpy[2].add_prefix("pca_housing_")
    np.testing.assert_allclose(
        scores, expected_scores[sorted(expected_scores)], atol=1e-7
    )
