"""Tests for Kendall rank correlations against a brute-force pairwise computation."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.operators import kendall
from riskloom.operators.rank_sums import column_rank_sums
from riskloom.plans import associations, associations_sql, feature_tables_sql
from riskloom.plans.roles import HOUSING, NUMERIC
from riskloom.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    lookup_pair_values,
    brute_force_taus,
    run_sql,
    to_pandas,
)


@pytest.fixture(scope="module")
def awkward():
    rng, size = np.random.default_rng(3), 2_000
    base = rng.normal(size=size)
    return pd.DataFrame(
        {
            "base": base,
            "noisy": np.round(base + rng.normal(size=size), 1),
            "reversed": -np.exp(base),
            "sparse": np.where(
                rng.random(size) < 0.9, rng.choice([0.0, -0.0], size), base
            ),
            "gappy": base**3 + rng.normal(size=size) + rng.choice([0, np.nan], size),
            "top_only": np.where(base > 2.5, rng.normal(size=size), np.nan),
            "label": (base + rng.normal(size=size) > 1.5).astype(float),
            "constant": 2.0,
            "empty": np.nan,
        }
    )


def to_spark_df(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf.reset_index(names="key")))


def assert_pair_values_close(result, pdf, column="tau", tolerance=1e-12):
    not_null = pdf.notna().astype(int)
    assert len(result) == pdf.shape[1] * (pdf.shape[1] - 1) // 2
    assert (result.column_a < result.column_b).all()
    assert (result.row_count == lookup_pair_values(not_null.T @ not_null, result)).all()
    expected = lookup_pair_values(brute_force_taus(pdf), result)
    np.testing.assert_allclose(result[column], expected, rtol=0, atol=tolerance)


def test_kendall_matrix_on_known_example_and_empty_input(spark):
    df = create_small_df(spark, [(1, 1), (2, 1), (2, 2), (3, 3)], "y int, x int")
    assert kendall.kendall_matrix(df, df.columns).collect() == [("x", "y", 4, 0.8)]
    assert kendall.kendall_matrix(df.limit(0), df.columns).collect() == [
        ("x", "y", 0, None)
    ]


@pytest.mark.parametrize(
    ("stripe_rows", "band_cells"), [(50_000, 10**6), (90, 10**6), (90, 70)]
)
def test_tau_is_exact_for_any_stripe_and_band_size(
    spark, awkward, stripe_rows, band_cells
):
    pairs = list(combinations(sorted(awkward.columns), 2))
    result = kendall.kendall_pairs(
        to_spark_df(spark, awkward), pairs, stripe_rows, band_cells
    )
    assert_pair_values_close(to_pandas(result), awkward)


@pytest.mark.parametrize(
    ("tolerance", "stripes"), [(0.03, 128), (0.2, 16), (0.001, 16)]
)
def test_estimates_are_within_tolerance_for_any_grid_size(
    spark, awkward, tolerance, stripes
):
    df = to_spark_df(spark, awkward)
    result = kendall.approximate_kendall_matrix(
        df, awkward.columns, "key", tolerance, stripes
    )
    assert_pair_values_close(to_pandas(result), awkward, "tau_estimate", tolerance)


def test_estimates_are_independent_of_partitioning(spark, awkward):
    df = to_spark_df(spark, awkward)
    results = (
        kendall.approximate_kendall_matrix(
            input_df, ["base", "noisy", "gappy"], "key", 0.5, 16
        )
        for input_df in (df, df.repartition(3))
    )
    assert_same_rows(*results, tolerance=0)


@pytest.mark.usefixtures("many_partitions")
def test_rank_sum_tau_with_binary_label_matches_brute_force(spark, awkward):
    result = to_pandas(
        column_rank_sums(to_spark_df(spark, awkward), list(awkward), "label")
    )
    expected = brute_force_taus(awkward).label[result.column_name]
    np.testing.assert_allclose(result.tau, expected, atol=1e-12)


def test_application_matrices_match_brute_force(spark, rough_dir):
    applications_pdf = to_pandas(
        run_sql(associations_sql.APPLICATIONS_WITHOUT_PLACEHOLDER, rough_dir)
    )
    exact = to_pandas(associations.application_kendall_matrix(spark, rough_dir))
    columns = [*NUMERIC, "cnt_fam_members", "obs_30_cnt_social_circle", "target"]
    assert_pair_values_close(exact, applications_pdf[columns])
    estimated = to_pandas(associations.approx_kendall_matrix(spark, rough_dir))
    assert_pair_values_close(
        estimated, applications_pdf[[*NUMERIC, *HOUSING]], "tau_estimate", 0.03
    )


def test_correlated_feature_pairs_have_high_or_undefined_tau(spark, rough_dir):
    features_pdf = to_pandas(run_sql(feature_tables_sql.FEATURE_TABLE_FINAL, rough_dir))
    taus = brute_force_taus(
        features_pdf.drop(columns=["sk_id_curr", "target"]).astype("float32")
    )
    expected = {
        (a, b) for a, b in combinations(sorted(taus), 2) if not abs(taus.at[a, b]) < 0.5
    }
    actual = to_pandas(associations.correlated_feature_pairs(spark, rough_dir))
    assert sorted(zip(actual.column_a, actual.column_b)) == sorted(expected)
    np.testing.assert_allclose(actual.tau, lookup_pair_values(taus, actual), atol=1e-6)
    assert (actual.finding == np.where(actual.tau.isna(), "undefined", "high")).all()
