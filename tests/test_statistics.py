"""Check profiling, hypothesis tests, intervals and metrics against known and brute-force values."""

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest
from riskloom.operators import association, evaluation, profiling
from riskloom.operators.histograms import histogram
from riskloom.plans import associations_sql, profiles
from riskloom.plans.evaluation import loan_profit
from riskloom.sources.tables import create_small_df
from tests.support import run_sql, to_pandas


def make_df_from_counts(spark, contingency_table):
    rows = [
        (a, b)
        for a, counts in enumerate(contingency_table)
        for b, n in enumerate(counts)
        for _ in range(n)
    ]
    return create_small_df(spark, rows, "a int, b int")


@pytest.fixture(scope="module")
def applications(rough_dir):
    return to_pandas(
        run_sql(associations_sql.APPLICATIONS_WITHOUT_PLACEHOLDER, rough_dir)
    )


@pytest.fixture
def four_loans(spark):
    rows = [
        (y, p, 1000.0, "Cash loans")
        for y, p in [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)]
    ]
    schema = "target int, risk double, amt_credit double, name_contract_type string"
    return create_small_df(spark, rows, schema)


def test_entropy_includes_null_rows_in_denominator(spark):
    df = create_small_df(
        spark, zip(["a", "a", "b", None], "cccc"), "mixed string, flat string"
    )
    stats_by_column = {
        row[0]: row[1:] for row in profiling.category_entropy(df, df.columns).collect()
    }
    assert stats_by_column == {
        "mixed": pytest.approx((2, math.log(2), 1)),
        "flat": (1, 0, 0),
    }


def test_profiles_list_columns_of_empty_table(spark):
    df = create_small_df(spark, [], "a int, b string")
    assert profiling.missing_report(df).collect() == [
        ("a", 0, None, 1),
        ("b", 0, None, 2),
    ]
    assert profiling.missing_report(df, only_gaps=True).isEmpty()
    assert sorted(profiling.column_profile(df).collect())[0] == (
        "a",
        "int",
        0,
        0,
        0,
        None,
        None,
    )
    assert profiling.approximate_profile(df).first() == ("a", 0, 0, None, None, None)
    assert histogram(df, ["a"], 5).isEmpty()


def test_distinct_count_preserves_bigint_precision(spark):
    df = create_small_df(spark, [(2**60,), (2**60 + 1,)], "id bigint")
    assert profiling.column_profile(df).first().distinct_count == 2


def test_discrete_columns_require_low_cardinality_and_small_range(spark):
    df = spark.range(500).selectExpr(
        "id % 30 AS thirty",
        "id % 31 AS one_more",
        "id % 2 * 31 AS wide",
        "id / 500 AS fine",
    )
    assert profiling.find_discrete_columns(df, df.columns) == ["thirty"]


def test_histogram_includes_upper_edge_and_pads_constant_column_range(spark):
    df = create_small_df(spark, [(0, 7), (1, 7), (4, None)], "x int, flat int")
    bins = (
        to_pandas(histogram(df, df.columns, 4))
        .sort_values("bin_index")
        .groupby("column_name")
    )
    assert bins.get_group("x").row_count.tolist() == [1, 1, 0, 1]
    assert bins.get_group("flat").bin_lower.tolist() == [6.5, 6.75, 7, 7.25]
    assert bins.get_group("flat").density.tolist() == [0, 0, 4, 0]


def test_approximate_profiles_stay_within_error_bounds(spark, large_dir):
    report_pdf = to_pandas(profiles.approx_column_profile(spark, large_dir))
    for table_name, profile_pdf in report_pdf.groupby("table_name"):
        table_pdf = to_pandas(run_sql(f"FROM {table_name}", large_dir))
        assert sorted(profile_pdf.column_name) == sorted(table_pdf.columns)
        for row in profile_pdf.itertuples():
            values = table_pdf[row.column_name].dropna()
            assert row.non_null_count == len(values)
            assert abs(row.distinct_estimate - values.nunique()) <= max(
                0.05 * values.nunique(), 2
            )
            for name, quantile in profiling.PERCENTILES.items():
                estimate = getattr(row, name)
                tolerance = 0.001 * len(values) + 1
                if values.dtype == object:
                    assert math.isnan(estimate)
                else:
                    min_rank = (values < estimate).sum() + 1
                    max_rank = (values <= estimate).sum()
                    assert (
                        min_rank <= max_rank
                        and min_rank - tolerance
                        <= quantile * len(values)
                        <= max_rank + tolerance
                    )


def test_cramers_v_is_null_unless_significant(spark):
    strong = association.chi_square(
        make_df_from_counts(spark, [[20, 5], [5, 20]]), [("a", "b")]
    ).first()
    assert (strong.chi_square, strong.cramers_v) == pytest.approx((18, 0.6))
    weak = association.chi_square(
        make_df_from_counts(spark, [[3, 2], [2, 3]]), [("a", "b")]
    ).first()
    assert (weak.chi_square, weak.p_value) == pytest.approx((0.4, 0.527089))
    assert weak.cramers_v is None


def test_chi_square_with_empty_cells_matches_mllib(spark):
    df = make_df_from_counts(spark, [[9, 0, 4], [0, 7, 5], [3, 1, 0], [2, 2, 2]])
    vectors = [(Vectors.dense([a]), float(b)) for a, b in df.collect()]
    expected = ChiSquareTest.test(
        spark.createDataFrame(vectors), "_1", "_2", flatten=True
    ).first()
    actual = association.chi_square(df, [("a", "b")]).first()
    assert actual.degrees_of_freedom == expected.degreesOfFreedom
    assert (actual.chi_square, actual.p_value) == pytest.approx(
        (expected.statistic, expected.pValue)
    )


def test_roc_auc_counts_ties_as_half(four_loans):
    assert evaluation.roc_auc(four_loans, ["risk"], "target").first() == (
        "risk",
        2,
        2,
        0.875,
    )
    single_class_auc_df = evaluation.roc_auc(
        four_loans.where("target = 0"), ["risk"], "target"
    )
    assert single_class_auc_df.first() == ("risk", 0, 2, None)


def test_profit_curve_reports_approved_and_rejected_gain(four_loans):
    curve_pdf = to_pandas(
        evaluation.profit_curve(four_loans, "risk", loan_profit())
    ).set_index("step_no")
    assert curve_pdf.approved_gain[[20, 50]].tolist() == [120, -260]
    assert curve_pdf.rejected_gain[[20, 50]].tolist() == [-880, -500]
    assert curve_pdf.index[curve_pdf.is_best].tolist() == [10]


def test_profit_curve_classifies_scores_at_threshold_boundaries(spark):
    thresholds = np.arange(100) * 0.01
    adjacent_floats = [np.nextafter(thresholds, direction) for direction in (-1, 2)]
    risks = np.concatenate(
        [thresholds, *adjacent_floats, np.arange(101) / 100, [-1e300, 1e300]]
    )
    df = create_small_df(spark, zip(risks), "risk double").selectExpr(
        "risk", "1 AS gain"
    )
    curve_pdf = to_pandas(evaluation.profit_curve(df, "risk", df.gain)).sort_values(
        "step_no"
    )
    assert curve_pdf.approved_count.tolist() == [
        (risks <= threshold).sum() for threshold in thresholds
    ]
