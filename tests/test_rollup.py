"""Tests for cleaning, rollup aggregations and feature recipes on small, hand-checkable inputs."""

import pytest

from riskloom.operators import cleaning
from riskloom.operators.categories import (
    learn_vocabulary,
    one_hot_encode,
    read_vocabulary,
    build_vocabulary_table,
)
from riskloom.operators.columns import column_names, drop_columns
from riskloom.operators.joins import left_join_features
from riskloom.operators.rollup import (
    build_aggregates,
    aggregate_by_keys,
    get_latest_per_key,
)
from riskloom.plans import history, recipes
from riskloom.sources.schemas import APPLICANT_ID, INSTALLMENTS_PAYMENTS
from riskloom.sources.tables import read_table, create_small_df
from tests.support import get_physical_plan, make_table_df

FEATURE_COUNTS = {
    "CARD": (212, 40, 1),
    "PREVIOUS": (61, 52, 10),
    "BUREAU": (84, 46, 11),
    "INSTALLMENT": (35, 27, 10),
    "POS": (39, 22, 2),
}


@pytest.fixture
def payments(spark):
    rows = [
        (10, 1, 1, 1, -400, -405, 100, 100),
        (10, 1, 1, 2, -200, -92, 100, 60),
        (10, 1, 1, 3, -30, None, 100, None),
        (11, 1, 1, 1, -80, -91, 50, 50),
        (20, 2, 1, 1, -362, -365, 70, 70),
    ]
    return create_small_df(spark, rows, INSTALLMENTS_PAYMENTS.toDDL())


def collect_by_applicant(df):
    return {row[0]: row[1:] for row in df.collect()}


def test_selects_columns_by_type_and_name(spark):
    df = create_small_df(
        spark, [], "sk_id bigint, amt_a double, amt_note string, cnt_a int"
    )
    assert column_names(df, "numeric", skip_prefix="sk_") == ["amt_a", "cnt_a"]
    assert column_names(df, prefix="amt_") == ["amt_a", "amt_note"]
    assert column_names(df, "integer", containing="_a") == ["cnt_a"]
    with pytest.raises(ValueError, match="unknown columns: amt_b"):
        drop_columns(df, ["amt_a", "amt_b"])


def test_cleaning_preserves_boundary_values_and_all_rows(spark):
    df = create_small_df(
        spark, [(-15_001, "a"), (15_000, "A"), (None, None)], "days int, kind string"
    )
    bounded_df = cleaning.nullify_outliers(df, {"days": (-15_000, 15_000)})
    cleaned_df = cleaning.collapse_categories(bounded_df, "kind", ["a"])
    assert cleaned_df.collect() == [(None, "a"), (15_000, "OTHER"), (None, "OTHER")]
    assert cleaned_df.dtypes == df.dtypes


def test_month_window_boundaries(spark):
    rows = [(1, month, 1) for month in (-13, -12, -3, -2, -1, 0, None)]
    df = create_small_df(spark, rows, "key int, months_balance int, x int")
    sums = aggregate_by_keys(
        df, ["key"], build_aggregates({"x": ["sum"]}, recipes.MONTH_WINDOWS)
    ).first()
    assert (sums.x_ever_sum, sums.x_last_year_sum, sums.x_last_3_months_sum) == (
        7,
        4,
        3,
    )


def test_all_null_group_returns_zero_only_for_sums_and_counts(spark):
    df = create_small_df(spark, [(1, None)], "key int, x double")
    spec = {"x": ["sum", "count", "nunique", "mean", "min", "max", "std"]}
    assert (
        aggregate_by_keys(df, ["key"], build_aggregates(spec)).first()[1:]
        == (0, 0, 0) + (None,) * 4
    )
    with pytest.raises(ValueError, match="unknown function"):
        build_aggregates({"x": ["median"]})


def test_latest_per_key_keeps_nulls_and_breaks_ties_by_max_value(spark):
    rows = [
        (1, -2, "a"),
        (1, -1, None),
        (2, -1, "B"),
        (2, -1, "a"),
        (2, None, "z"),
        (3, None, "c"),
    ]
    df = create_small_df(spark, rows, "key int, month int, status string")
    latest = collect_by_applicant(get_latest_per_key(df, ["key"], "status", by="month"))
    assert latest == {1: (-1, None), 2: (-1, "a"), 3: (None, "c")}


def test_repayment_features_match_worked_example(spark, payments):
    applicants_df = create_small_df(
        spark, [(1, None), (2, 5), (3, None)], f"{APPLICANT_ID} long, own int"
    )
    features_df = recipes.INSTALLMENT_FINAL(payments)
    actual = collect_by_applicant(
        left_join_features(applicants_df, [features_df], APPLICANT_ID)
    )
    expected = (None, -46, -92, 11, -54, 5.5, 2, -30, 222.031529, 205 / 3, 260 / 3)
    assert actual[1] == pytest.approx(expected)
    assert actual[2] == (5, 3, 3, 3, 3, 0, 1, -365, 0, 70, 70)
    assert actual[3] == (None,) + (0,) * 10


def test_lateness_bands_ignore_payment_recency(payments):
    assert collect_by_applicant(recipes.INSTALLMENT_LATENESS_BANDS(payments)) == {
        1: (-54, 8),
        2: (0, 3),
    }


def test_bureau_features_aggregate_active_and_closed_loans_separately(spark):
    loans = [("Active", 1000), ("Active", 2e8), ("Closed", 500), ("active", 7)]
    rows = [
        {APPLICANT_ID: 1, "credit_active": status, "amt_credit_sum": amount}
        for status, amount in loans
    ]
    bureau_df = make_table_df(spark, "bureau", rows)
    sum_columns = [
        "bureau_active_amt_credit_sum_sum",
        "bureau_closed_amt_credit_sum_sum",
    ]
    assert recipes.BUREAU_WIDE(bureau_df).select(sum_columns).first() == (1000, 500)
    assert recipes.BUREAU_WIDE_ANY_STATUS(bureau_df).select(sum_columns).first() == (
        1507,
        1507,
    )


def test_null_loan_term_is_ignored_in_wide_mean_and_zero_filled_in_final_mean(spark):
    rows = [
        {APPLICANT_ID: 1, "sk_id_prev": i, "cnt_instalment": term}
        for i, term in enumerate([12, None])
    ]
    loans_df = make_table_df(spark, "pos_cash_balance", rows)
    assert recipes.POS_WIDE(loans_df).first().pos_cash_cnt_instalment_max_mean == 12
    assert recipes.POS_FINAL(loans_df).first().pos_cash_cnt_instalment_max_mean == 6


def test_stored_vocabulary_keeps_one_hot_schema_stable_on_new_data(spark):
    train_df = create_small_df(
        spark, [("Shop: promo",), ("Cash",), (None,)], "kind string"
    )
    vocabulary = read_vocabulary(
        build_vocabulary_table(spark, learn_vocabulary(train_df, ["kind"]))
    )
    encoded_df = one_hot_encode(
        create_small_df(spark, [("Cash",), ("new",), (None,)], "kind string"),
        vocabulary,
    )
    assert encoded_df.dtypes == [
        ("kind_cash", "tinyint"),
        ("kind_shop_promo", "tinyint"),
    ]
    assert encoded_df.collect() == [(1, 0), (0, 0), (0, 0)]


@pytest.mark.parametrize("table", FEATURE_COUNTS)
def test_recipes_scan_once_and_partially_aggregate_before_shuffle(
    spark, tiny_dir, table
):
    for variant, expected_count in zip(
        ("WIDE", "EXPLORATORY", "FINAL"), FEATURE_COUNTS[table]
    ):
        recipe = getattr(recipes, f"{table}_{variant}")
        features_df = recipe(read_table(spark, tiny_dir, recipe.table))
        assert features_df.columns == [APPLICANT_ID, *recipe.feature_names]
        assert len(set(recipe.feature_names)) == expected_count
        plan = get_physical_plan(features_df)
        assert plan.count("FileScan") == 1
        assert not any(operator in plan for operator in ("Python", "Window", "Join"))
        assert "partial_" in plan.rsplit("Exchange", 1)[1]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    scan = get_physical_plan(history.bureau_features_final(spark, tiny_dir)).split(
        "FileScan"
    )[1]
    assert "EqualTo(credit_active,Active)" in scan
    assert "credit_type" not in scan and "amt_annuity" not in scan
