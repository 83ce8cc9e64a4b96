"""Tests that joins return the same rows whether the lookup table is broadcast or shuffled."""

import pytest

from riskloom.operators.joins import SkewAwareLookup, align_features, semi_join
from riskloom.plans.feature_tables import with_history_features
from riskloom.sources.tables import read_table, create_small_df
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed_rows(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 6 WHEN id % 10 = 1 THEN 7 WHEN id % 10 > 2 THEN id div 2 END"
    return spark.range(30_000).selectExpr("id div 6 AS payload", f"{key_expr} AS key")


@pytest.mark.parametrize("broadcast_values", [10, 15_000, 1_000_000])
def test_lookup_matches_plain_join_with_hot_and_null_keys(
    spark, skewed_rows, broadcast_values
):
    lookup_df = spark.range(0, 20_000, 2).selectExpr(
        "id AS key", "id * 10 AS looked_up"
    )
    lookup = SkewAwareLookup(lookup_df, "key", broadcast_values)
    assert lookup.is_small == (broadcast_values >= 20_000)
    assert lookup.keep_matching(skewed_rows).columns == skewed_rows.columns
    assert_same_rows(
        lookup.keep_matching(skewed_rows),
        skewed_rows.join(lookup_df, "key", "left_semi"),
    )
    assert_same_rows(
        lookup.extend(skewed_rows), skewed_rows.join(lookup_df, "key", "left")
    )
    assert lookup.extend(skewed_rows.limit(0)).count() == 0


def test_single_key_semi_join_uses_predicate_pushdown(spark, tiny_dir):
    payments_df = read_table(spark, tiny_dir, "installments_payments")
    applicant_df = create_small_df(
        spark, [(payments_df.first().sk_id_curr,)], "sk_id_curr bigint"
    )
    matched_df = semi_join(payments_df, applicant_df, "sk_id_curr")
    assert "EqualTo(sk_id_curr" in get_physical_plan(matched_df)
    assert_same_rows(matched_df, payments_df.join(applicant_df, "sk_id_curr"))


def test_feature_tables_are_aligned_by_key(spark):
    left_df = create_small_df(spark, [(1, 10), (2, 20)], "key int, a int")
    right_df = create_small_df(spark, [(3, 7), (2, 5)], "key int, b int")
    aligned_df = align_features([left_df, right_df], "key")
    assert sorted(aligned_df.collect()) == [(1, 10, 0), (2, 20, 5), (3, 0, 7)]
    with pytest.raises(ValueError, match="repeat: a"):
        align_features([left_df, left_df], "key")


def test_batch_features_match_full_table_features(spark, tiny_dir):
    applications_df = read_table(spark, tiny_dir, "applications").select(
        "sk_id_curr", "target"
    )
    expected_df = with_history_features(applications_df, tiny_dir).filter("target = 1")
    assert_same_rows(
        with_history_features(
            applications_df.filter("target = 1"), tiny_dir, is_batch=True
        ),
        expected_df,
    )
