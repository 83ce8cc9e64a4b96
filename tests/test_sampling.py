"""Tests that stratified splits and folds are exactly sized, deterministic and unbiased by ID."""

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.operators import sampling
from riskloom.plans import ingest
from tests.support import assert_same_rows, get_physical_plan, to_pandas


def make_labelled_df(spark, size):
    return spark.range(size).selectExpr(
        "id + 5000000000 AS id", "int(id % 12 = 1) AS label"
    )


@given(
    st.lists(st.integers(0, 10**12), min_size=1, max_size=4),
    st.sampled_from([0, 25, 29, 80]),
)
def test_quotas_sum_to_total_and_are_proportional(sizes, percent):
    quotas = sampling.allocate_quotas(dict(enumerate(sizes)), percent / 100)
    expected_total = sum(sizes) * percent // 100
    assert sum(quotas.values()) == expected_total
    for size, quota in zip(sizes, quotas.values()):
        assert quota <= size and quota - expected_total * size // max(
            sum(sizes), 1
        ) in (0, 1)


@pytest.mark.parametrize("size", [0, 1, 7, 30_011])
def test_split_and_sample_meet_quotas(spark, size):
    pdf = to_pandas(
        sampling.stratified_split(make_labelled_df(spark, size), "id", "label", seed=42)
    )
    train = pdf[pdf.split == "train"]
    sample = pdf[pdf.in_sample]
    assert (len(pdf), len(train), len(sample)) == (
        size,
        size * 4 // 5,
        size * 4 // 5 // 4,
    )
    assert (sample.split == "train").all()
    assert abs(train.label.sum() * size - pdf.label.sum() * len(train)) <= size / 2
    assert (
        abs(sample.label.sum() * len(train) - train.label.sum() * len(sample))
        <= len(train) / 2
    )


@pytest.mark.parametrize(("size", "folds"), [(4, 3), (14, 3), (20_003, 5)])
def test_fold_sizes_differ_by_at_most_one(spark, size, folds):
    pdf = to_pandas(
        sampling.stratified_folds(
            make_labelled_df(spark, size), "id", "label", 1, folds
        )
    )
    sizes = pd.crosstab(pdf.fold, pdf.label, margins=True).loc[range(folds)]
    assert (sizes.max() - sizes.min() <= 1).all()


def test_sampling_depends_only_on_seed_and_keys(spark):
    df = make_labelled_df(spark, 20_000)
    split_df = sampling.stratified_split(df, "id", "label", seed=1)
    assert "Exchange" not in get_physical_plan(split_df)
    assert_same_rows(
        sampling.stratified_split(df.repartition(3), "id", "label", seed=1), split_df
    )

    pdf = to_pandas(
        sampling.stratified_folds(split_df, "id", "label", seed=1)
    ).sort_values("id")
    reseeded_pdf = to_pandas(
        sampling.stratified_split(df, "id", "label", seed=2)
    ).sort_values("id")
    for series in (pdf.id, pdf.fold, reseeded_pdf.in_sample):
        assert abs(pdf.in_sample.astype(float).corr(series.astype(float))) < 0.03


def test_extra_counting_passes_produce_same_folds(spark, monkeypatch):
    df = make_labelled_df(spark, 60_000)
    expected_df = sampling.stratified_folds(df, "id", "label", seed=1, folds=5)
    monkeypatch.setattr(sampling, "SORTED_ROWS", 1)
    assert_same_rows(
        sampling.stratified_folds(df, "id", "label", seed=1, folds=5), expected_df
    )


def test_rejects_continuous_label(spark):
    df = spark.range(500).selectExpr("id", "id AS label")
    with pytest.raises(ValueError, match="classes"):
        sampling.stratified_split(df, "id", "label", seed=1)


def test_majority_class_breaks_ties_by_smallest_label():
    assert sampling.get_majority_class({1: 5, 0: 5}) == 0


def test_split_and_folds_cover_same_applications(spark, tiny_dir):
    split = to_pandas(ingest.stratified_split(spark, tiny_dir))
    folds = to_pandas(ingest.stratified_folds(spark, tiny_dir))
    assert split.sk_id_curr.is_unique and set(split.sk_id_curr) == set(folds.sk_id_curr)
    assert (split.split == "train").sum() == len(split) * 4 // 5
    assert set(folds.fold) == {0, 1, 2}
