"""Tests for sorting, running totals and medians, using pandas as the reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.operators.ordering import with_running_totals, sort_rows, top_k
from riskloom.operators.quantiles import approximate_medians, exact_medians
from riskloom.sources.tables import create_small_df
from tests.support import get_physical_plan, to_pandas


def test_nulls_sort_last_in_both_directions(spark):
    df = create_small_df(spark, [(1, None), (2, 5), (3, 9), (4, 9)], "id int, x int")
    assert [row.id for row in sort_rows(df, {"x": "asc", "id": "desc"}).collect()] == [
        2,
        4,
        3,
        1,
    ]
    assert top_k(df, {"x": "desc", "id": "asc"}, 2).collect() == [(1, 3, 9), (2, 4, 9)]


def test_top_k_avoids_global_sort(spark):
    df = spark.range(1_000).selectExpr("hash(id) AS x")
    assert "TakeOrderedAndProject" in get_physical_plan(top_k(df, {"x": "desc"}, 20))


@pytest.mark.usefixtures("many_partitions")
def test_running_totals_continue_across_range_partitions(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 10 < 8, 0, id % 7) AS g", "id", "id % 13 AS x"
    )
    totals = to_pandas(with_running_totals(df, ["g"], {"id": "desc"}, ["x"]))
    totals = totals.sort_values("id", ascending=False)
    assert len(totals) == 3_000
    assert (totals.running_x == totals.groupby("g").x.cumsum()).all()
    assert (totals.total_x == totals.groupby("g").x.transform("sum")).all()


@pytest.fixture(scope="module")
def awkward_columns():
    rng, size = np.random.default_rng(1), 40_000
    return pd.DataFrame(
        {
            "smooth": rng.lognormal(size=size),
            "mostly_zero": np.where(rng.random(size) < 0.6, 0, rng.normal(size=size)),
            "two_halves": np.repeat([1.0, 4.0], size // 2),
            "tie_then_spread": np.append(
                np.zeros(size // 2), 1 + rng.random(size // 2)
            ),
            "odd_count": np.append(rng.normal(size=size - 1), np.nan),
            "few": np.append([1, 2, 3, 4], np.full(size - 4, np.nan)),
            "empty": np.nan,
        }
    )


@pytest.mark.parametrize("bracket_values", [10, 1_000_000])
def test_medians_are_exact_for_any_bracket_size(spark, awkward_columns, bracket_values):
    df = spark.createDataFrame(pa.Table.from_pandas(awkward_columns))
    expected = awkward_columns.drop(columns="empty").median().to_dict() | {
        "empty": None
    }
    assert exact_medians(df, df.columns, bracket_values) == expected
    assert expected["few"] == expected["two_halves"] == 2.5


def test_approximate_medians_are_within_rank_tolerance(spark, awkward_columns):
    df = spark.createDataFrame(pa.Table.from_pandas(awkward_columns))
    for row in approximate_medians(df, df.columns).collect():
        values = awkward_columns[row.column_name].dropna()
        assert (row.value_count, row.missing_count) == (
            len(values),
            40_000 - len(values),
        )
        assert (row.median is None) == values.empty
        if row.median is not None:
            max_side_count = max(
                (values < row.median).sum(), (values > row.median).sum()
            )
            assert max_side_count <= 0.501 * len(values) + 1
