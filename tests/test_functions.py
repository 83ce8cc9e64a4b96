"""Tests for formulas, column naming, SQL literals and number parsing."""

import math
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions import formulas, naming, parsing
from riskloom.functions.sql import literal, quote


def parse_texts(spark, parser, texts):
    df = spark.createDataFrame(zip(texts), "text string")
    return [row[0] for row in df.select(parser(F.col("text"))).collect()]


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    values = [
        "it's \\ \\u0041 ${spark.app.name} \n\x00 😀",
        0.1,
        -1e-300,
        math.inf,
        -(2**63),
        None,
    ]
    values += [True, [1.5, 2.5], {"a": [1]}]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).toDF("a.`b` c").selectExpr(quote("a.`b` c")).first()[0] == 0


def test_formulas_use_doubles_and_propagate_nulls(spark):
    rows = [(100, 100, 0.0), (None, 1, -0.0001)]
    result_df = spark.createDataFrame(rows, "a tinyint, b tinyint, c double").select(
        formulas.row_sum("a", "b"),
        formulas.row_product("a", "b"),
        formulas.row_mean("a", "b"),
        formulas.safe_divide("b", "c"),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (200, 10_000, 100, 1e6),
        (None,) * 4,
    ]


def test_days_to_years_avoids_negative_zero(spark):
    years = (
        spark.range(1)
        .select(*(formulas.days_to_years(F.lit(d)) for d in (0, -730)))
        .first()
    )
    assert (str(years[0]), years[1]) == ("0.0", 2.0)


def test_numbers_are_parsed_strictly(spark):
    integer_cases = {
        "+7": 7,
        "007": 7,
        "2147483648": None,
        " 7": None,
        "7\n": None,
        "7.0": None,
    }
    parse_int = partial(parsing.parse_integer, dtype="int")
    assert parse_texts(spark, parse_int, integer_cases) == [*integer_cases.values()]
    double_cases = {
        "-1.5e2": -150.0,
        "3": 3.0,
        "1e999": None,
        ".5": None,
        "NaN": None,
        "1d": None,
    }
    assert parse_texts(spark, parsing.parse_double, double_cases) == [
        *double_cases.values()
    ]
    typed_cases = {
        " -12.50 ": -12.5,
        "9" * 15: 1e15 - 1,
        "9" * 16: None,
        "1e3": None,
        "1,5": None,
    }
    typed_cases |= {"\t1": None, "１２": None, "": None, "5.": None}
    assert parse_texts(spark, parsing.parse_typed_number, typed_cases) == [
        *typed_cases.values()
    ]


def test_generated_column_names():
    assert naming.level_name("Shop home: promo") == "shop_home_promo"
    assert naming.build_product_name(["a", "a", "b"]) == "a_pow2_b"
    assert naming.build_indicator_names("c", ["XNA", "b", "xna"]) == [
        "c_xna_0",
        "c_b",
        "c_xna_2",
    ]
    with pytest.raises(ValueError, match="repeat: a"):
        naming.require_unique_names(["a", "b", "a"])


@given(st.lists(st.text("aA_ 012", max_size=3), unique=True))
def test_indicator_names_never_collide(levels):
    assert len(set(naming.build_indicator_names("c", levels))) == len(levels)
