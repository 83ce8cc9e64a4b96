"""Downcast each column to the most compact storage type that preserves its values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import literal, quote
from riskloom.operators.columns import column_names
from riskloom.operators.reshape import melt_by_position
from riskloom.session import run_concurrently

CATEGORY = "category"
# A string column is categorical if its ratio of distinct values to rows is below this threshold.
MAX_CATEGORY_DISTINCT_RATIO = 0.2
# Maximum absolute error allowed when downcasting a double to a 32-bit float.
FLOAT_TOLERANCE = 0.0005

_INTEGER_TYPE_BITS = {"tinyint": 8, "smallint": 16, "int": 32}


def plan_types(
    df: DataFrame, category_share: float = MAX_CATEGORY_DISTINCT_RATIO
) -> dict[str, str]:
    """Infer each column's narrowest type from all rows; low-cardinality strings get ``category``."""
    numeric_types, string_types = run_concurrently(
        lambda: _infer_numeric_types(df),
        lambda: _infer_string_types(df, category_share),
    )
    return dict(df.dtypes) | numeric_types | string_types


def apply_type_plan(df: DataFrame, plan: Mapping[str, str]) -> DataFrame:
    """Cast each column to its type in ``plan``.

    Categorical columns stay strings, which Parquet dictionary-encodes, and are flagged in the
    column metadata.
    """

    def cast_column(name: str) -> Column:
        if plan[name] == CATEGORY:
            return F.expr(quote(name)).alias(name, metadata={CATEGORY: True})
        return F.expr(f"CAST({quote(name)} AS {plan[name]}) AS {quote(name)}")

    return df.select(*map(cast_column, df.columns))


def get_stored_type_plan(df: DataFrame) -> dict[str, str]:
    """Recover the type plan from the schema of a table that was written with it."""
    return {
        field.name: (
            CATEGORY if field.metadata.get(CATEGORY) else field.dataType.simpleString()
        )
        for field in df.schema
    }


def _infer_numeric_types(df: DataFrame) -> dict[str, str]:
    type_exprs = {
        name: _integer_type_expr(quote(name)) for name in column_names(df, "integer")
    }
    type_exprs |= {
        name: _float_type_expr(quote(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return (
        dict(zip(type_exprs, df.selectExpr(*type_exprs.values()).first()))
        if type_exprs
        else {}
    )


def _integer_type_expr(column: str) -> str:
    cases = (
        f"WHEN zeroifnull(min({column})) >= {-(2 ** (bits - 1))}"
        f" AND zeroifnull(max({column})) < {2 ** (bits - 1)} THEN '{dtype}'"
        for dtype, bits in _INTEGER_TYPE_BITS.items()
    )
    return f"CASE {' '.join(cases)} ELSE 'bigint' END"


def _float_type_expr(column: str) -> str:
    max_error = f"max(abs(double(float({column})) - {column}))"
    return f"if({max_error} > {literal(FLOAT_TOLERANCE)}, 'double', 'float')"


def _infer_string_types(df: DataFrame, category_share: float) -> dict[str, str]:
    columns = column_names(df, "string")
    if not columns:
        return {}
    counts_df = (
        melt_by_position(df, columns, dtype="string")
        .groupBy("position", "value")
        .count()
    )
    distinct_ratios = dict(
        counts_df.groupBy("position").agg(F.count("value") / F.sum("count")).collect()
    )
    return {
        name: (
            CATEGORY if distinct_ratios.get(position, 0) < category_share else "string"
        )
        for position, name in enumerate(columns)
    }
