"""Row-wise cleaning. Values are nullified or filled; rows are never dropped."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import literal, quote
from riskloom.operators.columns import column_names, with_expressions

Bounds = tuple[float | None, float | None]


def is_in_expr(column: str, values: Iterable[object]) -> str:
    """Return a SQL predicate testing whether ``column`` equals one of ``values``."""
    return f"{quote(column)} IN ({', '.join(map(literal, values))})"


def is_outside_expr(column: str, bounds: Bounds) -> str:
    """Return a SQL predicate testing whether ``column`` is strictly outside ``(lower, upper)``."""
    comparisons = [(op, bound) for op, bound in zip("<>", bounds) if bound is not None]
    return " OR ".join(
        f"{quote(column)} {op} {literal(bound)}" for op, bound in comparisons
    )


def nullify_sentinels(
    df: DataFrame, columns: Iterable[str], sentinel: object
) -> DataFrame:
    """Replace a missing-value sentinel with null."""
    return _nullify_where(
        df, {column: is_in_expr(column, [sentinel]) for column in columns}
    )


def nullify_outliers(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Replace values outside their column's bounds with null; ``None`` means unbounded."""
    return _nullify_where(
        df, {column: is_outside_expr(column, bounds[column]) for column in bounds}
    )


def fill_from_columns(df: DataFrame, fallbacks: Mapping[str, str]) -> DataFrame:
    """Fill nulls in each column from the fallback column it maps to."""
    return with_expressions(
        df,
        {
            name: f"coalesce({quote(name)}, {quote(fallbacks[name])})"
            for name in fallbacks
        },
    )


def fill_constant(
    df: DataFrame, value: object, columns: Iterable[str] | None = None
) -> DataFrame:
    """Fill nulls with ``value``, by default in every numeric column."""
    columns = column_names(df, "numeric") if columns is None else columns
    return fill_values(df, dict.fromkeys(columns, value))


def fill_values(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with a per-column value, widening the column type if necessary."""
    return with_expressions(
        df,
        {name: f"coalesce({quote(name)}, {literal(values[name])})" for name in values},
    )


def collapse_categories(
    df: DataFrame, column: str, allowed_values: Sequence[str], other: str = "OTHER"
) -> DataFrame:
    """Replace values not in ``allowed_values``, including null, with ``other``."""
    collapse_expr = (
        f"if({is_in_expr(column, allowed_values)}, {quote(column)}, {literal(other)})"
    )
    return with_expressions(df, {column: collapse_expr})


def _nullify_where(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    return with_expressions(
        df,
        {name: f"if({conditions[name]}, NULL, {quote(name)})" for name in conditions},
    )
