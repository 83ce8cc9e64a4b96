"""Select, drop and derive columns."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
)

_TYPES_BY_KIND = {
    "any": DataType,
    "numeric": NumericType,
    "integer": IntegralType,
    "real": FractionalType,
    "string": StringType,
}


def column_names(
    df: DataFrame,
    kind: str = "any",
    prefix: str | tuple[str, ...] = "",
    containing: str = "",
    skip_prefix: str | tuple[str, ...] = (),
    skip: Collection[str] = (),
) -> list[str]:
    """List the columns that match all filters, in schema order.

    ``kind`` is ``any``, ``numeric``, ``integer``, ``real`` or ``string``.
    """
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _TYPES_BY_KIND[kind])
        and field.name.startswith(prefix)
        and containing in field.name
        and not field.name.startswith(skip_prefix)
        and field.name not in skip
    ]


def get_categorical_columns(
    df: DataFrame, flag_prefix: str | tuple[str, ...] = ()
) -> list[str]:
    """List the string columns and any flag columns whose names start with ``flag_prefix``."""
    string_columns = set(column_names(df, "string"))
    return [
        name
        for name in df.columns
        if name in string_columns or name.startswith(flag_prefix)
    ]


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names to match those used by the rules and recipes."""
    return df.toDF(*(name.lower() for name in df.columns))


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing from ``df``."""
    if missing := sorted(set(columns) - set(df.columns)):
        raise ValueError(f"unknown columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop columns, raising on unknown names that Spark would silently ignore."""
    require_columns(df, columns)
    return df.drop(*columns)


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
