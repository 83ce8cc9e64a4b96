"""Unpivot columns into rows so that any number of columns can be processed in one shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import array_expr, literal, quote, struct_expr
from riskloom.sources.tables import create_small_df


def melt_by_position(
    df: DataFrame,
    columns: Iterable[str],
    id_cols: Sequence[str] = (),
    dtype: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and column, with ``id_cols``, ``position`` and ``value``.

    Positions are cheaper to hash and shuffle than names; ``column_name_at`` maps them back.
    Exploding an array also keeps generated code small, whereas ``unpivot`` grows with each column.
    """
    value_exprs = [f"CAST({quote(column)} AS {dtype})" for column in columns]
    id_exprs = [quote(column) for column in id_cols]
    packed_df = df.selectExpr(
        *id_exprs, f"CAST({array_expr(value_exprs)} AS array<{dtype}>) AS _values"
    )
    # With plain posexplode, the optimizer adds an emptiness check that builds every array twice.
    explode_fn = "posexplode_outer" if value_exprs else "posexplode"
    return packed_df.selectExpr(
        *id_exprs, f"{explode_fn}(_values) AS (position, value)"
    )


def column_name_at(columns: Iterable[str], position_col: str = "position") -> Column:
    """Map a position from ``melt_by_position`` back to its column name."""
    return F.expr(f"CAST({literal(list(columns))} AS array<string>)[{position_col}]")


def with_column_names(
    report_df: DataFrame, columns: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Replace ``position`` with ``column_name`` in a report that has one row per position.

    Columns missing from the report still get a row. Nulls in the ``zero`` columns are set to 0.
    """
    names_df = create_small_df(
        report_df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return (
        names_df.join(report_df, "position", "left")
        .drop("position")
        .fillna(0, list(zero))
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    name_col: str = "column_name",
    value: str = "value",
    dtype: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and column, with its name and value. Nulls are kept."""
    return melt_by_position(df, columns, id_cols, dtype).select(
        *id_cols, column_name_at(columns).alias(name_col), F.col("value").alias(value)
    )


def pack_columns(columns: Iterable[str]) -> Column:
    """Pack numeric columns into one array of doubles, named ``values``."""
    return F.expr(array_expr(f"double({quote(name)})" for name in columns)).alias(
        "values"
    )


def to_matrix(rows: pa.Array, width: int) -> np.ndarray:
    """Convert a task's batch of ``pack_columns`` rows to a NumPy matrix, with nulls as NaN."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def aggregate_columns(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Evaluate ``{column: {alias: aggregate}}`` in one pass and return one row per column."""
    structs = (
        struct_expr({"column_name": literal(name), **aggregates[name]})
        for name in aggregates
    )
    return df.selectExpr(f"{array_expr(structs)} AS results").selectExpr(
        "inline_outer(results)"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's key as a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for stored tables with few files but costly rows."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
