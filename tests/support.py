"""Shared test helpers: table comparison, DuckDB access and brute-force statistics."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_pandas(table: DataFrame | pa.Table) -> pd.DataFrame:
    """Collect a Spark DataFrame or Arrow table into a pandas DataFrame."""
    return _to_arrow(table).to_pandas()


def make_table_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling omitted columns with null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Write rows to ``<name>.parquet`` using the named table's schema."""
    table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
    pq.write_table(table, data_dir / f"{name}.parquet")


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring order. Nulls must match; any NaN fails."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    expected_types = {field.name: field.type for field in expected.schema}
    assert {field.name: field.type for field in actual.schema} == expected_types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        name
        for name in actual.column_names
        if pa.types.is_floating(expected_types[name])
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].equals(expected[name]), name
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        values = (table[name].fill_null(0).to_numpy() for table in (actual, expected))
        np.testing.assert_allclose(
            *values, tolerance, tolerance, equal_nan=False, err_msg=name
        )


def brute_force_taus(table: pd.DataFrame) -> pd.DataFrame:
    """Compute the Kendall tau-b matrix of all columns by comparing every pair of rows."""
    values = table.to_numpy(dtype=float)
    net_concordant, untied_pairs = (
        np.zeros((table.shape[1], table.shape[1])) for _ in range(2)
    )
    for i, row in enumerate(values):
        signs = np.sign(values[:i] - row)
        not_null = (~np.isnan(signs)).astype(float)
        signs = np.nan_to_num(signs)
        net_concordant += signs.T @ signs
        untied_pairs += np.abs(signs).T @ not_null
    denominator = np.sqrt(untied_pairs * untied_pairs.T)
    taus = np.divide(
        net_concordant,
        denominator,
        out=np.full_like(net_concordant, np.nan),
        where=denominator > 0,
    )
    return pd.DataFrame(taus, table.columns, table.columns)


def lookup_pair_values(matrix: pd.DataFrame, pairs: pd.DataFrame) -> np.ndarray:
    """Return the matrix entry for each (``column_a``, ``column_b``) row of ``pairs``."""
    return np.array([matrix.at[a, b] for a, b in zip(pairs.column_a, pairs.column_b)])


def brute_force_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table
