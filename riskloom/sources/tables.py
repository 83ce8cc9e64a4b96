"""Read and write named Parquet tables in a directory."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.session import map_concurrently
from riskloom.sources.keyed_table import merge_versions
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.storage import (
    BATCH,
    CHANGES,
    MERGED,
    get_compaction_start,
    join_path,
    list_active_versions,
    commit_version,
)

# Parquet builds one dictionary per column on write. In wide tables of computed values these thrash
# the CPU cache and save little space, so dictionary encoding of doubles is disabled above this limit.
MAX_DOUBLE_DICTIONARIES = 50


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current rows of versioned table ``name``, falling back to ``<name>.parquet``.

    A table in ``SCHEMAS`` is read with its declared schema, which upcasts compact storage types to
    those the formulas expect. Column names are case-insensitive; a missing column raises an error.
    """
    path = join_path(folder, name)
    return _read_versioned_or_parquet(spark, path, f"{path}.parquet", SCHEMAS.get(name))


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple tables from the same directory."""
    return {name: read_table(spark, folder, name) for name in names}


def read_path(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, or the current rows of a versioned table."""
    return _read_versioned_or_parquet(spark, path, path, schema)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and read it back."""
    spark = df.sparkSession
    double_cols = [column for column, dtype in df.dtypes if dtype == "double"]
    no_dict_cols = double_cols if len(double_cols) > MAX_DOUBLE_DICTIONARIES else []
    writer = df.write.options(
        **{f"parquet.enable.dictionary#{c}": "false" for c in no_dict_cols}
    )
    version = commit_version(spark, join_path(folder, name), writer.parquet)
    return spark.read.schema(df.schema).parquet(version.path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write multiple tables concurrently and read each one back."""
    written_dfs = map_concurrently(
        lambda name: write_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, written_dfs))


def append_batch(df: DataFrame, folder: str, name: str, batch_id: int) -> None:
    """Idempotently append a micro-batch to the append-only table ``name``.

    Tiered compaction keeps the number of versions to read logarithmic in the number of batches.
    """
    spark = df.sparkSession
    path = join_path(folder, name)
    start_id = get_compaction_start(batch_id)
    prior_versions = (
        list_active_versions(spark, path, below=batch_id) if start_id < batch_id else []
    )
    if paths_to_merge := [
        version.path for version in prior_versions if version.number >= start_id
    ]:
        df = df.union(spark.read.schema(df.schema).parquet(*paths_to_merge)).hint(
            "rebalance"
        )
    commit_version(
        spark, path, df.write.parquet, batch_id, MERGED if paths_to_merge else BATCH
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, with exact size statistics for the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def _read_versioned_or_parquet(
    spark: SparkSession, folder: str, fallback_path: str, schema: StructType | None
) -> DataFrame:
    """Read the active versions in ``folder`` or, if there are none, Parquet at ``fallback_path``."""
    versions = list_active_versions(spark, folder)
    paths = [version.path for version in versions] or [fallback_path]
    is_keyed = bool(versions) and versions[0].kind == CHANGES
    df = merge_versions(spark, versions) if is_keyed else spark.read.parquet(*paths)
    if schema is None or schema == df.schema:
        return df
    if missing_cols := sorted(
        set(schema.names) - {name.lower() for name in df.columns}
    ):
        raise ValueError(f"{paths[0]} lacks the columns {', '.join(missing_cols)}")
    return df.to(schema) if is_keyed else spark.read.schema(schema).parquet(*paths)
