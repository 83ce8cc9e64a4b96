"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.storage import checkpoint

# Session config key and default for the maximum measured size of a broadcast table or model.
BROADCAST_SETTING = "spark.riskloom.llm.maxBroadcastBytes"
BROADCAST_BYTES = 128 << 20
# Estimated size of a row in a broadcast hash table, excluding its strings and arrays.
HASHED_ROW_BYTES = 128


def text_or_empty(col_name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def compute_shard_count(texts: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed to hold the ``text`` column at ``shard_bytes`` each."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    return math.ceil((total_bytes or 1) / shard_bytes)


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's maximum broadcast size in bytes."""
    return int(df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and clean up its upstream shuffle files, which are no longer needed."""
    checkpointed = checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def prepare_join_side(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if its measured size allows.

    ``extra_bytes`` is the size of a row's strings and arrays. Above the broadcast threshold, a
    sort-merge join shuffles both sides and adaptive query execution handles skewed keys.
    """
    checkpointed = checkpoint(df)
    size_bytes = (
        checkpointed.agg(F.sum(F.lit(HASHED_ROW_BYTES) + extra_bytes)).first()[0] or 0
    )
    return checkpointed.hint(
        "broadcast" if size_bytes <= get_broadcast_threshold(df) else "merge"
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing columns of the same name."""
    struct_col = unique_column_name(df, "_fields")
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {f: F.col(struct_col)[f] for f in df.schema[struct_col].dataType.names}
    ).drop(struct_col)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left join ``lookup_df`` to ``df`` and add its non-key columns.

    ``keys`` maps each join key of ``lookup_df`` to an expression on ``df``. ``lookup_df`` must be
    unique on those keys. The join is null-safe, and unmatched rows get nulls.
    """
    struct_col = unique_column_name(df, "_found")
    lookup_row = F.col(struct_col)
    conditions = [expr.eqNullSafe(lookup_row[key]) for key, expr in keys.items()]
    joined = df.join(
        lookup_df.select(F.struct("*").alias(struct_col)), conditions, "left"
    )
    return joined.withColumns(
        {c: lookup_row[c] for c in lookup_df.columns if c not in keys}
    ).drop(struct_col)


def deduplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate wide rows identified by ``keys``. Only duplicates are shuffled in full."""
    count_col = unique_column_name(df, "_copies")
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > 1)
    )
    flagged = join_lookup(
        df, prepare_join_side(duplicate_keys), {key: F.col(key) for key in keys}
    )
    is_unique = F.col(count_col).isNull()
    return (
        flagged.filter(is_unique)
        .union(flagged.filter(~is_unique).distinct())
        .drop(count_col)
    )


def build_row_keys(id_col: str, text_col: str) -> dict[str, Column]:
    """Return join keys that identify distinct rows and spread duplicate texts across partitions."""
    return {"row_id": F.col(id_col), "text_hash": F.xxhash64(text_or_empty(text_col))}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]
