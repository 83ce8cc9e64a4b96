"""Equi-joins between parent, history and feature tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.naming import require_unique_names
from riskloom.functions.sql import alias_expressions, quote
from riskloom.operators.cleaning import is_in_expr
from riskloom.operators.reshape import union_all
from riskloom.sources.schemas import ForeignKey
from riskloom.sources.storage import checkpoint

# Broadcast threshold in numeric values (rows times columns), equivalent to 32 MB.
MAX_BROADCAST_VALUES = 4_000_000
# A key is hot if it accounts for at least this fraction of rows, so there are at most 2,000.
HOT_KEY_FRACTION = 0.0005
# Up to this many keys are pushed down as an IN filter, which lets Parquet scans skip row groups.
MAX_PUSHDOWN_KEYS = 10


class SkewAwareLookup:
    """A numeric lookup table with one row per key, for joining to data with skewed keys.

    The table is counted once and broadcast if small. Otherwise a frequent-items sketch finds the
    hot keys on the other side: their lookup rows are broadcast, and only the remaining, evenly
    distributed keys are shuffled. The result is exact either way. The table is scanned more than
    once, so it should be materialised or cheap to compute.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        max_broadcast_values: int = MAX_BROADCAST_VALUES,
    ):
        self.table = table
        self.key = key
        self.broadcast_values = max_broadcast_values
        self.size = table.count()
        self.is_small = self.size * len(table.columns) <= max_broadcast_values

    def keep_matching(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to the lookup table, preserving its columns and duplicate rows."""
        if self.size <= MAX_PUSHDOWN_KEYS:
            keys = [row[0] for row in self.table.select(self.key).collect()]
            return df.filter(F.col(self.key).isin(keys))
        return self._join(df, "left_semi").select(*df.columns)

    def extend(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup table to ``df``; the added columns are null for unmatched keys.

        If ``df`` has few distinct keys, a large table is prefiltered to avoid shuffling all of it.
        """
        lookup = self
        if not self.is_small:
            key_lookup = SkewAwareLookup(
                df.select(self.key).distinct(), self.key, self.broadcast_values
            )
            if key_lookup.is_small:
                filtered_df = checkpoint(key_lookup.keep_matching(self.table))
                lookup = SkewAwareLookup(filtered_df, self.key, self.broadcast_values)
        return lookup._join(df, "left")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            return df.join(F.broadcast(self.table), self.key, how)
        hot_keys = df.freqItems([self.key], HOT_KEY_FRACTION).first()[0]
        is_hot = F.expr(is_in_expr(self.key, [None, *hot_keys])).eqNullSafe(True)
        is_hot = is_hot | F.isnull(self.key)
        hot_df = df.filter(is_hot).join(
            F.broadcast(self.table.filter(is_hot)), self.key, how
        )
        return hot_df.union(df.filter(~is_hot).join(self.table, self.key, how))


def semi_join(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` with a match in ``parent_df``, where ``key`` must be unique."""
    return SkewAwareLookup(parent_df.select(key), key).keep_matching(df)


def cascade_semi_join(
    roots: Mapping[str, DataFrame],
    tables: Mapping[str, DataFrame],
    foreign_keys: Iterable[ForeignKey],
) -> dict[str, DataFrame]:
    """Filter child tables to descendants of ``roots``; ``foreign_keys`` must list parents first."""
    filtered_tables = dict(roots)
    lookups: dict[tuple[str, str], SkewAwareLookup] = {}
    for child, parent, key in foreign_keys:
        if (parent, key) not in lookups:
            lookups[parent, key] = SkewAwareLookup(
                filtered_tables[parent].select(key), key
            )
        filtered_tables[child] = lookups[parent, key].keep_matching(tables[child])
    return filtered_tables


def align_features(blocks: Sequence[DataFrame], key: str) -> DataFrame:
    """Combine feature blocks into one row for each key found in any block, filling nulls with 0.

    Uses a union and one aggregation, since chained full outer joins would shuffle at every join.
    """
    union_df = union_all(_pack_structs(blocks, key))
    struct_aggs = (
        F.first(name, ignorenulls=True).alias(name) for name in union_df.columns[1:]
    )
    return _unpack_structs(union_df.groupBy(key).agg(*struct_aggs), key, first_filled=0)


def left_join_features(
    df: DataFrame, blocks: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left-join feature blocks to ``df``, filling nulls with 0 in the new columns only.

    All joins share one partitioning, which blocks that were just grouped by ``key`` already have.
    """
    packed_dfs = _pack_structs([df, *blocks], key)
    joined_df = reduce(lambda left, right: left.join(right, key, "left"), packed_dfs)
    return _unpack_structs(joined_df, key, first_filled=1)


def profile_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Profile a foreign key in one row: orphans, parents without children and maximum fan-out.

    The child table is aggregated by key before the join, so hot keys do not skew it.
    """
    child_counts_df = child_df.groupBy(key).agg(F.count("*").alias("children"))
    parent_keys_df = parent_df.select(key, F.lit(True).alias("known"))
    return child_counts_df.join(parent_keys_df, key, "full").selectExpr(
        "coalesce(sum(children), 0) AS child_rows",
        "coalesce(sum(children) FILTER (WHERE known IS NULL), 0) AS orphan_rows",
        "count_if(known IS NULL) AS orphan_keys",
        "count_if(known AND children IS NOT NULL) AS parents_with_rows",
        "count_if(children IS NULL) AS parents_without_rows",
        "coalesce(max(children), 0) AS max_rows_per_key",
    )


def _pack_structs(blocks: Sequence[DataFrame], key: str) -> list[DataFrame]:
    """Pack each block's non-key columns into a single struct.

    A join copies a struct as contiguous bytes, but would rewrite hundreds of columns individually.
    """
    columns_by_block = [
        [name for name in block.columns if name != key] for block in blocks
    ]
    require_unique_names(name for columns in columns_by_block for name in columns)
    return [
        block.selectExpr(
            quote(key), f"struct({', '.join(map(quote, columns))}) AS _block_{index}"
        )
        for index, (block, columns) in enumerate(zip(blocks, columns_by_block))
    ]


def _unpack_structs(packed_df: DataFrame, key: str, first_filled: int) -> DataFrame:
    """Reverse ``_pack_structs``, filling nulls with 0 in blocks from index ``first_filled`` on."""
    expressions = {}
    for index, block in enumerate(packed_df.schema[1:]):
        for name in block.dataType.names:
            field_expr = f"{block.name}.{quote(name)}"
            expressions[name] = (
                field_expr if index < first_filled else f"coalesce({field_expr}, 0)"
            )
    return packed_df.selectExpr(quote(key), *alias_expressions(expressions))
