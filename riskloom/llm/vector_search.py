"""Exact top-k search by inner product over sharded M-trees."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import batches
from riskloom.llm.batches import Columns
from riskloom.llm.m_tree import MTree, Page
from riskloom.sources.storage import checkpoint

# Below this squared norm, the inner product of any two vectors fits in 64 bits.
MAX_SQUARED_NORM = 9.2e18

HIT_COLUMNS = ("key", "query_id", "vec_id", "score")
PAGE_SCHEMA = (
    "shard long, sphere double, page int, is_leaf boolean, refs array<long>, copies array<long>, "
    "vectors array<long>, radii array<double>, parent_distances array<double>"
)


def quantise(
    df: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``id`` and ``vector``, quantised as ``floor(scale * x)`` for exact inner products.

    Rows are dropped if their id, vector or any component is null, a component is not finite, or
    the norm is large enough that inner products could overflow.
    """
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = df.filter(F.col(id_col).isNotNull() & (squared_norm < MAX_SQUARED_NORM))
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_df.select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector")
    )


@dataclass(frozen=True)
class VectorIndex:
    """A checkpointed table of M-tree pages, with one tree per shard of integer vectors."""

    pages: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_vectors: int = 16_384, page_size: int = 512
    ) -> "VectorIndex":
        """Build an index from rows of ``id`` and ``vector``. Shorter vectors are zero-padded."""
        deduped = checkpoint(
            vectors.groupBy("id", "vector").agg(F.count("*").alias("copies"))
        )
        num_shards = _count_blocks(deduped, shard_vectors)

        def build_shard_pages(batch: pa.RecordBatch) -> Columns:
            batch = batch.sort_by("draw")
            ids = batch["id"].to_numpy()
            copies = batch["copies"].to_numpy()
            tree = MTree.build(ids, copies, _to_matrix(batch["vector"]), page_size)
            flat_pages = [
                page._replace(vectors=page.vectors.ravel()) for page in tree.pages
            ]
            return dict(zip(Page._fields, map(list, zip(*flat_pages)))) | {
                "shard": [batch["shard"][0].as_py()] * len(flat_pages),
                "sphere": [tree.sphere] * len(flat_pages),
                "page": range(len(flat_pages)),
            }

        hashed = deduped.withColumn("draw", F.xxhash64("id", "vector"))
        sharded = hashed.withColumn("shard", F.pmod("draw", F.lit(num_shards)))
        return cls(
            checkpoint(
                batches.map_groups(sharded, ["shard"], build_shard_pages, PAGE_SCHEMA)
            ),
            num_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        block_queries: int = 1024,
    ) -> DataFrame:
        """Return each query's top ``k`` rows as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties go to the smaller id. Duplicate indexed rows are ranked separately, while queries are
        deduplicated. If there are fewer than ``k`` candidates, all are returned; an empty index or
        query set gives no rows. Each task searches one shard for one block of queries.
        """
        queries = checkpoint(queries.select("id", "vector").distinct())
        num_blocks = _count_blocks(queries, block_queries)

        def search_shard(block: pa.Table, pages: pa.Table) -> pa.Table:
            results = [np.empty((len(HIT_COLUMNS), 0), np.int64)]
            if len(block) and len(pages):
                tree = _load_tree(pages)
                vectors = _to_matrix(
                    block["vector"].combine_chunks(), tree.pages[0].vectors.shape[1]
                )
                keys = block["key"].to_numpy()
                ids = block["id"].to_numpy()
                for key, query_id, vector in zip(keys, ids, vectors):
                    hits = tree.search(vector, k, query_id if skip_own_id else None)
                    results.append(
                        np.stack(
                            np.broadcast_arrays(key, query_id, hits.ids, hits.scores)
                        )
                    )
            return pa.table(dict(zip(HIT_COLUMNS, np.hstack(results))))

        keyed = queries.withColumn("key", F.xxhash64("id", "vector"))
        shard_queries = keyed.selectExpr(
            "*",
            f"pmod(key, {num_blocks}) AS block",
            f"explode(sequence(0L, {self.shards - 1})) shard",
        )
        pages = self.pages.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
        )
        cogrouped = shard_queries.groupBy("shard", "block").cogroup(
            pages.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(
            search_shard, ", ".join(f"{name} long" for name in HIT_COLUMNS)
        )
        rank_window = Window.partitionBy("query_id", "key").orderBy(
            F.desc("score"), "vec_id"
        )
        ranked = hits.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _count_blocks(df: DataFrame, block_size: int) -> int:
    return max(math.ceil(df.count() / block_size), 1)


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Zero-pad or truncate the vectors to ``width``, which defaults to the longest length."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _load_tree(table: pa.Table) -> MTree:
    table = table.sort_by("page")
    flat_pages = map(Page, *(table[field].to_numpy() for field in Page._fields))
    pages = [
        page._replace(vectors=page.vectors.reshape(len(page.refs), -1))
        for page in flat_pages
    ]
    return MTree(pages, table["sphere"][0].as_py())
