"""Exact similarity self-join of texts on the Jaccard similarity of their word shingles.

1. Rows with identical shingles are deduplicated into one *set* with a copy count.
2. A prefilter prunes sets with too many exclusive shingles to match any other set.
3. The remaining sets are partitioned into size-bounded *cells*, mostly co-locating similar sets.
4. Prefix filtering: two sets can only match if their prefixes (their rarest shingles) overlap. A
   cell is therefore queried only by itself and by cells with which it shares a prefix shingle.
5. Each search is a T-occurrence query on the cell's inverted index. Tasks emit link counts and a
   spanning forest, never the matching pairs (*links*) themselves.

Deduplication needs the connected components but not every link. It first connects the *core* of
each large cluster through one hub cell, then skips the searches within a core.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import batches
from riskloom.llm.batches import (
    Columns,
    from_blobs,
    offsets_to_parent_indices,
    find_run_offsets,
    to_blobs,
)
from riskloom.llm.components import connected_components
from riskloom.llm.divide_skip import InvertedIndex
from riskloom.llm.frames import (
    prepare_join_side,
    join_lookup,
    materialise,
    alias_columns,
    build_row_keys,
    text_or_empty,
    unique_column_name,
)
from riskloom.llm.words import hash_values, build_shingle_sets
from riskloom.sources.storage import checkpoint

# Minimum number of prefilter buckets, and the postings per bucket above which more are added.
SIEVE_BUCKETS = 64
SIEVE_BUCKET_POSTINGS = 1_000_000
# Sentinel owner id for a shingle already known to occur in multiple sets.
SHARED_OWNER = 0
# Shingles in at most this many sets are treated as equally rare and need no frequency lookup.
RARE_SHINGLE_MAX_SETS = 8
# Fixed per-set overhead, added to the shingle count when sizing cells.
SET_OVERHEAD_WEIGHT = 128


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``width`` words is a single shingle. A null text or one without words has no shingles and never
    matches. Duplicate rows link to each other, and empty input gives empty output.
    ``cell_shingles`` bounds the index size per task and does not affect the result.
    """

    width: int = 5
    percent: int = 75
    cell_shingles: int = 1 << 18
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` of each row.

        ``component_id`` is the smallest id in the row's connected component, or null if all its ids
        are null. ``n_links`` is the number of other rows directly linked to the row.
        """
        rows = self._linked_rows(docs, self._all_links).withColumnRenamed(
            "row_id", self.id_col
        )
        component_id = F.col("leader.row_id").alias("component_id")
        return rows.select(self.id_col, "n_shingles", component_id, "n_links")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each connected component, preserving all columns."""
        keys = build_row_keys(self.id_col, self.text_col)
        is_canonical = F.struct("leader.row_id", "leader.text_hash") == F.struct(*keys)
        canonical_col = unique_column_name(docs, "_leads")
        linked = self._linked_rows(docs, self._spanning_links).filter("n_links > 0")
        key_counts = linked.groupBy(*keys, is_canonical.alias(canonical_col)).count()
        duplicate_keys = prepare_join_side(
            key_counts.filter(~F.col(canonical_col) | (F.col("count") > 1)).drop(
                "count"
            )
        )
        flagged = join_lookup(docs, duplicate_keys, keys)
        deduplicated = flagged.filter(F.col(canonical_col).isNull())
        if duplicate_keys.filter(F.col(canonical_col)).count():
            canonical_rows = flagged.filter(F.col(canonical_col)).dropDuplicates(
                [self.id_col, self.text_col]
            )
            deduplicated = deduplicated.union(canonical_rows)
        return deduplicated.drop(canonical_col)

    def _linked_rows(
        self, docs: DataFrame, find_links: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        keys = alias_columns(build_row_keys(self.id_col, self.text_col))
        texts = docs.select(*keys, text_or_empty(self.text_col).alias("text"))
        rows = batches.with_batch_columns(
            texts, self._sets, "set_id long, n_shingles long", F.col("text")
        )
        rows = checkpoint(rows.drop("text"))
        sort_key = F.struct(F.isnull("row_id").alias("unnamed"), "row_id", "text_hash")
        sets = rows.filter("n_shingles > 0").groupBy("set_id", "n_shingles")
        sets = checkpoint(
            sets.agg(F.count("*").alias("copies"), F.min(sort_key).alias("leader"))
        )

        links = find_links(self._shingles_of(texts, self._sieve(texts, sets)))
        link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
        linked_sets = checkpoint(
            sets.join(link_counts, "set_id", "left")
            .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
            .filter("n_links > 0")
            .join(_find_component_roots(links), "set_id", "left")
            .select(
                "set_id",
                "n_links",
                "leader",
                F.coalesce("root", "set_id").alias("root"),
            )
        )
        canonical_keys = prepare_join_side(
            linked_sets.groupBy("root").agg(F.min("leader").alias("leader"))
        )
        linked_sets = prepare_join_side(
            linked_sets.drop("leader").join(canonical_keys, "root").drop("root")
        )
        return rows.join(linked_sets, "set_id", "left").withColumns(
            {
                "n_links": F.zeroifnull("n_links"),
                "leader": F.coalesce("leader", sort_key),
            }
        )

    def _sets(self, texts: pa.Array) -> Columns:
        shingles, offsets = build_shingle_sets(texts, self.width)
        return {
            "set_id": hash_values(to_blobs(shingles, offsets)).view(np.int64),
            "n_shingles": np.diff(offsets),
            "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
        }

    def _spare(self, set_size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        return F.floor(set_size.cast("long") * (100 - self.percent) / 100)

    def _sieve(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Prune sets that provably have too many exclusive shingles to match any other set.

        Only part of the hash range is checked: about twice the fraction of shingles allowed to be
        missing from a match. Sets that cannot be pruned this way proceed to the full search.
        """
        sample_fraction = min(2 * (100 - self.percent) + 1, 100) / 100
        max_hash = min(int(sample_fraction * 2**64), 2**64 - 1)
        total_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
        n_buckets = max(
            SIEVE_BUCKETS,
            math.ceil(total_shingles * sample_fraction / SIEVE_BUCKET_POSTINGS),
        )

        def generate_postings(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for chunk in batches.iter_text_chunks(record_batches):
                yield _build_postings(
                    *build_shingle_sets(chunk["text"].unique(), self.width),
                    max_hash,
                    n_buckets,
                )

        schema = "bucket long, shingles binary, owners binary"
        postings = batches.map_batches(texts.select("text"), generate_postings, schema)
        partial_counts = batches.map_groups(
            postings, ["bucket"], _count_exclusive_shingles, "set_id long, private int"
        )
        exclusive_counts = partial_counts.groupBy("set_id").agg(
            F.sum("private").alias("private")
        )
        sets = sets.join(exclusive_counts, "set_id", "left")
        return materialise(
            sets.filter(F.zeroifnull("private") <= self._spare(F.col("n_shingles")))
        )

    def _shingles_of(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Recompute the shingles of each set from its representative row."""
        representatives = prepare_join_side(
            sets.select("leader.row_id", "leader.text_hash", "set_id", "copies")
        )
        rows = join_lookup(
            texts, representatives, {key: F.col(key) for key in ("row_id", "text_hash")}
        )
        rows = rows.filter("set_id IS NOT NULL")
        rows = batches.with_batch_columns(
            rows, self._sets, "shingles array<long>", F.col("text")
        )
        return checkpoint(
            rows.select("set_id", "copies", "shingles").dropDuplicates(["set_id"])
        )

    def _all_links(self, sets: DataFrame) -> DataFrame:
        """Find every link exactly once."""
        cells = self._cells(self._homes(sets))
        return self._links_between(sets, cells, _find_candidate_cell_pairs(cells))

    def _spanning_links(self, sets: DataFrame) -> DataFrame:
        """Find enough links to connect every component.

        A cell's hub is the largest cell that belongs to an oversized (``crowded``) block and shares
        a prefix shingle with it.
        """
        cells = self._cells(self._homes(sets))
        split_cells = cells.filter("crowded")
        if not split_cells.count():
            return self._links_between(sets, cells, _find_candidate_cell_pairs(cells))
        hubs = (
            _explode_prefix_shingles(split_cells)
            .groupBy("shingle")
            .agg(F.max("cell").alias("hub"))
            .hint("merge")
        )
        hubs_by_cell = (
            _explode_prefix_shingles(cells).join(hubs, "shingle").groupBy("cell")
        )
        hub_links = self._links_between(
            sets, cells, hubs_by_cell.agg(F.max("hub").alias("target"))
        )
        with_cores = cells.join(
            self._cores(cells, _find_component_roots(hub_links)), "set_id", "left"
        )
        cells = self._cells(with_cores.withColumn("home", F.coalesce("core", "home")))
        pairs = _find_candidate_cell_pairs(cells.filter("core IS NULL")).union(
            _find_cross_core_cell_pairs(cells)
        )
        return hub_links.union(self._links_between(sets, cells, pairs))

    def _cores(self, cells: DataFrame, roots: DataFrame) -> DataFrame:
        """Assign a ``core`` id to the sets of each known component that is too large for a cell."""
        members = roots.selectExpr(
            "stack(2, set_id, root, root, root) AS (set_id, core)"
        )
        members = members.distinct().join(cells.select("set_id", "weight"), "set_id")
        core_weights = members.groupBy("core").agg(F.sum("weight").alias("total"))
        large_cores = prepare_join_side(
            core_weights.filter(F.col("total") > self.cell_shingles)
        )
        return members.join(large_cores, "core").select("set_id", "core")

    def _homes(self, sets: DataFrame) -> DataFrame:
        """Compute each set's ``prefix``, ``weight`` and MinHash blocking key (``home``)."""
        postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
        frequencies = prepare_join_side(
            postings.groupBy("shingle")
            .count()
            .filter(F.col("count") > RARE_SHINGLE_MAX_SETS)
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ]
        common_by_set = (
            postings.join(frequencies, "shingle")
            .groupBy("set_id")
            .agg(rarest_first.alias("all"))
        )
        common = F.coalesce("all", F.array())
        rare = F.array_except("shingles", common)
        prefix_length = self._spare(F.size("shingles")) + 1
        is_mostly_common = F.size("shingles") - F.size(common) < prefix_length
        return sets.join(common_by_set.hint("merge"), "set_id", "left").select(
            "set_id",
            F.slice(F.concat(rare, common), 1, prefix_length.cast("int")).alias(
                "prefix"
            ),
            F.array_min(
                F.when(is_mostly_common, common).otherwise(F.col("shingles"))
            ).alias("home"),
            (F.size("shingles") + SET_OVERHEAD_WEIGHT).alias("weight"),
        )

    def _cells(self, keyed_sets: DataFrame) -> DataFrame:
        """Assign each set a ``cell`` by blocking key. Cells sort by ascending weight.

        An oversized block is split evenly across several cells and flagged as ``crowded``.
        """
        block_weights = prepare_join_side(
            keyed_sets.groupBy("home").agg(F.sum("weight").alias("total"))
        )
        n_splits = F.ceil(F.col("total") / self.cell_shingles)
        cell = F.struct(
            F.ceil(F.col("total") / n_splits).alias("weight"),
            F.xxhash64("home", F.pmod("set_id", n_splits)).alias("id"),
        )
        assigned = keyed_sets.join(block_weights, "home").withColumns(
            {"cell": cell, "crowded": n_splits > 1}
        )
        return checkpoint(assigned.drop("total"))

    def _links_between(
        self, sets: DataFrame, cells: DataFrame, pairs: DataFrame
    ) -> DataFrame:
        """Find the links between each ``cell`` in ``pairs`` and its ``target`` cell.

        Each task processes one tile: an indexed cell and a bounded subset of the cells querying it.
        """
        load_factor = (
            F.sum("cell.weight").over(Window.partitionBy("target")) / self.cell_shingles
        )
        pairs = pairs.withColumn("part", F.pmod("cell.id", F.ceil(load_factor)))
        roles_sql = "stack(2, cell.id, true, target.id, false) AS (cell, searches)"
        cell_routes = pairs.selectExpr(roles_sql, "target.id AS target", "part")
        cell_routes = cell_routes.groupBy("cell", "target", "part").agg(
            F.max("searches").alias("searches")
        )
        set_routes = cells.selectExpr("set_id", "cell.id AS cell").join(
            prepare_join_side(cell_routes), "cell"
        )
        set_routes = set_routes.withColumn("indexed", F.expr("cell = target")).drop(
            "cell"
        )
        tiles = sets.join(prepare_join_side(set_routes), "set_id")
        schema = "set_id long, parent long, links long"
        return checkpoint(
            batches.map_groups(tiles, ["target", "part"], self._search, schema)
        )

    def _search(self, tile: pa.RecordBatch) -> Columns:
        """Return the linked row count and spanning-forest parent of each linked set in a tile."""
        tile = tile.sort_by([("indexed", "descending"), ("set_id", "ascending")])
        shingles = tile["shingles"].flatten().to_numpy()
        sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
        offsets = batches.offsets_of(sizes)
        copies = tile["copies"].to_numpy()
        n_indexed = tile["indexed"].true_count
        link_counts = np.zeros(len(tile), np.int64)
        component_ids = np.arange(len(tile))
        index = InvertedIndex(shingles[: offsets[n_indexed]], offsets[: n_indexed + 1])
        for query_idx in np.flatnonzero(tile["searches"]):
            size_sums = sizes[: min(query_idx, n_indexed)] + sizes[query_idx]
            min_overlaps = -(-size_sums * self.percent // (100 + self.percent))
            matches = index.search(
                shingles[offsets[query_idx] : offsets[query_idx + 1]], min_overlaps
            )
            if len(matches):
                link_counts[matches] += copies[query_idx]
                link_counts[query_idx] += copies[matches].sum()
                merge_mask = np.zeros(len(tile), bool)
                merge_mask[component_ids[matches]] = True
                component_ids[merge_mask[component_ids]] = component_ids[query_idx]
        set_ids = tile["set_id"].to_numpy()
        is_linked = link_counts > 0
        parents = set_ids.copy()
        np.minimum.at(parents, component_ids, set_ids)
        return {
            "set_id": set_ids[is_linked],
            "parent": parents[component_ids][is_linked],
            "links": link_counts[is_linked],
        }


def _explode_prefix_shingles(cells: DataFrame, *extra_cols: str) -> DataFrame:
    return cells.select(
        F.explode("prefix").alias("shingle"), "cell", *extra_cols
    ).distinct()


def _find_candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Pair each cell with itself and with every larger cell that shares a prefix shingle."""
    postings = _explode_prefix_shingles(cells)
    pairs = postings.join(postings.withColumnRenamed("cell", "target"), "shingle")
    pairs = pairs.filter("cell < target").select("cell", "target")
    return pairs.union(cells.selectExpr("cell", "cell AS target")).distinct()


def _find_cross_core_cell_pairs(cells: DataFrame) -> DataFrame:
    """Pair the cells of each core with the cells outside it that share a prefix shingle.

    Cells are joined to whole cores first, so pairs within a core are never generated.
    """
    postings = _explode_prefix_shingles(cells, "core")
    core_postings = postings.dropna(subset="core").selectExpr(
        "shingle", "core AS met", "cell AS other"
    )
    cell_core_pairs = postings.join(
        core_postings.select("shingle", "met").distinct(), "shingle"
    )
    pairs = cell_core_pairs.filter("core IS NULL OR core < met").join(
        core_postings, ["shingle", "met"]
    )
    return pairs.selectExpr(
        "least(cell, other) cell", "greatest(cell, other) target"
    ).distinct()


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each linked set to the smallest set id in its component, omitting the roots."""
    roots = connected_components(links.selectExpr("set_id AS a", "parent AS b"))
    return roots.withColumnRenamed("node", "set_id")


def _build_postings(
    shingles: np.ndarray, offsets: np.ndarray, max_hash: int, n_buckets: int
) -> Columns:
    """Bucket a chunk's distinct shingles up to ``max_hash``, with a set id or ``SHARED_OWNER``."""
    in_range = shingles <= max_hash
    owners = hash_values(to_blobs(shingles, offsets))[
        offsets_to_parent_indices(offsets)[in_range]
    ]
    shingles = shingles[in_range]
    _, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    owners[first_indices[counts > 1]] = SHARED_OWNER
    # Keep postings in owner order within each bucket so the owner ids compress well.
    first_indices.sort()
    bucket = (shingles[first_indices] >> np.uint64(16)) % np.uint64(n_buckets)
    order = np.argsort(bucket.astype(np.min_scalar_type(n_buckets)), kind="stable")
    bucket_offsets = find_run_offsets(bucket[order])
    return {
        "bucket": bucket[order[bucket_offsets[:-1]]],
        "shingles": to_blobs(shingles[first_indices[order]], bucket_offsets),
        "owners": to_blobs(owners[first_indices[order]], bucket_offsets),
    }


def _count_exclusive_shingles(bucket: pa.RecordBatch) -> Columns:
    """For each set, count the shingles in a bucket that occur in no other set."""
    shingles, _ = from_blobs(bucket["shingles"], np.uint64)
    order = np.argsort(shingles)
    owners = from_blobs(bucket["owners"], np.int64)[0][order]
    run_starts = find_run_offsets(shingles[order])[:-1]
    min_owner = np.minimum.reduceat(owners, run_starts)
    max_owner = np.maximum.reduceat(owners, run_starts)
    set_ids, counts = np.unique(
        min_owner[(min_owner == max_owner) & (min_owner != SHARED_OWNER)],
        return_counts=True,
    )
    return {"set_id": set_ids, "private": counts}
