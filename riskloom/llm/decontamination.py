"""Detect benchmark contamination in documents with SimHash sliding windows, in pure Spark SQL.

Each window with the length of a benchmark item is fingerprinted. Shingles are weighted by their
rarity in the benchmark, and those in no item have zero weight. A Hamming index generates candidate
(window, item) pairs, which are verified by exact weighted overlap. Prefix sums give a window's
fingerprint in constant time, and windows with too little weight to match any item are pruned.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import simhash
from riskloom.llm.frames import (
    prepare_join_side,
    join_lookup,
    alias_columns,
    build_row_keys,
    text_or_empty,
    unique_column_name,
)
from riskloom.llm.simhash import HammingIndex
from riskloom.sources.storage import checkpoint

# Weight of a shingle unique to one item. It drops by one per doubling of the item count, down to 1.
MAX_WEIGHT = 4
# Long documents are split into overlapping segments of at least this many words.
SEGMENT_WORDS = 1024

ROW_KEY_COLUMNS = ("row_id", "text_hash")
# A term packs a shingle's weight into its low bits, so weights can be summed over an intersection.
TERM_EXPR = f"shingle - pmod(shingle, {MAX_WEIGHT}) + weight - 1 AS term"


@dataclass(frozen=True)
class Decontaminator:
    """Flags or removes documents that contain a benchmark item.

    A document matches an item if a window of the item's length covers at least ``threshold`` of the
    weight of the item's distinct shingles, and their fingerprints are within the index's radius.

    Words are lowercased runs of letters and digits. A text with fewer than ``width`` words is a
    single shingle, so an item that short only matches a document with exactly the same words. Null
    texts and texts without words never match. Duplicate documents get the same result, and
    duplicate items count once. If the benchmark is empty, every document is clean. The benchmark
    must have ``item_id`` and ``text`` columns.
    """

    width: int = 5
    threshold: float = 0.75
    index: HammingIndex = HammingIndex()
    id_col: str = "doc_id"
    text_col: str = "text"

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``contaminated``, ``n_items`` and the best match, which is null for clean rows.

        The best match consists of ``item_id``, ``similarity`` and the window's zero-based
        ``start_word``. Ties are broken by the smallest item id, then the earliest window.
        """
        sort_key = F.struct(
            (-F.col("similarity")).alias("loss"), "item_id", "start_word"
        )
        item_matches = (
            self._matches(docs, benchmark)
            .groupBy(*ROW_KEY_COLUMNS, "item")
            .agg(F.min(sort_key).alias("best"))
        )
        doc_matches = item_matches.groupBy(*ROW_KEY_COLUMNS).agg(
            F.count("*").alias("n_items"), F.min("best").alias("best")
        )
        doc_matches = doc_matches.selectExpr(
            *ROW_KEY_COLUMNS,
            "n_items",
            "best.item_id",
            "-best.loss AS similarity",
            "best.start_word",
        )
        flagged = join_lookup(
            docs,
            prepare_join_side(doc_matches),
            build_row_keys(self.id_col, self.text_col),
        )
        item_count = F.zeroifnull("n_items")
        return flagged.withColumns(
            {"n_items": item_count, "contaminated": item_count > 0}
        )

    def remove(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents that match no benchmark item, preserving all columns."""
        flag_col = unique_column_name(docs, "_matched")
        matched_keys = (
            self._matches(docs, benchmark)
            .select(*ROW_KEY_COLUMNS, F.lit(True).alias(flag_col))
            .distinct()
        )
        flagged = join_lookup(
            docs,
            prepare_join_side(matched_keys),
            build_row_keys(self.id_col, self.text_col),
        )
        return flagged.filter(F.col(flag_col).isNull()).drop(flag_col)

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return all verified (window, item) pairs."""
        item_texts = benchmark.select("item_id", "text").distinct()
        keys = F.col("item_id"), F.xxhash64("item_id", "text").alias("item")
        item_shingles = checkpoint(
            self._shingles(item_texts, "text", *keys).drop("position")
        )
        weight = F.greatest(
            MAX_WEIGHT - F.floor(F.log2(F.count_distinct("item"))), F.lit(1)
        )
        weights = prepare_join_side(
            item_shingles.groupBy("shingle").agg(weight.alias("weight"))
        )
        items = checkpoint(_fingerprint_items(item_shingles.join(weights, "shingle")))
        # Safe to collect: there are fewer than sqrt(2 * benchmark word count) distinct sizes.
        min_weight_by_size = dict(
            items.groupBy("size").agg(F.min("item_weight")).collect()
        ) or {1: 1}

        keys = alias_columns(build_row_keys(self.id_col, self.text_col))
        weighted_shingles = (
            self._shingles(docs, self.text_col, *keys)
            .join(weights, "shingle")
            .distinct()
        )
        windows = self._windows(weighted_shingles, min_weight_by_size)
        index_entries = self.index.entries(
            items.select("item", "size", "item_print"), "item_print"
        )
        candidates = self.index.search(
            windows, "print", prepare_join_side(index_entries), "item_print", ["size"]
        )
        item_details = items.select("item", "item_id", "item_terms", "item_weight")
        candidates = candidates.join(
            prepare_join_side(item_details, 16 * F.size("item_terms")), "item"
        )
        overlap = _sum_term_weights("array_intersect(terms, item_terms)") / F.col(
            "item_weight"
        )
        return candidates.withColumn("similarity", overlap).filter(
            F.col("similarity") >= self.threshold
        )

    def _shingles(self, df: DataFrame, text_col: str, *keys: Column) -> DataFrame:
        words = F.regexp_extract_all(
            F.lower(text_or_empty(text_col)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
        words_sql = ", ".join(
            f"get(words, at + {offset})" for offset in range(self.width)
        )
        starts_sql = f"sequence(0, greatest(size(words) - {self.width}, 0))"
        shingles_sql = f"if(size(words) > 0, transform({starts_sql}, at -> xxhash64({words_sql})), NULL)"
        tokenized = df.select(*keys, words.alias("words"))
        return tokenized.selectExpr(
            "*", f"posexplode({shingles_sql}) AS (position, shingle)"
        ).drop("words")

    def _windows(
        self, weighted_shingles: DataFrame, min_weight_by_size: dict[int, int]
    ) -> DataFrame:
        """Fingerprint the windows with enough weight to match the lowest-weight item of their size.

        Windows start only at weighted shingles, since shifting a window forward to its first
        weighted shingle never reduces its overlap.
        """
        max_size = max(min_weight_by_size)
        segment_size = max(SEGMENT_WORDS, max_size)
        segments_sql = f"sequence(greatest(position - {max_size}, 0) div {segment_size}, position div {segment_size})"
        weighted_shingles = weighted_shingles.selectExpr(
            "*", TERM_EXPR, f"explode({segments_sql}) AS stretch"
        )
        sizes_sql = ", ".join(
            f"({size}, {weight})" for size, weight in sorted(min_weight_by_size.items())
        )
        return (
            _compute_vote_prefix_sums(weighted_shingles)
            .selectExpr("*", "posexplode(positions) AS (first, start_word)")
            .filter(f"start_word div {segment_size} = stretch")
            .selectExpr("*", f"inline(array({sizes_sql})) AS (size, least)")
            .selectExpr(
                "*",
                "ranks[least(start_word - positions[0] + size, size(ranks)) - 1] stop",
            )
            .filter(
                F.expr("(weights[stop] - weights[first]) / least") >= self.threshold
            )
            .selectExpr("*", "tallies[stop] AS after", "tallies[first] AS before")
            .select(
                *ROW_KEY_COLUMNS,
                "start_word",
                "size",
                F.expr("slice(terms, first + 1, stop - first) AS terms"),
                simhash.fingerprint("after", minus="before").alias("print"),
            )
        )


def _sum_term_weights(terms_sql: str) -> Column:
    return F.expr(
        f"aggregate({terms_sql}, 0L, (total, term) -> total + pmod(term, {MAX_WEIGHT}) + 1)"
    )


def _fingerprint_items(shingles: DataFrame) -> DataFrame:
    vote_sums_sql = ", ".join(
        f"sum({vote})" for vote in simhash.bit_vote_exprs("shingle", "weight")
    )
    agg_exprs = (
        "int(count(*)) size",
        "collect_set(term) item_terms",
        f"array({vote_sums_sql}) tallies",
    )
    items = (
        shingles.selectExpr("*", TERM_EXPR)
        .groupBy("item", "item_id")
        .agg(*map(F.expr, agg_exprs))
    )
    return items.withColumns(
        {
            "item_print": simhash.fingerprint("tallies"),
            "item_weight": _sum_term_weights("item_terms"),
        }
    ).drop("tallies")


def _compute_vote_prefix_sums(weighted_shingles: DataFrame) -> DataFrame:
    """Collect each segment's shingles into arrays, with prefix sums of their weights and bit votes.

    The prefix sums have a leading zero. ``ranks`` is the cumulative number of weighted shingles at
    each word position, starting from the position of the first one.
    """
    running_window = f"OVER (PARTITION BY {', '.join(ROW_KEY_COLUMNS)}, stretch ORDER BY position ROWS UNBOUNDED PRECEDING)"
    vote_sums_sql = ", ".join(
        f"sum({vote}) {running_window}"
        for vote in simhash.bit_vote_exprs("shingle", "weight")
    )
    shingle_sql = f"struct(position, term, sum(weight) {running_window} weight, array({vote_sums_sql}) tallies) voter"
    sorted_shingles = F.sort_array(F.collect_list("voter")).alias("voters")
    gap_sql = "coalesce(get(voters, at + 1).position - voter.position, 1)"
    segments = (
        weighted_shingles.selectExpr(*ROW_KEY_COLUMNS, "stretch", shingle_sql)
        .groupBy(*ROW_KEY_COLUMNS, "stretch")
        .agg(sorted_shingles)
    )
    return segments.selectExpr(
        *ROW_KEY_COLUMNS,
        "stretch",
        "voters.position AS positions",
        "voters.term AS terms",
        "concat(array(0L), voters.weight) AS weights",
        f"concat(array(array_repeat(0L, {simhash.FINGERPRINT_BITS})), voters.tallies) AS tallies",
        f"flatten(transform(voters, (voter, at) -> array_repeat(at + 1, {gap_sql}))) AS ranks",
    )
