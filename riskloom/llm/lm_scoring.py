"""Score texts with an n-gram language model backed by a log-frequency Bloom filter."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import batches
from riskloom.llm.batches import (
    Columns,
    from_blobs,
    offsets_of,
    find_run_offsets,
    to_blobs,
)
from riskloom.llm.bloom import (
    LogFrequencyFilter,
    build_shard,
    levels_to_mean_counts,
    assign_shards,
)
from riskloom.llm.frames import (
    deduplicate_rows,
    prepare_join_side,
    join_lookup,
    materialise,
    alias_columns,
    build_row_keys,
    compute_shard_count,
    text_or_empty,
)
from riskloom.llm.words import count_values_per_segment, hash_words, mix64
from riskloom.session import broadcast_by_value

# Sentinel hash for the end-of-text token.
END_TOKEN_HASH = np.uint64(0)
SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
# Bytes of text scored per chunk. A worker needs 25x this for its arrays, plus the full filter.
PROBE_CHUNK_BYTES = 1 << 20
SHARD_SIZE_COLUMNS = ("shard", "word_count", "types")
ROW_KEY_COLUMNS = ("row_id", "text_hash")

CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NgramSettings:
    """Storage and smoothing settings for the n-gram model.

    Each order is interpolated with the next lower order using the weight
    ``mixing * c / (c + prior)``, where c is the context count. The lowest order is an add-one
    smoothed unigram model. With 12 ``bits_per_entry``, the false positive rate is about 1%. One
    filter shard is built per ``shard_bytes`` of training text. A filter too large to broadcast is
    queried in blocks of about ``block_bytes`` of text.
    """

    order: int = 2
    mixing: float = 0.4
    prior: float = 8.0
    bits_per_entry: int = 12
    shard_bytes: int = 8 << 20
    block_bytes: int = 4 << 20


class _Scorer(NamedTuple):
    """Scores texts using the model settings and the training corpus totals."""

    settings: NgramSettings
    texts: int
    tokens: int
    distinct_tokens: int

    def score(
        self, texts: pa.Array, lookup_quantised: CountLookup, lookup_exact: CountLookup
    ) -> Columns:
        keys, offsets = _hash_ngrams(texts, self.settings.order)
        starts = offsets[:-1]
        denominator = self.tokens + self.distinct_tokens + 1
        vocabulary = pa.array(keys[0]).dictionary_encode()
        tokens = vocabulary.dictionary.to_numpy()
        codes = vocabulary.indices.to_numpy()
        exact_counts = lookup_exact(tokens)[codes]
        counts = lookup_quantised(tokens)[codes].clip(max=self.tokens)
        probability = (counts + 1) / denominator
        for ngrams in keys[1:]:
            context_counts = np.roll(counts, 1)
            context_counts[starts] = self.texts
            # An n-gram's count cannot exceed its prefix's or suffix's; capping removes most false positives.
            distinct, inverse = np.unique(ngrams, return_inverse=True)
            counts = np.minimum(
                lookup_quantised(distinct)[inverse], np.minimum(context_counts, counts)
            )
            weight = self.settings.mixing / (context_counts + self.settings.prior)
            probability += weight * (counts - context_counts * probability)
        return {
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(exact_counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((exact_counts + 1) / denominator), starts
            ),
            "score": np.add.reduceat(np.log10(probability), starts),
        }


class _Counts(NamedTuple):
    """In-memory filter shards with their sorted token hashes and exact token counts."""

    filter: LogFrequencyFilter
    tokens: np.ndarray
    token_counts: np.ndarray

    @classmethod
    def of(
        cls,
        shard_sizes: Iterable[Sequence[int]],
        rows: Iterable[Mapping],
        num_shards: int,
    ) -> "_Counts":
        """Stream shards into arrays preallocated from each shard's (id, word count, distinct tokens)."""
        shard_ids, *counts = np.array(sorted(shard_sizes), np.int64).reshape(-1, 3).T
        word_starts, token_starts = map(offsets_of, counts)
        starts = {
            "words": word_starts,
            "tokens": token_starts,
            "token_counts": token_starts,
        }
        arrays = {
            name: np.empty(offsets[-1], np.uint64) for name, offsets in starts.items()
        }
        for row in rows:
            idx = shard_ids.searchsorted(row["shard"])
            for name, offsets in starts.items():
                arrays[name][offsets[idx] : offsets[idx + 1]] = np.frombuffer(
                    row[name], np.uint64
                )
        bloom = LogFrequencyFilter(arrays["words"], word_starts, shard_ids, num_shards)
        return cls(bloom, arrays["tokens"], arrays["token_counts"].view(np.int64))

    def exact(self, keys: np.ndarray) -> np.ndarray:
        return _find(self.tokens, self.token_counts, keys)


@dataclass(frozen=True)
class BloomLanguageModel:
    """Corpus-wide n-gram counts, stored as a materialised table with one row per filter shard.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or
    empty text yields only the end token. Duplicate rows are all counted. A model fitted on an empty
    table has an empty vocabulary and assigns every text a log-probability of 0.
    """

    table: DataFrame
    shards: int
    size_bytes: int
    scorer: _Scorer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: NgramSettings = NgramSettings(),
        text_col: str = "text",
    ) -> "BloomLanguageModel":
        """Count all n-grams in the corpus, pre-aggregating within each chunk before the shuffle."""
        texts = docs.select(text_or_empty(text_col).alias("text"))
        num_shards = compute_shard_count(texts, settings.shard_bytes)

        def count_ngrams(record_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in batches.iter_text_chunks(record_batches):
                for order, keys in enumerate(
                    _hash_ngrams(chunk["text"], settings.order)[0], 1
                ):
                    yield _compute_partial_counts(keys, order, num_shards)

        partial_counts = batches.map_batches(
            texts, count_ngrams, "shard long, n int, keys binary, counts binary"
        )
        table = batches.map_groups(
            partial_counts,
            ["shard"],
            partial(_build_shard_row, bits_per_entry=settings.bits_per_entry),
            "shard long, words binary, tokens binary, token_counts binary, "
            "texts long, total long, types long",
        )
        table = materialise(
            table.withColumn("word_count", F.expr("length(words) div 8"))
        )
        size_expr = F.expr("8 * word_count + 16 * types")
        sums = (
            F.zeroifnull(F.sum(measure))
            for measure in (size_expr, "texts", "total", "types")
        )
        size_bytes, *totals = table.agg(*sums).first()
        return cls(table, num_shards, size_bytes, _Scorer(settings, *totals))

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.scorer.tokens

    def score(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        max_broadcast_bytes: int = 256 << 20,
    ) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` and two log10 probabilities of the text.

        ``score`` uses the full model, and ``base_score`` uses exact add-one smoothed unigrams. The
        filter is broadcast if it fits in ``max_broadcast_bytes``. Otherwise the n-grams are
        shuffled to the filter's shards, which gives the same result.
        """
        scorer = self.scorer
        text = text_or_empty(text_col)
        if self.size_bytes <= max_broadcast_bytes:
            shard_sizes = self.table.select(*SHARD_SIZE_COLUMNS).collect()
            counts = _Counts.of(shard_sizes, self.table.toLocalIterator(), self.shards)
            counts_bc = broadcast_by_value(docs.sparkSession, counts)

            def score_with_broadcast(texts: pa.Array) -> Columns:
                return scorer.score(
                    texts, counts_bc.value.filter.counts, counts_bc.value.exact
                )

            return batches.with_batch_columns(
                docs, score_with_broadcast, SCORE_SCHEMA, text, limit=PROBE_CHUNK_BYTES
            )

        join_keys = build_row_keys(id_col, text_col)
        scores = self._score_in_blocks(
            docs.select(*alias_columns(join_keys), text.alias("text"))
        )
        return join_lookup(docs, prepare_join_side(materialise(scores)), join_keys)

    def _score_in_blocks(self, texts: DataFrame) -> DataFrame:
        """Score deduplicated rows in size-bounded blocks, looking up each n-gram once per block.

        Each block sends one row of packed keys to each shard. Responses preserve key order, so the
        keys do not need to be shuffled back.
        """
        scorer = self.scorer
        num_shards = self.shards
        settings = self.scorer.settings
        schema = f"{texts.select(*ROW_KEY_COLUMNS).schema.toNullable().toDDL()}, {SCORE_SCHEMA}"

        def get_distinct_keys(texts: pa.Array) -> np.ndarray:
            keys = np.sort(np.concatenate(_hash_ngrams(texts, settings.order)[0]))
            return keys[find_run_offsets(keys)[:-1]]

        def build_requests(block: pa.RecordBatch) -> Columns:
            columns, bounds = _pack_keys_by_shard(
                get_distinct_keys(block["text"]), num_shards
            )
            return columns | {
                "block": np.full(len(bounds) - 1, block["block"][0].as_py())
            }

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            texts = block["text"].combine_chunks()
            responses = responses.sort_by("shard")
            keys = get_distinct_keys(texts)
            quantised = levels_to_mean_counts(
                from_blobs(responses["levels"].combine_chunks(), np.uint8)[0]
            )
            exact = from_blobs(responses["exact"].combine_chunks(), np.int64)[0]
            lookups = partial(_find, keys, quantised), partial(_find, keys, exact)
            return pa.table(
                {key: block[key] for key in ROW_KEY_COLUMNS}
                | scorer.score(texts, *lookups)
            )

        num_blocks = compute_shard_count(texts, settings.block_bytes)
        block_id = F.pmod(F.xxhash64(*ROW_KEY_COLUMNS), F.lit(num_blocks))
        blocks = deduplicate_rows(texts, ROW_KEY_COLUMNS).withColumn("block", block_id)
        requests = batches.map_groups(
            blocks, ["block"], build_requests, "shard long, block long, keys binary"
        )
        responses = self._answer(requests).groupBy("block")
        return (
            blocks.groupBy("block").cogroup(responses).applyInArrow(score_block, schema)
        )

    def _answer(self, requests: DataFrame) -> DataFrame:
        """Look up the requested keys. Each shard sorts before its requests, so any number can be streamed."""
        num_shards = self.shards

        def lookup_counts(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            counts = _Counts.of([], [], num_shards)
            for batch in record_batches:
                for start, stop in pairwise(
                    find_run_offsets(batch["shard"].to_numpy()).tolist()
                ):
                    run = batch[start:stop]
                    if not run["block"][0].is_valid:
                        shard_rows, run = run[:1].to_pylist(), run[1:]
                        counts = _Counts.of(
                            map(itemgetter(*SHARD_SIZE_COLUMNS), shard_rows),
                            shard_rows,
                            num_shards,
                        )
                    keys, offsets = from_blobs(run["keys"], np.uint64)
                    yield {
                        "shard": run["shard"],
                        "block": run["block"],
                        "levels": to_blobs(counts.filter.levels(keys), offsets),
                        "exact": to_blobs(counts.exact(keys), offsets),
                    }

        combined = self.table.unionByName(requests, allowMissingColumns=True)
        combined = combined.repartition("shard").sortWithinPartitions(
            "shard", F.asc_nulls_first("block")
        )
        schema = "shard long, block long, levels binary, exact binary"
        return batches.map_batches(combined, lookup_counts, schema)


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashes of the n-grams ending at each token, one array per order, and text offsets."""
    word_hashes, offsets = hash_words(texts)
    keys = [np.insert(word_hashes, offsets[1:], END_TOKEN_HASH)]
    offsets = offsets + np.arange(len(offsets))
    for context_length in range(1, order):
        context = np.roll(keys[-1], 1)
        context[offsets[:-1]] = context_length
        keys.append(mix64(mix64(context) + keys[0]))
    return keys, offsets


def _pack_keys_by_shard(
    sorted_keys: np.ndarray, num_shards: int
) -> tuple[Columns, np.ndarray]:
    """Pack the keys into one row per shard, and return the rows and their key offsets."""
    shard_ids = assign_shards(sorted_keys, num_shards)
    bounds = find_run_offsets(shard_ids)
    return {
        "shard": shard_ids[bounds[:-1]],
        "keys": to_blobs(sorted_keys, bounds),
    }, bounds


def _compute_partial_counts(keys: np.ndarray, order: int, num_shards: int) -> Columns:
    keys, counts = np.unique(keys, return_counts=True)
    columns, bounds = _pack_keys_by_shard(keys, num_shards)
    counts = to_blobs(counts.astype(np.uint32), bounds)
    return columns | {"n": np.full(len(bounds) - 1, order), "counts": counts}


def _build_shard_row(parts: pa.RecordBatch, bits_per_entry: int) -> Columns:
    keys, offsets = from_blobs(parts["keys"], np.uint64)
    sort_order = np.argsort(keys)
    starts = find_run_offsets(keys[sort_order])[:-1]
    counts = np.add.reduceat(
        from_blobs(parts["counts"], np.uint32)[0][sort_order], starts, dtype=int
    )
    is_unigram = (parts["n"].to_numpy() == 1).repeat(np.diff(offsets))[
        sort_order[starts]
    ]
    keys = keys[sort_order[starts]]
    row = {
        "shard": parts["shard"][0].as_py(),
        "words": build_shard(keys, counts, bits_per_entry).tobytes(),
        "tokens": keys[is_unigram].tobytes(),
        "token_counts": counts[is_unigram].tobytes(),
        "texts": counts[keys == END_TOKEN_HASH].sum(),
        "total": counts[is_unigram].sum(),
        "types": is_unigram.sum(),
    }
    return {name: [value] for name, value in row.items()}


def _find(sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up the value of each key by binary search, returning 0 for missing keys."""
    if not len(sorted_keys):
        return np.zeros(len(keys), values.dtype)
    # Search in ascending key order for better CPU cache locality on large tables.
    sort_order = np.argsort(keys)
    indices = np.empty(len(keys), np.int64)
    indices[sort_order] = sorted_keys.searchsorted(keys[sort_order]).clip(
        max=len(sorted_keys) - 1
    )
    return np.where(sorted_keys[indices] == keys, values[indices], 0)
