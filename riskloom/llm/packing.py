"""Pack tokenised documents into training sequences, grouping lexically similar documents."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
from riskloom.llm.bm25 import CorpusStatistics, ShardIndex, TermCounts
from riskloom.llm.frames import text_or_empty, deterministic_uniform
from riskloom.llm.token_ids import TokenEncoder
from riskloom.session import broadcast_by_value

# A shard's sequence ids start at its shard id multiplied by this value.
SEQUENCES_PER_SHARD = 1 << 36
# Term frequencies are shuffled as one byte; the BM25 weight saturates well below this cap.
MAX_TERM_COUNT = 255


@dataclass(frozen=True)
class RetrievalPacker:
    """Fills each sequence with a seed document and its top-ranked unused BM25 neighbours.

    Documents are partitioned by topic into shards of about ``shard_bytes`` of text. Each shard has
    its own index but uses corpus-wide term weights. A neighbour that overflows a sequence is split
    and seeds the next one, so only the last sequence of a shard can be short.

    Each document is encoded as its token ids followed by ``separator``; a null or empty text yields
    only the separator. Duplicate rows are all packed, and an empty table produces no pieces.
    """

    tokenizer_path: str
    window: int = 1024
    separator: int = 0
    shard_bytes: int = 4 << 20
    id_col: str = "doc_id"
    text_col: str = "text"

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return one row per document piece, with the document's integer id.

        A piece holds ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``,
        and is placed at ``offset`` in sequence ``sequence_id``. ``token_ids`` are little-endian
        32-bit integers.
        """
        text = F.make_valid_utf8(text_or_empty(self.text_col))
        texts = docs.select(F.col(self.id_col).alias("id"), text.alias("text"))
        statistics = broadcast_by_value(
            docs.sparkSession, CorpusStatistics.gather(texts)
        )
        encoder = TokenEncoder(self.tokenizer_path)
        id_type = np.promote_types(encoder.id_type, np.min_scalar_type(self.separator))
        encoder = broadcast_by_value(docs.sparkSession, encoder)
        batches.release_freed_memory()

        def tokenise_and_assign_shards(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            topic_bytes = statistics.value.topic_bytes
            topic_starts = topic_bytes.cumsum() - topic_bytes
            for chunk in batches.iter_text_chunks(record_batches):
                token_ids, offsets = encoder.value.encode(chunk["text"])
                token_ids = np.insert(
                    token_ids.astype(id_type, copy=False), offsets[1:], self.separator
                )
                term_counts = TermCounts.of(chunk["text"])
                # Topics occupy contiguous byte ranges, so a large one spreads evenly over several shards.
                topics = term_counts.topics()
                byte_positions = (
                    topic_starts[topics]
                    + topic_bytes[topics] * chunk["draw"].to_numpy()
                )
                frequencies = np.minimum(term_counts.counts, MAX_TERM_COUNT).astype(
                    np.uint8
                )
                yield {
                    "shard": (byte_positions // self.shard_bytes).astype(np.int64),
                    "id": chunk["id"],
                    "draw": chunk["draw"],
                    "ids": to_blobs(token_ids, offsets + np.arange(len(offsets))),
                    "terms": to_blobs(term_counts.terms, term_counts.offsets),
                    "counts": to_blobs(frequencies, term_counts.offsets),
                }

        def pack_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            first_sequence_id = 0
            for shard in _group_by_shard(record_batches, 4 * self.shard_bytes):
                first_sequence_id = max(
                    first_sequence_id, shard["shard"][0].as_py() * SEQUENCES_PER_SHARD
                )
                pieces = self._pack_shard(
                    shard, statistics.value, id_type, first_sequence_id
                )
                first_sequence_id = int(pieces["sequence_id"][-1]) + 1
                yield pieces

        tokenised = batches.map_batches(
            texts.withColumn("draw", deterministic_uniform("id", "text")),
            tokenise_and_assign_shards,
            "shard long, id long, draw double, ids binary, terms binary, counts binary",
        )
        pieces = batches.map_batches(
            tokenised.repartition("shard").sortWithinPartitions("shard", "id", "draw"),
            pack_partition,
            "id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
            "token_ids binary",
        )
        return pieces.withColumnRenamed("id", self.id_col)

    def _pack_shard(
        self,
        shard: pa.RecordBatch,
        statistics: CorpusStatistics,
        id_type: np.dtype,
        first_sequence_id: int,
    ) -> Columns:
        doc_lengths = np.diff(from_blobs(shard["ids"], id_type)[1])
        terms, _ = from_blobs(shard["terms"], np.int32)
        index = ShardIndex(
            TermCounts(terms, *from_blobs(shard["counts"], np.uint8)), statistics
        )
        order = np.array(self._arrange(index, doc_lengths.tolist()))
        doc_offsets = offsets_of(doc_lengths[order])
        boundaries = np.union1d(doc_offsets, np.arange(0, doc_offsets[-1], self.window))
        ranks = doc_offsets.searchsorted(boundaries[:-1], "right") - 1
        token_stream, _ = from_blobs(shard["ids"].take(order), id_type)
        return {
            "id": shard["id"].take(order[ranks]),
            "start": boundaries[:-1] - doc_offsets[ranks],
            "length": np.diff(boundaries),
            "doc_tokens": doc_lengths[order[ranks]],
            "sequence_id": first_sequence_id + boundaries[:-1] // self.window,
            "offset": boundaries[:-1] % self.window,
            "token_ids": to_blobs(token_stream.astype("<u4"), boundaries),
        }

    def _arrange(self, index: ShardIndex, doc_lengths: list[int]) -> list[int]:
        """Order the documents so that each sequence is filled with its seed document's neighbours."""
        index.take(0)
        order, num_tokens = [0], doc_lengths[0]
        while len(order) < len(doc_lengths):
            num_tokens %= self.window
            for neighbour in index.neighbours(order[-1]):
                order.append(neighbour)
                num_tokens += doc_lengths[neighbour]
                if num_tokens >= self.window:
                    break
        return order


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into unpadded ``token_ids`` sequences, with ``piece_lengths`` for masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    lengths = F.col("pieces.length").alias("piece_lengths")
    return sequences.select("sequence_id", token_ids.alias("token_ids"), lengths)


def _group_by_shard(
    record_batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group sorted rows by shard, splitting shards that duplicate rows push over ``max_bytes``."""

    def iter_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        bytes_per_shard = Counter()
        for batch in record_batches:
            shard_ids = batch["shard"].to_numpy()
            row_bytes = (
                pc.binary_length(batch["ids"]).to_numpy().astype(np.int64)
                + batches.ROW_OVERHEAD_BYTES
            )
            for start, stop in pairwise(find_run_offsets(shard_ids).tolist()):
                byte_offsets = (
                    offsets_of(row_bytes[start:stop])
                    + bytes_per_shard[shard_ids[start]]
                )
                part_ids, bytes_per_shard[shard_ids[start]] = (
                    byte_offsets[:-1] // max_bytes,
                    byte_offsets[-1],
                )
                for low, high in pairwise(find_run_offsets(part_ids).tolist()):
                    yield (shard_ids[start], part_ids[low]), batch[
                        start + low : start + high
                    ]

    for _, group in groupby(iter_slices(), key=itemgetter(0)):
        yield pa.concat_batches([batch for _, batch in group])
