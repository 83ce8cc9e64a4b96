"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

Identical windows of ``length`` bytes have the same *anchor* (minimizer): their shorter substring
with the smallest hash. Consecutive windows with the same anchor form a *segment*. If an anchor
occurs only once, its windows are unique and are skipped. The remaining segments are deduplicated
and partitioned by anchor into shards, so identical windows end up in the same shard and are
adjacent in its suffix array.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import batches
from riskloom.llm.batches import Columns, byte_view, offsets_of, concat_ranges, to_blobs
from riskloom.llm.frames import (
    prepare_join_side,
    join_lookup,
    materialise,
    compute_shard_count,
    text_or_empty,
    unique_column_name,
)
from riskloom.llm.minimizers import split_into_segments
from riskloom.llm.suffix_array import SUFFIXES_PER_BUCKET, DifferenceCoverSorter
from riskloom.sources.storage import resolve_work_dir
from riskloom.sources.tables import write_table

SPANS_SCHEMA = "array<struct<start:long,end:long>>"


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every byte covered by a substring of ``length`` bytes that occurs more than once.

    Texts are treated as UTF-8 bytes, and null as empty. Matches never span rows, but may occur
    within one row and may overlap. All occurrences are removed, including the first, so duplicate
    rows of at least ``length`` bytes become empty. Empty input gives empty output. ``shard_bytes``
    limits the text size per suffix array and ``bucket_suffixes`` limits how much of that array is
    held in memory; neither affects the result.
    """

    length: int = 200
    shard_bytes: int = 2 << 20
    bucket_suffixes: int = SUFFIXES_PER_BUCKET
    id_col: str = "doc_id"
    text_col: str = "text"

    def apply(self, docs_df: DataFrame) -> DataFrame:
        """Add ``removed_spans`` (maximal byte ranges, end exclusive) and ``kept_bytes`` columns.

        A span may end inside a multi-byte character, so decode ``kept_bytes`` leniently.
        """
        text_bytes = text_or_empty(self.text_col).cast("binary")
        join_key = F.xxhash64(F.col(self.id_col), text_bytes)
        texts = docs_df.select(
            join_key.alias("key"), text_bytes.alias("text"), F.lit(1).alias("copies")
        )
        spans_col = unique_column_name(docs_df, "_repeated")
        spans_df = self._repeated_spans(texts, max(self.length // 3, 1))
        joined_df = join_lookup(
            docs_df, spans_df.withColumnRenamed("spans", spans_col), {"key": join_key}
        )
        schema = f"removed_spans {SPANS_SCHEMA}, kept_bytes binary"
        return batches.with_batch_columns(
            joined_df, _remove_spans, schema, text_bytes, F.col(spans_col)
        ).drop(spans_col)

    def _repeated_spans(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return the ``spans`` covered by duplicate windows for each ``key``. Spans may overlap."""
        occurrences_df = self._shared_segments(texts, anchor_bytes)
        distinct_df = occurrences_df.groupBy("anchor", "digest", "size").agg(
            F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("at")
        )
        segment_ref = F.struct("at.start", "size", "anchor", "digest", "copies")
        segment_refs_df = distinct_df.groupBy("at.key").agg(
            F.collect_list(segment_ref).alias("wanted")
        )
        segments_df = materialise(
            texts.drop("copies")
            .join(_stored(segment_refs_df), "key")
            .select("text", F.inline("wanted"))
            .withColumn("text", F.expr("substr(text, start + 1, size)"))
            .selectExpr("anchor", "digest AS key", "text", "copies")
        )
        segment_spans_df = self._sorted_out(
            segments_df, anchor_bytes
        ).withColumnRenamed("key", "digest")
        spans_df = occurrences_df.join(segment_spans_df, "digest").select(
            "key", "start", F.explode("spans")
        )
        span = F.expr("struct(start + col.start AS start, start + col.end AS end)")
        spans_df = spans_df.select("key", span.alias("span")).distinct()
        return _stored(
            spans_df.groupBy("key").agg(F.collect_list("span").alias("spans"))
        )

    def _shared_segments(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return the metadata (no text) of segments whose anchor occurs more than once."""

        def segment_batches(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for chunk in batches.iter_text_chunks(record_batches):
                segments = split_into_segments(
                    *byte_view(chunk["text"]), self.length, anchor_bytes
                )
                parent_columns = {
                    name: chunk[name].take(segments.text) for name in ("key", "copies")
                }
                yield segments._asdict() | parent_columns

        schema = "key long, copies long, start int, size int, anchor long, digest long"
        work_dir = resolve_work_dir(texts.sparkSession)
        segments_df = write_table(
            batches.map_batches(texts, segment_batches, schema), work_dir, "segments"
        )
        anchor_counts_df = segments_df.groupBy("anchor").agg(
            F.sum("copies").alias("count")
        )
        shared_anchors_df = _stored(
            anchor_counts_df.filter("count > 1").select("anchor")
        )
        return materialise(segments_df.join(shared_anchors_df, "anchor", "left_semi"))

    def _sorted_out(self, segments_df: DataFrame, anchor_bytes: int) -> DataFrame:
        """Find the duplicate spans in distinct segments, using shards of bounded size.

        Segments of a skewed anchor that would overflow a shard are split recursively with longer
        anchors. The recursion ends at the latest when an anchor is a whole window, which has only
        one distinct segment.
        """
        anchor_sizes_df = segments_df.groupBy("anchor").agg(
            F.sum(F.octet_length("text")).alias("bytes")
        )
        is_splittable = F.lit(anchor_bytes < self.length)
        skewed_anchors_df = prepare_join_side(
            anchor_sizes_df.filter(is_splittable & (F.col("bytes") > self.shard_bytes))
        )
        shard_id = F.pmod(
            "anchor", F.lit(compute_shard_count(segments_df, self.shard_bytes))
        )
        sharded_df = segments_df.join(
            skewed_anchors_df, "anchor", "left_anti"
        ).withColumn("shard", shard_id)
        spans_df = batches.map_groups(
            sharded_df, ["shard"], self._sort_shard, f"key long, spans {SPANS_SCHEMA}"
        )
        if skewed_anchors_df.count():
            next_anchor_bytes = self.length - (self.length - anchor_bytes) // 4
            skewed_segments_df = segments_df.join(
                skewed_anchors_df, "anchor", "left_semi"
            ).drop("anchor")
            spans_df = spans_df.union(
                self._repeated_spans(
                    skewed_segments_df.dropDuplicates(["key"]), next_anchor_bytes
                )
            )
        return _stored(spans_df)

    def _sort_shard(self, segments: pa.RecordBatch) -> Columns:
        """Return the spans of windows that occur more than once in a shard, counting ``copies``."""
        segments = segments.take(np.unique(segments["key"], return_index=True)[1])
        data, offsets = byte_view(segments["text"])
        window_starts = concat_ranges(
            offsets[:-1], np.diff(offsets) - self.length + 1
        ).astype(np.int32)
        is_duplicate = (segments["copies"].to_numpy() > 1).repeat(np.diff(offsets))
        sorter = DifferenceCoverSorter(data)
        prev_suffix = window_starts[:0]
        for bucket in sorter.buckets(window_starts, self.bucket_suffixes):
            suffixes = np.concatenate([prev_suffix, bucket])
            matches_next = sorter.agree(suffixes[:-1], suffixes[1:], self.length)
            is_duplicate[suffixes[:-1][matches_next]] = is_duplicate[
                suffixes[1:][matches_next]
            ] = True
            prev_suffix = bucket[-1:]
        starts = window_starts[is_duplicate[window_starts]].astype(np.int64)
        spans = _merge_spans(starts, starts + self.length, offsets)
        has_spans = spans.value_lengths().to_numpy() > 0
        return {
            "key": segments["key"].filter(has_spans),
            "spans": spans.filter(has_spans),
        }


def _stored(df: DataFrame) -> DataFrame:
    """Materialise a join input and hint a sort-merge join; it grows too large to broadcast."""
    return materialise(df).hint("merge")


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Merge spans over concatenated texts, sorted by start, into maximal spans per text."""
    text_indices = offsets.searchsorted(starts, "right") - 1
    max_ends = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    text_indices = text_indices[is_new_span]
    bounds = (
        starts[is_new_span] - offsets[text_indices],
        max_ends[np.roll(is_new_span, -1)] - offsets[text_indices],
    )
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.ListArray.from_arrays(
        text_indices.searchsorted(np.arange(len(offsets))), spans
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
    data, offsets = byte_view(texts)

    def to_absolute_bounds(span_lists: pa.ListArray) -> list[np.ndarray]:
        base_offsets = offsets[:-1].repeat(span_lists.value_lengths().fill_null(0))
        return [
            bound.to_numpy() + base_offsets for bound in span_lists.flatten().flatten()
        ]

    starts, ends = to_absolute_bounds(spans)
    order = np.argsort(starts)
    merged_spans = _merge_spans(starts[order], ends[order], offsets)
    starts, ends = to_absolute_bounds(merged_spans)
    cumulative_removed = offsets_of(ends - starts)[merged_spans.offsets]
    kept_bytes = np.delete(data, concat_ranges(starts, ends - starts))
    return {
        "removed_spans": merged_spans,
        "kept_bytes": to_blobs(kept_bytes, offsets - cumulative_removed),
    }
