"""Tests for suffix sorting, minimizer anchors and substring deduplication against brute force."""

from collections import Counter
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.batches import offsets_of
from riskloom.llm.minimizers import BLOCK_WINDOWS, split_into_segments
from riskloom.llm.substring_dedup import SubstringDedup
from riskloom.llm.suffix_array import COVER, PERIOD, DifferenceCoverSorter
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_random_text,
)

BYTE_RUNS = st.tuples(
    st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abc" * 9]), st.integers(1, 60)
)
REPETITIVE_BYTES = st.lists(BYTE_RUNS, max_size=5).map(
    lambda runs: b"".join(unit * n for unit, n in runs)
)


def assert_equals_brute_force(rows, length):
    texts = [(row.text or "").encode() for row in rows]
    window_counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    for row, text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = True
        expected_spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        assert [list(span) for span in row.removed_spans] == expected_spans.tolist()
        assert row.kept_bytes == np.frombuffer(text, np.uint8)[~removed_mask].tobytes()


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@given(REPETITIVE_BYTES, st.sampled_from([50, 400]))
def test_bounded_buckets_concatenate_to_suffix_array(text, max_bucket_size):
    sorter = DifferenceCoverSorter(np.frombuffer(text, np.uint8))
    buckets = list(sorter.buckets(np.arange(len(text)), max_bucket_size))
    assert all(len(bucket) <= max_bucket_size for bucket in buckets)
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    assert [pos for bucket in buckets for pos in bucket] == expected


def assert_segments_cover_windows(texts, window_size, anchor_size):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = offsets_of(list(map(len, texts)))
    anchor_by_window, covered = {}, []
    for text_idx, start, size, key, _ in zip(
        *split_into_segments(data, offsets, window_size, anchor_size)
    ):
        for pos in range(start, start + size - window_size + 1):
            covered.append((text_idx, pos))
            assert (
                anchor_by_window.setdefault(
                    texts[text_idx][pos : pos + window_size], key
                )
                == key
            )
    assert covered == [
        (i, pos) for i, t in enumerate(texts) for pos in range(len(t) - window_size + 1)
    ]


@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=4),
    st.integers(1, 20),
    st.integers(0, 30),
)
def test_identical_windows_have_same_anchor(texts, anchor_size, extra_bytes):
    assert_segments_cover_windows(texts, anchor_size + extra_bytes, anchor_size)


def test_anchors_are_independent_of_block_boundaries():
    text = Random(0).randbytes(BLOCK_WINDOWS + 777)
    assert_segments_cover_windows([text, b"", text], 200, 66)


def test_removes_repeats_at_min_length_and_keeps_shorter_ones(spark):
    rng = Random(9)
    exact, short, split, inner = (
        make_random_text(rng, 80)[:size] for size in (200, 199, 300, 250)
    )
    long_text = make_random_text(rng, 20_000, "abcéß")
    duplicate_text = make_random_text(rng, 50)
    texts = [
        *(f"1{exact}2", f"3{exact}4", f"1{short}2", f"3{short}4", f"{inner}|{inner}"),
        *(split[:150], split[150:], split, "a" * 200, "b" * 201, "xy" * 3000),
        *(
            long_text,
            replace_random_words(rng, long_text, 300),
            make_random_text(rng, 500),
        ),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *enumerate(texts),
            (77, duplicate_text),
            (77, duplicate_text),
            *EDGE_CASE_ROWS,
        ],
    )
    result_df = SubstringDedup().apply(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_spans", "kept_bytes"]
    rows = result_df.collect()
    assert len(rows) == docs_df.count()
    assert_equals_brute_force(rows, 200)


def test_passage_shared_by_all_documents_is_split_by_longer_anchors(
    spark, without_broadcasts
):
    rng = Random(4)
    passage = make_random_text(rng, 6)
    texts = [
        make_random_text(rng, 9, "ab") + passage + make_random_text(rng, 9, "ab")
        for _ in range(150)
    ]
    dedup = SubstringDedup(length=40, shard_bytes=2000, bucket_suffixes=200)
    assert_equals_brute_force(
        dedup.apply(make_documents_df(spark, enumerate(texts))).collect(), 40
    )


def test_empty_input_returns_no_rows(spark):
    assert SubstringDedup().apply(make_documents_df(spark, [])).collect() == []
