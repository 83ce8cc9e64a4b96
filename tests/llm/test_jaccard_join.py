"""Test the Jaccard join, DivideSkip search and connected components against brute force."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import divide_skip
from riskloom.llm.batches import offsets_of
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import JaccardJoin
from riskloom.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    split_ascii_words,
    make_random_text,
)

TOKEN_SETS = st.frozensets(st.integers(0, 30), min_size=1)


def brute_force_components(rows):
    words = [split_ascii_words(text) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    neighbours = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and 100 * len(a & b) >= 75 * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    for row_idx, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {row_idx}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[i] for i in frontier)) - visited
        ids = [rows[i][0] for i in visited if rows[i][0] is not None]
        yield doc_id, len(shingle_sets[row_idx]), min(ids, default=None), len(
            neighbours[row_idx]
        )


def make_edge_case_corpus():
    rng = Random(5)
    base_text = make_random_text(rng, 90)
    prefix = make_random_text(rng, 60)
    long_text = make_random_text(rng, 6000)
    chain_words = make_random_text(rng, 150).split()
    boundary_words = make_random_text(rng, 12).split()
    texts = [
        *(replace_random_words(rng, base_text, rng.randint(0, 3)) for _ in range(60)),
        *(f"{prefix} {make_random_text(rng, size)}" for size in range(1, 30)),
        *(" ".join(chain_words[start : start + 40]) for start in range(0, 100, 4)),
        *(" ".join(boundary_words[:size]) for size in (7, 8, 10, 12)),
        *(make_random_text(rng, rng.randint(1, 80)) for _ in range(20)),
        *(
            long_text,
            replace_random_words(rng, long_text, 100),
            "ONE",
            "a row without an id",
            "a b",
            "a b a",
        ),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@given(
    st.lists(TOKEN_SETS, min_size=1, max_size=40),
    TOKEN_SETS,
    st.integers(1, 8),
    st.data(),
)
def test_divide_skip_returns_exactly_the_sets_with_required_overlap(
    token_sets, query, min_overlap, data
):
    tokens = np.array(
        [token for token_set in token_sets for token in sorted(token_set)]
    )
    index = divide_skip.InvertedIndex(tokens, offsets_of(list(map(len, token_sets))))
    thresholds = data.draw(
        st.lists(st.integers(min_overlap, min_overlap + 2), max_size=len(token_sets))
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            divide_skip, "MERGE_WINDOW", data.draw(st.sampled_from([1, 3, 1024]))
        )
        patch.setattr(divide_skip, "MU", data.draw(st.sampled_from([0.0085, 0.5])))
        patch.setattr(divide_skip, "LISTS_PER_PROBE", 2)
        actual = index.search(np.array(sorted(query)), np.array(thresholds, int))
    assert actual.tolist() == [
        i
        for i, threshold in enumerate(thresholds)
        if len(token_sets[i] & query) >= threshold
    ]


def test_components_match_brute_force_with_small_cells_and_no_broadcast(
    spark, without_broadcasts
):
    rows = make_edge_case_corpus()
    actual = (
        JaccardJoin(cell_shingles=1500)
        .components(make_documents_df(spark, rows))
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(brute_force_components(rows))


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    text = make_random_text(Random(1), 200)
    duplicates = [
        (7, text),
        (3, text.upper()),
        (5, replace_random_words(Random(2), text, 2)),
        (None, text),
    ]
    docs_df = make_documents_df(spark, [*duplicates, *EDGE_CASE_ROWS])
    deduped_df = JaccardJoin().deduplicate(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        {duplicates[1], *EDGE_CASE_ROWS}
    )


def test_deduplicate_merges_large_transitively_connected_clusters(spark):
    rng = Random(6)
    words = make_random_text(rng, 400).split()
    # Three clusters from overlapping windows: intermediate documents link the first two, but not the third.
    base_texts = [" ".join(words[start : start + 120]) for start in (0, 36, 60)]
    texts = [
        replace_random_words(rng, base_text, 1)
        for base_text in base_texts
        for _ in range(30)
    ]
    texts += [" ".join(words[start : start + 120]) for start in (9, 18, 27)]
    rows = [
        *enumerate(texts, 1000),
        *(row for row in make_edge_case_corpus() if row not in EDGE_CASE_ROWS),
    ]
    component_ids = {
        component_id for _, _, component_id, _ in brute_force_components(rows)
    }
    assert {component_id for component_id in component_ids if component_id >= 1000} == {
        1000,
        1060,
    }
    deduped_df = JaccardJoin(cell_shingles=1500).deduplicate(
        make_documents_df(spark, rows)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(component_ids)


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(make_documents_df(spark, [])).collect() == []
    assert JaccardJoin().deduplicate(make_documents_df(spark, [])).collect() == []


def test_connected_components_labels_shuffled_path_with_min_node(spark):
    nodes = Random(3).sample(range(40), 40)
    edges_df = create_small_df(
        spark, [*zip(nodes, nodes[1:]), (51, 50), (60, 60)], "a long, b long"
    )
    assert dict(connected_components(edges_df).collect()) == {
        n: 0 for n in range(1, 40)
    } | {51: 50}
