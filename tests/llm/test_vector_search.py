"""Tests for M-tree vector search against brute-force top-k search."""

import math

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.m_tree import MTree
from riskloom.llm.vector_search import VectorIndex, quantise
from riskloom.sources.tables import create_small_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, id string, vector string"
VECTORS = st.lists(st.integers(-3, 3), min_size=3, max_size=3)


def brute_force_top_k(query_id, query, rows, k):
    candidates = [
        (-sum(map(math.prod, zip(query, v))), vec_id)
        for vec_id, v in rows
        if vec_id != query_id
    ]
    return [(vec_id, -neg_score) for neg_score, vec_id in sorted(candidates)[:k]]


@given(
    st.lists(VECTORS, min_size=1, max_size=120), VECTORS, st.sampled_from([1, 10**8])
)
def test_tree_finds_top_k_inner_products_with_ties(points, query, scale):
    vectors = np.array(points) * scale
    ids = np.arange(len(points))[::-1]
    hits = MTree.build(ids, np.ones_like(ids), vectors, 4).search(
        np.array(query), 5, skipped_id=2
    )
    assert list(zip(hits.ids, hits.scores)) == brute_force_top_k(
        2, query, zip(ids, vectors.tolist()), 5
    )


def test_stored_distances_prune_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(0)
    ids = np.arange(5000)
    vectors = rng.integers(-900, 900, (50, 16))[ids % 50] + rng.integers(
        -9, 9, (5000, 16)
    )
    assert (
        MTree.build(ids, np.ones_like(ids), vectors, 32).search(vectors[7], 5).computed
        < 1500
    )


def test_sharded_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    valid_rows = list(enumerate(rng.normal(size=(300, 6)).astype(np.float32).tolist()))
    valid_rows += [(vec_id, valid_rows[0][1]) for vec_id in range(300, 450)]
    valid_rows += [
        *[(500, [9.0] * 6)] * 3,
        (550, []),
        (600, [0.5, -0.001]),
        (650, [1.0] * 9),
    ]
    invalid_rows = [
        (700, None),
        (750, [1.0, None]),
        (800, [math.nan]),
        (850, [-math.inf]),
    ]
    invalid_rows += [(900, [1e30]), (None, [99.0] * 6)]
    embeddings_df = create_small_df(
        spark,
        [(*row, "extra", "extra") for row in valid_rows + invalid_rows],
        EMBEDDINGS_SCHEMA,
    )
    vectors_df = quantise(embeddings_df, 256)
    index = VectorIndex.build(vectors_df, shard_vectors=100, page_size=8)
    actual = index.search(
        vectors_df.filter("id % 50 = 0"), 5, block_queries=4
    ).collect()
    quantised_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert sorted(actual) == [
        (query_id, rank, *hit)
        for query_id, query in dict(quantised_rows).items()
        if query_id % 50 == 0
        for rank, hit in enumerate(
            brute_force_top_k(query_id, query, quantised_rows, 5), 1
        )
    ]


def test_search_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = create_small_df(
        spark, [(0, [2]), (1, [-3])], "id long, vector array<long>"
    )
    index = VectorIndex.build(vectors_df)
    assert sorted(index.search(vectors_df, 5).collect()) == [
        (0, 1, 1, -6),
        (1, 1, 0, -6),
    ]
    assert index.search(vectors_df.limit(0), 5).collect() == []
    assert VectorIndex.build(vectors_df.limit(0)).search(vectors_df, 5).collect() == []
