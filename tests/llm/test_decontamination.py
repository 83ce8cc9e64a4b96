"""Test benchmark decontamination and the Hamming index against brute-force references."""

import math
import re
from collections import Counter
from random import Random

from riskloom.llm.decontamination import SEGMENT_WORDS, Decontaminator
from riskloom.llm.simhash import HammingIndex
from riskloom.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_random_text,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def make_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))]


def brute_force_contamination(rows, benchmark):
    items = [(item_id, make_shingles(text)) for item_id, text in set(benchmark)]
    item_freq = Counter(shingle for _, item in items for shingle in set(item))

    def total_weight(shingles):
        return sum(
            max(4 - int(math.log2(item_freq[shingle])), 1) for shingle in shingles
        )

    for doc_id, text in rows:
        doc_shingles, matches = make_shingles(text), []
        for item_id, item in items:
            for start in (
                i
                for i, shingle in enumerate(doc_shingles)
                if item and shingle in item_freq
            ):
                similarity = total_weight(
                    set(doc_shingles[start : start + len(item)]) & set(item)
                ) / total_weight(set(item))
                matches += [(-similarity, item_id, start)] * (similarity >= 0.75)
        neg_similarity, item_id, start = min(matches, default=(None, None, None))
        yield doc_id, bool(matches), len(
            {m[1] for m in matches}
        ), item_id, neg_similarity and -neg_similarity, start


def test_hamming_index_returns_each_pair_within_radius_once(spark):
    rng = Random(1)
    items = [rng.getrandbits(64) - 2**63 for _ in range(5)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(63), n % 24)) for n in range(240)
    ]
    queries = sorted({rng.choice(items) ^ mask for mask in flip_masks})
    index = HammingIndex()
    entries_df = index.entries(create_small_df(spark, zip(items), "item long"), "item")
    queries_df = create_small_df(spark, zip(queries), "query long")
    pairs_df = index.search(queries_df, "query", entries_df, "item", [])
    expected = [
        (q, i) for q in queries for i in items if ((q ^ i) % 2**64).bit_count() <= 19
    ]
    assert sorted(pairs_df.select("query", "item").collect()) == sorted(expected)


def test_flags_match_brute_force(spark):
    rng = Random(3)
    prefix = make_random_text(rng, 9)
    texts = [make_random_text(rng, size) for size in (5, 14, 30, 30, 60, 300)]
    texts += [f"{prefix} {make_random_text(rng, 6)}" for _ in range(4)]
    benchmark = [*enumerate(texts), (2, texts[2]), (20, None), (21, "?!"), (22, "One")]
    leaked_texts = [
        *(
            f"{make_random_text(rng, 40)} {text} {make_random_text(rng, 40)}"
            for text in texts
        ),
        *(texts[1], texts[2].upper().replace(" ", "!!\n"), f"{texts[2]}. {texts[3]}"),
        *(
            f"{make_random_text(rng, 9)} {replace_random_words(rng, texts[4], num_edits)}"
            for num_edits in (1, 2, 12)
        ),
        *(
            f"{make_random_text(rng, SEGMENT_WORDS - offset)} {texts[4]}"
            for offset in (0, 1, 30, 56)
        ),
        f"{make_random_text(rng, 20_000)} {texts[1]}",
    ]
    clean_texts = [
        make_random_text(rng, 300),
        f"{prefix} {make_random_text(rng, 30)}",
        texts[4][:150],
        "one more word",
    ]
    rows = [
        *enumerate(leaked_texts + clean_texts),
        (0, leaked_texts[0]),
        (None, leaked_texts[1]),
        *EDGE_CASE_ROWS,
    ]
    flagged_df = Decontaminator().flag(
        make_documents_df(spark, rows),
        create_small_df(spark, benchmark, BENCHMARK_SCHEMA),
    )
    columns = [
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "similarity",
        "start_word",
    ]
    actual = Counter(map(tuple, flagged_df.select(columns).collect()))
    assert actual == Counter(brute_force_contamination(rows, benchmark))


def test_removes_only_contaminated_rows_without_broadcast(spark, without_broadcasts):
    item = make_random_text(Random(4), 25)
    docs_df = make_documents_df(
        spark, [(1, f"See: {item}."), (None, item), *EDGE_CASE_ROWS]
    )
    clean_df = Decontaminator().remove(
        docs_df, create_small_df(spark, [(None, item)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(EDGE_CASE_ROWS)


def test_handles_empty_benchmark_or_corpus(spark):
    empty_df = create_small_df(spark, [], BENCHMARK_SCHEMA)
    benchmark_df = create_small_df(spark, [(1, "one")], BENCHMARK_SCHEMA)
    assert Decontaminator().remove(
        make_documents_df(spark, EDGE_CASE_ROWS), empty_df
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        Decontaminator().flag(make_documents_df(spark, []), benchmark_df).collect()
        == []
    )
