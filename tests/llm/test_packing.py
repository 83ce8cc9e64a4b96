"""Test sequence packing: token ID round trips, full sequences and grouping of related documents."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.bm25 import CorpusStatistics, ShardIndex, TermCounts
from riskloom.llm.packing import (
    SEQUENCES_PER_SHARD,
    RetrievalPacker,
    assemble_sequences,
)
from riskloom.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from riskloom.llm.token_ids import TokenEncoder
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_random_text

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'sa1é.<😀",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def both_encoders(request):
    path = get_tokenizer_path(request.param)
    return TokenEncoder(path), Tokenizer.from_file(path)


@settings(max_examples=300)
@given(TEXTS)
@example(["ends with a gap\n\n", "next", "", "x" * 49, "x" * 50])
def test_cached_word_encoding_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_neighbours_are_sorted_by_descending_bm25_score(spark):
    rng = Random(2)
    texts = [make_random_text(rng, rng.randint(3, 40), "abc") for _ in range(30)]
    term_freqs = [Counter(text.split()) for text in texts]
    mean_length = np.mean([tf.total() for tf in term_freqs])

    def bm25_score(doc_idx):
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs[doc_idx].total() / mean_length)
        doc_freqs = {
            word: sum(word in tf for tf in term_freqs) for word in term_freqs[0]
        }
        return sum(
            math.log(1 + (30.5 - n) / (n + 0.5))
            * 2.2
            / (1 + length_norm / term_freqs[doc_idx][word])
            for word, n in doc_freqs.items()
            if word in term_freqs[doc_idx]
        )

    statistics = CorpusStatistics.gather(make_documents_df(spark, enumerate(texts)))
    index = ShardIndex(TermCounts.of(pa.array(texts)), statistics)
    index.take(0)
    neighbours = list(index.neighbours(0))
    assert sorted(neighbours) == list(range(1, 30))
    assert list(map(bm25_score, neighbours)) == pytest.approx(
        sorted(map(bm25_score, neighbours), reverse=True)
    )


def test_each_token_is_packed_once_and_sequences_are_full(spark):
    rng = Random(6)
    path = get_tokenizer_path(PACKING_TOKENIZER)
    texts = [
        *(make_random_text(rng, rng.randint(1, 90)) for _ in range(150)),
        make_random_text(rng, 20_000),
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(8000, "one row many times over")] * 700,
    ]
    packer = RetrievalPacker(path, window=128, shard_bytes=10_000)
    pieces = packer.pieces(make_documents_df(spark, rows)).collect()

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        assert (piece.offset, piece.length) == (lengths[piece.sequence_id], len(ids))
        lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *p) for p in enumerate(ids, piece.start)
        )
    assert actual == expected
    assert max(lengths.values()) == 128
    shards = {sequence_id // SEQUENCES_PER_SHARD for sequence_id in lengths}
    # The duplicated row skews one shard, which is packed in three chunks.
    assert 1 < sum(length < 128 for length in lengths.values()) <= len(shards) + 3


def test_documents_on_same_topic_are_packed_together(spark):
    rng = Random(8)
    topic_vocabs = [make_random_text(rng, 12).split() for _ in range(5)]
    rows = [(n, " ".join(rng.choices(topic_vocabs[n % 5], k=10))) for n in range(100)]
    packer = RetrievalPacker(get_tokenizer_path(PACKING_TOKENIZER), window=96)
    pieces_df = packer.pieces(make_documents_df(spark, rows))
    sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    assert (
        np.count_nonzero(np.diff([piece.doc_id % 5 for piece in sorted_pieces])) <= 12
    )
    sequences = assemble_sequences(pieces_df).orderBy("sequence_id").collect()
    assert b"".join(s.token_ids for s in sequences) == b"".join(
        p.token_ids for p in sorted_pieces
    )
    assert {sum(sequence.piece_lengths) for sequence in sequences[:-1]} == {96}


def test_empty_input_produces_no_pieces(spark):
    packer = RetrievalPacker(get_tokenizer_path(PACKING_TOKENIZER))
    assert packer.pieces(make_documents_df(spark, [])).collect() == []
