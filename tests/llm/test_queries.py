"""The corpus queries on the test tables, against DuckDB or against their own definitions."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from riskloom.llm import queries, queries_sql
from riskloom.llm.pii_spans import strict_spans
from tests.llm.corpora import split_ascii_words
from tests.support import assert_same_rows, run_sql, to_pandas

REFERENCE_SQL = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
}


@pytest.fixture
def beside_documents(spark, tiny_dir):
    """Run a query, and put each document's columns beside its one result row."""

    def run(query):
        documents = pq.read_table(f"{tiny_dir}/documents.parquet").to_pandas()
        result = to_pandas(query(spark, tiny_dir))
        assert sorted(result.doc_id) == sorted(documents.doc_id)
        return documents.merge(result)

    return run


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_a_query_equals_its_sql(spark, tiny_dir, query):
    expected = run_sql(
        REFERENCE_SQL[query], tiny_dir, ["documents", "embeddings", "pages"]
    )
    assert_same_rows(query(spark, tiny_dir), expected)


def test_held_out_documents_get_their_language(beside_documents):
    rows = beside_documents(queries.document_languages)
    assert rows.held_out.tolist() == [fold(doc_id, 4) == 2 for doc_id in rows.doc_id]
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() >= 0.95


def test_the_language_model_counts_only_its_training_fold(beside_documents):
    rows = beside_documents(queries.language_model_scores)
    assert rows.held_out.tolist() == [fold(doc_id, 7) == 2 for doc_id in rows.doc_id]
    assert rows.n_tokens.tolist() == [
        len(split_ascii_words(text)) + 1 for text in rows.text
    ]
    assert set(rows.train_tokens) == {rows.n_known[~rows.held_out].sum()}
    assert (rows.n_known < rows.n_tokens).any() and (rows.score < 0).all()


def test_personal_data_is_counted_and_digested(beside_documents):
    rows = beside_documents(queries.personal_data)
    assert rows.spans.any()
    for row in rows.itertuples():
        listed = [":".join(map(str, span)) for span in strict_spans(row.text)]
        assert row.base_sha256 == sha256(",".join(listed))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(listed)
        assert set(listed) <= set(row.spans.split(","))


def test_copies_are_emptied_and_untouched_documents_keep_their_digest(beside_documents):
    rows = beside_documents(queries.repeated_passages)
    copies = rows[rows.text.duplicated(keep=False) & (rows.n_bytes >= 200)]
    assert (copies.n_removed == copies.n_bytes).all() and set(copies.kept_sha256) == {
        sha256("")
    }
    untouched = rows[rows.n_spans == 0]
    assert set(untouched.n_removed) == {0}
    assert untouched.kept_sha256.tolist() == list(map(sha256, untouched.text))
