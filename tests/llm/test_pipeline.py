"""End-to-end test of the pipeline on a synthetic corpus with a test case for each stage."""

from collections import Counter
from random import Random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from riskloom.sources.tables import read_table, create_small_df, write_table
from tests.llm.corpora import replace_random_words, make_random_text

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
ALPHABETS = {"aa": "abcdefgh", "bb": "stuvwxyz"}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng, data_dir = Random(0), str(tmp_path)
    rows = [
        (i, make_random_text(rng, 80, ALPHABETS[lang]), lang)
        for i, lang in enumerate([*ALPHABETS] * 15)
    ]
    benchmark_text = make_random_text(rng, 20, ALPHABETS["aa"])
    pii_prefix = make_random_text(rng, 50, ALPHABETS["bb"])
    no_language = [(100, None, "aa"), (101, "", None), (102, "12 34 !", "bb")]
    duplicates = [
        (110, rows[0][1], "aa"),
        (111, replace_random_words(rng, rows[1][1], 1), None),
        rows[2],
    ]
    contaminated = [
        (120, f"{make_random_text(rng, 60, ALPHABETS['aa'])} {benchmark_text}", "aa")
    ]
    rows += [
        (130, f"{pii_prefix} jo@example.org", "bb"),
        (None, make_random_text(rng, 9000, "abcdefgh"), None),
    ]
    input_rows = (
        (*row, None, None, "extra")
        for row in rows + no_language + duplicates + contaminated
    )
    documents_df = write_table(
        create_small_df(spark, input_rows, DOCUMENTS_SCHEMA), data_dir, "documents"
    )
    write_table(
        create_small_df(spark, [(1, benchmark_text)], "item_id long, text string"),
        data_dir,
        "benchmark",
    )

    chunks = corpus_pipeline.run(spark, data_dir, data_dir).orderBy("start").collect()

    texts = {doc_id: text for doc_id, text, _ in rows} | {130: f"{pii_prefix} [EMAIL]"}
    expected = {
        "language_id": rows + duplicates + contaminated,
        "near_duplicates": rows + contaminated,
        "decontamination": rows,
        "pii": [(doc_id, texts[doc_id], lang) for doc_id, _, lang in rows],
    }
    for stage, expected_rows in expected.items():
        stage_df = read_table(spark, data_dir, stage)
        assert stage_df.dtypes == documents_df.dtypes
        assert Counter(row[:3] for row in stage_df.collect()) == Counter(
            expected_rows
        ), stage
    assert stage_df.filter("NOT n_chars <=> length(text)").isEmpty()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    assert {chunk.doc_id for chunk in chunks} == set(texts)
    for doc_id, text in texts.items():
        token_bytes = b"".join(
            chunk.token_ids for chunk in chunks if chunk.doc_id == doc_id
        )
        assert tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist()) == text
