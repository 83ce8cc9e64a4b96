"""Queries that run each corpus operator with production settings on a full table in ``data_dir``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import url_filter
from riskloom.llm.decontamination import Decontaminator
from riskloom.llm.jaccard_join import JaccardJoin
from riskloom.llm.language_id import LanguageIdentifier
from riskloom.llm.lm_scoring import BloomLanguageModel
from riskloom.llm.packing import RetrievalPacker
from riskloom.llm.pii import PiiDetector
from riskloom.llm.pii_examples import generate_labelled_sentences
from riskloom.llm.pii_spans import STRICT_KINDS
from riskloom.llm.substring_dedup import SubstringDedup
from riskloom.llm.token_counts import UnigramVocabulary, count_tokens
from riskloom.llm.vector_search import VectorIndex, quantise
from riskloom.sources.tables import read_table, create_small_df

SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# URL patterns for gambling, pharma, adult, spam, advertising and admin pages.
BLOCKED_PATTERNS = (
    *(
        "^casino^",
        "^poker^",
        "^bets^",
        "^pills^",
        "^viagra^",
        "||adult^",
        "^porn^",
        "^xxx^",
    ),
    *("||spam^", "||ads^", "/wp-admin/"),
)
COUNTING_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-matching item."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    flagged_df = Decontaminator().flag(_texts(spark, data_dir), benchmark_df)
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "similarity", "start_word"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans. The counts and the digest cover only the strict spans."""
    detected_df = PiiDetector.fit(generate_labelled_sentences(spark)).detect(
        _texts(spark, data_dir)
    )

    def format_spans_expr(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return detected_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(strict_spans, s -> s.kind = '{k}'))) n_{k}"
            for k in STRICT_KINDS
        ),
        f"sha2({format_spans_expr('strict_spans')}, 256) AS base_sha256",
        f"{format_spans_expr('spans')} AS spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching site ``rule``, falling back to a block ``pattern``."""
    sites_df = create_small_df(
        spark, SITE_RULES, "action string, host string, path string"
    )
    pattern_rows = ((url_filter.BLOCK, pattern) for pattern in BLOCKED_PATTERNS)
    patterns_df = create_small_df(spark, pattern_rows, "action string, pattern string")
    rules_df = url_filter.compile_site_rules(sites_df).union(
        url_filter.compile_pattern_rules(patterns_df)
    )
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    site_rule, pattern_rule = (
        F.when(F.col("rule_kind") == kind, F.col("rule"))
        for kind in (url_filter.SITE, url_filter.PATTERN)
    )
    return url_filter.apply_url_rules(pages_df, rules_df).select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern_rule.alias("pattern"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a bigram model trained on six of seven folds."""
    docs_df = _texts(spark, data_dir).withColumn("held_out", _is_held_out(7))
    model = BloomLanguageModel.fit(docs_df.filter("NOT held_out"))
    scored_df = model.score(docs_df).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("long")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return JaccardJoin().components(_texts(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for each embedding whose id is a multiple of 50."""
    vectors_df = quantise(read_table(spark, data_dir, "embeddings"), scale=256)
    return VectorIndex.build(vectors_df).search(vectors_df.filter("id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three of four folds."""
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(4)
    )
    model = LanguageIdentifier().fit(docs_df.filter("NOT held_out"))
    return model.predict(docs_df).select("doc_id", "held_out", "lang_pred", "score")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens under a unigram model over a vocabulary of 32,000 pieces."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    )
    return count_tokens(_texts(spark, data_dir), vocabulary).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more and report per-document statistics."""
    deduped_df = SubstringDedup().apply(_texts(spark, data_dir))
    return deduped_df.selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and list the pieces with checksums."""
    packer = RetrievalPacker(get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packer.pieces(_texts(spark, data_dir)).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(n_folds: int) -> Column:
    """Flag one fold as held out, by the CRC32 of ``doc_id``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)
