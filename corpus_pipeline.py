"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve their input columns, and every stage returns an empty table for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import Decontaminator
from riskloom.llm.jaccard_join import JaccardJoin
from riskloom.llm.language_id import LanguageIdentifier
from riskloom.llm.packing import RetrievalPacker
from riskloom.llm.pii import PiiDetector
from riskloom.llm.pii_examples import generate_labelled_sentences
from riskloom.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from riskloom.session import start_session
from riskloom.sources.storage import resolve_work_dir
from riskloom.sources.tables import read_table, write_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language with probability over 0.5.

    The language identifier is trained on the documents whose ``lang`` is not null.
    """
    return LanguageIdentifier().fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group. Texts without words are kept."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return Decontaminator().remove(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII in every text and recompute ``n_chars``. No rows are dropped."""
    redacted_df = PiiDetector.fit(generate_labelled_sentences(spark)).redact(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document pieces with their token ids and positions in the packed sequences."""
    pieces_df = RetrievalPacker(get_tokenizer_path(PACKING_TOKENIZER)).pieces(docs)
    return pieces_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet for the next to read."""
    work_dir = resolve_work_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), work_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output_dir", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(start_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
