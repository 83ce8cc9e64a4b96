"""Helpers for building small synthetic test corpora."""

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import create_small_df

Row = tuple[int | None, str | None]

EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "Élan\u00a0vital 😀 \x00 ΣΟΦΟΣ"),
    (9005, "twice the very same row"),
    (9005, "twice the very same row"),
    (9005, "the same id with another text"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "one"),
]
# Names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = (
    *(
        "_fields",
        "_found",
        "_leads",
        "_matched",
        "_repeated",
        "_copies",
        "_accepted",
        "_redacted",
    ),
    *(
        "row_id",
        "text_hash",
        "key",
        "shard",
        "count",
        "Score",
        "spans",
        "item_id",
        "host",
        "token",
    ),
)


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame with extra columns to expose name collisions."""
    df = create_small_df(spark, rows, "doc_id long, text string")
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS}).coalesce(
        3
    )


def make_random_text(
    rng: Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Return ``num_words`` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random words."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = make_random_text(rng, 1)
    return " ".join(words)


def split_ascii_words(text: str | None) -> list[str]:
    """Lowercase A-Z and split on ASCII whitespace."""
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)
