"""Learn the levels of categorical columns and one-hot encode them as named indicator columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.naming import build_indicator_names, require_unique_names
from riskloom.functions.sql import literal, quote
from riskloom.operators.columns import with_expressions
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.reshape import melt_by_position, melt
from riskloom.sources.tables import collect_bounded, create_small_df

# Maximum number of levels to one-hot encode, since each becomes a column.
MAX_LEVELS = 10_000

Vocabulary = Mapping[str, Sequence[str]]


def learn_vocabulary(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return each column's distinct non-null values in code point order."""
    levels_df = melt_by_position(df, columns, dtype="string").dropna().distinct()
    vocabulary = {name: [] for name in columns}
    for position, level in sorted(
        collect_bounded(levels_df, MAX_LEVELS, "levels for indicators")
    ):
        vocabulary[columns[position]].append(level)
    return vocabulary


def build_vocabulary_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Convert the vocabulary to a DataFrame so it can be saved."""
    rows = (
        (column, level, index)
        for column, levels in vocabulary.items()
        for index, level in enumerate(levels)
    )
    return create_small_df(
        spark, rows, "column_name string, level_value string, level_index int"
    )


def read_vocabulary(vocabulary_df: DataFrame) -> dict[str, list[str]]:
    """Load a vocabulary from ``build_vocabulary_table`` output, so new data gets the same columns."""
    vocabulary = {}
    levels_df = vocabulary_df.select("column_name", "level_index", "level_value")
    for column, _, level in sorted(
        collect_bounded(levels_df, MAX_LEVELS, "levels for indicators")
    ):
        vocabulary.setdefault(column, []).append(level)
    return vocabulary


def one_hot_encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each column with one 0/1 column per level; null and unseen values become all zeros."""
    indicators = [
        (name, f"tinyint({quote(column)} <=> {literal(level)})")
        for column, levels in vocabulary.items()
        for name, level in zip(build_indicator_names(column, levels), levels)
    ]
    require_unique_names([*df.columns, *(name for name, _ in indicators)])
    return with_expressions(df, dict(indicators)).drop(*vocabulary)


def build_level_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the same table as ``build_vocabulary_table`` at any cardinality, without collecting."""
    levels_df = (
        melt(df, columns, value="level_value", dtype="string").dropna().distinct()
    )
    levels_df = levels_df.withColumn("levels", F.lit(1))
    indexed_df = with_running_totals(
        levels_df, ["column_name"], {"level_value": "asc"}, ["levels"]
    )
    return indexed_df.selectExpr(
        "column_name", "level_value", "int(running_levels - 1) level_index"
    )


def compute_level_shares(
    df: DataFrame, key: str, columns: Sequence[str], levels_df: DataFrame
) -> DataFrame:
    """Return the count of each level per key and its share of that key's rows.

    ``levels_df`` comes from ``build_level_table``. Rows are aggregated before the join, so each
    key contributes only one row per level it contains.
    """
    melted_df = melt(df, columns, [key], value="level_value", dtype="string")
    counts_df = melted_df.groupBy(*melted_df.columns).agg(
        F.count("*").alias("level_count")
    )
    joined_df = counts_df.join(df.groupBy(key).count(), key).join(
        levels_df, ["column_name", "level_value"]
    )
    return joined_df.selectExpr(
        *map(quote, melted_df.columns),
        "level_index",
        "level_count",
        "level_count / count level_share",
    )
