"""Wide history features with categorical levels fitted from the data instead of hard-coded."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.categories import (
    Vocabulary,
    learn_vocabulary,
    read_vocabulary,
    build_vocabulary_table,
)
from riskloom.operators.columns import with_expressions
from riskloom.operators.joins import SkewAwareLookup, left_join_features
from riskloom.operators.reshape import (
    melt_by_position,
    column_name_at,
    repartition_to_cores,
    union_with_label,
)
from riskloom.operators.rollup import (
    Recipe,
    normalize_level_expr,
    build_level_aggregates,
)
from riskloom.plans import recipes
from riskloom.session import map_concurrently
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.sources.storage import resolve_work_dir
from riskloom.sources.tables import read_table, read_tables, write_table, write_tables

LEVEL_TABLE = "history_levels"


class LevelColumn(NamedTuple):
    """A categorical column that a recipe aggregates by level.

    ``name`` is its name in the recipe, ``spelling`` is the SQL expression that normalizes its
    values, and ``functions`` lists the aggregate functions to apply.
    """

    recipe: Recipe
    name: str
    spelling: str
    functions: Sequence[str] = ("sum",)


_STATUS_LEVEL_EXPR = normalize_level_expr("name_contract_status")
LEVEL_COLUMNS = (
    LevelColumn(
        recipes.CARD_WIDE, "last_status_cre", _STATUS_LEVEL_EXPR, ("sum", "mean")
    ),
    LevelColumn(recipes.POS_WIDE, "last_status_pos", _STATUS_LEVEL_EXPR),
    *(
        LevelColumn(
            recipes.PREVIOUS_WIDE, f"pre_{name}", recipes.previous_level_expr(name)
        )
        for name in recipes.PREVIOUS_LEVELS
    ),
)


def fit_levels(applications: DataFrame, history_dir: str, output_dir: str) -> None:
    """Write every categorical level in these applicants' history, with no minimum frequency."""
    spark = applications.sparkSession
    applicant_lookup = SkewAwareLookup(applications.select(APPLICANT_ID), APPLICANT_ID)

    def fit_table_vocabulary(table_name: str) -> Vocabulary:
        level_exprs = {
            c.name: c.spelling for c in LEVEL_COLUMNS if c.recipe.table == table_name
        }
        history_df = applicant_lookup.keep_matching(
            read_table(spark, history_dir, table_name)
        )
        return learn_vocabulary(
            with_expressions(history_df, level_exprs), list(level_exprs)
        )

    vocabularies = map_concurrently(
        fit_table_vocabulary, dict.fromkeys(c.recipe.table for c in LEVEL_COLUMNS)
    )
    levels = {
        column: values
        for vocabulary in vocabularies
        for column, values in vocabulary.items()
    }
    write_table(build_vocabulary_table(spark, levels), output_dir, LEVEL_TABLE)


def load_levels(spark: SparkSession, levels_dir: str) -> Vocabulary:
    """Read the levels written by ``fit_levels``."""
    return read_vocabulary(read_table(spark, levels_dir, LEVEL_TABLE))


def with_wide_history_features(
    applications: DataFrame, history_dir: str, levels: Vocabulary
) -> DataFrame:
    """Add the wide history features. Their schema depends on ``levels``, not the history data."""
    spark = applications.sparkSession
    feature_blocks = [
        _with_fitted_levels(recipe, levels)(
            read_table(spark, history_dir, recipe.table)
        )
        for recipe in recipes.FEATURE_SETS["wide"]
    ]
    features_df = left_join_features(applications, feature_blocks, APPLICANT_ID)
    name_map = _build_feature_name_map(levels)
    return features_df.toDF(
        *(name_map.get(column, column) for column in features_df.columns)
    )


def learn_history_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the levels, then write wide feature tables for labelled and new applications.

    Returns one row per application and per-level feature.
    """
    output_dir = resolve_work_dir(spark, output_dir)
    source_tables = read_tables(spark, data_dir, ["applications", "new_applications"])
    fit_levels(source_tables["applications"], data_dir, output_dir)
    levels = load_levels(spark, output_dir)
    wide_tables = {
        f"{name}_wide": with_wide_history_features(
            repartition_to_cores(df), data_dir, levels
        )
        for name, df in source_tables.items()
    }
    indexed_names = {
        name: indexed_name
        for indexed_name, name in _build_feature_name_map(levels).items()
    }
    long_tables = {}
    for source_name, wide_df in zip(
        source_tables, write_tables(wide_tables, output_dir).values()
    ):
        renamed_df = wide_df.toDF(
            *(indexed_names.get(column, column) for column in wide_df.columns)
        )
        long_tables[source_name] = melt_by_position(
            renamed_df, indexed_names.values(), [APPLICANT_ID]
        )
    return union_with_label(long_tables, "source_table").select(
        "source_table",
        APPLICANT_ID,
        column_name_at(indexed_names).alias("feature"),
        F.col("value").alias("feature_value"),
    )


def _with_fitted_levels(recipe: Recipe, levels: Vocabulary) -> Recipe:
    """Replace the recipe's hard-coded levels with fitted ones.

    Fitted levels can contain arbitrary text, so their features are named by level index.
    """
    features = dict(recipe.features)
    for column in (column for column in LEVEL_COLUMNS if column.recipe is recipe):
        features = {
            name: sql
            for name, sql in features.items()
            if not name.startswith(column.name)
        }
        for index, level in enumerate(levels.get(column.name, ())):
            agg_exprs = build_level_aggregates(
                column.name, [level], column.functions
            ).values()
            features |= zip(
                (f"{column.name}_L{index}_{f}" for f in column.functions), agg_exprs
            )
    return replace(recipe, features=features)


def _build_feature_name_map(levels: Vocabulary) -> dict[str, str]:
    """Map each index-based feature name to the name that contains the level value."""
    return {
        f"{recipe.prefix}_{name}_L{index}_{function}": f"{recipe.prefix}_{name}_{level}_{function}"
        for recipe, name, _, functions in LEVEL_COLUMNS
        for index, level in enumerate(levels.get(name, ()))
        for function in functions
    }
