"""Ingest source files into train, test and history tables and referentially consistent samples."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import sampling
from riskloom.operators.joins import cascade_semi_join, profile_foreign_key
from riskloom.operators.narrowing import (
    apply_type_plan,
    plan_types,
    get_stored_type_plan,
)
from riskloom.operators.ordering import cluster_rows
from riskloom.operators.reshape import union_with_label, union_all
from riskloom.plans.roles import SEED
from riskloom.session import map_concurrently, run_concurrently
from riskloom.sources.csv_files import read_csv
from riskloom.sources.schemas import (
    APPLICANT_ID,
    BUREAU_LOAN_ID,
    HISTORY_TABLES,
    LABEL,
    LOAN_ID,
    LOAN_FOREIGN_KEYS,
    OWNERSHIP_FOREIGN_KEYS,
    SCHEMAS,
    SOURCE_TABLES,
)
from riskloom.sources.storage import join_path, require_distinct_dirs, resolve_work_dir
from riskloom.sources.tables import (
    read_path,
    read_table,
    read_tables,
    create_small_df,
    write_table,
    write_tables,
)

MANIFEST_SCHEMA = (
    "table_name string, source_rows bigint, written_rows bigint, train_rows bigint,"
    " test_rows bigint, sample_rows bigint, sample_orphans bigint"
)


def read_sources(
    spark: SparkSession, source_dir: str, single_line: bool = False
) -> dict[str, DataFrame]:
    """Read ``<table>.csv``, a file or a directory, for each of the seven source tables."""

    def read_source(name: str) -> DataFrame:
        return read_csv(
            spark, join_path(source_dir, f"{name}.csv"), SCHEMAS[name], single_line
        )

    return dict(zip(SOURCE_TABLES, map_concurrently(read_source, SOURCE_TABLES)))


def ingest_sources(
    sources: Mapping[str, DataFrame],
    application_dir: str,
    history_dir: str,
    sample_dir: str,
    seed: int = SEED,
) -> DataFrame:
    """Downcast, split, sample and write the source tables, and return a manifest of row counts.

    Writes ``applications_train`` and ``applications_test`` to ``application_dir`` and the six
    history tables to ``history_dir``. All seven tables, filtered to a 25% sample of the training
    applicants, are written to ``sample_dir``.
    """
    spark = sources["applications"].sparkSession
    require_distinct_dirs(spark, history_dir, sample_dir)
    # Stage the sources so the CSV is parsed only once and later scans benefit from column pruning.
    staged_tables = write_tables(sources, resolve_work_dir(spark))
    type_plans = dict(
        zip(staged_tables, map_concurrently(plan_types, staged_tables.values()))
    )
    downcast_tables = {
        name: apply_type_plan(staged_tables[name], type_plans[name])
        for name in staged_tables
    }

    split_df = sampling.stratified_split(
        downcast_tables["applications"], APPLICANT_ID, LABEL, seed
    )

    def filter_applications(condition: str) -> DataFrame:
        return split_df.filter(condition).drop("split", "in_sample")

    splits = {
        "applications_train": filter_applications("split = 'train'"),
        "applications_test": filter_applications("split = 'test'"),
    }
    train_df, test_df = write_tables(splits, application_dir).values()
    history_tables = write_tables(
        {
            name: _cluster_by_parent_keys(downcast_tables[name])
            for name in HISTORY_TABLES
        },
        history_dir,
    )
    sample_tables = write_samples(
        filter_applications("in_sample"), history_tables, sample_dir
    )

    def count_applications() -> tuple:
        split_counts = train_df.count(), test_df.count()
        source_count = staged_tables["applications"].count()
        sample_count = sample_tables["applications"].count()
        return (
            "applications",
            source_count,
            sum(split_counts),
            *split_counts,
            sample_count,
            0,
        )

    def count_history(child: str, parent: str, key: str) -> tuple:
        sample_stats = profile_foreign_key(
            sample_tables[child], sample_tables[parent], key
        ).first()
        source_count = staged_tables[child].count()
        written_count = history_tables[child].count()
        return (
            child,
            source_count,
            written_count,
            None,
            None,
            sample_stats.child_rows,
            sample_stats.orphan_rows,
        )

    count_tasks = (
        partial(count_history, *foreign_key) for foreign_key in OWNERSHIP_FOREIGN_KEYS
    )
    return create_small_df(
        spark, run_concurrently(count_applications, *count_tasks), MANIFEST_SCHEMA
    )


def write_samples(
    applications_df: DataFrame, history_tables: Mapping[str, DataFrame], sample_dir: str
) -> dict[str, DataFrame]:
    """Write the applications and only the history rows that reference them, even transitively."""
    root_tables = {
        "applications": write_table(applications_df, sample_dir, "applications")
    }
    filtered_tables = cascade_semi_join(
        root_tables, history_tables, OWNERSHIP_FOREIGN_KEYS
    )
    return root_tables | write_tables(
        {name: filtered_tables[name] for name in HISTORY_TABLES}, sample_dir
    )


def narrow_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the source tables with the smallest safe types; return source and stored types."""
    output_dir = resolve_work_dir(spark, output_dir)

    def downcast_table(name: str) -> list[tuple]:
        df = read_table(spark, data_dir, name)
        write_table(apply_type_plan(df, plan_types(df)), output_dir, name)
        stored_types = get_stored_type_plan(
            read_path(spark, join_path(output_dir, name))
        )
        return [
            (name, column, dtype, stored_types[column]) for column, dtype in df.dtypes
        ]

    rows = (
        row
        for table_rows in map_concurrently(downcast_table, SOURCE_TABLES)
        for row in table_rows
    )
    return create_small_df(
        spark,
        rows,
        "table_name string, column_name string, source_type string, narrow_type string",
    )


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split applications 80/20, stratified by label, and flag a 25% sample of the training set."""
    return sampling.stratified_split(
        _read_labels(spark, data_dir), APPLICANT_ID, LABEL, seed
    )


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign applications to three shuffled folds, stratified by label."""
    return sampling.stratified_folds(
        _read_labels(spark, data_dir), APPLICANT_ID, LABEL, seed
    )


def class_weights_and_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weights that correct for class imbalance, and the majority-class baseline."""
    labels_df = _read_labels(spark, data_dir)
    class_counts = sampling.count_classes(labels_df, LABEL)
    baseline = F.lit(sampling.get_majority_class(class_counts)).cast("int")
    return sampling.with_class_weights(labels_df, LABEL, class_counts).withColumn(
        "baseline_class", baseline
    )


def cascade_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write the seven sample tables and count each applicant's rows before and after sampling."""
    output_dir = resolve_work_dir(spark, output_dir)
    require_distinct_dirs(spark, data_dir, output_dir)
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    split_df = sampling.stratified_split(
        tables["applications"], APPLICANT_ID, LABEL, seed
    )
    sample_tables = write_samples(
        split_df.filter("in_sample").drop("split", "in_sample"), tables, output_dir
    )
    table_name_col = F.explode(F.lit(list(HISTORY_TABLES))).alias("table_name")
    dfs = [
        split_df.select(APPLICANT_ID, table_name_col, "in_sample"),
        _count_rows_per_applicant(tables, "total_rows"),
        _count_rows_per_applicant(sample_tables, "sampled_rows"),
    ]
    count_exprs = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("total_rows", "sampled_rows")
    )
    return (
        union_all(dfs)
        .groupBy(APPLICANT_ID, "table_name")
        .agg(F.max("in_sample").alias("in_sample"), *count_exprs)
        .filter(F.isnotnull("in_sample"))
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each foreign key for orphan rows, parents without children and max rows per key."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    return union_all(
        profile_foreign_key(tables[child], tables[parent], key).select(
            F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), "*"
        )
        for child, parent, key in OWNERSHIP_FOREIGN_KEYS + LOAN_FOREIGN_KEYS
    )


def _cluster_by_parent_keys(history_df: DataFrame) -> DataFrame:
    keys = [
        key
        for key in (APPLICANT_ID, LOAN_ID, BUREAU_LOAN_ID)
        if key in history_df.columns
    ]
    return cluster_rows(history_df, keys)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications").select(APPLICANT_ID, LABEL)


def _count_rows_per_applicant(
    tables: Mapping[str, DataFrame], count_col: str
) -> DataFrame:
    """Count history rows per table and parent key, and attach each parent's applicant ID."""
    counts_by_table = {}
    for child, parent, key in OWNERSHIP_FOREIGN_KEYS:
        counts_df = tables[child].groupBy(key).agg(F.count("*").alias(count_col))
        if key != APPLICANT_ID:
            counts_df = counts_df.join(tables[parent].select(key, APPLICANT_ID), key)
        counts_by_table[child] = counts_df.select(APPLICANT_ID, count_col)
    return union_with_label(counts_by_table, "table_name")
