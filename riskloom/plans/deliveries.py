"""Incrementally update the stored bureau loans and their features from CSV deliveries.

Each stored loan records its source line ID and is only overwritten by a later line. Merges are
therefore idempotent: deliveries can be replayed, in any order or after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.joins import semi_join
from riskloom.plans.recipes import BUREAU_FINAL
from riskloom.session import run_concurrently
from riskloom.sources.csv_lines import infer_field_types, parse_lines
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import APPLICANT_ID, BUREAU, BUREAU_LOAN_ID
from riskloom.sources.storage import checkpoint, join_path, resolve_work_dir
from riskloom.sources.tables import read_table, write_table


class BureauStore:
    """The ``bureau`` table and the optional ``bureau_features`` table, stored in one directory.

    If that is the history directory, every job that reads history sees the merged loans.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.folder = store_dir
        self.loans = KeyedTable(spark, join_path(store_dir, "bureau"), [BUREAU_LOAN_ID])
        self.features = KeyedTable(
            spark, join_path(store_dir, "bureau_features"), [APPLICANT_ID]
        )

    def start(self, bureau_df: DataFrame, with_features: bool = True) -> "BureauStore":
        """Initialize the store from a full snapshot of loans, unless it is already initialized."""
        is_initialized = (
            self.loans.exists() and "source_line_id" in self.loans.read().columns
        )
        has_features = self.features.exists()
        # Existing features are stale if a new ingest has since overwritten the loans.
        if (with_features and not has_features) or (
            has_features and not is_initialized
        ):
            features_df = BUREAU_FINAL(
                self.loans.read() if is_initialized else bureau_df
            )
            self.features.replace(features_df.withColumn("touched", F.lit(False)))
        if not is_initialized:
            lineage_cols = {
                "change_type": F.lit("kept"),
                "source_line_id": F.lit(None).cast("bigint"),
            }
            self.loans.replace(bureau_df.withColumns(lineage_cols))
        return self

    def merge(self, lines_df: DataFrame) -> "BureauStore":
        """Quarantine a delivery's invalid lines, upsert its loans and refresh affected features."""
        records_df = _filter_valid_records(ingest_delivery(lines_df, self.folder))
        stored_df = self.loans.read()
        changes_df = checkpoint(_get_pending_upserts(records_df, stored_df))
        if changes_df.isEmpty():
            return self
        # Refresh features first, because the upsert overwrites each loan's previous applicant ID.
        if self.features.exists():
            self._refresh_features(stored_df, changes_df)
        self.loans.upsert(changes_df.select(*stored_df.columns))
        return self

    def _refresh_features(self, stored_df: DataFrame, changes_df: DataFrame) -> None:
        applicants_df = changes_df.select(
            F.explode(F.array(APPLICANT_ID, "former_owner")).alias(APPLICANT_ID)
        )
        affected_df = checkpoint(applicants_df.dropna().distinct())
        unchanged_df = semi_join(stored_df, affected_df, APPLICANT_ID).join(
            changes_df, BUREAU_LOAN_ID, "left_anti"
        )
        loans_df = unchanged_df.unionByName(changes_df.select(*stored_df.columns))
        features_df = checkpoint(
            BUREAU_FINAL(loans_df).withColumn("touched", F.lit(True))
        )
        self.features.upsert(
            features_df,
            deleted_keys=affected_df.join(features_df, APPLICANT_ID, "left_anti"),
        )


def ingest_delivery(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse a delivery and return all its data lines.

    Valid records are written to ``bureau_records``. Invalid lines are upserted by ``line_id`` into
    the ``bad_lines`` quarantine table, which accumulates across deliveries.
    """
    parsed_df = checkpoint(
        parse_lines(lines_df, BUREAU, required=[BUREAU_LOAN_ID, APPLICANT_ID])
    )
    invalid_df = parsed_df.filter(F.isnotnull("problem")).select(
        *lines_df.columns, "problem"
    )
    quarantine = KeyedTable(
        lines_df.sparkSession, join_path(output_dir, "bad_lines"), ["line_id"]
    )
    run_concurrently(
        lambda: write_table(
            _filter_valid_records(parsed_df), output_dir, "bureau_records"
        ),
        lambda: (quarantine.upsert if quarantine.exists() else quarantine.replace)(
            invalid_df
        ),
    )
    return parsed_df


def parse_bureau_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each delivered line as a typed record, or with its parse error in ``problem``."""
    lines_df = read_table(spark, data_dir, "bureau_csv_lines")
    parsed_df = ingest_delivery(lines_df, resolve_work_dir(spark, output_dir))
    return parsed_df.select("line_id", "problem", *BUREAU.names)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field types of each delivered file to detect schema drift."""
    return infer_field_types(
        read_table(spark, data_dir, "bureau_csv_lines"), len(BUREAU)
    )


def merge_bureau_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the deliveries into a stored copy of the bureau loans and return that copy."""
    return _merge_into_store(
        spark, data_dir, output_dir, with_features=False
    ).loans.read()


def refresh_bureau_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the deliveries and return the stored features, updating only affected applicants."""
    return _merge_into_store(
        spark, data_dir, output_dir, with_features=True
    ).features.read()


def _merge_into_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, with_features: bool
) -> BureauStore:
    store = BureauStore(spark, resolve_work_dir(spark, output_dir))
    store.start(read_table(spark, data_dir, "bureau"), with_features)
    return store.merge(read_table(spark, data_dir, "bureau_csv_lines"))


def _filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnull("problem")).select("line_id", *BUREAU.names)


def _get_pending_upserts(records_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each loan's latest record and previous applicant ID, if newer than the stored row."""
    latest_df = records_df.groupBy(BUREAU_LOAN_ID).agg(
        F.max_by(F.struct("*"), "line_id").alias("record")
    )
    matched_df = semi_join(stored_df, latest_df, BUREAU_LOAN_ID)
    previous_df = matched_df.select(
        BUREAU_LOAN_ID,
        F.col(APPLICANT_ID).alias("former_owner"),
        F.col("change_type").alias("former_change"),
        F.col("source_line_id").alias("former_line_id"),
    )
    in_initial_load = F.col("former_change").isin("kept", "updated")
    return (
        latest_df.select("record.*")
        .join(previous_df, BUREAU_LOAN_ID, "left")
        .filter("former_line_id IS NULL OR line_id > former_line_id")
        .withColumn(
            "change_type", F.when(in_initial_load, "updated").otherwise("inserted")
        )
        .withColumnRenamed("line_id", "source_line_id")
    )
