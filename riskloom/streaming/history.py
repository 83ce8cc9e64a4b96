"""Incrementally update per-loan and per-applicant tables from payment and snapshot streams.

The state store holds one row per loan, regardless of how many input rows the loan has.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.joins import semi_join
from riskloom.plans.history import get_latest_status
from riskloom.plans.recipes import INSTALLMENT_FINAL
from riskloom.sources.bucketed_table import BucketedTable
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID
from riskloom.sources.storage import checkpoint, join_path
from riskloom.streaming.runner import start_batches

STATUS_TABLE = "loan_status"
FEATURE_TABLE = "installment_features"
LOAN_BUCKETS = 16


def track_loan_status(
    snapshots: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest status of each loan. An older month never overwrites a newer one."""
    spark = snapshots.sparkSession
    table = KeyedTable(
        spark, join_path(output_dir, STATUS_TABLE), [LOAN_ID, APPLICANT_ID]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, version=batch_id)

    return start_batches(
        get_latest_status(snapshots), upsert_batch, output_dir, STATUS_TABLE, interval
    )


def track_installment_features(
    payments: DataFrame,
    output_dir: str,
    interval: str | None = None,
    buckets: int = LOAN_BUCKETS,
) -> StreamingQuery:
    """Upsert the ten production repayment features for each applicant with new payments.

    The stream maintains per-loan aggregates. An updated aggregate can lower an applicant's maximum,
    so features for affected applicants are recomputed from their stored loan aggregates. These are
    bucketed by applicant, and a micro-batch reads and compacts only the buckets it touches.
    """
    spark = payments.sparkSession
    loan_path = join_path(output_dir, "installment_loans")
    loan_table = BucketedTable(
        spark, loan_path, [LOAN_ID, APPLICANT_ID], APPLICANT_ID, buckets
    )
    feature_table = KeyedTable(
        spark, join_path(output_dir, FEATURE_TABLE), [APPLICANT_ID]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        stored_df = loan_table.upsert(batch_df, batch_id)
        applicant_ids_df = batch_df.select(APPLICANT_ID).distinct()
        applicant_loans_df = loan_table.current(
            semi_join(stored_df, applicant_ids_df, APPLICANT_ID)
        )
        feature_table.upsert(
            INSTALLMENT_FINAL.combine(applicant_loans_df), version=batch_id
        )

    loan_aggs_df = INSTALLMENT_FINAL.units(payments)
    return start_batches(
        loan_aggs_df, upsert_batch, output_dir, FEATURE_TABLE, interval
    )
