"""Streaming output matches batch results, even after a failure between a write and its commit."""

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.plans import forms_sql, history_sql
from riskloom.sources.tables import read_table
from riskloom.streaming import history, requests, runner
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def run_with_a_stop(spark, rough_dir, tmp_path, monkeypatch):
    """Stream a table in three micro-batches, failing the second once after it writes its output.

    The query is then restarted from its checkpoint. The patched attribute name must match
    the name under which the module under test imports ``runner.start_batches``.
    """

    def start_failing_query(stream_df, process_batch, *args):
        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped by the test")

        return runner.start_batches(stream_df, process_batch_then_fail, *args)

    def run_with_restart(module, table_name, start_query):
        landing_dir = str(tmp_path / "arrivals")
        read_table(spark, rough_dir, table_name).repartition(3).write.parquet(
            landing_dir
        )
        stream_df = runner.read_file_stream(
            spark, landing_dir, table_name, files_per_batch=1
        )
        with monkeypatch.context() as patch:
            patch.setattr(module, "start_batches", start_failing_query)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start_query(stream_df, str(tmp_path)).awaitTermination()
        restarted_query = start_query(stream_df, str(tmp_path))
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]
        return str(tmp_path)

    return run_with_restart


def test_loan_status_matches_batch_after_restart(spark, rough_dir, run_with_a_stop):
    output_dir = run_with_a_stop(history, "pos_cash_balance", history.track_loan_status)
    actual_df = read_table(spark, output_dir, history.STATUS_TABLE)
    assert_same_rows(actual_df, run_sql(history_sql.POS_LOAN_STATUS, rough_dir))


def test_installment_features_match_batch_after_restart(
    spark, rough_dir, run_with_a_stop
):
    start_query = history.track_installment_features
    output_dir = run_with_a_stop(history, "installments_payments", start_query)
    actual_df = read_table(spark, output_dir, history.FEATURE_TABLE)
    assert_same_rows(
        actual_df, run_sql(history_sql.INSTALLMENT_FEATURES_FINAL, rough_dir)
    )


def test_each_request_is_enriched_or_quarantined_exactly_once(
    spark, rough_dir, run_with_a_stop
):
    def start_query(stream_df, output_dir):
        return requests.enrich_requests(stream_df, rough_dir, output_dir)

    output_dir = run_with_a_stop(requests, "form_requests", start_query)
    enriched_df = read_table(spark, output_dir, requests.FEATURE_TABLE)
    assert_same_rows(enriched_df, run_sql(forms_sql.REQUEST_FEATURES, rough_dir))
    invalid_requests_sql = f"""SELECT DISTINCT raw.*, bad_fields FROM form_requests raw
    JOIN ({forms_sql.VALIDATED_REQUESTS}) USING (request_id) WHERE NOT is_valid"""
    quarantined_df = read_table(spark, output_dir, f"{requests.FEATURE_TABLE}_invalid")
    assert_same_rows(quarantined_df, run_sql(invalid_requests_sql, rough_dir))
