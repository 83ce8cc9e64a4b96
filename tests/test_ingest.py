"""Tests for type narrowing, ingestion, referentially consistent sampling and bureau upserts."""

import pyarrow.compute as pc
import pytest

from riskloom.operators.narrowing import (
    apply_type_plan,
    plan_types,
    get_stored_type_plan,
)
from riskloom.plans import deliveries_sql, ingest
from riskloom.plans.deliveries import BureauStore
from riskloom.sources.csv_files import write_csv
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import (
    HISTORY_TABLES,
    OWNERSHIP_FOREIGN_KEYS,
    SOURCE_TABLES,
)
from riskloom.sources.tables import (
    read_path,
    read_table,
    read_tables,
    create_small_df,
    write_table,
)
from tests.support import assert_same_rows, run_sql, make_table_df


def test_type_narrowing_at_boundary_values(spark, tmp_path):
    columns = {
        "tiny bigint": ([-128, 127], "tinyint"),
        "small bigint": ([0, 128], "smallint"),
        "medium bigint": ([-32_769, 0], "int"),
        "large bigint": ([0, 2**31], "bigint"),
        "no_integers int": ([None, None], "tinyint"),
        "coarse double": ([0.5, 1000.25], "float"),
        "fine double": ([0.5, 123_456.003], "double"),
        "huge double": ([0.5, 1e300], "double"),
        "one_level string": (["a", "a"], "category"),
        "two_levels string": (["a", "A"], "string"),
    }
    rows = zip(*(values + [None] * 8 for values, _ in columns.values()))
    df = create_small_df(spark, rows, ", ".join(columns))
    plan = plan_types(df)
    assert list(plan.values()) == [
        expected_type for _, expected_type in columns.values()
    ]
    write_table(apply_type_plan(df, plan), str(tmp_path), "narrow")
    stored_df = read_table(spark, str(tmp_path), "narrow")
    assert get_stored_type_plan(stored_df) == plan
    assert_same_rows(stored_df.to(df.schema), df, tolerance=0)


def test_ingest_keeps_all_rows_and_samples_consistently(spark, rough_dir, tmp_path):
    tables = read_tables(spark, rough_dir, SOURCE_TABLES)
    for name, df in tables.items():
        write_csv(df, str(tmp_path / "csv" / f"{name}.csv"))
    application_dir, history_dir, sample_dir = (
        str(tmp_path / name) for name in ("a", "h", "s")
    )
    sources = ingest.read_sources(spark, str(tmp_path / "csv"))
    manifest = ingest.ingest_sources(
        sources, application_dir, history_dir, sample_dir
    ).collect()

    samples = read_tables(spark, sample_dir, SOURCE_TABLES)
    for row in manifest:
        assert row.source_rows == row.written_rows == tables[row.table_name].count()
        assert (row.sample_rows, row.sample_orphans) == (
            samples[row.table_name].count(),
            0,
        )
    total = manifest[0].source_rows
    assert manifest[0][3:6] == (
        total * 4 // 5,
        total - total * 4 // 5,
        total * 4 // 5 // 4,
    )

    for child, parent, join_key in OWNERSHIP_FOREIGN_KEYS:
        stored_df = read_table(spark, history_dir, child)
        assert_same_rows(stored_df, tables[child], tolerance=5e-4)
        assert_same_rows(
            samples[child], stored_df.join(samples[parent], join_key, "left_semi")
        )
    train_df, test_df = (
        read_path(spark, f"{application_dir}/applications_{s}")
        for s in ("train", "test")
    )
    assert dict(train_df.dtypes)["target"] == "tinyint"
    combined_df = train_df.union(test_df).to(tables["applications"].schema)
    assert_same_rows(combined_df, tables["applications"], tolerance=5e-4)
    assert samples["applications"].join(train_df, "sk_id_curr", "left_anti").isEmpty()


def test_cascade_sample_reports_row_counts_per_applicant(spark, rough_dir):
    report = ingest.cascade_sample(spark, rough_dir).toArrow()
    sources = {name: name for name in HISTORY_TABLES}
    sources["bureau_balance"] = "(FROM bureau_balance JOIN bureau USING (sk_id_bureau))"
    totals_sql = " UNION ALL ".join(f"""SELECT sk_id_curr, '{name}' AS table_name,
        (SELECT count(*) FROM {source} h WHERE h.sk_id_curr = a.sk_id_curr) AS total_rows
        FROM applications a""" for name, source in sources.items())
    assert_same_rows(
        report.drop(["in_sample", "sampled_rows"]), run_sql(totals_sql, rough_dir)
    )
    assert report["sampled_rows"].equals(
        pc.if_else(report["in_sample"], report["total_rows"], 0)
    )
    split_df = ingest.stratified_split(spark, rough_dir).select(
        "sk_id_curr", "in_sample"
    )
    assert_same_rows(
        report.group_by(["sk_id_curr", "in_sample"]).aggregate([]), split_df
    )


def test_merge_handles_partial_out_of_order_duplicate_and_interrupted_deliveries(
    spark, rough_dir, tmp_path, monkeypatch
):
    bureau_df, lines_df = read_tables(
        spark, rough_dir, ["bureau", "bureau_csv_lines"]
    ).values()
    original_upsert = KeyedTable.upsert

    def fail_on_loans_upsert(table, *args, **kwargs):
        if table.path.endswith("/bureau"):
            raise InterruptedError
        original_upsert(table, *args, **kwargs)

    def merge_batch(batch_df):
        return BureauStore(spark, str(tmp_path)).start(bureau_df).merge(batch_df)

    merge_batch(lines_df.filter("line_no % 2 = 0"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_loans_upsert)
        merge_batch(lines_df.filter("line_no % 2 = 1"))
    merge_batch(lines_df.filter("line_no % 2 = 1"))
    store = merge_batch(lines_df.filter("line_no % 3 = 0"))

    expected_loans = run_sql(deliveries_sql.MERGED_LOANS, rough_dir)
    assert_same_rows(store.loans.read(), expected_loans)
    assert_same_rows(
        read_table(spark, str(tmp_path), "bureau"),
        expected_loans.select(bureau_df.columns),
    )
    expected_features = run_sql(deliveries_sql.REFRESHED_FEATURES, rough_dir)
    assert_same_rows(
        store.features.read().drop("touched"), expected_features.drop("touched")
    )
    bad_lines_sql = f"""SELECT l.*, problem FROM bureau_csv_lines l
    JOIN ({deliveries_sql.PARSED_LINES}) USING (line_id) WHERE problem IS NOT NULL"""
    assert_same_rows(
        read_table(spark, str(tmp_path), "bad_lines"), run_sql(bad_lines_sql, rough_dir)
    )


def test_features_refresh_after_loan_reassignment_and_reingest(spark, tmp_path):
    def write_loans(*applicant_ids):
        rows = [
            {
                "sk_id_bureau": loan_id,
                "sk_id_curr": applicant_id,
                "credit_active": "Active",
            }
            for loan_id, applicant_id in enumerate(applicant_ids)
        ]
        return write_table(
            make_table_df(spark, "bureau", rows), str(tmp_path), "bureau"
        )

    def get_touched_flags(store):
        return dict(store.features.read().select("sk_id_curr", "touched").collect())

    reassignment = {
        "line_id": 1,
        "file_name": "f",
        "line_no": 2,
        "line_text": "0,30,Active" + "," * 14,
    }
    store = BureauStore(spark, str(tmp_path)).start(write_loans(10, 20))
    store.merge(make_table_df(spark, "bureau_csv_lines", [reassignment]))
    assert get_touched_flags(store) == {20: False, 30: True}
    assert get_touched_flags(store.start(write_loans(40))) == {40: False}
