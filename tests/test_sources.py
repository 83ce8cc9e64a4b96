"""Tests for versioned tables, upserts and CSV input."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources import storage
from riskloom.sources.bucketed_table import BucketedTable
from riskloom.sources.csv_files import read_csv, write_csv
from riskloom.sources.csv_lines import infer_field_types, parse_lines
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.tables import (
    append_batch,
    collect_bounded,
    read_table,
    create_small_df,
    write_table,
)
from tests.support import assert_same_rows, make_table_df


def test_declared_schemas_match_stored_tables(spark, tiny_dir):
    for name, schema in SCHEMAS.items():
        assert spark.read.parquet(f"{tiny_dir}/{name}.parquet").schema == schema


def test_write_table_overwrites_only_on_success(spark, tmp_path):
    first_version_df = write_table(spark.range(3), str(tmp_path), "numbers")
    write_table(spark.range(5), str(tmp_path), "numbers")
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 4).isNull())
    with pytest.raises(Exception, match="is not true"):
        write_table(failing_df, str(tmp_path), "numbers")
    assert read_table(spark, str(tmp_path), "numbers").count() == 5
    assert first_version_df.count() == 3


def test_append_batch_is_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 1):
        append_batch(
            spark.range(batch_id, batch_id + 1), str(tmp_path), "log", batch_id
        )
    assert sorted(
        row.id for row in read_table(spark, str(tmp_path), "log").collect()
    ) == [0, 1]


def test_appended_batches_are_compacted_in_tiers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "MERGE_FACTOR", 2)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        append_batch(
            spark.range(batch_id, batch_id + 1, 1, 1), str(tmp_path), "log", batch_id
        )
    assert_same_rows(read_table(spark, str(tmp_path), "log"), spark.range(7))
    assert [
        v.number for v in storage.list_active_versions(spark, str(tmp_path / "log"))
    ] == [6, 5, 3]


def test_read_table_ignores_column_case_and_rejects_missing_columns(
    spark, tiny_dir, tmp_path
):
    bureau_df = read_table(spark, tiny_dir, "bureau")
    write_table(
        bureau_df.toDF(*map(str.upper, bureau_df.columns)), str(tmp_path), "bureau"
    )
    assert_same_rows(read_table(spark, str(tmp_path), "bureau"), bureau_df)
    write_table(
        bureau_df.withColumnRenamed("amt_credit_sum", "credit"), str(tmp_path), "bureau"
    )
    with pytest.raises(ValueError, match="lacks the columns amt_credit_sum"):
        read_table(spark, str(tmp_path), "bureau")


def test_upsert_reads_and_compacts_only_affected_bucket(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path), ["key"], "owner", buckets=4, max_change_sets=2
    )
    table.upsert(
        spark.range(40).selectExpr("id AS key", "id div 2 AS owner", "0L AS value"), 0
    )
    for batch_id, expected_dir_count in [(1, 2), (2, 1), (2, 1), (3, 2)]:
        batch_df = create_small_df(
            spark, [(6, 3, batch_id)], "key long, owner long, value long"
        )
        stored_df = table.upsert(batch_df, batch_id)
        bucket_dirs = {Path(file).parent for file in stored_df.inputFiles()}
        assert (
            len(bucket_dirs) == expected_dir_count
            and len({path.name for path in bucket_dirs}) == 1
        )
        current_df = table.current(stored_df).filter("owner = 3")
        assert sorted(current_df.collect()) == [(6, 3, batch_id), (7, 3, 0)]
    assert len(list(tmp_path.glob("v*/bucket=*"))) == 4 + 4


@pytest.mark.parametrize("max_change_sets", [2, 16])
def test_keyed_table_applies_upserts_and_deletes_in_order(
    spark, tmp_path, max_change_sets
):
    def make_df(**values):
        return create_small_df(spark, values.items(), "key string, value int")

    table = KeyedTable(spark, str(tmp_path / "table"), ["key"], max_change_sets)
    assert not table.exists()
    table.replace(make_df(a=1, b=2, c=3))
    snapshot_df = table.read()
    table.upsert(make_df(a=None, d=4), deleted_keys=make_df(b=0, c=0))
    table.upsert(make_df(b=5, d=6))
    table.upsert(make_df(), deleted_keys=make_df(d=0, z=0))
    assert dict(table.read().collect()) == {"a": None, "b": 5}
    assert dict(snapshot_df.collect()) == {"a": 1, "b": 2, "c": 3}
    assert dict(read_table(spark, str(tmp_path), "table").collect()) == {
        "a": None,
        "b": 5,
    }
    table.compact()
    compacted_df = spark.read.parquet(
        storage.get_latest_version(spark, table.path).path
    )
    assert dict(compacted_df.collect()) == {"a": None, "b": 5}


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    assert storage.resolve_work_dir(spark).startswith(storage.get_shared_dir(spark))
    assert storage.resolve_work_dir(spark) != storage.resolve_work_dir(spark)


def test_checkpoint_writes_to_shared_dir_without_caching_on_executors(spark):
    shared_dir = urlparse(storage.get_shared_dir(spark)).path
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(shared_dir)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    files_before = set(checkpoint_dir.glob("**/rdd-*"))
    cached_before = set(get_cached_rdds())
    checkpointed_df = storage.checkpoint(spark.range(100).selectExpr("rand() AS x"))
    assert set(checkpoint_dir.glob("**/rdd-*")) - files_before
    assert set(get_cached_rdds()) <= cached_before
    assert checkpointed_df.collect() == checkpointed_df.collect()


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_require_distinct_dirs_rejects_equivalent_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="must differ"):
        storage.require_distinct_dirs(spark, str(tmp_path), f"file:{tmp_path}/")


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "back\\slash",
        "l1\nl2",
        "l1\r\nl2",
        "#1",
        "é😀",
    ]
    rows = [(text, 2**40 + i, 0.1 * i) for i, text in enumerate(texts)]
    df = create_small_df(spark, rows, "text string, id bigint, amount double")
    write_csv(df.coalesce(1), str(tmp_path / "csv"))
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), df.schema), df, tolerance=0)


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path, request):
    (tmp_path / "plain.csv").write_text("text\n" + '"a ""b"", c"\n' * 5_000)
    (tmp_path / "with breaks.csv").write_text("text\n" + '"l1\nl2,l3"\n' * 5_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    df = read_csv(spark, str(tmp_path), StructType.fromDDL("text string"))
    grouped_by_text = df.withColumn("task", F.spark_partition_id()).groupBy("text")
    counts_df = grouped_by_text.agg(F.count("*"), F.count_distinct("task"))
    assert sorted(counts_df.collect()) == [
        ('a "b", c', 5_000, 4),
        ("l1\nl2,l3", 5_000, 1),
    ]


def test_read_csv_matches_columns_by_name_and_infers_undeclared_types(
    spark, tmp_path: Path
):
    path = tmp_path / "loans.csv"
    path.write_bytes(b"EXTRA,AMOUNT,ID\r\n3,NaN,1\r\n,2.5,2\r\n")
    df = read_csv(spark, str(path), StructType.fromDDL("id bigint, amount double"))
    assert df.dtypes == [("extra", "int"), ("amount", "double"), ("id", "bigint")]
    assert [tuple(row) for row in df.collect()] == [(3, None, 1), (None, 2.5, 2)]
    with pytest.raises(ValueError, match="lacks the columns term"):
        read_csv(spark, str(path), StructType.fromDDL("term int"))


def make_csv_lines_df(spark, line_texts):
    lines = enumerate(["header", *line_texts], start=1)
    rows = [
        {"line_id": n, "file_name": "f", "line_no": n, "line_text": text}
        for n, text in lines
    ]
    return make_table_df(spark, "bureau_csv_lines", rows)


def test_parse_lines_reports_first_error_per_malformed_line(spark):
    # Synthetic test lines, most of them deliberately malformed.
    long_text = '""x' * 50_000
    expected = {
        '1,"a ""b"", c",1e2\r': (None, 1, 'a "b", c', 100.0),
        '"2","",': (None, 2, None, None),
        f'3,"{long_text}",0': (None, 3, long_text.replace('""', '"'), 0.0),
        "4, x ,1\r\r": ("number", None, None, None),
        '5,a"b,1': ("shape", None, None, None),
        '6,"open,1': ("shape", None, None, None),
        "7,a": ("shape", None, None, None),
        "8,a,1,": ("shape", None, None, None),
        ",a,one": ("number", None, None, None),
        ",a,1": ("key", None, None, None),
    }
    schema = StructType.fromDDL("id int, name string, amount double")
    parsed_df = parse_lines(
        make_csv_lines_df(spark, [*expected, "", "\r"]), schema, required=["id"]
    )
    rows = parsed_df.select("line_text", "problem", *schema.names).collect()
    assert {row[0]: row[1:] for row in rows} == expected


def test_single_missing_or_non_numeric_value_widens_inferred_type(spark):
    lines_df = make_csv_lines_df(spark, ['1,1,1,,"5"', f"2,,x,,{2**63}", "too,few"])
    inferred_fields = infer_field_types(lines_df, 5).orderBy("field_position").collect()
    types = [row.inferred_type for row in inferred_fields]
    assert types == ["bigint", "double", "string", "double", "double"]
    assert [row.missing_count for row in inferred_fields] == [0, 1, 0, 2, 0]


def test_compressed_csv_is_smaller_and_preserves_rows(spark, tmp_path):
    # Synthetic strings that need quoting; only the first of the two files contains them.
    edge_case_expr = "get(array('', ' ', 'a \"b\", c', 'l1\\nl2', '😀'), int(id))"
    df = spark.range(4_000, numPartitions=2).selectExpr(
        "id", "'Active' AS s", f"{edge_case_expr} AS t"
    )
    sizes = []
    for compressed in (False, True):
        output_dir = tmp_path / str(compressed)
        write_csv(df, str(output_dir), compressed)
        assert (
            sorted(read_csv(spark, str(output_dir), df.schema).collect())
            == df.collect()
        )
        sizes.append(sum(file.stat().st_size for file in output_dir.glob("part-*")))
    assert sizes[1] < sizes[0] / 2
