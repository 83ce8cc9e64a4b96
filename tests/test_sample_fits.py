"""Tests for sampling the training rows used in hyperparameter search."""

from pyspark.sql import functions as F

from riskloom.ml.sample_fits import sample_by_key_hash
from tests.support import assert_same_rows, get_physical_plan


def test_sample_selects_smallest_key_hashes_without_shuffling_rows(spark):
    df = spark.range(2_000, numPartitions=5).selectExpr("id AS key", "id % 7 AS value")
    for sample_size in (1, 300, 5_000):
        sample_df = sample_by_key_hash(df, "key", sample_size)
        assert_same_rows(sample_df, df.orderBy(F.xxhash64("key")).limit(sample_size))
        assert not any(
            operator in get_physical_plan(sample_df)
            for operator in ("Exchange", "TakeOrdered")
        )
