"""A hash-bucketed table for streaming upserts, where a batch accesses only the affected buckets."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.storage import (
    CHANGES,
    iter_committed_versions,
    join_path,
    commit_version,
    read_text,
    write_text,
)

_BUCKET = "bucket"
_BATCH = "_batch"
_MANIFEST = "_manifest"

# For each bucket, the names of the version directories that contain its rows.
Manifest = list[list[str]]


@dataclass(frozen=True)
class BucketedTable:
    """A table with unique ``keys``, hash-partitioned into ``buckets`` by the ``owner`` column.

    Each batch writes its rows as a change set and compacts any affected bucket that has reached
    ``max_change_sets`` change sets. The number of buckets is fixed by the first batch.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    owner: str
    buckets: int
    max_change_sets: int = 16

    def upsert(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one batch and return all stored row versions in the affected buckets.

        Pass the result to ``current`` to deduplicate it. Each batch starts from the previous
        batch's manifest, so replaying a batch is idempotent. ``batch_df`` is evaluated twice.
        """
        manifest = self._manifest_before(batch_id)
        bucket_expr = self._bucket(len(manifest))
        affected_buckets = [
            bucket for (bucket,) in batch_df.select(bucket_expr).distinct().collect()
        ]
        buckets_to_compact = [
            bucket
            for bucket in affected_buckets
            if len(manifest[bucket]) >= self.max_change_sets
        ]
        changes_df = batch_df.withColumn(_BATCH, F.lit(batch_id).cast("long"))

        def read_buckets(bucket_ids: Iterable[int]) -> DataFrame:
            paths = [
                f"{self.path}/{name}/{_BUCKET}={bucket}"
                for bucket in bucket_ids
                for name in manifest[bucket]
            ]
            return self.spark.read.schema(changes_df.schema).parquet(*paths)

        def write_version(path: str) -> None:
            output_df = (
                self.current(changes_df.union(read_buckets(buckets_to_compact)))
                if buckets_to_compact
                else batch_df
            )
            output_df = output_df.withColumns(
                {_BATCH: F.lit(batch_id).cast("long"), _BUCKET: bucket_expr}
            )
            output_df.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(
                path
            )
            for bucket in affected_buckets:
                retained_versions = (
                    [] if bucket in buckets_to_compact else manifest[bucket]
                )
                manifest[bucket] = [*retained_versions, path.rpartition("/")[2]]
            write_text(self.spark, join_path(path, _MANIFEST), json.dumps(manifest))

        commit_version(self.spark, self.path, write_version, batch_id, CHANGES)
        return read_buckets(affected_buckets) if affected_buckets else changes_df

    def current(self, df: DataFrame) -> DataFrame:
        """Deduplicate stored rows by key, keeping the row from the latest batch."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_BATCH))
        )
        return df.withColumn(_BATCH, row_number).filter(F.col(_BATCH) == 1).drop(_BATCH)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.owner), F.lit(num_buckets))

    def _manifest_before(self, batch_id: int) -> Manifest:
        for version in iter_committed_versions(self.spark, self.path):
            if version.number < batch_id:
                return json.loads(
                    read_text(self.spark, join_path(version.path, _MANIFEST))
                )
        return [[] for _ in range(self.buckets)]
