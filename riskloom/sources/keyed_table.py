"""A Parquet table that supports upserts and deletes by key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.storage import (
    CHANGES,
    FULL,
    Version,
    list_active_versions,
    commit_version,
)

# Tombstone flag in a change set. Its metadata lists the key columns so readers can discover them.
_DELETED_COL = "_deleted"
_VERSION_COL = "_version"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table made up of the latest full snapshot and subsequent change sets.

    An upsert writes only the changed rows. Once there are ``max_change_sets`` change sets, they
    are compacted into a new snapshot. Assumes unique, non-null keys and one writer at a time.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_change_sets: int = 16

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions())

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not change the returned DataFrame."""
        if versions := self._versions():
            return merge_versions(self.spark, versions)
        raise FileNotFoundError(f"nothing is stored in {self.path}")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        commit_version(self.spark, self.path, df.write.parquet)

    def upsert(
        self,
        df: DataFrame,
        deleted_keys: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert the rows of ``df`` and delete ``deleted_keys`` in one atomic commit.

        Streaming callers pass the batch ID as ``version`` so that replaying a batch is idempotent.
        """
        changes_df = df.withColumn(_DELETED_COL, F.lit(False))
        if deleted_keys is not None:
            tombstones_df = deleted_keys.select(
                *self.keys, F.lit(True).alias(_DELETED_COL)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withMetadata(_DELETED_COL, {"keys": list(self.keys)})
        commit_version(
            self.spark, self.path, changes_df.write.parquet, version, CHANGES
        )
        if (
            sum(active_version.kind == CHANGES for active_version in self._versions())
            >= self.max_change_sets
        ):
            self.compact()

    def compact(self) -> None:
        """Compact all change sets into a full snapshot that any Parquet reader can read."""
        versions = self._versions()
        if versions and versions[0].kind == CHANGES:
            merged_df = merge_versions(self.spark, versions)
            commit_version(
                self.spark, self.path, merged_df.write.parquet, versions[0].number
            )

    def _versions(self) -> list[Version]:
        return list_active_versions(self.spark, self.path)


def merge_versions(spark: SparkSession, versions: Sequence[Version]) -> DataFrame:
    """Anti-join the snapshot on changed keys, then union each key's latest row unless deleted."""
    snapshot_df = (
        spark.read.parquet(versions[-1].path) if versions[-1].kind == FULL else None
    )
    change_sets = [version for version in versions if version.kind == CHANGES]
    if not change_sets:
        return snapshot_df
    schema = spark.read.parquet(change_sets[0].path).schema
    keys = schema[_DELETED_COL].metadata["keys"]
    versioned_dfs = (
        spark.read.schema(schema)
        .parquet(path)
        .withColumn(_VERSION_COL, F.lit(version_number))
        for version_number, _, path in change_sets
    )
    changes_df = reduce(DataFrame.union, versioned_dfs)
    latest_first_window = Window.partitionBy(*keys).orderBy(F.desc(_VERSION_COL))
    upserts_df = (
        changes_df.withColumn(_VERSION_COL, F.row_number().over(latest_first_window))
        .filter((F.col(_VERSION_COL) == 1) & ~F.col(_DELETED_COL))
        .drop(_VERSION_COL, _DELETED_COL)
    )
    if snapshot_df is None:
        return upserts_df
    unchanged_df = snapshot_df.join(changes_df.select(*keys), keys, "left_anti")
    return unchanged_df.select(*snapshot_df.columns).unionByName(upserts_df)
