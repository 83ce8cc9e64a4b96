"""Shared storage utilities: working directories, checkpoints and versioned output.

Storage is append-only. Each table or model write goes to a new numbered subdirectory and is
committed by a ``_SUCCESS`` marker. Readers use the latest committed version, so a rerun
atomically supersedes earlier output and an interrupted run has no visible effect.
"""

import logging
import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
FULL = "full"
CHANGES = "changes"
BATCH = "batch"
MERGED = "merged"
# Fan-in for tiered compaction: this many versions of one tier are merged into one of the next.
MERGE_FACTOR = 16

_VERSION_NAME_PATTERN = re.compile(
    rf"v(\d+)-({FULL}|{CHANGES}|{BATCH}|{MERGED})-[0-9a-f]+"
)

log = logging.getLogger(__name__)


class Version(NamedTuple):
    """A single write of a table or model: a full snapshot, keyed changes or appended batches."""

    number: int
    kind: str
    path: str


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured directory that is accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="riskloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def resolve_work_dir(spark: SparkSession, chosen: str | None = None) -> str:
    """Return ``chosen`` if given, otherwise a unique path under the shared directory."""
    return chosen or join_path(get_shared_dir(spark), f"riskloom-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def join_path(folder: str, *names: str) -> str:
    """Join the components of a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def require_distinct_dirs(spark: SparkSession, *folders: str) -> None:
    """Raise if any two directories are the same, since a subset could shadow the full table."""
    fs_paths = (_get_fs_and_path(spark, folder) for folder in folders)
    if len({fs.makeQualified(path).toString() for fs, path in fs_paths}) < len(folders):
        raise ValueError(f"these folders must differ: {', '.join(map(str, folders))}")


def iter_committed_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the committed versions in ``folder``, newest first."""
    return (
        version for version in _versions(spark, folder) if _is_committed(spark, version)
    )


def list_active_versions(
    spark: SparkSession, folder: str, below: float = math.inf
) -> list[Version]:
    """List the versions that make up the current table, from the latest to the last full snapshot.

    Duplicate version numbers, e.g. from a micro-batch replayed after a restart, are listed once.
    Only versions numbered less than ``below`` are considered.
    """
    active_versions = []
    for version in _versions(spark, folder):
        if version.number < below and _is_committed(spark, version):
            active_versions.append(version)
            below = (
                get_compaction_start(version.number)
                if version.kind == MERGED
                else version.number
            )
            if version.kind == FULL:
                break
    return active_versions


def get_compaction_start(number: int) -> int:
    """Return the first batch number in the compaction range that ends at batch ``number``."""
    span = 1
    while (number + 1) % (span * MERGE_FACTOR) == 0:
        span *= MERGE_FACTOR
    return number + 1 - span


def get_latest_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version in ``folder``, or ``None`` if there is none."""
    return next(iter_committed_versions(spark, folder), None)


def commit_version(
    spark: SparkSession,
    folder: str,
    write: Callable[[str], None],
    number: int | None = None,
    kind: str = FULL,
) -> Version:
    """Call ``write`` with the path of a new version, then commit it with a success marker."""
    if number is None:
        latest = get_latest_version(spark, folder)
        number = latest.number + 1 if latest else 0
    path = join_path(folder, f"v{number:06d}-{kind}-{uuid.uuid4().hex[:8]}")
    write(path)
    fs, marker_path = _get_fs_and_path(spark, join_path(path, SUCCESS_MARKER))
    fs.createNewFile(marker_path)
    log.info("wrote %s", path)
    return Version(number, kind, path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file without running a Spark job."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small text file without running a Spark job; return ``None`` if it is missing."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def _versions(spark: SparkSession, folder: str) -> list[Version]:
    """List all versions, including uncommitted ones, newest first."""
    fs, pattern = _get_fs_and_path(spark, join_path(folder, "v[0-9]*"))
    statuses = fs.globStatus(pattern) or []
    matches = (
        _VERSION_NAME_PATTERN.fullmatch(status.getPath().getName())
        for status in statuses
    )
    versions = [Version(int(m[1]), m[2], join_path(folder, m[0])) for m in matches if m]
    return sorted(
        versions, key=lambda v: (v.number, v.kind == FULL, v.path), reverse=True
    )


def _is_committed(spark: SparkSession, version: Version) -> bool:
    fs, marker_path = _get_fs_and_path(spark, join_path(version.path, SUCCESS_MARKER))
    return fs.exists(marker_path)


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
