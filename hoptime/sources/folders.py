"""File system utilities for storage shared by all cluster nodes."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from hoptime.session import switched_on

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# String IDs and timestamps compress much better with zstd than with Snappy.
PARQUET_CODEC = "zstd"

_COALESCE_CACHED_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized: list[tuple[Folder, str]] = []


class Folder:
    """A directory on any Hadoop-compatible file system. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self, name: str = "") -> None:
        """Create a subdirectory (by default, this directory) if it does not exist."""
        if not self.exists(name):
            self._fs.mkdirs(self._as_path(self / name))

    def exists(self, name: str = "") -> bool:
        """Return whether an entry (by default, this directory) exists."""
        return self._fs.exists(self._as_path(self / name))

    def names(self, prefix: str = "", below: str = "") -> list[str]:
        """List sorted entry names with `prefix` in this directory or its subdirectory `below`."""
        if not self.exists(below):
            return []
        statuses = self._fs.listStatus(self._as_path(self / below))
        # Fetch all paths as a single string, because every JVM call costs a round trip.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.splitlines())
        return sorted(name for name in names if name.startswith(prefix))

    def adopt(self, source_path: str, name: str) -> None:
        """Atomically rename the fully written `source_path` to the new entry `name`."""
        if self.exists(name):
            raise FileExistsError(self / name)
        if not self._fs.rename(self._as_path(source_path), self._as_path(self / name)):
            raise OSError(f"could not rename {source_path} to {self / name}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._as_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_path = self / generate_unique_name("_draft")
        stream = self._fs.create(self._as_path(staging_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.adopt(staging_path, name)

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers must only pass entries they wrote in this run."""
        self._fs.delete(self._as_path(self / name), True)

    def remove_at_exit(self, name: str) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._as_path(self / name))


def generate_unique_name(prefix: str) -> str:
    """Return a file name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, used as the root for intermediate data.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file://{_get_temp_root().name}"


@cache
def _get_temp_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="hoptime-", ignore_cleanup_errors=True)


def resolve_work_dir(spark: SparkSession, path: str | None = None) -> str:
    """Return the directory for a job's tables: `path`, or a new path under the scratch root."""
    return (
        str(path)
        if path
        else f"{get_scratch_root(spark)}/{generate_unique_name('hoptime')}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet under the scratch root and read them back.

    This truncates the lineage, survives executor loss and gives the planner accurate size
    statistics. Upstream shuffle files are released immediately. The table is deleted when the
    enclosing `scratch_scope` exits or, without one, when the application exits.
    """
    spark = rows.sparkSession
    root = Folder(spark, get_scratch_root(spark))
    name = generate_unique_name("hoptime-scratch")
    path = root / name
    with switched_on(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression=PARQUET_CODEC)
    root.remove_at_exit(name)
    _materialized.append((root, name))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables `materialize` wrote in the block. Do not use them afterwards."""
    initial_count = len(_materialized)
    try:
        yield
    finally:
        while len(_materialized) > initial_count:
            root, name = _materialized.pop()
            root.remove(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lost blocks are recomputed from the lineage."""
    # Spark otherwise keeps every shuffle partition of a cached plan, and each would become a file.
    with switched_on(rows.sparkSession, _COALESCE_CACHED_KEY):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
