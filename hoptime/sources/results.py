"""Result tables: plain Parquet directories that are fully overwritten and hold only current rows.

A new result is staged next to the old one and renamed into place. The old one is archived in the
sibling `_superseded` directory, hidden from readers. Tables in one directory are swapped together.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoptime.sources.folders import Folder, generate_unique_name
from hoptime.sources.tables import write_validated

_SUPERSEDED_DIR = "_superseded"


class AtomicResultFolder:
    """A directory whose contents are replaced atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        parent, _, self._name = str(path).rstrip("/").rpartition("/")
        self._parent = Folder(spark, parent)
        self._archive = f"{_SUPERSEDED_DIR}/{self._name}"

    def current(self) -> str:
        """Return the directory's path, or that of its latest archive after a crash mid-swap."""
        backups = (
            []
            if self._parent.exists(self._name)
            else self._parent.names(below=self._archive)
        )
        return self._parent / (
            f"{self._archive}/{backups[-1]}" if backups else self._name
        )

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a staging path that replaces the directory if the block succeeds."""
        staging_path = self._parent / generate_unique_name("_draft")
        yield staging_path
        if self._parent.exists(self._name):
            self._parent.create(self._archive)
            versions = map(int, self._parent.names(below=self._archive))
            archive_name = f"{self._archive}/{max(versions, default=0) + 1:010d}"
            self._parent.adopt(self._parent / self._name, archive_name)
        self._parent.adopt(staging_path, self._name)


def overwrite_table(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    folder = AtomicResultFolder(df.sparkSession, path)
    with folder.replacement() as staging_path:
        write_validated(df, staging_path, StructType.fromDDL(schema), None)
    return df.sparkSession.read.schema(schema).parquet(folder.current())


def write_table(
    df: DataFrame, path: str, schema: str, partition_by: str | None = None
) -> DataFrame:
    """Write one table of a `replacement` and read it back for validation or downstream use."""
    write_validated(df, path, StructType.fromDDL(schema), partition_by)
    return df.sparkSession.read.schema(schema).parquet(path)


def list_superseded_paths(spark: SparkSession, out_dir: str) -> list[str]:
    """Return the paths of archived results in `out_dir` that are no longer read."""
    parent = Folder(spark, out_dir)
    return [
        parent / f"{_SUPERSEDED_DIR}/{name}/{version}"
        for name in filter(parent.exists, parent.names(below=_SUPERSEDED_DIR))
        for version in parent.names(below=f"{_SUPERSEDED_DIR}/{name}")
    ]
