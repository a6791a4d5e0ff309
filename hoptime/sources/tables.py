"""Parquet output tables with atomic, idempotent writes that are safe to retry after a failure.

Every write is a named *load*. It is staged in a hidden directory and published with one rename, so
readers never see a partial load. A load whose name already exists is skipped. Like Spark's
streaming checkpoints, this requires atomic renames and a single writer per table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from hoptime.operators.joins import is_broadcastable
from hoptime.operators.keysets import IdBitmap
from hoptime.session import small_splits
from hoptime.sources.folders import PARQUET_CODEC, Folder, generate_unique_name

RETAINED_VERSIONS = 10

_SCHEMA_FILE = "_schema"
_LOAD_PREFIX = "load="
_DAY_PREFIX = "stored_on="
_VERSION_PREFIX = "version="


class SchemaMismatch(ValueError):
    """Raised when a DataFrame or stored table does not match the declared schema."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns, validating types eagerly and NOT NULL at execution time."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()}, not {actual_types.get(field.name)}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))
    not_null_expr = "coalesce({0}, raise_error('required column {0} is null')) AS {0}"
    return df.selectExpr(
        *(
            field.name if field.nullable else not_null_expr.format(field.name)
            for field in schema
        )
    )


def rebalance_by_date(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance by date or period so that each task does not write a file to every partition.

    Rebalancing coalesces small partitions into a few tasks and splits large ones across many.
    """
    return df.hint("rebalance", partition_col)


@dataclass(frozen=True)
class PartitionUpdate:
    """New contents of some partitions: `changed` rows plus existing rows `kept` unchanged.

    The unchanged rows are already grouped by partition, so they are written without a shuffle.
    """

    changed: DataFrame
    kept: DataFrame


def write_validated(
    data: DataFrame | PartitionUpdate,
    path: str,
    schema: StructType,
    partition_by: str | None,
) -> None:
    """Validate `data` against `schema` and write its declared columns to a new Parquet directory."""
    is_update = isinstance(data, PartitionUpdate)
    validated_df = enforce_schema(data.changed if is_update else data, schema)
    if partition_by:
        validated_df = rebalance_by_date(validated_df, partition_by)
    if is_update:
        validated_df = validated_df.union(enforce_schema(data.kept, schema))
    with small_splits(validated_df.sparkSession) if is_update else nullcontext():
        validated_df.write.parquet(
            path, partitionBy=partition_by, compression=PARQUET_CODEC
        )


@dataclass(frozen=True)
class StagedLoad:
    """A load written under the hidden staging directory `name` but not yet published."""

    name: str
    path: str


class _Table:
    """A directory of Parquet loads with a fixed schema, created when first opened."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self.folder = Folder(spark, path)
        declared_schema = self.schema.simpleString()
        if not self.folder.exists(_SCHEMA_FILE):
            self.folder.write_text(_SCHEMA_FILE, declared_schema)
        elif (stored_schema := self.folder.read_text(_SCHEMA_FILE)) != declared_schema:
            raise SchemaMismatch(f"{path} holds {stored_schema}, not {declared_schema}")

    def draft(self, data: DataFrame | PartitionUpdate) -> StagedLoad:
        """Validate and stage `data` without publishing it."""
        name = generate_unique_name("_draft")
        path = self.folder / f"{name}/rows"
        write_validated(data, path, self.schema, self.partition_by)
        return StagedLoad(name, path)

    def _publish(self, staged_load: StagedLoad, name: str) -> None:
        self.folder.adopt(staged_load.path, name)
        self.folder.remove(staged_load.name)

    def _scan(self, names: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(self.folder / name for name in names)).selectExpr(
            self.schema.names
        )


class AppendTable(_Table):
    """An append-only table whose directory can be read by any Parquet reader."""

    def loads(self) -> list[str]:
        """Return the sorted names of the published loads."""
        return [
            name.removeprefix(_LOAD_PREFIX) for name in self.folder.names(_LOAD_PREFIX)
        ]

    def has_load(self, load: str) -> bool:
        """Return whether a load with this name has been published."""
        return self.folder.exists(_LOAD_PREFIX + load)

    def append(self, df: DataFrame, load: str) -> None:
        """Append `df` unless this load is already published. Existing files are never modified."""
        if not self.has_load(load):
            self._publish(self.draft(df), _LOAD_PREFIX + load)

    def read(self, loads: Iterable[str] | None = None) -> DataFrame:
        """Read the given loads, or the whole table by default."""
        return self._scan(
            [""] if loads is None else [_LOAD_PREFIX + load for load in loads]
        )


class DailyLog(_Table):
    """An append-only table for thousands of small loads a day, partitioned by UTC write date.

    Operations list only the date partitions they need. Any Parquet reader can read the directory.
    """

    def has_load(self, load: str) -> bool:
        """Return whether the load is in the last two date partitions, enough to detect a retry."""
        return bool(self._recent(load))

    def append(self, df: DataFrame, load: str) -> None:
        """Append `df` unless this load was recently published."""
        if not self.has_load(load):
            day = max([f"{_DAY_PREFIX}{_utc_today()}", *self.folder.names(_DAY_PREFIX)])
            staged_load = self.draft(df)
            self.folder.create(day)
            self._publish(staged_load, f"{day}/{_LOAD_PREFIX}{load}")

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._scan([""])

    def read_recent(self, load: str) -> DataFrame:
        """Read a load from the last two date partitions."""
        return self._scan(self._recent(load))

    def position(self) -> str:
        """Return the latest offset, or '' if empty. Load names must sort in write order."""
        for day in reversed(self.folder.names(_DAY_PREFIX)):
            if loads := self.folder.names(_LOAD_PREFIX, day):
                return f"{day.removeprefix(_DAY_PREFIX)}_{loads[-1].removeprefix(_LOAD_PREFIX)}"
        return ""

    def read_between(self, start_offset: str, end_offset: str) -> DataFrame:
        """Read the rows added between two `position` offsets (start exclusive, end inclusive)."""
        first_day = _DAY_PREFIX + start_offset.partition("_")[0]
        paths = [
            self.folder / day
            for day in self.folder.names(_DAY_PREFIX)
            if day >= first_day
        ]
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        offset = F.concat_ws("_", "stored_on", "load")
        df = reader.parquet(*paths).filter(
            (offset > start_offset) & (offset <= end_offset)
        )
        return df.selectExpr(self.schema.names)

    def _recent(self, load: str) -> list[str]:
        names = (
            f"{day}/{_LOAD_PREFIX}{load}" for day in self.folder.names(_DAY_PREFIX)[-2:]
        )
        return list(filter(self.folder.exists, names))


def _utc_today() -> str:
    return datetime.now(timezone.utc).date().isoformat()


class PeriodLog(_Table):
    """An append-only table partitioned by numbered time period and read a few periods at a time.

    Loads are nested under periods, so reading a period lists only its files regardless of log size.
    """

    def append(self, df: DataFrame, load: str) -> list[int]:
        """Append `df` to the periods that lack this load, and return all periods in `df`."""
        staged_load = self.draft(df)
        staging = Folder(self.spark, staged_load.path)
        partition_dirs = staging.names(f"{self.partition_by}=")
        for partition_dir in partition_dirs:
            self.folder.create(partition_dir)
            if not self.folder.exists(name := f"{partition_dir}/{_LOAD_PREFIX}{load}"):
                self.folder.adopt(staging / partition_dir, name)
        self.folder.remove(staged_load.name)
        return [
            int(partition_dir.partition("=")[2]) for partition_dir in partition_dirs
        ]

    def read(self, periods: Iterable[int]) -> DataFrame:
        """Read the given periods."""
        names = (f"{self.partition_by}={period}" for period in periods)
        return self._scan(filter(self.folder.exists, names))

    def read_load(self, periods: Iterable[int], load: str) -> DataFrame:
        """Read the rows that one load added to the given periods."""
        names = (
            f"{self.partition_by}={period}/{_LOAD_PREFIX}{load}" for period in periods
        )
        return self._scan(filter(self.folder.exists, names))

    def read_before(self, periods: Iterable[int], load: str) -> DataFrame:
        """Read the given periods, keeping only loads whose names sort before `load`."""
        names = filter(
            self.folder.exists, (f"{self.partition_by}={period}" for period in periods)
        )
        schema = StructType(list(self.schema)).add("load", "string")
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        df = reader.parquet(*(self.folder / name for name in names))
        return df.filter(F.col("load") < load).selectExpr(self.schema.names)


class _VersionedTable(_Table):
    """A table in which later loads supersede earlier ones, which remain in storage."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self._own_versions: list[str] = []

    def loads(self) -> list[str]:
        """Return the names of the stored loads, oldest first."""
        return [version.partition("_")[2] for version in self._versions()]

    def has_load(self, load: str) -> bool:
        """Return whether a load with this name has been published."""
        return load in self.loads()

    def drop_superseded(self) -> None:
        """Delete the versions written by this instance that no longer hold current rows.

        Streams call this before each batch to avoid accumulating one version per batch. Deleted
        loads are no longer recognized on retry, which is safe for streams because only the latest
        batch can be replayed. The last `RETAINED_VERSIONS` are kept for in-flight readers, and
        versions from earlier runs are never deleted.
        """
        expired = set(self._own_versions[:-RETAINED_VERSIONS])
        for version in expired - self._versions_in_use() if expired else ():
            self.folder.remove(version)
            self._own_versions.remove(version)

    def replace(self, df: DataFrame, load: str | None = None) -> None:
        """Write `df` as the latest version. Idempotent when `load` is given."""
        if load is None:
            self.publish(self.draft(df))
        elif not self.has_load(load):
            self.publish(self.draft(df), load)

    def publish(self, staged_load: StagedLoad, load: str = "rebuild") -> None:
        """Publish a staged load as the latest version."""
        versions = self._versions()
        latest = (
            int(versions[-1].removeprefix(_VERSION_PREFIX).partition("_")[0])
            if versions
            else 0
        )
        version = f"{_VERSION_PREFIX}{latest + 1:010d}_{load}"
        self._publish(staged_load, version)
        self._own_versions.append(version)

    def _versions(self) -> list[str]:
        return self.folder.names(_VERSION_PREFIX)

    def _versions_in_use(self) -> set[str]:
        return set(self._versions()[-1:])


class SnapshotTable(_VersionedTable):
    """A table in which each version is a full snapshot that replaces the previous one."""

    def read(self) -> DataFrame:
        """Read the latest snapshot, which is empty before the first load."""
        return self._scan(self._versions()[-1:])


class MergeTable(_VersionedTable):
    """A copy-on-write table in which each load rewrites only the affected partitions.

    Each partition is read from the latest version that contains it. Partition values must be
    calendar-based numbers or dates: few enough to list, and never null.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: str
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self._partitions_of: dict[str, list[str]] = {}

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows for the given partition values, or all partitions by default."""
        current = self._current_partitions()
        if partitions is not None:
            requested_dirs = {f"{self.partition_by}={value}" for value in partitions}
            current = {
                name: version
                for name, version in current.items()
                if name in requested_dirs
            }
        return self._scan(f"{version}/{name}" for name, version in current.items())

    def read_latest_of(self, load: str) -> DataFrame:
        """Read the partitions that were last written by `load`."""
        current = self._current_partitions().items()
        names = [
            f"{version}/{name}"
            for name, version in current
            if version.endswith(f"_{load}")
        ]
        return self._scan(names)

    def merge(
        self,
        df: DataFrame,
        load: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame | PartitionUpdate],
        partitions: Iterable[object] | None = None,
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing_df, df)`, once per load.

        Passing `partitions`, which must cover every row of `df`, avoids an extra pass over it.
        """
        existing_loads = self.loads()
        if load in existing_loads:
            return
        if partitions is None and existing_loads:
            partitions_df = df.select(df[self.partition_by].cast("string")).distinct()
            partitions = [value for (value,) in partitions_df.collect()]
        self.publish(self.draft(merge_fn(self.read(partitions), df)), load)

    def upsert(self, df: DataFrame, load: str, keys: Sequence[str]) -> None:
        """Insert `df`, replacing existing rows with matching keys, once per load."""

        def merge_by_key(
            existing_df: DataFrame, new_df: DataFrame
        ) -> DataFrame | PartitionUpdate:
            if not self.loads():
                return new_df
            if [self.schema[key].dataType for key in keys] == [LongType()]:
                key_bitmap = IdBitmap(new_df, keys[0])
                if is_broadcastable(key_bitmap.words):
                    return PartitionUpdate(new_df, key_bitmap.others(existing_df))
            unchanged_df = existing_df.join(new_df, list(keys), "left_anti")
            return new_df.select(*existing_df.columns).unionByName(unchanged_df)

        self.merge(df, load, merge_by_key)

    def _current_partitions(self) -> dict[str, str]:
        version_by_partition = {}
        for version in self._versions():
            if version not in self._partitions_of:
                self._partitions_of[version] = self.folder.names(
                    f"{self.partition_by}=", version
                )
            version_by_partition.update(
                dict.fromkeys(self._partitions_of[version], version)
            )
        return version_by_partition

    def _versions_in_use(self) -> set[str]:
        return super()._versions_in_use() | set(self._current_partitions().values())
