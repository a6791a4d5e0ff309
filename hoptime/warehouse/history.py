"""The append-only segment history and the tables derived from it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.functions.columns import blank_if_null
from hoptime.functions.times import parse_timestamp, utc_date
from hoptime.operators import history, quality
from hoptime.operators.keysets import BloomFilter
from hoptime.schemas import RAW_MOVEMENT_FIELDS, RAW_SEGMENTS_SCHEMA, SEGMENT_FIELDS
from hoptime.session import run_concurrently, unsorted_writes
from hoptime.settings import CleaningSettings
from hoptime.sources.results import AtomicResultFolder, write_table
from hoptime.sources.tables import AppendTable, DailyLog, MergeTable, PartitionUpdate

CALENDAR_SEGMENTS_SCHEMA = f"""
    id bigint NOT NULL, {SEGMENT_FIELDS}, arrive_date date NOT NULL, day_of_week int NOT NULL,
    hour_of_day int NOT NULL, time_bucket string NOT NULL, day_type string NOT NULL
"""

INVALID_SEGMENTS_SCHEMA = f"{RAW_SEGMENTS_SCHEMA}, reason string NOT NULL, dropped_by_cleaning boolean NOT NULL"

MOVEMENTS_SCHEMA = (
    f"{RAW_MOVEMENT_FIELDS}, copies bigint NOT NULL, arrive_date date NOT NULL"
)

_IMPORT_LOAD_NAME = "import"
_COLLECTED_PREFIX = "collected-"

# Partition date for movements whose arrival time cannot be parsed.
_FALLBACK_DATE = date(1970, 1, 1)


def _arrive_date() -> Column:
    return F.coalesce(
        utc_date(parse_timestamp(history.ARRIVAL_COL)), F.lit(_FALLBACK_DATE)
    )


class History(AppendTable):
    """The `raw_segments` table of all recorded movements, with timestamps as UTC strings.

    Each load is partitioned by `arrive_date`, so other readers can use partition pruning.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        schema = f"{RAW_SEGMENTS_SCHEMA}, arrive_date date NOT NULL"
        super().__init__(spark, f"{out_dir}/raw_segments", schema, "arrive_date")

    def append(self, df: DataFrame, load_name: str) -> None:
        """Append `raw_segments` rows. Idempotent per load."""
        with unsorted_writes(df.sparkSession):
            super().append(df.withColumn("arrive_date", _arrive_date()), load_name)

    def read(self, load_names: Iterable[str] | None = None) -> DataFrame:
        """Return the rows of the given loads, or of all loads by default."""
        return super().read(load_names).drop("arrive_date")

    def start_from(self, raw_segments: DataFrame) -> None:
        """Import an existing history if the table is still empty."""
        if not self.loads():
            self.append(raw_segments, _IMPORT_LOAD_NAME)

    def last_imported_id(self) -> int:
        """Return the maximum id imported by `start_from`. Rows with higher ids were added later."""
        return self._last_id(_IMPORT_LOAD_NAME)

    def prepare(self, segments: DataFrame, key: str) -> DataFrame:
        """Convert typed segments, unique by the column `key`, to the next history rows to append."""
        last_id = max(map(self._last_id, self.loads()), default=0)
        return history.to_history_rows(segments, key, last_id)

    def catch_up(self, collector_log: DailyLog) -> None:
        """Append the rows collected since the last call, compacting small batches into one load."""
        ingested_loads = [
            name for name in self.loads() if name.startswith(_COLLECTED_PREFIX)
        ]
        last_position = max(ingested_loads, default="").removeprefix(_COLLECTED_PREFIX)
        if (position := collector_log.position()) > last_position:
            pending_df = collector_log.read_between(last_position, position)
            self.append(self.prepare(pending_df, "id"), _COLLECTED_PREFIX + position)

    def _last_id(self, load_name: str) -> int:
        """Return a load's maximum id, cached in a file so that appends don't scan the history."""
        cache_file = f"_last_id-{load_name}"
        if not self.folder.exists(cache_file):
            self.folder.write_text(
                cache_file, str(self.read([load_name]).agg(F.max("id")).first()[0] or 0)
            )
        return int(self.folder.read_text(cache_file))


def archive_by_date(
    raw_df: DataFrame, path: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Write the history, or only the given arrival dates, to a date-partitioned table.

    Overwrites the partitions being written and leaves all others unchanged.
    Returns the full table.
    """
    table = MergeTable(
        raw_df.sparkSession, path, CALENDAR_SEGMENTS_SCHEMA, "arrive_date"
    )
    segments = history.with_calendar_columns(raw_df)
    table.replace(
        segments
        if dates is None
        else segments.filter(F.col("arrive_date").isin(*dates))
    )
    return table.read()


def quarantine_invalid_rows(
    raw_df: DataFrame, out_dir: str, settings: CleaningSettings = CleaningSettings()
) -> tuple[DataFrame, DataFrame]:
    """Split the history into tables of valid and invalid rows, and return both.

    Both are replaced atomically, and only if their combined row count matches the input.
    """
    spark = raw_df.sparkSession
    folder = AtomicResultFolder(spark, f"{out_dir}/quarantine")
    validated_df = quality.with_validation_errors(raw_df, settings)
    is_valid = F.isnull("reason")
    with folder.replacement() as staging_dir:
        valid_df, invalid_df, expected_count = run_concurrently(
            spark,
            lambda: write_table(
                validated_df.filter(is_valid),
                f"{staging_dir}/sound",
                RAW_SEGMENTS_SCHEMA,
            ),
            lambda: write_table(
                validated_df.filter(~is_valid),
                f"{staging_dir}/broken",
                INVALID_SEGMENTS_SCHEMA,
            ),
            raw_df.count,
        )
        if (written_count := valid_df.count() + invalid_df.count()) != expected_count:
            raise RuntimeError(
                f"the history has {expected_count} rows, but {written_count} were written"
            )
    return (
        spark.read.schema(RAW_SEGMENTS_SCHEMA).parquet(f"{folder.current()}/sound"),
        spark.read.schema(INVALID_SEGMENTS_SCHEMA).parquet(
            f"{folder.current()}/broken"
        ),
    )


class DeduplicatedMovements:
    """The deduplicated history. A load rewrites only the date partitions it has rows for."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.table = MergeTable(
            spark, f"{out_dir}/movements", MOVEMENTS_SCHEMA, "arrive_date"
        )

    def add(self, raw_df: DataFrame, load_name: str) -> None:
        """Merge history rows, grouping only potential duplicates. Idempotent per load."""
        arrive_date = _arrive_date()
        movements = raw_df.drop(history.STORED_AT_COL).withColumns(
            {"copies": F.lit(1).cast("bigint"), "arrive_date": arrive_date}
        )
        movements = movements.withColumns(blank_if_null("vehicle_ref"))

        def merge_movements(
            existing_df: DataFrame, new_df: DataFrame
        ) -> PartitionUpdate:
            combined_df = existing_df.unionByName(new_df)
            duplicate_filter = BloomFilter.of_repeats(
                combined_df, quality.MOVEMENT_KEYS
            )
            deduplicated_df = quality.deduplicate_movements(
                duplicate_filter.caught(combined_df)
            )
            changed_df = deduplicated_df.withColumn(
                "arrive_date", arrive_date
            ).unionByName(duplicate_filter.passed(new_df))
            return PartitionUpdate(
                changed_df, kept=duplicate_filter.passed(existing_df)
            )

        self.table.merge(movements, load_name, merge_movements)

    def read(self) -> DataFrame:
        """Return one row per movement, with its occurrence count in `copies`."""
        return self.table.read().drop("arrive_date")
