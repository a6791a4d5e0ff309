"""Inboxes: landing directories that serve as streaming file sources."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.schemas import INPUT_KEYS, INPUT_SCHEMAS
from hoptime.settings import StreamSettings
from hoptime.sources.archive import JSON_TIMESTAMP_FORMAT
from hoptime.sources.folders import PARQUET_CODEC, Folder, generate_unique_name

_DELIVERY = "delivery"


class Inbox:
    """The landing directory of one input table, holding Parquet or JSON Lines files at any depth.

    Producers must move fully written files in, earliest rows first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_name: str,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.schema = INPUT_SCHEMAS[table_name]
        self.key = INPUT_KEYS[table_name]
        self.file_format = file_format
        self.folder = Folder(spark, path)
        self.folder.create()

    def stream(self, batch_bytes: int | None = StreamSettings.batch_bytes) -> DataFrame:
        """Read the inbox as a stream, oldest file first, `batch_bytes` per micro-batch.

        Pass None to read the whole backlog in one batch when files are not in arrival order.
        """
        options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        return self.spark.readStream.load(
            self.folder.path,
            self.file_format,
            self.schema,
            recursiveFileLookup=True,
            **options,
        )

    def read(self) -> DataFrame:
        """Read all rows currently in the inbox."""
        return self.spark.read.load(
            self.folder.path, self.file_format, self.schema, recursiveFileLookup=True
        )

    def deliveries(self, df: DataFrame, order_col: str, count: int) -> Iterator[str]:
        """Replay a stored table into the inbox in chunks to simulate a live feed.

        Rows are range-partitioned by `order_col` into up to `count` deliveries of similar size,
        staged in one parallel write. Each iteration publishes one delivery and yields its name.
        Keys already in the inbox are skipped, so replaying a table adds only its new rows.
        """
        is_timestamp = dict(df.dtypes)[order_col] == "timestamp"
        sort_key = F.unix_micros(order_col) if is_timestamp else F.col(order_col)
        existing_count = len(self.folder.names(_DELIVERY))
        if existing_count:
            df = df.join(self.read(), self.key, "left_anti")

        probabilities = [i / count for i in range(1, count)]
        chunk_id = F.lit(0)
        quantiles = F.percentile_approx(sort_key, probabilities, 50 * count)
        if probabilities and (bounds := df.agg(quantiles).first()[0]):
            chunk_id = F.size(F.filter(F.lit(bounds), lambda bound: sort_key > bound))

        staging_name = generate_unique_name("_draft")
        staging = Folder(self.spark, self.folder / staging_name)
        options = (
            {"compression": PARQUET_CODEC} if self.file_format == "parquet" else {}
        )
        df.withColumn(_DELIVERY, chunk_id).write.options(**options).save(
            staging.path,
            self.file_format,
            partitionBy=_DELIVERY,
            timestampFormat=JSON_TIMESTAMP_FORMAT,
        )
        partition_dirs = filter(
            staging.exists, [f"{_DELIVERY}={index}" for index in range(count)]
        )
        for index, partition_dir in enumerate(partition_dirs, start=existing_count):
            delivery_name = f"{_DELIVERY}-{index:06d}"
            self.folder.adopt(staging / partition_dir, delivery_name)
            yield delivery_name
        self.folder.remove(staging_name)

    def land(self, df: DataFrame, order_col: str) -> None:
        """Write the new rows of a stored table to the inbox as a single delivery."""
        list(self.deliveries(df, order_col, count=1))
