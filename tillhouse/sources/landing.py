"""Landing zone for incoming CSV deliveries.

A delivery is a directory of one or more CSV files, each with a header. It must arrive atomically
(stage it elsewhere, then move it in) and is immutable; corrections arrive as new deliveries. Its
metadata is encoded in the path, with ``delivered_at`` formatted as yyyyMMddHHmmss::

    feed=orders/ingestion_date=2024-03-06/ingestion_hour=8/delivered_at=20240306080400/file_id=17/
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import files
from tillhouse.functions.lists import isin_sql
from tillhouse.sources.feeds import Feed, lookup_feed_property
from tillhouse.sources.tables import HOURLY_PARTITION_COLUMNS

DELIVERY_COLUMNS = ("ingestion_date", "ingestion_hour", "delivered_at", "file_id")
_DELIVERY_SCHEMA = (
    "ingestion_date date, ingestion_hour int, delivered_at string, file_id bigint"
)
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Values are not trimmed. Empty and missing fields become null, and extra fields are dropped.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}


def is_data_line(line: Column) -> Column:
    """Check whether a line after the header contains anything other than ASCII whitespace."""
    return line.rlike(r"\S")


def with_status(deliveries: DataFrame) -> DataFrame:
    """Add a ``status`` column marking each delivery as refused, empty, superseded or used.

    For each snapshot or load, the latest delivery with a valid header (``right_header``) and
    non-zero ``data_lines`` is used.
    """
    has_valid_header = F.col("right_header")
    has_data = F.col("data_lines") > 0
    hour = F.when(
        lookup_feed_property(lambda feed: feed.stamps == HOURLY_PARTITION_COLUMNS),
        F.col("ingestion_hour"),
    )
    load_window = Window.partitionBy("feed", "ingestion_date", hour).orderBy(
        F.desc(has_valid_header & has_data), F.desc("delivered_at"), F.desc("file_id")
    )
    status = (
        F.when(~has_valid_header, "refused")
        .when(~has_data, "empty")
        .when(F.row_number().over(load_window) > 1, "superseded")
        .otherwise("used")
    )
    return deliveries.withColumn("status", status)


class LandingZone:
    """Access to the deliveries under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def folder(self, feed: Feed) -> str:
        return f"{self.root}/feed={feed.name}"

    def has(self, feed: Feed) -> bool:
        return files.exists(self.spark, self.folder(feed))

    def rows(self, feed: Feed) -> DataFrame:
        """Read the CSV rows of all deliveries. Filter on ``file_id`` to prune partitions."""
        reader = self.spark.read.schema(f"{feed.text_schema}, {_DELIVERY_SCHEMA}")
        return reader.options(**CSV_OPTIONS).csv(self.folder(feed))

    def lines(self) -> DataFrame:
        """Read all feeds' lines as ``value``, with ``opens_file`` flagging a file's first split."""
        reader = self.spark.read.schema(
            f"value string, feed string, {_DELIVERY_SCHEMA}"
        )
        is_first_split = (F.col("_metadata.file_block_start") == 0).alias("opens_file")
        return reader.text(self.root).select("*", "_metadata.file_path", is_first_split)

    def watch(self, feed: Feed, max_files: int = 10_000) -> DataFrame:
        """Stream the CSV rows of all deliveries, at most ``max_files`` files per micro-batch."""
        files.make_folder(self.spark, self.folder(feed))
        reader = self.spark.readStream.schema(f"{feed.text_schema}, {_DELIVERY_SCHEMA}")
        # Moved files keep their modification time, so raise maxFileAge to avoid skipping old ones.
        reader = reader.options(
            **CSV_OPTIONS, maxFileAge="36500d", maxFilesPerTrigger=max_files
        )
        return reader.csv(self.folder(feed))

    def file_ids(self, feed: Feed) -> DataFrame:
        """Return each delivery's ``file_id`` from the file listing, without opening any files."""
        reader = self.spark.read.format("binaryFile").schema(
            f"{_FILE_SCHEMA}, {_DELIVERY_SCHEMA}"
        )
        return reader.load(self.folder(feed)).select("file_id").distinct()

    def inspect(self, feed: Feed, file_ids: Iterable[int]) -> DataFrame:
        """Count ``data_lines`` and validate all file headers (``right_header``) per given delivery.

        Large files are read in splits. The header is the first line of a file's first split.
        """
        line, position = F.col("value"), F.col("position")
        split_stats = (
            self.spark.read.schema(f"value string, {_DELIVERY_SCHEMA}")
            .text(self.folder(feed))
            .where(isin_sql("file_id", file_ids))
            .select(
                "*",
                F.col("_metadata.file_path"),
                (F.col("_metadata.file_block_start") == 0).alias("opens_file"),
                F.monotonically_increasing_id().alias("position"),
                is_data_line(line).alias("is_data"),
            )
            .groupBy(*DELIVERY_COLUMNS, "file_path", "opens_file")
            .agg(
                F.min(position).alias("first_line"),
                F.min(F.when(line == feed.header, position)).alias("first_header"),
                F.min(F.when(F.col("is_data"), position)).alias("first_text"),
                F.count_if("is_data").alias("lines"),
            )
        )
        header_count = F.expr("count_if(opens_file AND first_text = first_line)")
        return split_stats.groupBy(*DELIVERY_COLUMNS).agg(
            F.expr("bool_and(NOT opens_file OR first_header <=> first_line)").alias(
                "right_header"
            ),
            (F.sum("lines") - header_count).alias("data_lines"),
            F.lit(feed.name).alias("feed"),
        )
