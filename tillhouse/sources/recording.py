"""Deliveries recorded in tables, which can be replayed into a landing zone."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.sizing import shuffle_partition_count
from tillhouse.scratch import materialise, scratch_folder
from tillhouse.sources.extract import Extract
from tillhouse.sources.feeds import Feed, lookup_feed_property
from tillhouse.sources.landing import (
    CSV_OPTIONS,
    DELIVERY_COLUMNS,
    LandingZone,
    is_data_line,
    with_status,
)


@dataclass(frozen=True)
class Recording:
    """Recorded deliveries: one ``files`` row each, and one ``lines`` row per non-header line."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def of(cls, extract: Extract, *feeds: Feed) -> "Recording":
        """Load an extract's recorded deliveries, filtered to ``feeds`` if any are given."""
        is_valid = F.col("header_text") == lookup_feed_property(
            lambda feed: feed.header
        )
        files = extract.table("landing_files").withColumn(
            "right_header", is_valid.eqNullSafe(True)
        )
        recording = cls(files, extract.table("landing_lines"))
        feed_names = [feed.name for feed in feeds]
        return recording.where(F.col("feed").isin(feed_names)) if feeds else recording

    def where(self, condition: Column) -> "Recording":
        return Recording(self.files.where(condition), self.lines)

    def used_rows(self, feed: Feed) -> DataFrame:
        """Parse recorded lines into the rows a feed load would store, with ingestion columns."""
        data_lines = self.lines.where(is_data_line(F.col("line_text")))
        line_counts = data_lines.groupBy("file_id").agg(
            F.count("*").alias("data_lines")
        )
        deliveries = with_status(self.files.join(line_counts, "file_id"))
        used_files = deliveries.where(
            (F.col("feed") == feed.name) & (F.col("status") == "used")
        )
        return (
            skew_join(
                data_lines, used_files.select("file_id", *feed.stamps), ["file_id"]
            )
            .withColumn(
                "fields", F.from_csv("line_text", feed.text_schema, CSV_OPTIONS)
            )
            .select("fields.*", *feed.stamps)
        )

    def restore(
        self, destination: LandingZone | None = None, min_lines_per_file: int = 50_000
    ) -> LandingZone:
        """Write the deliveries as CSV files, by default into a new landing zone.

        A delivery with more than one task's share of the lines is split into multiple files.
        """
        spark = self.files.sparkSession
        landing = destination or LandingZone(spark, scratch_folder(spark))
        deliveries = materialise(self._deliveries(min_lines_per_file))
        headers = deliveries.select(
            "*",
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            F.col("header_text").alias("line_text"),
        )
        lines = skew_join(self.lines, deliveries, ["file_id"]).withColumn(
            "part", F.pmod(F.xxhash64("line_id"), "parts")
        )
        partition_columns = ["feed", *DELIVERY_COLUMNS, "part"]
        (
            lines.unionByName(headers, allowMissingColumns=True)
            .repartition(shuffle_partition_count(spark), "file_id", "part")
            .sortWithinPartitions(*partition_columns, F.asc_nulls_first("line_id"))
            .select(*partition_columns, "line_text")
            .write.mode("append")
            .partitionBy(*partition_columns)
            .text(landing.root)
        )
        return landing

    def _deliveries(self, min_lines_per_file: int) -> DataFrame:
        counts = self.lines.groupBy("file_id").count()
        lines_per_task = counts.select(
            F.sum("count") / shuffle_partition_count(counts.sparkSession)
        ).scalar()
        lines_per_file = F.greatest(lines_per_task, F.lit(min_lines_per_file))
        # Readers skip line breaks and one byte order mark, which would mask an invalid header.
        header = F.regexp_replace(F.ifnull("header_text", F.lit("")), r"[\r\n]", " ")
        header = F.regexp_replace(header, r"^\x{FEFF}", "$0$0")
        return self.files.join(counts, "file_id", "left").withColumns(
            {
                "delivered_at": F.translate(
                    F.col("delivered_at").cast("string"), "-: ", ""
                ),
                "header_text": header,
                "parts": F.ceil(F.ifnull("count", F.lit(1)) / lines_per_file),
            }
        )
