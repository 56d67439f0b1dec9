"""Validate recorded deliveries against their feed schemas before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.counting import log_counts
from tillhouse.functions.parsing import field_count
from tillhouse.operators.joins import skew_join
from tillhouse.sources.feeds import lookup_feed_property
from tillhouse.sources.landing import is_data_line, with_status
from tillhouse.sources.recording import Recording
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

MALFORMED_LINES = Table(
    "quality",
    "quarantined_lines",
    "file_id bigint, line_id bigint, line_text string, surplus_fields int, feed string",
    ("feed",),
)


def find_malformed_lines(recording: Recording) -> DataFrame:
    """Return data lines whose field count does not match their feed's schema."""
    line = F.col("line_text")
    data_df = recording.lines.where(is_data_line(line))
    return (
        skew_join(data_df, recording.files.select("file_id", "feed"), ["file_id"])
        .withColumn(
            "surplus_fields",
            field_count(line) - lookup_feed_property(lambda feed: len(feed.columns)),
        )
        .where(F.col("surplus_fields") != 0)
    )


def validate(recording: Recording, warehouse: Warehouse) -> DataFrame:
    """Quarantine malformed lines and return each file's line counts and expected load status."""
    quarantined_count = warehouse.overwrite(
        MALFORMED_LINES, find_malformed_lines(recording)
    )
    log_counts(MALFORMED_LINES, rows_written=quarantined_count)

    data_lines = F.count_if(is_data_line(F.col("line_text")))
    surplus = F.col("surplus_fields")
    line_counts_df = recording.lines.groupBy("file_id").agg(
        data_lines.alias("data_lines"), (F.count("*") - data_lines).alias("blank_lines")
    )
    malformed_df = warehouse.read(MALFORMED_LINES)
    malformed_counts_df = malformed_df.groupBy("file_id").agg(
        F.count_if(surplus < 0).alias("short_lines"),
        F.count_if(surplus > 0).alias("long_lines"),
    )
    count_columns = ["data_lines", "blank_lines", "short_lines", "long_lines"]
    file_stats_df = recording.files.join(line_counts_df, "file_id", "left").join(
        malformed_counts_df, "file_id", "left"
    )
    status_df = with_status(file_stats_df.fillna(0, subset=count_columns))
    return status_df.select("file_id", "feed", "status", *count_columns)
