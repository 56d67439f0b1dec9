"""Split a large micro-batch, such as a stream's initial backfill, into chunks.

Spark can limit the files per batch, but orders them by modification time. That would reorder loads
and split snapshots across batches, so the batch is chunked by ingestion date instead.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import scratch_folder


def split_into_chunks(
    batch_df: DataFrame, load_counts: DataFrame, max_rows: int
) -> Iterator[DataFrame]:
    """Yield the batch in chunks of whole days, oldest first. Chunks are deterministic on replay.

    ``load_counts`` has the ``ingestion_date`` and row ``count`` of each load in the batch. A chunk
    exceeds ``max_rows`` only if it is a single day. Rows with a null date go into the first chunk.
    """
    boundaries = _find_chunk_boundaries(load_counts, max_rows)
    if not boundaries:
        yield batch_df
        return
    # Filters aren't pushed down to a batch's files, so without staging each chunk would scan all.
    spark = batch_df.sparkSession
    staging_path = f"{scratch_folder(spark)}/steps"
    chunk_index = F.size(
        F.filter(F.lit(boundaries), lambda day: day <= F.col("ingestion_date"))
    )
    batch_df.withColumn("step", chunk_index).write.partitionBy("step").parquet(
        staging_path
    )
    for index in range(len(boundaries) + 1):
        yield spark.read.schema(batch_df.schema).parquet(f"{staging_path}/step={index}")


def _find_chunk_boundaries(load_counts: DataFrame, max_rows: int) -> list[date]:
    """Return the start date of every chunk after the first."""
    daily_counts = (
        load_counts.dropna(subset="ingestion_date")
        .groupBy("ingestion_date")
        .sum("count")
    )
    boundaries, chunk_size = [], 0
    for day, row_count in sorted(daily_counts.collect()):
        if chunk_size and chunk_size + row_count > max_rows:
            boundaries.append(day)
            chunk_size = 0
        chunk_size += row_count
    return boundaries
