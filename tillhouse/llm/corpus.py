"""Shared corpus utilities for document IDs, tokenization and exact duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.steps import store
from tillhouse.operators.joins import skew_join

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DIGEST_BYTES = 16


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ID, preserving all columns.

    For duplicate IDs, keep the row with the maximum ``content_col`` value, with nulls ranked
    lowest. If there are no duplicates, only the ID column is scanned.
    """
    df = df.where(F.isnotnull(id_col))
    if not df.groupBy(id_col).count().where(F.col("count") > 1).count():
        return df
    row = F.struct("*")
    selected_row = F.max_by(row, F.struct(content_col, F.to_json(row)))
    return store(df.groupBy(id_col).agg(selected_row.alias("row"))).select("row.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated with ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.ifnull(F.col(column).cast("string"), F.lit("")).cast("binary")


def digest(content: Column) -> Column:
    """Compute a truncated SHA-256 digest, with negligible collision risk even in large corpora."""
    return F.substring(F.unhex(F.sha2(content, 256)), 1, _DIGEST_BYTES)


def find_exact_duplicates(digests: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Map each duplicate's ID to its ``original``, the smallest ID with the same ``digest``."""
    originals = (
        digests.groupBy("digest")
        .agg(F.min(id_col).alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select("digest", "original")
    )
    is_duplicate = F.col(id_col) != F.col("original")
    duplicates = skew_join(
        digests, originals, ["digest"], where=is_duplicate, spread_by=[id_col]
    )
    return store(duplicates.select(id_col, "original"))
