"""Profile whether letter case or a term list separates product descriptions from stock notes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import (
    OPERATIONAL_TERMS,
    normalize_description,
    is_operational,
    is_upper_case,
)
from tillhouse.operators.joins import skew_join

LISTING_KEYS = ["ingestion_date", "stock_code"]


def _count_cases_per_listing(raw: DataFrame) -> DataFrame:
    is_upper = F.col("is_upper")
    return (
        raw.withColumn("is_upper", is_upper_case(F.col("description")))
        .groupBy(*LISTING_KEYS)
        .agg(
            F.count_if(is_upper).alias("upper_rows"),
            F.count_if(~is_upper).alias("non_upper_rows"),
            F.count_if(is_upper.isNull()).alias("null_rows"),
        )
        .withColumn("has_both", F.expr("non_upper_rows > 0 AND upper_rows > 0"))
        .withColumn("lacks_upper", F.expr("non_upper_rows > 0 AND upper_rows = 0"))
    )


def profile_letter_case(raw: DataFrame) -> DataFrame:
    """Count rows by description case, and codes with both cases or no upper case, per snapshot."""
    return (
        _count_cases_per_listing(raw)
        .groupBy("ingestion_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("upper_rows", "non_upper_rows", "null_rows")
            ),
            F.count_if("has_both").alias("codes_with_both"),
            F.count_if("lacks_upper").alias("codes_without_upper"),
        )
    )


def find_non_upper_case_descriptions(raw: DataFrame) -> DataFrame:
    """Return each non-upper-case description with its row count and distinct stock code count."""
    return (
        raw.where(~is_upper_case(F.col("description")))
        .groupBy("description")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("stock_code").alias("code_count"),
        )
    )


def find_rows_without_upper_case(raw: DataFrame) -> DataFrame:
    """Return all rows for stock codes with descriptions in a snapshot, but none in upper case."""
    listings_df = (
        _count_cases_per_listing(raw).where("lacks_upper").select(*LISTING_KEYS)
    )
    return skew_join(raw, listings_df, LISTING_KEYS, "left_semi")


def count_term_matches(
    raw: DataFrame, terms: Sequence[str] = OPERATIONAL_TERMS
) -> DataFrame:
    """Count the rows matching each operational term, grouped by raw description."""
    return (
        raw.where(is_operational("description", terms))
        .groupBy("description", normalize_description("description").alias("term"))
        .agg(F.count("*").alias("row_count"))
    )
