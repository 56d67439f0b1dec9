"""Profile delivered CSV files before ingestion, using each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import (
    field_count,
    parse_invoice_time,
    parse_price,
    parse_quantity,
)
from tillhouse.functions.text import is_blank
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import materialise
from tillhouse.sources.landing import CSV_OPTIONS, LandingZone, is_data_line

# Parsers used by the silver layer, keyed by CSV header name.
_PARSERS = {
    "Quantity": parse_quantity,
    "InvoiceDate": parse_invoice_time,
    "UnitPrice": parse_price,
}


def profile_files(landing: LandingZone) -> DataFrame:
    """Return one row per delivery and header field, including deliveries a load would skip.

    Each row has the delivery's ``row_count``, ``column_count`` and ``duplicate_rows``, and the
    column's ``null_or_blank`` and ``unparseable`` counts. Deliveries with a blank first line are
    omitted.
    """
    lines_df = landing.lines()
    headers_df = materialise(_extract_headers(lines_df))
    max_columns = headers_df.agg(F.max("column_count")).first()[0] or 1
    fields = F.slice(
        _parse_fields(F.col("value"), max_columns), 1, F.col("column_count")
    ).alias("fields")

    # Headers are read as data lines, then cancelled out with a negative count.
    data_df = lines_df.where(is_data_line(F.col("value"))).select("file_id", "value")
    with_column_count_df = skew_join(
        data_df, headers_df.select("file_id", "column_count"), ["file_id"]
    )
    row_counts_df = (
        with_column_count_df.select("file_id", fields, F.lit(1).alias("copies"))
        .union(headers_df.select("file_id", fields, -F.col("files")))
        .groupBy("file_id", "fields")
        .agg(F.sum("copies").alias("copies"))
    )

    value, copies = F.col("value"), F.col("copies")
    column_names_df = headers_df.select(
        "file_id", "feed", "column_count", fields.alias("names")
    )
    column_name = F.col("names")[F.col("position")].alias("column_name")
    parse_failures = (
        F.when(column_name == name, F.isnull(parse(value)))
        for name, parse in _PARSERS.items()
    )
    return (
        skew_join(row_counts_df, column_names_df, ["file_id"], traffic=data_df)
        .select("*", F.posexplode("fields").alias("position", "value"))
        .groupBy(
            "file_id",
            "feed",
            (F.col("position") + 1).alias("column_position"),
            column_name,
        )
        .agg(
            F.sum(copies).alias("row_count"),
            F.max("column_count").alias("column_count"),
            F.sum(is_blank(value).cast("int") * copies).alias("null_or_blank"),
            F.sum(
                F.coalesce(*parse_failures).cast("int")
                * (~is_blank(value)).cast("int")
                * copies
            ).alias("unparseable"),
            F.sum(F.greatest(copies - 1, F.lit(0))).alias("duplicate_rows"),
        )
    )


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each delivery's header line as ``value`` and its file count as ``files``."""
    return (
        lines_df.where("opens_file")
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy("file_id", "feed", "file_path")
        .agg(F.min_by("value", "position").alias("value"))
        .groupBy("file_id", "feed")
        .agg(F.min_by("value", "file_path").alias("value"), F.count("*").alias("files"))
        .where(is_data_line(F.col("value")))
        .withColumn("column_count", field_count(F.col("value")))
    )


def _parse_fields(line: Column, num_fields: int) -> Column:
    names = [f"field_{index}" for index in range(num_fields)]
    parsed = F.from_csv(
        line, ", ".join(f"{name} string" for name in names), CSV_OPTIONS
    )
    # Extract the fields inside a lambda so the line is parsed once rather than once per field.
    return F.transform(
        F.array(parsed), lambda row: F.array(*(row[name] for name in names))
    )[0]
