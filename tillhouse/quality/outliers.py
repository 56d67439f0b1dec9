"""Outlier detection for quantities that pass validation but are likely data entry errors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.sources.tables import LINE_COLUMNS


def find_quantity_outliers(fact: DataFrame, factor: int = 100) -> DataFrame:
    """Return fact lines whose absolute quantity exceeds ``factor`` times the product's median.

    ``usual_units`` is the exact median per product, using the lower middle value for an even row
    count. Unlike the mean, it is robust to outliers. It is computed from the frequencies of the
    distinct quantities, which avoids shuffling all of a product's lines to a single task.
    """
    abs_quantity = F.abs(F.col("quantity").cast("long"))
    lines = fact.where(F.col("quantity") != 0).select(*LINE_COLUMNS, "revenue")
    product_window = Window.partitionBy("stock_code")
    cumulative_count = F.sum("count").over(product_window.orderBy("units"))
    medians = (
        lines.groupBy("stock_code", abs_quantity.alias("units"))
        .count()
        .withColumn(
            "holds_half", 2 * cumulative_count >= F.sum("count").over(product_window)
        )
        .where("holds_half")
        .groupBy("stock_code")
        .agg(F.min("units").alias("usual_units"))
    )
    candidates = skew_join(lines.where(abs_quantity > factor), medians, ["stock_code"])
    return candidates.where(abs_quantity > factor * F.col("usual_units"))
