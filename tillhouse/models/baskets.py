"""Market basket analysis: products that are frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.sizing import in_small_tasks
from tillhouse.plans.silver import is_sale
from tillhouse.scratch import materialise


@in_small_tasks
def frequent_product_sets(lines: DataFrame, min_invoices: int) -> DataFrame:
    """Find all sets of two or more products sold together on at least ``min_invoices`` invoices."""
    sales = lines.where(
        is_sale() & (F.col("invoice_no") != "") & (F.col("stock_code") != "")
    )
    sold_items = sales.select("invoice_no", "stock_code").toDF("basket", "item")
    basket_items = materialise(sold_items.distinct())
    basket_count = basket_items.select(F.count_distinct("basket")).scalar()
    return frequent_itemsets(basket_items, min_invoices).select(
        F.col("itemset").alias("stock_codes"),
        F.size("itemset").alias("set_size"),
        F.col("baskets").alias("invoice_count"),
        (F.col("baskets") / basket_count).alias("support"),
    )
