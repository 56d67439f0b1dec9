"""Customer analytics: country distribution, country changes and purchase behaviour."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import round_money, total
from tillhouse.functions.dates import utc_day
from tillhouse.operators.joins import skew_join
from tillhouse.plans.dimensions import CUSTOMER
from tillhouse.plans.silver import is_sale


def top_countries(dim_customer: DataFrame, limit: int = 10) -> DataFrame:
    """Return the countries with the most current customers, breaking ties by name ascending."""
    return (
        CUSTOMER.current(dim_customer, "country")
        .groupBy("country")
        .agg(F.count("*").alias("customer_count"))
        .orderBy(F.desc("customer_count"), F.asc_nulls_last("country"))
        .limit(limit)
    )


def count_by_country_as_of(dim_customer: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count customers per country as of each snapshot date used to build the dimension.

    To avoid a range join between versions and dates, each version contributes +1 to its country
    when it starts and -1 when it ends. A running sum gives the count between these changes.
    """
    all_dates = F.sort_array(F.collect_list("ingestion_date")).alias("dates")
    dates = (
        snapshots.select("ingestion_date")
        .distinct()
        .select(all_dates)
        .select(
            F.posexplode("dates").alias("number", "as_of_date"),
            F.size("dates").alias("count"),
        )
    )
    start = F.struct(F.col("valid_from").alias("as_of_date"), F.lit(1).alias("change"))
    end = F.struct(
        F.date_add("valid_to", 1).alias("as_of_date"), F.lit(-1).alias("change")
    )
    window = Window.partitionBy("country").orderBy("number")
    next_change = F.coalesce(F.lead("number").over(window), "count")
    return (
        CUSTOMER.members(dim_customer)
        .select("country", F.inline(F.array(start, end)))
        .groupBy("country", "as_of_date")
        .agg(F.sum("change").alias("change"))
        .join(dates, "as_of_date")
        .withColumns(
            {"customer_count": F.sum("change").over(window), "last": next_change - 1}
        )
        .where(F.col("customer_count") > 0)
        .withColumn("number", F.explode(F.sequence("number", "last")))
        .drop("as_of_date")
        .join(dates, "number")
        .select("as_of_date", "country", "customer_count")
    )


def country_moves(dim_customer: DataFrame) -> DataFrame:
    """Count customer moves per country pair, and how many were reverted by the next move."""
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    from_country = F.lag("country").over(window)
    is_reverted = ~F.col("is_current") & F.lead("country").over(window).eqNullSafe(
        from_country
    )
    return (
        CUSTOMER.members(dim_customer)
        .select(
            "customer_id",
            from_country.alias("from_country"),
            F.col("country").alias("to_country"),
            is_reverted.alias("reverted"),
            F.row_number().over(window).alias("version"),
        )
        .where(F.col("version") > 1)
        .groupBy("from_country", "to_country")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_if("reverted").alias("reverted_moves"),
        )
    )


def _filter_purchases(fact_orders: DataFrame, run_date: date) -> DataFrame:
    lines = fact_orders.withColumn("day", utc_day("invoice_date"))
    return lines.where(is_sale() & (F.col("day") < run_date))


def customer_value(
    fact_orders: DataFrame, dim_customer: DataFrame, run_date: date
) -> DataFrame:
    """Compute recency, frequency and spend per known customer from sales before ``run_date``."""
    customer_metrics = (
        _filter_purchases(fact_orders, run_date)
        .groupBy("customer_id")
        .agg(
            F.min("day").alias("first_purchase"),
            F.datediff(F.lit(run_date), F.max("day")).alias("recency_days"),
            F.count_distinct("invoice_no").alias("invoice_count"),
            round_money(total("revenue")).alias("spend"),
        )
    )
    joined = skew_join(
        customer_metrics, CUSTOMER.current(dim_customer, "country"), ["customer_id"]
    )
    return joined.select(
        "customer_id",
        "country",
        "first_purchase",
        "recency_days",
        "invoice_count",
        "spend",
    )


def cohort_retention(
    fact_orders: DataFrame, dim_customer: DataFrame, run_date: date
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    active_months = (
        _filter_purchases(fact_orders, run_date)
        .select("customer_id", F.trunc("day", "month").alias("month"))
        .distinct()
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        skew_join(
            active_months, CUSTOMER.current(dim_customer), ["customer_id"], "left_semi"
        )
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
