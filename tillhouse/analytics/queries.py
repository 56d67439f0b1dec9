"""Business report queries. ``data_dir`` points to a built warehouse or an extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import defaults
from tillhouse.analytics import customers, prices, revenue, sketches
from tillhouse.counting import log
from tillhouse.plans.dimensions import CUSTOMER, PRODUCT
from tillhouse.plans.layers import open_layers
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS


def top_countries_by_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the most current customers.

    The Unknown member is excluded, and ties are broken by name ascending.
    """
    return customers.top_countries(open_layers(spark, data_dir).dimension(CUSTOMER))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue per customer country, grouping unresolved customers under Unknown.

    Lines, including cancellations, are valued at the current price and attributed to the customer's
    current country. The totals reconcile with the fact table's revenue.
    """
    layers = open_layers(spark, data_dir)
    return revenue.by_country(layers.fact_lines(), layers.dimension(CUSTOMER))


def price_vs_sales_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit price and net quantity sold per product.

    Use this to assess whether cheaper products sell more. Products with no sales are omitted.
    """
    layers = open_layers(spark, data_dir)
    return prices.price_vs_volume(layers.unpriced_lines(), layers.dimension(PRODUCT))


def top_product_price_drops(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return the three largest price drops in the calendar month before the run date.

    Drops are measured between consecutive versions of a product. If there are none, log a warning
    and return an empty DataFrame.
    """
    dim_product = open_layers(spark, data_dir).dimension(PRODUCT)
    price_drops = prices.top_price_drops(dim_product, run_date).toArrow()
    if price_drops.num_rows == 0:
        log.warning("no price dropped in the month before %s", run_date)
    return spark.createDataFrame(price_drops)


def customers_by_country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per country as of each snapshot date.

    Customers are counted under the version valid on that date, even if absent from that snapshot.
    """
    layers = open_layers(spark, data_dir)
    return customers.count_by_country_as_of(
        layers.dimension(CUSTOMER), layers.bronze(CUSTOMERS)
    )


def customer_country_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer moves between countries, and how many were reverted.

    Many reverted moves between two countries suggest unstable source data rather than real moves.
    """
    return customers.country_moves(open_layers(spark, data_dir).dimension(CUSTOMER))


def customer_value(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Compute recency, purchase frequency and spend (RFM) for each known customer.

    Only purchases before the run date are included, so later sales don't change the results for a
    past date. Cancellations are not deducted.
    """
    layers = open_layers(spark, data_dir)
    return customers.customer_value(
        layers.fact_lines(), layers.dimension(CUSTOMER), run_date
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Compute monthly retention for each cohort of first-time buyers.

    Returns one row per first-purchase month and number of months elapsed, for known customers only.
    """
    layers = open_layers(spark, data_dir)
    return customers.cohort_retention(
        layers.fact_lines(), layers.dimension(CUSTOMER), run_date
    )


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, with quarter, year and grand totals.

    Undated lines get a separate row so that the grand total reconciles with the fact table.
    """
    return revenue.calendar_rollup(open_layers(spark, data_dir).fact_lines())


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's total and flag whether all its lines are valued in the fact table.

    The fact table understates invoices that have excluded or unpriced lines.
    """
    layers = open_layers(spark, data_dir)
    return revenue.invoice_totals(layers.silver(ORDERS), layers.dimension(PRODUCT))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to the purchase it most likely reverses.

    The match is the customer's latest purchase of the product at or before the cancellation time.
    The sale columns are null for unmatched cancellations.
    """
    return revenue.match_cancellations(open_layers(spark, data_dir).silver(ORDERS))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much current prices misstate each product's historical revenue.

    Compares the fact table with the point-in-time fact table, using only lines valued in both.
    """
    layers = open_layers(spark, data_dir)
    return prices.revenue_restatement(layers.fact_lines(), layers.dimension(PRODUCT))


def price_strategy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue excluded for ambiguous products at their min, mean and max prices.

    These products have conflicting records in every snapshot. The range shows how sensitive revenue
    is to the choice of price.
    """
    layers = open_layers(spark, data_dir)
    return prices.revenue_by_price_strategy(
        layers.silver(ORDERS), layers.silver(PRODUCTS), layers.dimension(PRODUCT)
    )


def price_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and quantity sold across products.

    Spearman's coefficient is reported alongside Pearson's, which a few huge volumes can dominate.
    """
    layers = open_layers(spark, data_dir)
    return prices.price_volume_correlation(
        layers.unpriced_lines(), layers.dimension(PRODUCT)
    )


def approx_order_cardinalities(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Estimate distinct invoice, product and customer counts from stored daily sketches.

    Daily distinct counts are not additive, but sketches can be merged, so monthly and overall
    counts need no second scan of the orders. If ``since`` is given, earlier sketches are unchanged.
    """
    layers = open_layers(spark, data_dir)
    sketches.write_summaries(layers.warehouse, layers.bronze(ORDERS, since), since)
    return sketches.estimate_cardinalities(
        layers.warehouse.read(sketches.DAILY_SUMMARIES)
    )


def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per product.

    This distinguishes broad demand from a few bulk buyers. The error is about 1%.
    """
    return sketches.buyers_per_product(open_layers(spark, data_dir).bronze(ORDERS))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of line revenue per country.

    A few outliers would distort the mean. Each percentile is a value observed in that country.
    """
    layers = open_layers(spark, data_dir)
    return sketches.revenue_quantiles(layers.fact_lines(), layers.dimension(CUSTOMER))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for at least 1% of order rows.

    These heavy hitters skew joins and averages. They are detected without counting every key.
    """
    return sketches.find_frequent_keys(open_layers(spark, data_dir).bronze(ORDERS))
