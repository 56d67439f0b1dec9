"""Gold layer: fact tables built by joining order lines to the dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key, utc_day
from tillhouse.functions.keys import UNKNOWN_KEY, row_hash
from tillhouse.operators.history import is_valid_on
from tillhouse.operators.joins import (
    SAMPLE_FRACTION,
    PrepartitionedRows,
    SharedSample,
    SkewSource,
    join_on,
    keeps_layout,
    skew_join,
    salts_per_key,
)
from tillhouse.plans.dimensions import CUSTOMER, PRODUCT, UNKNOWN, Dimension
from tillhouse.scratch import materialise
from tillhouse.sources.tables import FACT_ORDERS, LINE_COLUMNS

UNDATED_MONTH = 0

# Salt on two narrow columns that together are nearly unique within a product.
_PRODUCT_SALT_COLUMNS = ["invoice_no", "quantity"]
_LINES_PER_TASK = 1_000_000


def revenue() -> Column:
    return F.col("quantity") * F.col("unit_price")


def invoice_month() -> Column:
    """Return a line's partition value for tables partitioned by invoice month."""
    return F.coalesce(month_key(utc_day("invoice_date")), F.lit(UNDATED_MONTH))


def current_versions(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Select each member's business key, current surrogate key and, for products, unit price."""
    price_columns = ["unit_price"] if dimension == PRODUCT else []
    return dimension.current(versions, dimension.surrogate_key, *price_columns)


def try_partition_by_invoice_day(
    lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> tuple[DataFrame, bool]:
    """Repartition lines by invoice day, unless the dimension joins would reshuffle them.

    Return the lines and whether they were repartitioned. Surrogate keys are hashes and don't
    compress, so it is much cheaper to shuffle before adding them.
    """
    lookups = current_versions(CUSTOMER, dim_customer), current_versions(
        PRODUCT, dim_product
    )
    if not all(map(keeps_layout, lookups)):
        return lines, False
    with_day = lines.withColumn("_day", utc_day("invoice_date"))
    return with_day.hint("rebalance", "_day").drop("_day"), True


def prepartition_by_day(lines: DataFrame) -> PrepartitionedRows:
    """Partition lines by invoice day so that joins to large dimensions preserve the partitioning.

    Tasks get equal-sized ranges of the lines in day order. Within a day, only very large invoices
    are split across tasks.
    """
    with_day = lines.withColumn("_day", utc_day("invoice_date"))
    # An unpartitioned window is safe here because there is only one row per day.
    running_total = F.sum("_lines").over(Window.orderBy("_day"))
    counts = (
        with_day.groupBy("_day")
        .agg(F.count("*").alias("_lines"))
        .withColumn("_end", running_total)
    )
    counts = materialise(counts)
    total = counts.agg(F.max("_end")).first()[0] or 0
    num_tasks = max(
        total // _LINES_PER_TASK + 1, lines.sparkSession.sparkContext.defaultParallelism
    )

    sample = lines.select("invoice_no").sample(SAMPLE_FRACTION, seed=0)
    salt = F.pmod(F.xxhash64(*LINE_COLUMNS), salts_per_key(sample, ["invoice_no"]))
    offset = (
        F.col("_end")
        - 1
        - F.pmod(F.xxhash64("invoice_no", "invoice_date", salt), "_lines")
    )
    task_id = F.floor(offset / (total // num_tasks + 1)).cast("int")
    joined = join_on(with_day, F.broadcast(counts), ["_day"], nulls_match=True)
    return PrepartitionedRows(
        joined.select(*lines.columns, task_id.alias("_task")), num_tasks
    )


def with_current_prices(
    lines: DataFrame, dim_product: DataFrame, traffic: SkewSource | None = None
) -> DataFrame:
    """Add product_key, unit_price and revenue. Drop unmatched lines, as they can't be priced."""
    products = current_versions(PRODUCT, dim_product)
    priced = skew_join(
        lines,
        products,
        ["stock_code"],
        traffic=traffic,
        spread_by=_PRODUCT_SALT_COLUMNS,
    )
    return priced.withColumn("revenue", revenue())


def _current_countries(dim_customer: DataFrame) -> DataFrame:
    return CUSTOMER.current(dim_customer, "country", "is_current")


def with_current_country(
    df: DataFrame, dim_customer: DataFrame, traffic: SkewSource | None = None
) -> DataFrame:
    """Add the current country for each customer_id, or 'Unknown' if it isn't in the dimension."""
    customers = _current_countries(dim_customer)
    country = F.when(F.col("is_current"), F.col("country")).otherwise(UNKNOWN)
    joined = skew_join(df, customers, ["customer_id"], "left", traffic=traffic)
    return joined.withColumn("country", country).drop("is_current")


def sum_by_country(
    lines: DataFrame, dim_customer: DataFrame, day: str, measure: str
) -> DataFrame:
    """Compute ``line_count`` and the sum of ``measure`` by ``day`` and current country.

    If the customer join requires a shuffle, pre-aggregate the lines by customer and day.
    """
    aggs = [F.sum(column).alias(column) for column in ("line_count", measure)]
    df = lines.withColumn("line_count", F.lit(1))
    if not keeps_layout(_current_countries(dim_customer)):
        df = df.groupBy("customer_id", day).agg(*aggs)
    return (
        with_current_country(df, dim_customer, lines).groupBy(day, "country").agg(*aggs)
    )


def revenue_by_day(priced: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Compute the count and net revenue of dated lines by invoice day and current country."""
    dated_lines = priced.where(F.isnotnull("invoice_date"))
    dated_lines = dated_lines.withColumn("invoice_day", utc_day("invoice_date"))
    totals = sum_by_country(dated_lines, dim_customer, "invoice_day", "revenue")
    return totals.withColumn("net_revenue", F.ifnull("revenue", F.lit(0.0))).drop(
        "revenue"
    )


def fact_orders(
    lines: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
    traffic: SkewSource | None = None,
) -> DataFrame:
    """Build the fact table from lines with a known product, using current dimension versions."""
    customers = current_versions(CUSTOMER, dim_customer)
    if traffic is None:
        traffic = SharedSample(lines, "stock_code", "customer_id")
    facts = with_current_prices(lines, dim_product, traffic)
    facts = skew_join(facts, customers, ["customer_id"], "left", traffic=traffic)
    facts = facts.withColumn("date", utc_day("invoice_date"))
    # Safe to broadcast: four-digit years limit the size of dim_date, regardless of order volume.
    facts = facts.join(F.broadcast(dim_date.select("date", "date_key")), "date", "left")
    return facts.withColumns(
        {
            "order_key": row_hash(*LINE_COLUMNS),
            "customer_key": F.ifnull("customer_key", F.lit(UNKNOWN_KEY)),
            "unknown_customer": F.isnull("customer_key"),
            "invoice_month": invoice_month(),
        }
    ).select(*FACT_ORDERS.columns)


def lookup_current_versions(
    dimension: Dimension, members: DataFrame, versions: DataFrame
) -> DataFrame:
    """Look up each member's current ``version`` struct. Its fields are all null if none exists."""
    key = dimension.business_key
    joined = members.select(key).join(
        current_versions(dimension, versions), key, "left"
    )
    return joined.select(key, F.struct(*joined.drop(key).columns).alias("version"))


def apply_dimension_versions(
    fact: DataFrame,
    dimension: Dimension,
    versions: DataFrame,
    traffic: SkewSource | None = None,
) -> DataFrame:
    """Update fact rows with the versions returned by ``lookup_current_versions``.

    Rows whose product no longer has a current version get a null product_key.
    """
    version = F.col("version")
    if dimension == PRODUCT:
        new_values = {name: version[name] for name in ("product_key", "unit_price")}
        new_values["revenue"] = F.col("quantity") * new_values["unit_price"]
    else:
        new_values = {
            "customer_key": F.ifnull(version["customer_key"], F.lit(UNKNOWN_KEY)),
            "unknown_customer": version["customer_key"].isNull(),
        }
    updates = {
        name: F.when(version.isNull(), F.col(name)).otherwise(value)
        for name, value in new_values.items()
    }
    joined = skew_join(
        fact, versions, [dimension.business_key], "left", traffic=traffic
    )
    return joined.withColumns(updates).drop("version")


def join_as_of_invoice_day(
    lines: DataFrame,
    dimension: Dimension,
    versions: DataFrame,
    attribute: str,
    how: str = "inner",
    traffic: SkewSource | None = None,
) -> DataFrame:
    """Add ``attribute`` and ``<dimension>_valid_from`` as of each line's invoice day."""
    join_key = dimension.business_key
    versions = dimension.members(versions).select(
        join_key, attribute, "valid_from", "valid_to"
    )
    is_valid = is_valid_on(utc_day("invoice_date"))
    return (
        skew_join(lines, versions, [join_key], how, where=is_valid, traffic=traffic)
        .withColumnRenamed("valid_from", f"{dimension.name}_valid_from")
        .drop("valid_to")
    )


def point_in_time_fact(
    lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Enrich each line with the price and country that were valid on its invoice day.

    Undated lines and lines that predate their product's first version have no valid price and
    are dropped.
    """
    skew_sample = SharedSample(lines, "stock_code", "customer_id")
    facts = join_as_of_invoice_day(
        lines, PRODUCT, dim_product, "unit_price", traffic=skew_sample
    )
    facts = join_as_of_invoice_day(
        facts, CUSTOMER, dim_customer, "country", "left", traffic=skew_sample
    )
    country = F.when(F.isnull("customer_valid_from"), UNKNOWN).otherwise(
        F.col("country")
    )
    return facts.select(
        *LINE_COLUMNS,
        "product_valid_from",
        "unit_price",
        revenue().alias("revenue"),
        "customer_valid_from",
        country.alias("country"),
    )
