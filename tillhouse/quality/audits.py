"""Assertions on a stored star schema. Each returns its violations, and trusts no column."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.counting import log_counts
from tillhouse.functions.aggregates import total, sum_if
from tillhouse.operators.frames import union_by_name, union_with_label
from tillhouse.operators.joins import skew_join
from tillhouse.plans import facts
from tillhouse.plans.dimensions import DIMENSIONS
from tillhouse.sources.extract import Extract
from tillhouse.sources.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDERS,
    Table,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.threads import parallel_map

_SURROGATE_KEYS = {
    DIM_CUSTOMER: "customer_key",
    DIM_PRODUCT: "product_key",
    DIM_DATE: "date_key",
    FACT_ORDERS: "order_key",
}
_RULES = {
    DIM_CUSTOMER: ["single_current", "validity_ranges", "duplicate_keys"],
    DIM_PRODUCT: ["single_current", "validity_ranges", "duplicate_keys"],
    DIM_DATE: ["duplicate_keys"],
    FACT_ORDERS: [
        "duplicate_keys",
        "customer_reference",
        "product_reference",
        "date_reference",
        "revenue",
    ],
}
_OPEN_END_SENTINEL = 2**31 - 1


@dataclass(frozen=True)
class StarSchema:
    """The four tables under audit. ``prefix`` precedes their names where they are stored."""

    read: Callable[[Table], DataFrame]
    prefix: str = ""

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "StarSchema":
        """The gold tables of a warehouse, or the archived star schema of an extract."""
        if Warehouse.is_at(spark, folder):
            return cls(Warehouse(spark, folder).read)
        extract = Extract(spark, folder)
        return cls(
            cache(lambda table: extract.table(f"archive_{table.name}")), "archive_"
        )

    def name(self, table: Table) -> str:
        return self.prefix + table.name

    def versions(self) -> DataFrame:
        """The validity of all rows of both type 2 dimensions that have a business key."""
        validity = ["valid_from", "valid_to", "is_current"]
        rows = {
            dimension.name: self.read(dimension.table).select(
                F.col(dimension.business_key).alias("business_key"), *validity
            )
            for dimension in DIMENSIONS
        }
        return union_with_label("dimension", rows).dropna(subset="business_key")


def single_current(star: StarSchema) -> DataFrame:
    """The business keys that have no current version, or several."""
    return (
        star.versions()
        .groupBy("dimension", "business_key")
        .agg(
            F.count("*").alias("version_count"),
            F.count_if("is_current").alias("current_count"),
        )
        .where(F.col("current_count") != 1)
    )


def validity_ranges(star: StarSchema) -> DataFrame:
    """The business keys with undated, inverted or overlapping versions. Gaps are no fault.

    Ranges are swept in order of their start instead of being paired. Those with the same start are
    taken together, so that the calendar bounds the rows of any one key.
    """
    key = ["dimension", "business_key"]
    is_inverted = F.coalesce(F.col("valid_to") < F.col("valid_from"), F.lit(False))
    sound_start = F.when(~is_inverted, F.unix_date("valid_from")).alias("start")
    by_start = (
        star.versions()
        .groupBy(*key, sound_start)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.isnull("valid_from")).alias("undated"),
            F.count_if(is_inverted).alias("inverted"),
            F.max(F.coalesce(F.unix_date("valid_to"), F.lit(_OPEN_END_SENTINEL))).alias(
                "end"
            ),
        )
    )
    start = F.col("start")
    is_sound = F.isnotnull("start")
    sweep = Window.partitionBy(*key).orderBy("start")
    earlier = sweep.rowsBetween(Window.unboundedPreceding, -1)
    is_reached = F.max(F.when(is_sound, F.col("end"))).over(earlier) >= start
    reaches_next = F.col("end") >= F.lead(start).over(sweep)
    return (
        by_start.withColumn(
            "overlap", is_sound & ((F.col("rows") > 1) | is_reached | reaches_next)
        )
        .groupBy(*key)
        .agg(
            F.sum("rows").alias("version_count"),
            F.sum("undated").alias("undated_rows"),
            F.sum("inverted").alias("inverted_rows"),
            sum_if(F.col("overlap"), "rows").alias("overlapping_rows"),
        )
        .where(_invalid_range_count() > 0)
    )


def _invalid_range_count() -> Column:
    return F.col("undated_rows") + F.col("inverted_rows") + F.col("overlapping_rows")


def fact_references(star: StarSchema) -> DataFrame:
    """The fact's key values that no dimension row has. Only a date key may be null."""
    dangling = {}
    for dimension in (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE):
        key = _SURROGATE_KEYS[dimension]
        used = star.read(FACT_ORDERS).groupBy(key).agg(F.count("*").alias("line_count"))
        if dimension == DIM_DATE:
            used = used.dropna(subset=key)
        unresolved = used.join(
            star.read(dimension).select(key).distinct(), key, "left_anti"
        )
        dangling[key] = unresolved.select(_key_value(key), "line_count")
    return union_with_label("key_column", dangling)


def fact_revenue(star: StarSchema) -> DataFrame:
    """The fact rows whose revenue isn't exactly quantity times unit price."""
    return (
        star.read(FACT_ORDERS)
        .select("order_key", "invoice_no", "quantity", "unit_price", "revenue")
        .withColumn("expected_revenue", facts.revenue())
        .where(~F.col("revenue").eqNullSafe(F.col("expected_revenue")))
    )


def duplicate_keys(star: StarSchema) -> DataFrame:
    """Null and shared surrogate keys. One distinct row is a double write, more are a collision."""
    shared = {}
    for table, key in _SURROGATE_KEYS.items():
        rows = star.read(table)
        is_faulty = (F.col("row_count") > 1) | F.isnull(key)
        if table == FACT_ORDERS:
            # Nearly all keys are sound, so the large table shuffles whole rows only for the others.
            holders = rows.groupBy(key).agg(F.count("*").alias("row_count"))
            faulty = holders.where(is_faulty).select(key)
            rows = skew_join(rows, faulty, [key], "left_semi", nulls_match=True)
        shared[star.name(table)] = (
            rows.groupBy(*rows.columns)
            .count()
            .groupBy(key)
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
            .where(is_faulty)
            .select(_key_value(key), "row_count", "distinct_rows")
        )
    return union_with_label("table_name", shared)


def _key_value(key: str) -> Column:
    return F.col(key).cast("bigint").alias("key_value")


def audit(star: StarSchema, warehouse: Warehouse) -> DataFrame:
    """Run all assertions, store their violations and verdicts, and return the verdicts."""

    def stored(name: str, rows: DataFrame) -> DataFrame:
        schema = ", ".join(f"{column} {kind}" for column, kind in rows.dtypes)
        table = Table("audit", name, schema)
        log_counts(
            table, rows_written=warehouse.overwrite(table, rows.hint("rebalance"))
        )
        return warehouse.read(table)

    assertions = (
        single_current,
        validity_ranges,
        fact_references,
        fact_revenue,
        duplicate_keys,
    )
    current, ranges, references, revenue, keys = parallel_map(
        warehouse.spark,
        lambda assertion: stored(assertion.__name__, assertion(star)),
        assertions,
    ).values()

    dimension = F.concat(F.lit(f"{star.prefix}dim_"), "dimension")
    fact = F.lit(star.name(FACT_ORDERS))
    reference_rule = F.replace("key_column", F.lit("_key"), F.lit("_reference"))
    failures = union_by_name(
        rows.toDF("rule_name", "table_name", "failed_rows")
        for rows in (
            current.select(F.lit("single_current"), dimension, "version_count"),
            ranges.select(F.lit("validity_ranges"), dimension, _invalid_range_count()),
            references.select(reference_rule, fact, "line_count"),
            revenue.select(F.lit("revenue"), fact, F.lit(1)),
            keys.select(F.lit("duplicate_keys"), "table_name", "row_count"),
        )
    )
    checks = (
        star.read(table)
        .select(
            F.count("*").alias("checked_rows"),
            F.lit(star.name(table)).alias("table_name"),
        )
        .withColumn("rule_name", F.explode(F.lit(rules)))
        for table, rules in _RULES.items()
    )
    verdicts = (
        union_by_name([failures, *checks])
        .groupBy("rule_name", "table_name")
        .agg(
            total("checked_rows").alias("checked_rows"),
            total("failed_rows").alias("failed_rows"),
        )
        .withColumn("passed", F.col("failed_rows") == 0)
    )
    return stored("verdicts", verdicts)
