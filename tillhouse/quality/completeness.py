"""Detect missing snapshots and loads, which have no rows for row-level rules to check."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import materialise
from tillhouse.sources.feeds import Feed


def find_missing_loads(feed: Feed, raw: DataFrame, run_date: date) -> DataFrame:
    """Return missing loads before ``run_date``, with the median row count as ``usual_rows``.

    The weekly schedule is inferred from the feed's active period: its first load to its last,
    excluding weeks with no loads. A load is expected on a weekday (or weekday and hour, for hourly
    feeds) if rows arrived on more than half of that slot's active days. An outage is therefore
    reported regardless of its duration.
    """
    date_column, *hour_columns = feed.stamps
    loads_df = materialise(
        raw.where(F.col(date_column) < run_date).groupBy(*feed.stamps).count()
    )
    first_date, last_date = (
        loads_df.select(agg(date_column)).scalar() for agg in (F.min, F.max)
    )
    active_days_df = (
        loads_df.select(F.trunc(date_column, "week").alias("monday"))
        .distinct()
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .where(F.date_add("monday", "weekday").between(first_date, last_date))
        .groupBy("weekday")
        .agg(F.count("*").alias("active_days"))
    )
    first_expected = F.date_add(
        first_date, F.pmod(F.col("weekday") - F.weekday(first_date), 7)
    )
    expected_dates = F.sequence(
        first_expected, F.lit(run_date - timedelta(days=1)), F.expr("INTERVAL 7 DAYS")
    )
    return (
        loads_df.groupBy(F.weekday(date_column).alias("weekday"), *hour_columns)
        .agg(
            F.count("*").alias("days_delivered"), F.median("count").alias("usual_rows")
        )
        .join(active_days_df, "weekday")
        .where(2 * F.col("days_delivered") > F.col("active_days"))
        .withColumn("due", expected_dates)
        .select(F.explode("due").alias(date_column), *hour_columns, "usual_rows")
        .join(loads_df, list(feed.stamps), "left_anti")
    )
