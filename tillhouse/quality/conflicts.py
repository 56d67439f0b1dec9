"""Detect conflicting records within snapshots, and stale dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.plans.dimensions import Dimension
from tillhouse.scratch import materialise


def find_conflicting_rows(dimension: Dimension, snapshots: DataFrame) -> DataFrame:
    """Return the silver rows for each key and date that the dimension skips due to a conflict."""
    conflicts_df = dimension.history.conflicts(snapshots)
    return skew_join(snapshots, conflicts_df, conflicts_df.columns, "left_semi")


def find_conflicting_states(dimension: Dimension, snapshots: DataFrame) -> DataFrame:
    """Return each conflicting state with its ``row_count`` and the conflict's ``state_count``."""
    conflict_keys = [dimension.business_key, "ingestion_date"]
    states_df = materialise(
        find_conflicting_rows(dimension, snapshots)
        .groupBy(*conflict_keys, *dimension.tracked)
        .agg(F.count("*").alias("row_count"))
    )
    state_counts_df = states_df.groupBy(*conflict_keys).agg(
        F.count("*").alias("state_count")
    )
    return skew_join(states_df, state_counts_df, conflict_keys)


def find_stale_members(
    dimension: Dimension, snapshots: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return keys that are still current but are not confirmed by the latest raw snapshot."""
    latest_date = F.col("latest")
    reason = F.when(F.col("last_seen") == latest_date, "conflicting").otherwise(
        "absent"
    )
    return (
        dimension.history.last_days(snapshots)
        .withColumn("latest", raw.select(F.max("ingestion_date")).scalar())
        .where(F.col("last_confirmed") < latest_date)
        .select(
            F.col(dimension.business_key).alias("business_key"),
            "last_confirmed",
            F.datediff(latest_date, "last_confirmed").alias("days_stale"),
            reason.alias("reason"),
        )
    )
