"""Test that skew joins match plain joins, broadcast only small tables, and salt hot keys."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_final_plan
from tillhouse.operators.joins import SharedSample, skew_join
from tillhouse.session import temporary_settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third share one join key and another third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END")
    return spark.range(30_000).withColumn("key", key)


@pytest.fixture
def members(spark):
    return spark.range(0, 30_000, 2).selectExpr(
        "nullif(id, 0) AS key", "id * 10 AS value"
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(no_broadcasts, rows, members, how, nulls_match):
    condition = F.expr("key <=> other" if nulls_match else "key = other")
    expected_df = rows.join(members.withColumnRenamed("key", "other"), condition, how)
    assert_same_rows(
        skew_join(rows, members, ["key"], how, nulls_match=nulls_match), expected_df
    )


def max_rows_per_task(spark, df, lookup_df, **options) -> int:
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_settings):
        joined_df = skew_join(df, lookup_df, ["key"], "left", **options)
        counts_df = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        return counts_df.agg(F.max("count")).first()[0]


def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, no_broadcasts, rows, members
):
    assert max_rows_per_task(spark, rows, members, spread_by=["id"]) < 30_000 / 10
    assert max_rows_per_task(spark, rows.repartition(100, "id"), members) < 30_000 / 10


def test_shared_sample_detects_hot_keys(spark, no_broadcasts, rows, members):
    sample = SharedSample(rows, "id", "key")
    max_rows = max_rows_per_task(spark, rows, members, traffic=sample, spread_by=["id"])
    assert max_rows < 30_000 / 10


def test_shared_sample_scans_once_and_is_skipped_for_broadcast_joins(
    spark, rows, members
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    sample = SharedSample(rows.mapInArrow(count_rows, rows.schema), "id", "key")
    skew_join(rows, members, ["key"], traffic=sample)
    assert rows_read.value == 0

    with temporary_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        skew_join(rows, members, ["key"], traffic=sample)
        skew_join(rows, members.toDF("id", "value"), ["id"], traffic=sample)
    assert rows_read.value == 30_000


def test_exact_duplicates_are_distributed_across_partitions(
    spark, no_broadcasts, members
):
    df = spark.range(30_000, numPartitions=100).select(
        F.floor(F.col("id") / 1e9).alias("key")
    )
    assert max_rows_per_task(spark, df, members) < 30_000 / 5


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, rows, members
):
    small_lookup_df = members.where(F.col("key") < 20)
    with temporary_settings(spark, {BROADCAST_THRESHOLD_KEY: "1000"}):
        assert "BroadcastHashJoin" in get_final_plan(
            skew_join(rows, small_lookup_df, ["key"])
        )
        assert "Broadcast" not in get_final_plan(skew_join(rows, members, ["key"]))


def test_skew_join_handles_empty_inputs(no_broadcasts, rows, members):
    assert skew_join(rows.limit(0), members, ["key"], "left").isEmpty()
    assert skew_join(rows, members.limit(0), ["key"], "left_anti").count() == 30_000
