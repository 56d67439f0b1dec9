"""Skew-tolerant operations on groups of rows that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.steps import store
from tillhouse.operators.joins import join_on, skew_join, salts_per_key
from tillhouse.operators.sizing import shuffle_partition_count

# A key with fewer sampled rows than this fits in one task, regardless of its share of the data.
_MIN_SLICE_SIZE = 20


def estimate_salt_counts(sample: DataFrame, key: str) -> Column:
    """Estimate the number of salts for each key from a ``SAMPLE_FRACTION`` sample of the rows."""
    return salts_per_key(sample, [key], _MIN_SLICE_SIZE)


def filter_shared_keys(
    df: DataFrame,
    key: str,
    sample: DataFrame,
    spread_by: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Return the rows whose key occurs more than once, using a single shuffle.

    Hot keys are salted; ``salt`` is null for all other keys. ``crowd`` is the row count per key and
    salt. Any additional ``aggregates`` are computed over the same window.
    """
    n_salts = estimate_salt_counts(sample, key)
    salt = F.when(n_salts > 1, F.pmod(F.xxhash64(*spread_by), n_salts))
    key_window = Window.partitionBy(key, "salt")
    aggregates["crowd"] = F.count("*")
    return (
        df.withColumn("salt", salt)
        .withColumns(
            {name: aggregate.over(key_window) for name, aggregate in aggregates.items()}
        )
        .where((F.col("crowd") > 1) | F.isnotnull("salt"))
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    weight_col: str,
    seed: int,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the total weight of the preceding rows in each row's group.

    Groups are ordered by the low-cardinality columns ``first_by``, then randomly by a seeded hash
    of ``doc_id``. Each group is split into hash ranges, which are summed independently and offset
    by the total of the preceding ranges. The result doesn't depend on the partitioning.
    """
    range_bits = (4 * shuffle_partition_count(df.sparkSession)).bit_length()
    sort_hash = F.xxhash64(F.lit(seed), "doc_id")
    with_range = df.withColumn("range", F.shiftright(sort_hash, 64 - range_bits))
    range_keys = [*group_cols, *first_by, "range"]

    def sum_preceding(
        partition_cols: Sequence[str], *order_cols: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum(weight_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(weight_col)

    range_totals = with_range.groupBy(*range_keys).agg(
        F.sum(weight_col).alias(weight_col)
    )
    offsets = range_totals.select(
        *range_keys, sum_preceding(group_cols, *first_by, "range").alias("shift")
    )
    partial_sums = with_range.withColumn(
        "before", sum_preceding(range_keys, sort_hash, "doc_id")
    )
    return (
        join_on(partial_sums, offsets, range_keys, nulls_match=True)
        .withColumn("before", F.col("before") + F.col("shift"))
        .drop("range", "shift")
    )


def with_block_count(members: DataFrame, capacity: int) -> DataFrame:
    """Add ``blocks``, the number of blocks of size ``capacity`` that each bucket needs.

    ``members`` has one row per ``bucket`` and ``node``, with a ``weight``. Singleton buckets are
    dropped.
    """
    block_counts = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("nodes"),
            F.ceil(F.sum("weight") / capacity).alias("blocks"),
        )
        .where(F.col("nodes") > 1)
        .drop("nodes")
    )
    return store(skew_join(members, block_counts, ["bucket"], spread_by=["node"]))


def assign_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Add ``block`` to the result of ``with_block_count``.

    A multi-block bucket is partitioned twice, with independent hashes. Edges found within the
    overlapping blocks then connect a large cluster of similar nodes at linear cost.
    """
    n_blocks = F.col("blocks")
    first, second = (
        F.pmod(F.xxhash64(F.lit(seed), "bucket", "node"), n_blocks) for seed in (0, 1)
    )
    block_ids = F.when(n_blocks > 1, F.array(first, n_blocks + second)).otherwise(
        F.array(first)
    )
    return members.withColumn("block", F.explode(block_ids))


def build_comparison_tiles(
    members: DataFrame, capacity: int, group_col: str = "component"
) -> DataFrame:
    """Split each bucket into tiles so that two nodes that differ in ``group_col`` are compared once.

    A tile compares blocks ``low`` and ``high`` of a bucket, and ``block`` identifies which one a row
    belongs to. Blocks of a bucket's largest group, whose key may be null, are never compared with
    each other.
    """
    group_weights = members.groupBy("bucket", group_col).agg(
        F.sum("weight").alias("weight")
    )
    layouts = (
        group_weights.groupBy("bucket")
        .agg(
            F.max(F.struct("weight", group_col))[group_col].alias("core"),
            F.ceil(F.max("weight") / capacity).alias("core_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / capacity).alias(
                "other_blocks"
            ),
        )
        .where(F.col("other_blocks") > 0)
    )
    in_largest_group = F.col(group_col).eqNullSafe(F.col("core"))
    n_other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("bucket", "node")
    block = F.when(
        in_largest_group, n_other_blocks + F.pmod(node_hash, "core_blocks")
    ).otherwise(F.pmod(node_hash, n_other_blocks))
    n_tiles = F.when(in_largest_group, n_other_blocks).otherwise(
        n_other_blocks + F.col("core_blocks")
    )
    return (
        skew_join(members, layouts, ["bucket"], spread_by=["node"])
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*members.columns, "block", "low", "high")
    )
