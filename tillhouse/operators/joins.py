"""Joins between a large, possibly skewed table and a lookup table with few rows per key."""

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.counting import ObservedDataFrame
from tillhouse.functions.lists import isin_sql
from tillhouse.operators import sizing
from tillhouse.scratch import materialise

SAMPLE_FRACTION = 0.01

# Spark compares its broadcast threshold to compressed file sizes; measured sizes are uncompressed.
_COMPRESSION_RATIO = 8
# Hot keys are split into slices this many times smaller than an average task's input.
_SLICES_PER_TASK = 4


class SharedSample:
    """A lazily materialised sample of join keys, reused across joins of the same DataFrame."""

    def __init__(self, rows: DataFrame, *keys: str):
        self._keys = rows.select(*keys)

    @cached_property
    def rows(self) -> DataFrame:
        return materialise(self._keys.sample(SAMPLE_FRACTION, seed=0))


class PrepartitionedRows:
    """Rows partitioned by the partition ID in ``_task``, which ``skew_join`` does not reshuffle."""

    def __init__(self, df: DataFrame, num_partitions: int):
        self._numbered, self._tasks = df, num_partitions
        self.rows = df.repartitionById(num_partitions, "_task")

    def beside(
        self, members: DataFrame, keys: Sequence[str], nulls_match: bool
    ) -> DataFrame:
        """Replicate each row of ``members`` to every partition that contains its join key."""
        key_partitions = self._numbered.groupBy(*keys).agg(
            F.collect_set("_task").alias("_task")
        )
        matched = join_on(
            members, key_partitions.hint("merge"), keys, nulls_match=nulls_match
        )
        return matched.withColumn("_task", F.explode("_task")).repartitionById(
            self._tasks, "_task"
        )


SkewSource = DataFrame | SharedSample | PrepartitionedRows


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on same-named columns, optionally null-safe and with an extra join condition."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def skew_join(
    rows: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
    traffic: SkewSource | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to the lookup table ``members`` without sending a whole hot key to one task.

    ``how`` is inner, left, left_semi or left_anti. ``members`` is broadcast only after checking its
    size against ``spark.sql.autoBroadcastJoinThreshold``: first by file size and, failing that, by
    materialising and measuring it. Larger lookup tables use a shuffle join with salted hot keys.
    Hot keys are detected from ``traffic``: any DataFrame that has roughly the key distribution of
    ``rows`` and is cheaper to read, or a ``SharedSample`` of one.

    By default the salt derives from a row's input partition ID. This reads no extra columns and
    spreads even exact duplicates, but blocks predicate pushdown. If filters follow the join, set
    ``spread_by`` to narrow columns that vary within a key. Both salts are stable on task retry.

    If ``traffic`` is a ``PrepartitionedRows`` and ``rows`` derives from it, ``rows`` is not
    reshuffled. A large lookup table is co-partitioned with it instead.
    """
    join = partial(join_on, how=how, nulls_match=nulls_match, where=where)
    if sizing.is_broadcastable(members):
        return join(rows, F.broadcast(members), keys)
    members, size_bytes = sizing.materialise_and_measure(members)
    if size_bytes <= _COMPRESSION_RATIO * sizing.broadcast_threshold(rows.sparkSession):
        return join(rows, F.broadcast(members), keys)

    if isinstance(traffic, PrepartitionedRows):
        copartitioned = traffic.beside(members, keys, nulls_match)
        return join(rows, copartitioned.hint("shuffle_hash"), ["_task", *keys])

    num_salts = salts_per_key(
        _sample_keys(rows if traffic is None else traffic, keys), keys
    )
    salt_source = F.xxhash64(*spread_by) if spread_by else F.spark_partition_id()
    salted = rows.withColumn("_salt", F.pmod(salt_source, num_salts).cast("int"))
    replicated = members.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join(salted, replicated.hint("merge"), [*keys, "_salt"]).drop("_salt")


def keeps_layout(members: DataFrame) -> bool:
    """Return whether ``skew_join`` would broadcast ``members`` and so avoid a shuffle."""
    limit = _COMPRESSION_RATIO * sizing.broadcast_threshold(members.sparkSession)
    return limit >= 0 and (
        sizing.is_broadcastable(members) or sizing.measure_bytes(members) <= limit
    )


def _sample_keys(traffic: SkewSource, keys: Sequence[str]) -> DataFrame:
    if isinstance(traffic, SharedSample):
        return traffic.rows
    return traffic.select(*keys).sample(SAMPLE_FRACTION, seed=0)


def salts_per_key(
    sample: DataFrame, keys: Sequence[str], min_slice_rows: int = 1
) -> Column:
    """Return the number of salts for each key: a power of two that scales with its share of rows.

    With N slices, at most N keys can fill a whole slice, so the top N keys include all hot keys.
    A slice holds at least ``min_slice_rows`` sampled rows. The sample only affects how rows are
    partitioned, never which rows are processed.
    """
    num_slices = _SLICES_PER_TASK * sizing.shuffle_partition_count(sample.sparkSession)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    hashed = ObservedDataFrame(sample.selectExpr(f"{key_hash} AS key"))
    top_keys = (
        hashed.rows.groupBy("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .take(num_slices)
    )

    hot_keys = defaultdict(list)
    for key, count in top_keys:
        if full_slices := min(
            count * num_slices // hashed.total, count // min_slice_rows
        ):
            hot_keys[2 ** full_slices.bit_length()].append(key)
    cases = (
        F.when(isin_sql(key_hash, hashes), num_salts)
        for num_salts, hashes in hot_keys.items()
    )
    return F.coalesce(*cases, F.lit(1))
