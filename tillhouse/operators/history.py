"""SCD Type 2 history for any feed of dated snapshots.

Rules:

* A state is the tuple of tracked values, compared with null-safe equality.
* A day on which a key has multiple states is a conflict and is ignored.
* A version starts on a key's first confirmed (conflict-free) day, and whenever the state differs
  from that of the previous confirmed day. It ends the day before the next version starts. A key
  missing from a snapshot does not close its version.

Snapshots are mostly unchanged from day to day, so the first aggregation encodes the days on which
a key had a state as bitmasks, one per 64-day block. Only that step processes every row, and it
needs no sort. For a customer who moves from Peru to Chile, with the earliest day on the left::

                                      Peru       Chile
    days seen                         1111000    0001101
    conflicts: overlapping days       0001000    0001000
    confirmed: seen, no conflict      1110000    0000101
    candidate starts: first of a run  1000000    0000101

Only the candidate starts are expanded back into rows. The last one here does not change the state
and is dropped.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_on
from tillhouse.operators.sizing import shuffle_partition_count

_BLOCK_DAYS = 64


def is_valid_on(day: Column) -> Column:
    """Return a predicate for whether a row's version is valid on ``day``."""
    valid_to = F.col("valid_to")
    return (F.col("valid_from") <= day) & (valid_to.isNull() | (day <= valid_to))


@dataclass(frozen=True)
class Scd2History:
    """Builds SCD Type 2 history from a feed's key, tracked columns and effective date.

    Rows with a null in the key or the effective date are excluded.
    """

    key: tuple[str, ...]
    tracked: tuple[str, ...]
    effective: str

    def versions(self, snapshots: DataFrame) -> DataFrame:
        """Return one row per version: key, tracked columns, valid_from, valid_to and is_current."""
        return self._chain(self._possible_starts(snapshots))

    def confirmations(self, snapshots: DataFrame) -> DataFrame:
        """Return the key, tracked columns and effective date for each day a key has one state."""
        confirmed = self._day_masks(snapshots).withColumn(
            "_days", _confirmed_days_mask()
        )
        return self._each_day(confirmed, "_days").select(
            *self.key, *self.tracked, self.effective
        )

    def conflicts(self, snapshots: DataFrame) -> DataFrame:
        """Return the key and effective date for each day a key has multiple states."""
        blocks = (
            self._day_masks(snapshots)
            .select(*self.key, "_block", "_conflicts")
            .distinct()
        )
        return self._each_day(blocks, "_conflicts").select(*self.key, self.effective)

    def last_days(self, snapshots: DataFrame) -> DataFrame:
        """Return each key's ``last_seen`` and ``last_confirmed`` (null if every day conflicts)."""

        def max_date(mask: Column) -> Column:
            return F.max(F.when(mask != 0, _bit_to_date(F.length(F.bin(mask)) - 1)))

        return (
            self._day_masks(snapshots)
            .groupBy(*self.key)
            .agg(
                max_date(F.col("_days")).alias("last_seen"),
                max_date(_confirmed_days_mask()).alias("last_confirmed"),
            )
        )

    def extend(self, versions: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Merge newer ``snapshots`` into ``versions`` and return the updated history.

        Merging the same snapshots again is a no-op. Closed versions pass through without a
        shuffle. Extra columns in ``versions`` are preserved, and are null for new versions.
        """
        current = versions.where("is_current")
        starts = current.unionByName(
            self._possible_starts(snapshots), allowMissingColumns=True
        )
        is_existing = F.col("is_current").isNotNull()
        current_start = F.max(F.when(is_existing, F.col("valid_from"))).over(
            Window.partitionBy(*self.key)
        )
        is_newer = F.coalesce(F.col("valid_from") > current_start, F.lit(True))
        to_merge = (
            starts.withColumn("_keep", is_existing | is_newer)
            .where("_keep")
            .drop("_keep")
        )
        return versions.where("NOT is_current").unionByName(self._chain(to_merge))

    def outdated_keys(
        self, versions: DataFrame, snapshots: DataFrame, changed_days: list[date]
    ) -> DataFrame:
        """Return the keys whose ``versions`` are invalidated by the snapshots of ``changed_days``.

        A key's history remains valid if each changed day either confirms the version covering it
        or has no confirmed state, and every version starting on a changed day is still confirmed
        on that day.
        """
        day = F.col(self.effective)
        join_keys = [*self.key, *self.tracked]
        confirmed = self.confirmations(snapshots.where(day.isin(changed_days)))
        mismatched = join_on(
            confirmed,
            versions,
            join_keys,
            "left_anti",
            nulls_match=True,
            where=is_valid_on(day),
        )
        unconfirmed = join_on(
            versions.where(F.col("valid_from").isin(changed_days)),
            confirmed,
            join_keys,
            "left_anti",
            nulls_match=True,
            where=day == F.col("valid_from"),
        )
        return (
            mismatched.select(*self.key).union(unconfirmed.select(*self.key)).distinct()
        )

    def _day_masks(self, snapshots: DataFrame) -> DataFrame:
        """Build bitmasks of days seen and of the block's conflicts, per key, block and state."""
        epoch_day = F.unix_date(self.effective)
        bit_index = F.pmod(epoch_day, _BLOCK_DAYS)
        day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        masks = (
            snapshots.dropna(subset=[*self.key, self.effective])
            .groupBy(
                *self.key,
                *self.tracked,
                F.floor(epoch_day / _BLOCK_DAYS).alias("_block")
            )
            .agg(F.bit_or(day_bit).alias("_days"))
            .withColumn("_conflicts", F.lit(0).cast("long"))
        )
        # The number of states per key is unbounded, so prune them in salted groups first.
        salt = F.pmod(
            F.xxhash64(*self.tracked),
            4 * shuffle_partition_count(snapshots.sparkSession),
        )
        pruned = _mark_conflicts(
            masks.withColumn("_salt", salt), [*self.key, "_block", "_salt"]
        )
        return _mark_conflicts(pruned.repartition(*self.key), [*self.key, "_block"])

    def _each_day(self, masks: DataFrame, mask_col: str) -> DataFrame:
        """Explode the bitmask in ``mask_col`` into one row per day whose bit is set."""
        return (
            masks.where(F.col(mask_col) != 0)
            .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1))))
            .where(F.getbit(mask_col, "_bit") == 1)
            .withColumn(self.effective, _bit_to_date(F.col("_bit")))
        )

    def _possible_starts(self, snapshots: DataFrame) -> DataFrame:
        """Return candidate version starts: the first day of each run of a confirmed state."""
        run_starts = (
            self._day_masks(snapshots)
            .withColumn("_days", _confirmed_days_mask())
            .withColumn("_days", F.expr("_days & ~shiftleft(_days, 1)"))
        )
        valid_from = F.col(self.effective).alias("valid_from")
        return self._each_day(run_starts, "_days").select(
            *self.key, *self.tracked, valid_from
        )

    def _chain(self, starts: DataFrame) -> DataFrame:
        """Keep the starts that change the state, and close each version the day before the next."""
        window = Window.partitionBy(*self.key).orderBy("valid_from")
        state = F.struct(*self.tracked)
        return (
            starts.withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(window)))
            .where("_changed")
            .drop("_changed")
            .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(window), 1))
            .withColumn("is_current", F.isnull("valid_to"))
        )


def _confirmed_days_mask() -> Column:
    return F.expr("_days & ~_conflicts")


def _bit_to_date(bit_index: Column) -> Column:
    return F.date_from_unix_date(
        (F.col("_block") * _BLOCK_DAYS + bit_index).cast("int")
    )


def _mark_conflicts(masks: DataFrame, group_cols: list[str]) -> DataFrame:
    """Flag days shared by two or more states in a group as conflicts.

    A state whose days are all covered by preceding states can never be confirmed and is dropped.
    This leaves at most 64 rows per group, which still cover all of its days and conflicts.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = group_window.orderBy("_days").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        masks.withColumn(
            "_taken", F.coalesce(F.bit_or("_days").over(preceding_rows), F.lit(0))
        )
        .withColumn(
            "_conflicts",
            F.expr("bit_or(_conflicts | (_days & _taken))").over(group_window),
        )
        .where("(_days & ~_taken) != 0")
    )
