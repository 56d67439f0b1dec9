"""The as-of join, which Spark's DataFrame API lacks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sizing import materialise_if_expensive
from tillhouse.scratch import materialise


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    period_seconds: int = 86_400,
) -> DataFrame:
    """Add a ``match`` struct with the latest event for each row's key at or before its timestamp.

    The struct holds the event's ``time_col`` and ``value_cols``, and is null if no event matches.
    Timestamp ties are broken by the greatest values. Null keys and timestamps never match.

    Rows and events are unioned into one sorted timeline to avoid a range join. Each key's timeline
    is partitioned into periods that are forward-filled in parallel, each seeded with the last event
    before it.
    """
    lookups = materialise_if_expensive(df.select(*keys, time_col).dropna().distinct())
    candidates = (
        skew_join(
            events.dropna(subset=time_col),
            lookups.select(*keys).distinct(),
            keys,
            "left_semi",
        )
        .groupBy(*keys, time_col)
        .agg(F.max(F.struct(time_col, *value_cols)).alias("match"))
    )
    period = F.floor(F.unix_seconds(time_col) / period_seconds)
    timeline = materialise(
        union_by_name(
            [candidates, lookups.withColumn("asked", F.lit(True))]
        ).withColumn("period", period)
    )
    key_window = Window.partitionBy(*keys).orderBy("period")
    seed_rows = (
        timeline.groupBy(*keys, "period")
        .agg(F.max("match").alias("match"))
        .withColumn("match", _latest_match(key_window, up_to=-1))
    )
    # Nulls sort first, so the seed row leads its period and events precede lookups on time ties.
    period_window = Window.partitionBy(*keys, "period").orderBy(time_col, "asked")
    matches = (
        union_by_name([timeline, seed_rows])
        .withColumn("match", _latest_match(period_window, up_to=Window.currentRow))
        .where("asked")
        .select(*keys, time_col, "match")
    )
    return skew_join(df, matches, [*keys, time_col], "left")


def _latest_match(window: WindowSpec, up_to: int) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, up_to)
    return F.last("match", ignorenulls=True).over(frame)
