"""Product catalogue cleanup proposals. They are for manual review and modify no tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.plans import facts
from tillhouse.plans.dimensions import PRODUCT
from tillhouse.quality.conflicts import find_conflicting_states
from tillhouse.scratch import materialise
from tillhouse.sources.tables import LINE_COLUMNS

_STATE_COLUMNS = ["stock_code", "description", "unit_price"]
_CONFLICT_KEYS = ["stock_code", "ingestion_date"]


def find_alias_groups(dim_product: DataFrame) -> DataFrame:
    """Group stock codes that have ever shared a description, directly or transitively."""
    descriptions = materialise(
        dim_product.select(
            "stock_code", F.upper("description").alias("description")
        ).distinct()
    )
    # Linking each code to one hub per description gives the same components as linking all pairs.
    hubs = (
        descriptions.groupBy("description")
        .agg(F.min("stock_code").alias("hub"), F.count("*").alias("codes"))
        .where(F.col("codes") > 1)
    )
    edges = skew_join(descriptions, hubs, ["description"]).select("stock_code", "hub")
    codes = descriptions.select("stock_code").distinct()
    members = materialise(connected_components(codes, edges, "stock_code"))
    groups = members.groupBy("component").agg(
        F.min("stock_code").alias("group_code"), F.count("*").alias("group_size")
    )
    return skew_join(members, groups, ["component"]).drop("component")


def resolve_conflicts(
    products: DataFrame, dim_product: DataFrame, note_scores: DataFrame
) -> DataFrame:
    """Propose one description and price for each conflicting snapshot, along with the runner-up.

    Candidate states are ranked by these criteria in order, and ``basis`` names the first on which
    the proposal differs from the runner-up:

    * ``not_a_note``: the text describes a product, per its manual label or else the classifier.
    * ``has_price``: the price is positive.
    * ``confirmed_nearby``: a matching dimension version is valid on, or closest to, that day.
    * ``recurring``: the state appears in more than one conflicting snapshot.

    If all criteria tie, the lowest price is proposed and the basis is ``undecided``. For products
    that always conflict, owners choose that price nine times out of ten, and no day or row count
    predicts better. Duplicate rows occur at random, so counting them would make proposals unstable.
    """
    criteria = {
        "not_a_note": ~F.col("is_note"),
        "has_price": F.coalesce(F.col("unit_price") > 0, F.lit(False)),
        "confirmed_nearby": -F.col("days_away"),
        "recurring": F.col("snapshots") > 1,
    }
    rank_window = Window.partitionBy(*_CONFLICT_KEYS).orderBy(
        *map(F.desc_nulls_last, criteria), F.asc_nulls_last("unit_price"), "description"
    )
    differing_criteria = (
        F.when(~F.col(name).eqNullSafe(F.lead(name).over(rank_window)), name)
        for name in criteria
    )
    resolution_columns = {
        "basis": F.coalesce(*differing_criteria, F.lit("undecided")),
        "runner_up_description": F.lead("description").over(rank_window),
        "runner_up_price": F.lead("unit_price").over(rank_window),
    }
    return (
        _with_ranking_criteria(
            find_conflicting_states(PRODUCT, products), dim_product, note_scores
        )
        .withColumns(criteria)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= 2)
        .withColumns(resolution_columns)
        .where(F.col("place") == 1)
        .select(
            *_CONFLICT_KEYS,
            "description",
            "unit_price",
            "state_count",
            *resolution_columns
        )
    )


def _with_ranking_criteria(
    states: DataFrame, dim_product: DataFrame, note_scores: DataFrame
) -> DataFrame:
    """Add ``days_away`` (from the nearest matching version), ``snapshots`` and ``is_note``."""
    days_away = F.greatest(
        F.datediff("valid_from", "ingestion_date"),
        F.datediff("ingestion_date", "valid_to"),
        F.lit(0),
    )
    versions = dim_product.select(*_STATE_COLUMNS, "valid_from", "valid_to")
    state_stats = (
        skew_join(states, versions, _STATE_COLUMNS, "left", nulls_match=True)
        .groupBy(*_STATE_COLUMNS, "ingestion_date", "state_count")
        .agg(F.min(F.when(F.isnotnull("valid_from"), days_away)).alias("days_away"))
        .withColumn("snapshots", F.count("*").over(Window.partitionBy(*_STATE_COLUMNS)))
    )
    is_note = F.coalesce("reviewed_label", "predicted_operational").alias("is_note")
    return skew_join(
        state_stats,
        note_scores.select("description", is_note),
        ["description"],
        traffic=states,
    )


def find_recoverable_lines(
    lines: DataFrame, dim_product: DataFrame, proposals: DataFrame
) -> DataFrame:
    """Return the excluded lines that each code's latest proposal would add to the fact table."""
    latest = F.max(
        F.struct("ingestion_date", "description", "unit_price", "basis")
    ).alias("latest")
    prices = (
        skew_join(proposals, PRODUCT.current(dim_product), ["stock_code"], "left_anti")
        .groupBy("stock_code")
        .agg(latest)
        .select("stock_code", "latest.description", "latest.unit_price", "latest.basis")
    )
    return skew_join(lines, prices, ["stock_code"]).select(
        *LINE_COLUMNS,
        "description",
        "unit_price",
        facts.revenue().alias("revenue"),
        "basis"
    )
