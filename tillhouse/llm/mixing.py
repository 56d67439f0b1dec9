"""Resample sources to match target weights, with a cap on the number of epochs per source.

Uses only built-in Spark expressions. Document IDs are handled as in ``corpus.deduplicate_by_id``.
Null text counts as zero words, a null source is treated as a separate source, and empty input
produces an empty mix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import WORD_PATTERN, deduplicate_by_id
from tillhouse.llm.groups import with_running_totals
from tillhouse.llm.steps import materialize_for_join, store, stored_result
from tillhouse.operators.joins import join_on, skew_join


@stored_result
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 4,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that word counts per source match the weights.

    ``weights`` has ``source`` and ``weight`` columns. Weights for duplicate sources are summed, and
    sources without a positive weight are excluded. The mix targets ``volume`` times the corpus word
    count, capped at ``max_epochs`` epochs per source.

    Each document is included once per full epoch of its source. For the final partial epoch, the
    source is shuffled using ``seed`` and truncated where the running total is closest to the target.
    The result is deterministic, and each source is within half a document of its target.

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` (per source),
    ``copies`` and ``taken`` (word count across all copies).
    """
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    doc_sizes = store(docs.select("doc_id", "source", word_count.alias("size")))

    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = join_on(source_sizes, weights, ["source"], "left", nulls_match=True)
    sources = store(sources.withColumn("weight", F.greatest("weight", F.lit(0.0))))
    targets = water_fill(sources, volume, max_epochs).drop("weight")

    shuffled = with_running_totals(doc_sizes, ["source"], "size", seed)
    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    copies = full_epochs + (F.col("before") + F.col("size") / 2 < remainder).cast(
        "long"
    )
    return (
        skew_join(
            shuffled,
            targets,
            ["source"],
            nulls_match=True,
            traffic=doc_sizes,
            spread_by=["doc_id"],
        )
        .withColumns({"copies": copies, "taken": copies * F.col("size")})
        .drop("before")
    )


def water_fill(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column, allocated by water-filling from ``source_size`` and ``weight``.

    Each source's target is its weight times a shared level, up to its cap. Redistributing the
    excess from capped sources raises the level, which may cap more sources. Each iteration runs one
    aggregation.
    """
    if volume < 0 or max_epochs < 0:
        raise ValueError("neither the volume nor the epochs can be negative")
    cap = F.col("source_size") * float(max_epochs)
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = cap <= F.col("weight") * level
        capped_count, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(volume)
            - F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = max(level, remaining_words / uncapped_weight)
        prev_capped_count = capped_count


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its ``copies`` count in the plan, preserving all columns."""
    doc_structs = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    copy_counts = materialize_for_join(
        plan.where(F.col("copies") > 0).select("doc_id", "copies")
    )
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        doc_structs.join(copy_counts, "doc_id")
        .select("row", copy_number)
        .select("row.*")
    )
