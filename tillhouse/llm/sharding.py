"""Balanced sharding that co-locates linked documents using balanced label propagation.

See Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs" (WSDM 2013).
Linked documents start in random shards. In each pass they propose a move to the shard containing
most of their neighbours, and quotas limit the accepted moves to keep every shard within capacity.
Unlinked documents then fill the remaining capacity.

Rows with a null ``doc_id`` are dropped. Rows with the same id go to the same shard, and each counts
towards its load. Null text counts as zero bytes. Self-loops, duplicate links and links to unknown
ids have no effect. Empty input produces an empty result.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import digest, find_exact_duplicates, encode_utf8
from tillhouse.llm.groups import with_running_totals
from tillhouse.llm.steps import store, stored_result
from tillhouse.operators.joins import skew_join

_ROUTE_COLUMNS = ["shard", "target"]


@stored_result
def equal_text_links(docs: DataFrame) -> DataFrame:
    """Link each document to the first one with identical text. Null text is treated as empty."""
    return find_exact_duplicates(
        store(docs.select("doc_id", digest(encode_utf8("text")).alias("digest")))
    )


@stored_result
def place(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    balance: Literal["rows", "bytes"] = "bytes",
    passes: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Assign documents to shards, returning ``size``, ``shard`` and ``slot`` per ``doc_id``.

    ``links`` is an undirected edge list with two id columns. A row's size is the UTF-8 byte length
    of its text plus one for a separator. ``slot`` is the position of the id's first row within its
    shard. Slots are zero-based, contiguous and assigned in random order.

    Each shard is within one document of an equal share of the rows or bytes. When balancing by rows
    with unique ids, shard row counts differ by at most one.
    """
    if shards < 1 or balance not in ("rows", "bytes"):
        raise ValueError(
            "there must be at least one shard, balanced by 'rows' or 'bytes'"
        )
    nodes = store(
        docs.where(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.length(encode_utf8("text")) + 1).alias("bytes"),
        )
    )
    weighted_nodes = nodes.select("doc_id", F.col(balance).alias("weight"))
    capacities = _equal_capacities(weighted_nodes, shards)
    assigned = _trim_overfull_shards(
        _propagate_labels(weighted_nodes, links, capacities, passes, seed),
        capacities,
        seed,
    )
    unassigned = store(weighted_nodes.join(assigned, "doc_id", "left_anti"))
    randomly_assigned = _assign_random_shards(
        unassigned, _remaining_capacities(assigned, capacities), seed
    )

    labels = assigned.select("doc_id", "shard").union(
        randomly_assigned.select("doc_id", "shard")
    )
    with_offsets = with_running_totals(
        store(nodes.join(labels, "doc_id")), ["shard"], "rows", seed + 1
    )
    return with_offsets.select(
        "doc_id", F.col("bytes").alias("size"), "shard", F.col("before").alias("slot")
    )


def with_shard_assignments(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``docs``, replacing any existing columns with those names."""
    packed = docs.drop("shard", "slot").select("doc_id", F.struct("*").alias("row"))
    row_offset = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")) - 1
    assigned = packed.join(assignments, "doc_id").withColumn(
        "slot", F.col("slot") + row_offset
    )
    return assigned.select("row.*", "shard", "slot")


def repartition_by_shard(assigned_df: DataFrame) -> DataFrame:
    """Range-partition and sort the output of ``with_shard_assignments`` by shard and slot.

    A large shard spans multiple tasks.
    """
    return assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(sorted_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``repartition_by_shard`` to a new ``path`` and read it back.

    Each shard is a Parquet directory ``shard=<number>``. Reading its files in name order yields the
    rows in slot order.
    """
    sorted_df.write.partitionBy("shard").parquet(path)
    written_df = sorted_df.sparkSession.read.schema(sorted_df.schema).parquet(path)
    return written_df.select(*(f"`{column}`" for column in sorted_df.columns))


def _propagate_labels(
    nodes: DataFrame,
    links: DataFrame,
    capacities: Sequence[int],
    passes: int,
    seed: int,
) -> DataFrame:
    """Run label propagation and return the linked nodes with their final ``shard``."""
    links = links.toDF("doc_id", "neighbour").where(
        F.col("doc_id") != F.col("neighbour")
    )
    edges = store(links.union(links.select("neighbour", "doc_id")).distinct())
    linked_nodes = store(
        nodes.join(edges.groupBy("doc_id").agg(F.count("*").alias("degree")), "doc_id")
    )
    labels = store(
        _assign_random_shards(
            linked_nodes, _equal_capacities(linked_nodes, len(capacities)), seed
        )
    )
    for iteration in range(passes):
        proposals = store(
            _propose_moves(labels, edges, seed + iteration, hubs_first=iteration == 0)
        )
        if proposals.isEmpty():
            break
        moves = _accept_moves(
            proposals.where("may_move"),
            _remaining_capacities(labels, capacities),
            seed + iteration,
        )
        with_targets = labels.join(moves, "doc_id", "left")
        labels = store(
            with_targets.withColumn("shard", F.coalesce("target", "shard")).drop(
                "target"
            )
        )
    return labels


def _propose_moves(
    labels: DataFrame, edges: DataFrame, seed: int, hubs_first: bool
) -> DataFrame:
    """Return the nodes whose move to shard ``target`` would reduce the edge cut by ``gain``.

    Two neighbours moving at once would just swap shards. To prevent this, nodes are ranked and
    ``may_move`` is true only for a move towards a higher-ranked neighbour.
    """
    rank = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**40)) / 2**40
    ranked = labels.withColumn("rank", rank + F.col("degree") if hubs_first else rank)
    neighbour_labels = ranked.select("doc_id", "shard", "rank").toDF(
        "neighbour", "target", "pull"
    )
    best = F.max(F.struct("votes", "pull", "target"))
    current_shard_votes = F.zeroifnull(
        F.max(F.when(F.col("target") == F.col("shard"), F.col("votes")))
    )
    return (
        skew_join(edges, neighbour_labels, ["neighbour"], spread_by=["doc_id"])
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), F.max("pull").alias("pull"))
        .join(ranked, "doc_id")
        .groupBy("doc_id", "weight", "shard")
        .agg(
            best["target"].alias("target"),
            (best["votes"] - current_shard_votes).alias("gain"),
            (best["pull"] > F.max("rank")).alias("may_move"),
        )
        .where(F.col("gain") > 0)
    )


def _accept_moves(
    proposals: DataFrame, remaining_capacities: Sequence[int], seed: int
) -> DataFrame:
    """Accept proposed moves up to the quota of each (shard, target) pair, highest gain first.

    Two shards may swap equal weights. Further moves are limited by the target's remaining capacity.
    """
    demands = proposals.groupBy(*_ROUTE_COLUMNS).agg(F.sum("weight").alias("demand"))
    pair_window = Window.partitionBy(
        F.least(*_ROUTE_COLUMNS), F.greatest(*_ROUTE_COLUMNS)
    )
    swap_weight = F.when(
        F.count("*").over(pair_window) == 2, F.min("demand").over(pair_window)
    )
    unmet_demand = F.col("demand") - F.col("swapped")
    reserved = (
        F.sum(unmet_demand).over(Window.partitionBy("target").orderBy("shard"))
        - unmet_demand
    )
    available = F.greatest(
        _lookup_by_shard(remaining_capacities, F.col("target")) - reserved, F.lit(0)
    )
    quotas = demands.withColumn("swapped", F.zeroifnull(swap_weight)).select(
        *_ROUTE_COLUMNS,
        (F.col("swapped") + F.least(unmet_demand, available)).alias("quota"),
    )
    with_loss = proposals.withColumn("loss", -F.col("gain"))
    queued = with_running_totals(
        with_loss, _ROUTE_COLUMNS, "weight", seed, first_by=["loss"]
    )
    within_quota = F.col("before") + F.col("weight") <= F.col("quota")
    accepted = skew_join(
        queued,
        quotas,
        _ROUTE_COLUMNS,
        where=within_quota,
        traffic=proposals,
        spread_by=["doc_id"],
    )
    return accepted.select("doc_id", "target")


def _trim_overfull_shards(
    labels: DataFrame, capacities: Sequence[int], seed: int
) -> DataFrame:
    """Drop the few nodes that exceed a shard's capacity after swaps of unequal weights."""
    if min(_remaining_capacities(labels, capacities)) >= 0:
        return labels
    within_capacity = F.col("before") + F.col("weight") <= _lookup_by_shard(
        capacities, F.col("shard")
    )
    return store(
        with_running_totals(labels, ["shard"], "weight", seed)
        .where(within_capacity)
        .drop("before")
    )


def _assign_random_shards(
    nodes: DataFrame, capacities: Sequence[int], seed: int
) -> DataFrame:
    """Add ``shard`` by ordering nodes randomly and splitting their cumulative weight by capacity."""
    shard_offsets = [0, *accumulate(capacities[:-1])]
    midpoint = F.col("before") + F.col("weight") / 2
    assigned = with_running_totals(nodes, [], "weight", seed).withColumn(
        "shard", F.lit(0)
    )
    # Binary search for the last shard that starts at or before the node's midpoint.
    for bit in reversed(range(len(shard_offsets).bit_length())):
        candidate = F.col("shard") + 2**bit
        next_shard = F.when(
            _lookup_by_shard(shard_offsets, candidate) <= midpoint, candidate
        )
        assigned = assigned.withColumn("shard", next_shard.otherwise(F.col("shard")))
    return assigned.drop("before")


def _equal_capacities(nodes: DataFrame, shards: int) -> list[int]:
    total = nodes.agg(F.sum("weight")).first()[0] or 0
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def _remaining_capacities(labels: DataFrame, capacities: Sequence[int]) -> list[int]:
    loads = dict(labels.groupBy("shard").sum("weight").collect())
    return [capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _lookup_by_shard(values: Sequence[int], shard: Column) -> Column:
    """Return ``values[shard]`` as a column, or null if the index is out of range."""
    return F.get(F.expr(f"array({', '.join(f'{value}L' for value in values)})"), shard)
