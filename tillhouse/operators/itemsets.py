"""Exact frequent itemset mining for baskets of any size.

Implements pattern growth (Han, Pei and Yin, SIGMOD 2000) with joins and aggregations, so that no
task holds an FP-tree, a whole basket or all baskets of an item.

Each itemset is grown from its least frequent item, which only needs to be paired with the more
frequent items in its baskets (its partners). That is still quadratic in basket size, so candidate
generation skips each item's k largest baskets. A pair with support s still occurs at least s - k
times in the remaining baskets, and only the few resulting candidates are looked up in the skipped
ones. No itemset is missed, and counts are exact. The remaining pairs of a large basket are split
into tiles, so that no single task processes them all.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.counting import ObservedDataFrame
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sizing import shuffle_partition_count
from tillhouse.scratch import materialise

_SMALL_BASKET, _LARGE_BASKET = 16, 256
_TILE_SIZE = 256
_PAIRS_PER_TASK = 4_000_000
_PAIR_COLUMNS = ["item", "partner"]


def frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return each frequent ``itemset`` of two or more items, sorted, with its ``baskets`` count.

    ``basket_items`` must hold distinct (``basket``, ``item``) pairs, and is read more than once.
    ``min_support`` is an absolute number of baskets.
    """
    # Encode items as IDs that increase with frequency. Materialising keeps the IDs stable.
    item_ids = materialise(
        basket_items.groupBy("item")
        .count()
        .where(F.col("count") >= min_support)
        .orderBy("count", "item")
        .select("item", F.monotonically_increasing_id().alias("number"))
    )
    encoded = skew_join(basket_items, item_ids, ["item"]).select(
        "basket", F.col("number").alias("item")
    )
    itemsets = _grow_itemsets(
        _build_initial_patterns(materialise(encoded), min_support), min_support
    )
    return (
        skew_join(
            itemsets.withColumn("number", F.explode("itemset")), item_ids, ["number"]
        )
        .groupBy(F.col("itemset").alias("numbers"), "baskets")
        .agg(F.sort_array(F.collect_list("item")).alias("itemset"))
        .select("itemset", "baskets")
    )


def _build_initial_patterns(occurrences: DataFrame, min_support: int) -> DataFrame:
    """Count baskets per item and combination of its candidate partners."""
    # Pass 1: count co-occurrences outside the skipped baskets to prune the candidate pairs.
    skipped = materialise(_select_skipped_occurrences(occurrences, min_support))
    skip_counts = skipped.groupBy("item").agg(F.count("*").alias("allowance"))
    scanned = skew_join(occurrences, skipped, ["basket", "item"], "left_anti")
    scanned = skew_join(scanned, skip_counts, ["item"], "left", traffic=occurrences)
    scanned = materialise(scanned.fillna(0, subset="allowance"))
    counts = (
        find_cooccurrences(scanned, occurrences)
        .groupBy(*_PAIR_COLUMNS, "allowance")
        .count()
    )
    may_be_frequent = F.col("count") + F.col("allowance") >= min_support
    candidates = materialise(counts.where(may_be_frequent).select(*_PAIR_COLUMNS))

    # Pass 2: find every basket containing a candidate pair, looking up skipped baskets directly.
    def filter_to_candidates(df: DataFrame, pair_col: str) -> DataFrame:
        items = candidates.select(F.col(pair_col).alias("item")).distinct()
        return materialise(
            skew_join(df.select("basket", "item"), items, ["item"], "left_semi")
        )

    left = filter_to_candidates(scanned, "item")
    right = filter_to_candidates(occurrences, "partner")
    scanned_pairs = skew_join(
        find_cooccurrences(left, right), candidates, _PAIR_COLUMNS, "left_semi"
    )
    skipped_pairs = skew_join(candidates, skipped, ["item"]).join(
        right.select("basket", F.col("item").alias("partner")),
        ["basket", "partner"],
        "left_semi",
    )
    return (
        scanned_pairs.unionByName(skipped_pairs)
        .groupBy("basket", "item")
        .agg(F.sort_array(F.collect_list("partner")).alias("extensions"))
        .groupBy(F.array("item").alias("itemset"), "extensions")
        .agg(F.count("*").alias("baskets"))
    )


def _select_skipped_occurrences(occurrences: DataFrame, min_support: int) -> DataFrame:
    """Return the (basket, item) occurrences to skip during candidate generation.

    Skipping more baskets leaves more false-positive candidates. Small baskets are therefore never
    skipped, and an item skips more than half of ``min_support`` only for very large baskets.
    """
    basket_sizes = (
        occurrences.groupBy("basket").count().where(F.col("count") > _SMALL_BASKET)
    )
    largest_first = Window.partitionBy("item").orderBy(F.desc("count"), "basket")
    return (
        skew_join(occurrences, basket_sizes, ["basket"])
        .withColumn("place", F.row_number().over(largest_first))
        .where(F.col("place") < min_support)
        .where((F.col("place") <= min_support // 2) | (F.col("count") > _LARGE_BASKET))
        .select("basket", "item")
    )


def find_cooccurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair each ``left`` occurrence with the more frequent ``right`` items in the same basket.

    Both sides of a large basket are hashed into buckets, and each pair of buckets forms a tile.
    The partition count scales with the number of item pairs to avoid spills when counting them.
    """

    def count_buckets(df: DataFrame, axis: str) -> DataFrame:
        basket_sizes = df.groupBy("basket").agg(F.count("*").alias(f"in_{axis}"))
        return basket_sizes.withColumn(axis, F.ceil(F.col(f"in_{axis}") / _TILE_SIZE))

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("item"), F.ifnull(count_col, F.lit(1)))

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ifnull(count_col, F.lit(1)) - 1))

    grids = count_buckets(left, "rows").join(
        count_buckets(right, "columns"), "basket", "full"
    )
    observed = ObservedDataFrame(
        grids, pairs=F.sum(F.col("in_rows") * F.col("in_columns"))
    )
    large_baskets = observed.rows.where(F.greatest("rows", "columns") > 1)
    grids = materialise(large_baskets.select("basket", "rows", "columns"))
    num_pairs = observed.figures["pairs"] or 0
    num_partitions = max(
        shuffle_partition_count(left.sparkSession), num_pairs // _PAIRS_PER_TASK
    )
    tile_keys = ["basket", "row", "column"]

    def to_tiles(df: DataFrame, row: Column, column: Column) -> DataFrame:
        with_grid = skew_join(df, grids, ["basket"], "left", spread_by=["item"])
        tiled = (
            with_grid.withColumn("row", row)
            .withColumn("column", column)
            .drop("rows", "columns")
        )
        # Small inputs expand into many pairs, so AQE must not coalesce these partitions by size.
        return tiled.repartition(num_partitions, *tile_keys)

    partners = to_tiles(
        right, explode_buckets("rows"), hash_bucket("columns")
    ).withColumnRenamed("item", "partner")
    pairs = to_tiles(left, hash_bucket("rows"), explode_buckets("columns")).join(
        partners, tile_keys
    )
    return pairs.where(F.col("item") < F.col("partner")).drop("row", "column")


def _grow_itemsets(patterns: DataFrame, min_support: int) -> DataFrame:
    """Extend itemsets by one item per iteration until no frequent itemset can be extended.

    Each pattern counts the ``baskets`` that contain ``itemset`` with exactly these ``extensions``.
    """
    frequent = []
    patterns = materialise(patterns)
    while True:
        extended = patterns.select(
            "*", F.posexplode("extensions").alias("position", "item")
        ).select(
            F.array_append("itemset", F.col("item")).alias("itemset"),
            F.slice("extensions", F.col("position") + 2, F.size("extensions")).alias(
                "extensions"
            ),
            "baskets",
        )
        support = F.sum("baskets").alias("baskets")
        counts = extended.groupBy("itemset").agg(support)
        frequent.append(materialise(counts.where(F.col("baskets") >= min_support)))
        extensible = extended.where(F.size("extensions") > 0)
        pruned = skew_join(
            extensible, frequent[-1].select("itemset"), ["itemset"], "left_semi"
        )
        patterns = materialise(pruned.groupBy("itemset", "extensions").agg(support))
        if patterns.isEmpty():
            return union_by_name(frequent)
