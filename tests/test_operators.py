"""Test the general-purpose operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, collect_rows
from tillhouse.operators.asof import asof_join
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import frequent_itemsets, find_cooccurrences
from tillhouse.operators.ranks import compute_correlations


def test_asof_join_finds_latest_event_across_periods(spark):
    rng = random.Random(1)
    times = [
        None,
        *(datetime(1969, 12, 20) + timedelta(hours=7 * step) for step in range(90)),
    ]
    keys = [None, "hot", "hot", "hot", *"abcdefgh"]
    left_rows = [(row_id, rng.choice(keys), rng.choice(times)) for row_id in range(300)]
    events = [
        (rng.choice(keys), rng.choice(times), rng.randrange(4)) for _ in range(200)
    ]

    def get_latest_event(key, time):
        matches = [
            e[1:]
            for e in events
            if key and time and e[0] == key and e[1] and e[1] <= time
        ]
        return max(matches, default=(None, None))

    joined_df = asof_join(
        create_df(spark, "number int, key string, time timestamp", left_rows),
        create_df(spark, "key string, time timestamp, value int", events),
        ["key"],
        "time",
        ["value"],
    )
    expected = [
        (row_id, *get_latest_event(key, time)) for row_id, key, time in left_rows
    ]
    assert_same_rows(joined_df.select("number", "match.*"), expected)


def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((300, leaf) for leaf in range(301, 400)),
        (400, 400),
        (301, 300),
    ]
    components_df = connected_components(
        spark.range(402), create_df(spark, "a bigint, b bigint", edges), "id"
    )
    components = defaultdict(list)
    for node, component_id in sorted(collect_rows(components_df)):
        components[component_id].append(node)
    assert sorted(components.values()) == [
        [*range(300)],
        [*range(300, 400)],
        [400],
        [401],
    ]
    assert sorted(components) == [0, 300, 400, 401]


def test_correlations_with_many_ties(spark):
    rng = random.Random(3)
    xs = [rng.choice([2.5, 2.5, None, round(rng.gauss(0, 9), 1)]) for _ in range(900)]
    points = [(x, int(x or 0) + rng.randrange(20)) for x in xs]
    pdf = pd.DataFrame(points).dropna()
    expected = (len(pdf), float(pdf.corr()[0][1]), float(pdf.rank().corr()[0][1]))
    assert_same_rows(
        compute_correlations(create_df(spark, "x double, y bigint", points), "x", "y"),
        [expected],
    )


@pytest.mark.parametrize("points", [[], [(1.0, 1)], [(0.1, 1), (0.1, 2), (0.1, 4)]])
def test_correlations_are_null_unless_both_columns_vary(spark, points):
    result_df = compute_correlations(
        create_df(spark, "x double, y bigint", points), "x", "y"
    )
    assert_same_rows(result_df, [(len(points), None, None)])


def create_basket_items_df(spark, baskets):
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return create_df(spark, "basket string, item string", rows)


@pytest.mark.parametrize("min_baskets", [5, 12])
def test_itemset_counts_are_exact_for_small_and_large_baskets(spark, min_baskets):
    rng = random.Random(4)
    items = [f"i{i}" for i in range(70)]
    baskets = [set(rng.sample(items[:12], rng.randrange(1, 7))) for _ in range(120)]
    baskets += [set(rng.sample(items, rng.randrange(17, 25))) for _ in range(25)]

    expected, level = [], {(item,) for item in items}
    while level:
        candidates = {
            (*prefix, item) for prefix in level for item in items if item > prefix[-1]
        }
        support = {
            itemset: sum(map(set(itemset).issubset, baskets)) for itemset in candidates
        }
        level = {itemset for itemset in candidates if support[itemset] >= min_baskets}
        expected += [(list(itemset), support[itemset]) for itemset in level]

    assert_same_rows(
        frequent_itemsets(create_basket_items_df(spark, baskets), min_baskets), expected
    )


def test_basket_with_all_items_is_counted_without_pair_explosion(spark):
    items = [f"i{i:05}" for i in range(30_000)]
    baskets = [*([item] for item in items * 3), *([items[:3]] * 3)]
    counts = Counter(
        s for basket in baskets for size in (2, 3) for s in combinations(basket, size)
    )
    expected = [(list(itemset), count + 1) for itemset, count in counts.items()]
    assert_same_rows(
        frequent_itemsets(create_basket_items_df(spark, [*baskets, items]), 4), expected
    )


@pytest.mark.parametrize("large_baskets", [14, 24])
def test_itemset_counts_are_exact_for_many_very_large_baskets(spark, large_baskets):
    items = [f"i{i:04}" for i in range(3000)]
    missing_support = 25 - large_baskets
    baskets = [items] * large_baskets + [[item] for item in items] * missing_support
    baskets += [items[:2]] * missing_support + [items[2:4]] * (missing_support - 1)
    assert_same_rows(
        frequent_itemsets(create_basket_items_df(spark, baskets), 25), [(items[:2], 25)]
    )


def test_pairs_from_one_basket_are_distributed_across_partitions(spark):
    df = spark.range(2000).selectExpr("1 AS basket", "id AS item")
    partition_ids_df = find_cooccurrences(df, df).select(
        F.spark_partition_id().alias("task")
    )
    pair_counts = [
        count for _, count in collect_rows(partition_ids_df.groupBy("task").count())
    ]
    assert sum(pair_counts) == 2000 * 1999 // 2
    assert max(pair_counts) < sum(pair_counts) / 3


def test_partition_count_scales_with_pair_count(spark):
    df = spark.range(400_000).selectExpr("id div 200 AS basket", "id % 200 AS item")
    partition_ids_df = find_cooccurrences(df, df).select(
        F.spark_partition_id().alias("task")
    )
    pair_counts = [
        count for _, count in collect_rows(partition_ids_df.groupBy("task").count())
    ]
    assert sum(pair_counts) == 400_000 * 199 // 2
    assert max(pair_counts) < 3_000_000
