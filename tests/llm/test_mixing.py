"""Tests that data mixes meet their targets, respect epoch caps and don't depend on partitioning."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm import corpora
from tillhouse.llm import mixing
from tillhouse.session import temporary_settings

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    ("volume", "expected"),
    [
        (0.04, [10.0, 10.0, 20.0, 0.0, 0.0]),
        (0.71, [20.0, 200.0, 490.0, 0.0, 0.0]),
        (5.0, [20.0, 200.0, 1680.0, 0.0, 0.0]),
    ],
    ids=["no cap reached", "one cap leads to another", "more than the caps allow"],
)
def test_water_fill_allocates_by_weight_within_caps(spark, volume, expected):
    sources = [(10, 1.0), (100, 1.0), (840, 2.0), (50, 0.0), (0, 9.0)]
    allocations = mixing.water_fill(
        create_df(spark, "source_size long, weight double", sources), volume, 2
    )
    assert_same_rows(
        allocations, [(*source, target) for source, target in zip(sources, expected)]
    )


def test_each_source_is_within_half_a_document_of_its_target(spark, no_broadcasts):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["rare", None, None, "unweighted"]
    rows = [(i, "word\t" * rng.randrange(40), rng.choice(sources)) for i in range(900)]
    docs = create_df(
        spark, DOCS_SCHEMA, [*rows, (900, None, "hot"), (901, " ", "blank")]
    )
    weight_rows = [("hot", 1), ("rare", 5), (None, 0.5), (None, 0.2), ("blank", 1)]
    weights = create_df(spark, WEIGHTS_SCHEMA, weight_rows)
    plan = mixing.plan_mix(docs, weights, volume=1.0, max_epochs=2.5)

    plan_rows = plan.collect()
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan_rows))
    assert targets[None] == pytest.approx(0.7 * targets["hot"])
    for source, expected_copies in {
        "hot": {0, 1},
        "rare": {2, 3},
        None: {1, 2},
        "unweighted": {0},
    }.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert {row.copies for row in source_rows} == expected_copies
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 20

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert_same_rows(mixing.plan_mix(docs.repartition(5), weights, 1.0, 2.5), plan)
    assert sorted(mixing.plan_mix(docs, weights, 1.0, 2.5, seed=1).collect()) != sorted(
        plan_rows
    )


def test_apply_mix_upsamples_entire_rows(spark):
    docs = corpora.create_edge_case_documents_df(
        spark, {1: "a b", 2: "c " * 100_000, 3: None}
    )
    docs = docs.withColumn("source", F.lit("web"))
    plan = mixing.plan_mix(
        docs, create_df(spark, WEIGHTS_SCHEMA, [("web", 1)]), volume=2
    )
    mixed = mixing.apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(row[0] for row in collect_rows(mixed)) == {1: 2, 2: 2, 3: 2}


def test_handles_empty_input(spark):
    assert mixing.plan_mix(
        create_df(spark, DOCS_SCHEMA, []),
        create_df(spark, WEIGHTS_SCHEMA, [("web", 1)]),
    ).isEmpty()
