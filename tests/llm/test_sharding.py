"""Test that sharding produces balanced shards, contiguous slots and a small edge cut."""

import random
from collections import Counter, defaultdict

import pytest

from tests.helpers import create_df, collect_rows
from tests.llm import corpora
from tests.llm.corpora import random_text
from tillhouse.llm import sharding


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    for shard, count in Counter(shard for shard, _ in assignments).items():
        assert sorted(
            slot for assigned_shard, slot in assignments if assigned_shard == shard
        ) == list(range(count))


def test_colocates_duplicate_texts_and_balances_row_counts(spark):
    rng = random.Random(1)
    generated_texts = [random_text(rng, 9) for _ in range(250)]
    texts = corpora.assign_random_ids(
        [
            *generated_texts,
            *generated_texts[:40],
            *generated_texts[:10] * 4,
            *corpora.EDGE_CASE_TEXTS,
        ]
    )
    docs_df = corpora.create_documents_df(spark, texts)
    assignments = collect_rows(
        sharding.place(docs_df, sharding.equal_text_links(docs_df), 5, "rows")
    )

    expected_sizes = {
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in texts.items()
    }
    assert {row[:2] for row in assignments} == expected_sizes
    assert sorted(Counter(shard for _, _, shard, _ in assignments).values()) == [
        67,
        68,
        68,
        68,
        68,
    ]
    assert_contiguous_slots([row[2:] for row in assignments])
    shards_by_text = defaultdict(set)
    for doc_id, _, shard, _ in assignments:
        shards_by_text[texts[doc_id]].add(shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_swaps_reduce_edge_cut_when_shards_are_at_capacity(spark, balance):
    rng = random.Random(2)
    docs_df = corpora.create_documents_df(
        spark, {node: "x" * rng.randrange(20) for node in range(400)}
    )
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(400)
        for _ in range(6)
    ]
    edges_df = create_df(spark, "a long, b long", [*edges, (1, 999), (None, 2)])
    assignments = collect_rows(sharding.place(docs_df, edges_df, 4, balance, passes=5))

    shard_by_doc_id = {doc_id: shard for doc_id, _, shard, _ in assignments}
    assert (
        sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges)
        < len(edges) * 0.75 / 2
    )
    shard_loads = Counter()
    for _, size, shard, _ in assignments:
        shard_loads[shard] += size if balance == "bytes" else 1
    tolerance = 21 if balance == "bytes" else 0
    assert all(
        abs(load - shard_loads.total() / 4) <= tolerance
        for load in shard_loads.values()
    )


def test_handles_oversized_group_and_edge_case_rows(spark, no_broadcasts):
    rng = random.Random(3)
    texts = corpora.assign_random_ids(
        [*["hot " * 10] * 100, *(random_text(rng, 7) for _ in range(200)), None]
    )
    docs_df = corpora.create_edge_case_documents_df(spark, texts)
    assignments_df = sharding.place(
        docs_df, sharding.equal_text_links(docs_df), 8, "bytes", passes=1
    )
    rows = collect_rows(
        sharding.with_shard_assignments(docs_df, assignments_df).select(
            "text", "shard", "slot"
        )
    )

    assert len(rows) == docs_df.count() - 1
    assert_contiguous_slots([row[1:] for row in rows])
    shard_loads = Counter()
    for text, shard, _ in rows:
        shard_loads[shard] += len(text or "") + 1
    max_doc_size = max(size for (size,) in collect_rows(assignments_df.select("size")))
    assert all(
        abs(load - shard_loads.total() / 8) <= max_doc_size + 1
        for load in shard_loads.values()
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_documents_than_shards(spark, count):
    docs_df = corpora.create_documents_df(
        spark, {doc_id: "x" * 10**doc_id for doc_id in range(count)}
    )
    assignments = collect_rows(
        sharding.place(docs_df, sharding.equal_text_links(docs_df), 16, "rows")
    )
    assert len({shard for _, _, shard, _ in assignments}) == len(assignments) == count
