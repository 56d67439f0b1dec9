"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm import corpora
from tests.llm.corpora import apply_random_edits, random_text
from tillhouse.llm import groups, jaccard
from tillhouse.llm.rtree import RTree, count_vectors
from tillhouse.llm.shingles import Similarity


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(
    sets: dict[int, frozenset], threshold: Fraction
) -> dict[tuple, float]:
    nonempty_ids = sorted(doc_id for doc_id in sets if sets[doc_id])
    pairs = {}
    for a, b in combinations(nonempty_ids, 2):
        overlap = len(sets[a] & sets[b])
        score = Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap)
        if score >= threshold:
            pairs[a, b] = float(score)
    return pairs


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Build a corpus with near-duplicate clusters around the similarity threshold.

    Also includes a transitive chain, a shared passage, a very long pair and edge cases.
    """
    rng = random.Random(1)
    corpus = []
    for n_words, n_copies in [(12, 6), (25, 10), (60, 60), (200, 25), (30_000, 1)]:
        base = random_text(rng, n_words)
        corpus += [
            base,
            *(
                apply_random_edits(rng, base, rng.randrange(2 + n_words // 30))
                for _ in range(n_copies)
            ),
        ]
    corpus.append(random_text(rng, 90))
    for _ in range(15):
        corpus.append(apply_random_edits(rng, corpus[-1], 1))
    passage = random_text(rng, 60)
    corpus += [f"{passage} {random_text(rng, rng.randrange(25))}" for _ in range(40)]
    corpus += [random_text(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(30)]
    return corpora.assign_random_ids(
        [*corpus, corpus[20].upper(), *corpora.EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize(
    ("similarity", "block_bytes"),
    [(Similarity(3, 0.9), jaccard.BLOCK_BYTES), (Similarity(), 2000)],
)
def test_components_match_brute_force(spark, texts, similarity, block_bytes):
    sets = {doc_id: shingles(text, similarity.width) for doc_id, text in texts.items()}
    component_ids = corpora.reference_connected_components(
        texts, find_similar_pairs(sets, similarity.threshold)
    )
    actual = jaccard.components(
        corpora.create_edge_case_documents_df(spark, texts), similarity, block_bytes
    )
    assert_same_rows(
        actual, [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in texts]
    )


def test_finds_all_similar_pairs_of_distinct_sets_with_small_tiles(
    spark, no_broadcasts, texts
):
    sets = {doc_id: shingles(text, 3) for doc_id, text in texts.items()}
    canonical_ids = {
        i: min(j for j in sets if sets[j] == sets[i]) if sets[i] else i for i in sets
    }
    expected = find_similar_pairs(
        {i: sets[i] for i in canonical_ids.values()}, Fraction(3, 4)
    )
    pairs, members = jaccard.links(
        corpora.create_documents_df(spark, texts), Similarity(3, 0.75), 3000
    )
    assert_same_rows(pairs, [(*pair, score) for pair, score in expected.items()])
    assert_same_rows(members, [(i, len(sets[i]), canonical_ids[i]) for i in sets])


@pytest.mark.parametrize(
    ("own_words", "groups_found"), [(2, 1), (7, 6000)], ids=["near", "missed"]
)
def test_large_cluster_avoids_pairwise_comparison(
    spark, monkeypatch, own_words, groups_found
):
    suffix = " ".join(f"own{i}-%1$d" for i in range(own_words))
    text = F.format_string(f"{random_text(random.Random(4), 100)} {suffix}", "doc_id")
    docs = spark.range(6000).toDF("doc_id").withColumn("text", text)
    tile_row_counts = []
    original_connect = jaccard._SimilarityJoin.connect

    def connect_spy(join, tiles):
        tile_row_counts.append(tiles.count())
        return original_connect(join, tiles)

    monkeypatch.setattr(jaccard._SimilarityJoin, "connect", connect_spy)
    actual = jaccard.components(docs, Similarity(3, 0.9))
    assert actual.select("component_id").distinct().count() == groups_found
    assert sum(tile_row_counts) == 2 * 6000


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    text = random_text(random.Random(2), 100)
    texts = {3: text, 1: f"{text} more", 2: "other", 4: None, 5: ""}
    docs = corpora.create_edge_case_documents_df(spark, texts)
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row[0] for row in collect_rows(deduplicated)) == [1, 2, 4, 5]


def test_handles_empty_input(spark):
    assert jaccard.components(corpora.create_documents_df(spark, {})).isEmpty()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1])
def test_sets_exactly_at_the_threshold_share_enough_signatures(threshold):
    similarity = Similarity(1, threshold)
    words = [b"w%d" % i for i in range(400)]
    for size in range(1, 200):
        pair = words[:size], words[: int(size / similarity.threshold)]
        small, large = (
            list(similarity.group_signatures(0, b" ".join(tokens))) for tokens in pair
        )
        assert any(
            len(np.intersect1d(small_signatures, large_signatures))
            >= max(small_min_overlap, large_min_overlap)
            for _, small_min_overlap, small_signatures in small
            for _, large_min_overlap, large_signatures in large
        )


def test_rtree_returns_exactly_the_pairs_within_the_similarity_bound():
    rng = random.Random(3)
    bases = [random_text(rng, rng.randrange(20, 80)) for _ in range(20)]
    texts = [
        apply_random_edits(rng, rng.choice(bases), rng.randrange(4)).encode()
        for _ in range(150)
    ]
    points = count_vectors([Similarity(1).shingles(text) for text in texts])
    indices = np.arange(len(points))
    actual = RTree(points, indices).search(indices, Fraction(9, 10))
    overlap = np.minimum(points[:, None], points).sum(axis=2)
    expected = np.argwhere(
        10 * overlap >= 9 * np.maximum(points[:, None], points).sum(axis=2)
    )
    assert (
        sorted([row, neighbor] for row, neighbors in actual for neighbor in neighbors)
        == expected.tolist()
    )
    assert len(expected) < len(points) ** 2 / 10


def test_tiles_are_bounded_and_skip_pairs_within_a_large_component(spark):
    rows = [(7, node, 1, 0 if node < 990 else node) for node in range(1000)]
    members = create_df(
        spark, "bucket long, node long, weight long, component long", rows
    )
    tiles = collect_rows(
        groups.build_comparison_tiles(members, 50).select("low", "high")
    )
    assert max(Counter(tiles).values()) < 100
    assert len(tiles) < 1500
