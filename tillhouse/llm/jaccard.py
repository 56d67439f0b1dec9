"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A single tree over the whole corpus would neither fit in a task nor prune well, so the join runs in
three steps, none of which introduces false negatives:

1. Documents with identical shingle sets are deduplicated to the lowest id, their ``original``.
2. The originals are bucketed by signature so that any two similar ones share a bucket. Most
   documents are in no bucket, and most of the rest are in just one.
3. Buckets are split into tiles of bounded size. A task indexes a tile's count vectors in an R-tree,
   prunes by the sum of element-wise minima, and verifies the remaining pairs on their shingle sets.

All functions read only ``doc_id`` and ``text``, and handle ids as in ``corpus.deduplicate_by_id``.
Null text is treated as empty. Texts are never truncated. Empty input gives an empty result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import groups
from tillhouse.llm.corpus import (
    select_document_texts,
    find_exact_duplicates,
    deduplicate_by_id,
    encode_utf8,
)
from tillhouse.llm.rtree import RTree, count_vectors, meets_jaccard_threshold
from tillhouse.llm.shingles import Signatures, Similarity
from tillhouse.llm.steps import materialize_for_join, store, stored_result
from tillhouse.llm.tasks import map_rows
from tillhouse.operators.components import label_components, with_component
from tillhouse.operators.joins import SAMPLE_FRACTION, skew_join

BLOCK_BYTES = 2 << 20

# Bounds on the number of documents per block, regardless of text length.
_LEAST_PER_BLOCK, _MOST_PER_BLOCK = 4, 256


@stored_result
def components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's lowest id.

    Documents may be connected transitively. Pairs that are already connected are not verified, so
    the cost of a large cluster of near duplicates is roughly linear in its size, not quadratic.
    """
    join = _SimilarityJoin(docs, similarity, block_bytes)
    blocks = groups.assign_overlapping_blocks(join.members).withColumns(
        {"component": F.col("node"), "low": F.col("block"), "high": F.col("block")}
    )
    component_labels = label_components(join.connect(blocks))

    multi_block_members = join.members.where(F.col("blocks") > 1)
    if not multi_block_members.isEmpty():
        # Two sets cannot be similar if each would miss the threshold even against a set of its own size.
        threshold = similarity.threshold
        min_union = 2 * F.col("n_shingles") - F.col("n_common")
        can_meet_threshold = (
            F.col("n_common") * threshold.denominator >= min_union * threshold.numerator
        )
        multi_block_members = with_component(
            multi_block_members, component_labels, "node"
        )
        multi_block_members = store(
            multi_block_members.withColumn(
                "party", F.when(can_meet_threshold, F.col("component"))
            )
        )
        new_edges = store(
            join.connect(
                groups.build_comparison_tiles(multi_block_members, block_bytes, "party")
            )
        )
        if not new_edges.isEmpty():
            component_labels = label_components(component_labels.union(new_edges))
    labelled = with_component(join.membership(), component_labels, "original")
    return labelled.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id")
    )


def links(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping of documents to sets.

    The first table has one row per pair of originals: ``a`` < ``b`` and their ``jaccard`` index.
    The second has one row per document: ``doc_id``, ``n_shingles`` and its ``original``.
    """
    join = _SimilarityJoin(docs, similarity, block_bytes)
    tiles = groups.build_comparison_tiles(
        join.members.withColumn("component", F.col("node")), block_bytes
    )
    return join.pair(tiles).distinct(), join.membership()


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the lowest id in each component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = components(docs, similarity).where(
        F.col("doc_id") != F.col("component_id")
    )
    duplicates = materialize_for_join(duplicates.select("doc_id"))
    return docs.join(duplicates, "doc_id", "left_anti").select(docs["*"])


class _SimilarityJoin:
    """Holds the candidate buckets of a corpus and the texts of their members."""

    def __init__(self, docs: DataFrame, similarity: Similarity, block_bytes: int):
        self._similarity = similarity
        self._block_bytes = block_bytes
        texts = select_document_texts(docs).select(
            "doc_id", encode_utf8("text").alias("text")
        )
        schema = "doc_id long, n_bytes long, n_shingles long, digest binary"
        self._profiles = store(map_rows(texts, similarity.profile, schema))
        self._copies = find_exact_duplicates(
            self._profiles.where(F.isnotnull("digest"))
        )

        self.members = self._gather(texts, similarity.group_signatures)
        self._texts = _fetch_member_texts(texts, self.members)
        # Texts that only share a long passage create oversized buckets; rare shingles separate them.
        oversized = self.members.where(F.col("blocks") > 1)
        if not oversized.isEmpty():
            refined = self._gather(
                _fetch_member_texts(self._texts, oversized),
                similarity.shingle_signatures,
            )
            refined = refined.withColumn("bucket", F.xxhash64("bucket"))
            self.members = self.members.where(F.col("blocks") == 1).unionByName(refined)

    def membership(self) -> DataFrame:
        return self._profiles.join(self._copies, "doc_id", "left").select(
            "doc_id", "n_shingles", F.coalesce("original", "doc_id").alias("original")
        )

    def connect(self, tiles: DataFrame) -> DataFrame:
        """Return spanning edges between the components that similar pairs connect in each tile."""
        return self._on_tiles(tiles, _spanning_edges, "a long, b long")

    def pair(self, tiles: DataFrame) -> DataFrame:
        return self._on_tiles(
            tiles, _all_similarity_edges, "a long, b long, jaccard double"
        )

    def _on_tiles(self, tiles: DataFrame, func: Callable, schema: str) -> DataFrame:
        similarity = self._similarity

        def process_tile(tile: pa.Table) -> pa.Table:
            return func(tile, similarity)

        tiles_with_text = tiles.join(
            self._texts.withColumnRenamed("doc_id", "node"), "node"
        )
        return tiles_with_text.groupBy("bucket", "low", "high").applyInArrow(
            process_tile, schema
        )

    def _gather(
        self, texts: DataFrame, signature_func: Callable[[int, bytes], Signatures]
    ) -> DataFrame:
        min_weight = F.lit(max(1, self._block_bytes // _MOST_PER_BLOCK))
        max_weight = F.lit(self._block_bytes // _LEAST_PER_BLOCK)
        weight = F.greatest(F.least("n_bytes", max_weight), min_weight)
        members = (
            _build_candidate_buckets(texts, signature_func)
            .join(self._copies, "doc_id", "left_anti")
            .join(self._profiles, "doc_id")
            .withColumns({"node": F.col("doc_id"), "weight": weight})
            .select("bucket", "node", "weight", "n_shingles", "n_common")
            .distinct()
        )
        return groups.with_block_count(store(members), self._block_bytes)


def _fetch_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    member_ids = materialize_for_join(
        members.select(F.col("node").alias("doc_id")).distinct()
    )
    return store(texts.join(member_ids, "doc_id", "left_semi"))


def _build_candidate_buckets(
    texts: DataFrame, signature_func: Callable[[int, bytes], Signatures]
) -> DataFrame:
    """Return ``bucket`` and ``doc_id`` rows such that any two similar documents share a bucket.

    Uses prefix filtering: documents that share ``n`` signatures still share one after each drops its
    ``n - 1`` most frequent. Near duplicates share many more. To compare them only once, each
    signature is labelled with its lowest doc_id, and labels that share a document are merged.
    ``n_common`` is an upper bound on how many of a document's signatures occur in other documents.
    """

    def compute_signatures(df: DataFrame) -> DataFrame:
        signature_arrays = map_rows(
            df, signature_func, "doc_id long, shared int, signatures array<long>"
        )
        return signature_arrays.select(
            "doc_id", "shared", F.explode("signatures").alias("signature")
        )

    sample = compute_signatures(texts.sample(SAMPLE_FRACTION, seed=0))
    shared_signatures = groups.filter_shared_keys(
        compute_signatures(texts),
        "signature",
        sample,
        ["doc_id"],
        first=F.min("doc_id"),
    )
    # A hot signature must have the same label and sort position across all of its salts.
    is_hot = F.isnotnull("salt")
    shared_signatures = shared_signatures.select(
        "doc_id",
        "shared",
        "signature",
        F.when(~is_hot, F.col("crowd")).alias("crowd"),
        F.when(is_hot, F.col("signature")).otherwise(F.col("first")).alias("name"),
    )
    frequency_window = Window.partitionBy("doc_id", "shared").orderBy(
        F.desc_nulls_first("crowd"), "signature"
    )
    doc_labels = store(
        shared_signatures.repartition("doc_id")
        .withColumn("place", F.row_number().over(frequency_window))
        .where(F.col("place") >= F.col("shared"))
        .groupBy("doc_id")
        .agg(
            F.max("place").cast("long").alias("n_common"),
            F.min("name").alias("least_name"),
            F.collect_set("name").alias("names"),
        )
        .select("doc_id", "n_common", "least_name", F.explode("names").alias("name"))
    )
    label_to_bucket = doc_labels.groupBy("name").agg(
        F.min("least_name").alias("bucket")
    )
    return skew_join(doc_labels, label_to_bucket, ["name"], spread_by=["doc_id"]).drop(
        "name", "least_name"
    )


def _verify_candidates(
    tile: pa.Table, similarity: Similarity, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield row indices of a tile, each with its similar rows and their Jaccard similarities.

    Rows with equal ``labels`` are not compared. The caller may update the labels during iteration.
    """
    shingle_sets = [similarity.shingles(text.as_py()) for text in tile["text"]]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    query_rows = np.flatnonzero(block == low)
    indexed_rows = np.flatnonzero(block == high)
    if not len(indexed_rows):
        return
    for row, candidates in RTree(count_vectors(shingle_sets), indexed_rows).search(
        query_rows, similarity.threshold
    ):
        should_compare = (block[candidates] != block[row]) | (candidates > row)
        candidates = candidates[should_compare & (labels[candidates] != labels[row])]
        if len(candidates):
            candidate_shingles = np.concatenate(
                [shingle_sets[candidate] for candidate in candidates]
            )
            is_shared = (
                shingle_sets[row].take(
                    np.searchsorted(shingle_sets[row], candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            offsets = np.cumsum(sizes[candidates]) - sizes[candidates]
            overlap = np.add.reduceat(is_shared, offsets, dtype=np.int64)
            union = sizes[row] + sizes[candidates] - overlap
            is_similar = meets_jaccard_threshold(overlap, union, similarity.threshold)
            yield row, candidates[is_similar], (overlap / union)[is_similar]


def _spanning_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    for row, matches, _ in _verify_candidates(tile, similarity, labels):
        labels_to_merge = np.append(labels[matches], labels[row])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    is_relabelled = labels != initial_labels
    return pa.table({"a": labels[is_relabelled], "b": initial_labels[is_relabelled]})


def _all_similarity_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    ids = tile["node"].to_numpy()
    edge_batches = [(ids[:0], ids[:0], np.empty(0))]
    for row, matches, jaccard in _verify_candidates(tile, similarity, ids):
        endpoints = ids[row], ids[matches]
        edge_batches.append((np.minimum(*endpoints), np.maximum(*endpoints), jaccard))
    return pa.table(
        [np.concatenate(column) for column in zip(*edge_batches)], ["a", "b", "jaccard"]
    )
