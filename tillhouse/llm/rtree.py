"""An R-tree over count vectors that prunes dissimilar sets without comparing them directly.

See Zhang, Li, Wang, Zhang, Xing and Yuan, "An efficient framework for exact set similarity search
using tree structure indexes" (ICDE 2017). Tokens are hashed into buckets, and each set becomes a
vector of token counts per bucket. For two sets, the intersection size is at most the sum of the
element-wise minima, and the union size is at least the sum of the maxima. The corners of a
bounding box give the same bounds for all points inside it.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

_FAN_OUT = 8
_MIN_DIMENSIONS = 16
# The bounds stay tight as long as the tokens that differ between two sets rarely share a bucket.
_TOKENS_PER_DIMENSION = 2


def count_vectors(token_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a count vector for each set of token hashes. Dimensionality grows with mean set size."""
    mean_size = sum(map(len, token_sets)) // len(token_sets)
    dimensions = max(_MIN_DIMENSIONS, mean_size // _TOKENS_PER_DIMENSION)
    bucket_ids = (
        ((tokens >> 32) * dimensions >> 32).astype(np.intp) for tokens in token_sets
    )
    return np.array(
        [np.bincount(ids, minlength=dimensions) for ids in bucket_ids], np.int32
    )


def meets_jaccard_threshold(
    overlap: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check ``overlap / union >= threshold`` using integer arithmetic to avoid rounding errors."""
    return overlap * threshold.denominator >= union * threshold.numerator


class RTree:
    """An R-tree node bounding the points at the indices in ``numbers``, bulk-loaded top-down."""

    def __init__(self, points: np.ndarray, numbers: np.ndarray):
        node_points = points[numbers]
        self._points, self._numbers = points, numbers
        self._low = node_points.min(axis=0)
        self._high = node_points.max(axis=0)
        self._children = []
        if len(numbers) > 1:
            sorted_indices = numbers[
                np.argsort(
                    node_points[:, node_points.var(axis=0).argmax()], kind="stable"
                )
            ]
            child_size = 1
            while child_size * _FAN_OUT < len(numbers):
                child_size *= _FAN_OUT
            for start in range(0, len(numbers), child_size):
                self._children.append(
                    RTree(points, sorted_indices[start : start + child_size])
                )

    def search(
        self, queries: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate point with the ``queries`` that may meet the similarity threshold.

        Points and queries are identified by index. All queries traverse the tree as a batch, and
        each is pruned at the first node whose similarity upper bound is below the threshold.
        """
        query_points = self._points[queries]
        max_overlap = np.minimum(query_points, self._high).sum(axis=1)
        min_union = np.maximum(query_points, self._low).sum(axis=1)
        queries = queries[meets_jaccard_threshold(max_overlap, min_union, threshold)]
        if not len(queries):
            return
        if not self._children:
            yield self._numbers[0], queries
        for child in self._children:
            yield from child.search(queries, threshold)
