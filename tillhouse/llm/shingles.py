"""Word shingle sets and the signatures used to find candidate pairs of similar sets."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillhouse.llm.tasks import run_starts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Very long texts are split into words a megabyte at a time.
_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)

Signatures = Iterator[tuple[int, int, np.ndarray]]


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if the Jaccard index of their shingle sets is at least ``threshold``.

    A shingle is ``width`` consecutive words, ASCII-lowercased and stored as a 64-bit hash. A text
    with fewer words forms a single shingle. A text with no words has no shingles and never matches.
    """

    width: int = 5
    threshold: Fraction | float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError("the width must be positive and the threshold in (0, 1]")
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a text."""
        words = chain.from_iterable(
            chunk[0].lower().split() for chunk in _CHUNK_PATTERN.finditer(text)
        )
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
        width = min(self.width, len(hashes))
        count = len(hashes) - width + 1
        shingles = hashes[:count].copy()
        for offset in range(1, width):
            shingles *= _HASH_MULTIPLIER
            shingles += hashes[offset : offset + count]
        shingles.sort()
        return shingles[run_starts(shingles)]

    def profile(
        self, doc_id: int, text: bytes
    ) -> Iterator[tuple[int, int, int, bytes | None]]:
        """Yield the id, byte length, shingle count and shingle set digest (``None`` if empty)."""
        shingles = self.shingles(text)
        yield doc_id, len(text), len(shingles), (
            xxh3_128_digest(shingles) if len(shingles) else None
        )

    def group_signatures(self, doc_id: int, text: bytes) -> Signatures:
        """Yield the id, the minimum overlap for a match, and one signature per shingle hash group.

        Similar sets differ in few shingles, each of which changes only its own group's signature.
        The number of groups depends on the size class of the smaller set, so signatures are emitted
        for every class from that of the smallest possible match up to the set's own.
        """
        shingles = self.shingles(text)
        prefix_sums = np.cumulative_sum(shingles, include_initial=True)
        for max_size in _size_classes(
            math.ceil(self.threshold * len(shingles)), len(shingles)
        ):
            num_groups = self._most_differences(max_size) * 9 // 8 + 4
            lower_bounds = np.arange(num_groups, dtype=np.uint64) * np.uint64(
                2**64 // num_groups
            )
            group_sums = np.diff(
                prefix_sums[np.searchsorted(shingles, lower_bounds)],
                append=prefix_sums[-1:],
            )
            min_overlap = num_groups - self._most_differences(
                min(len(shingles), max_size)
            )
            yield doc_id, min_overlap, (
                group_sums + (lower_bounds + np.uint64(max_size)) * _HASH_MULTIPLIER
            ).view(np.int64)

    def shingle_signatures(self, doc_id: int, text: bytes) -> Signatures:
        """Use shingles directly as signatures, which are more numerous but more selective."""
        shingles = self.shingles(text)
        yield doc_id, math.ceil(self.threshold * len(shingles)), shingles.view(np.int64)

    def _most_differences(self, size: int) -> int:
        """Bound the symmetric difference of two similar sets, given the smaller set's size."""
        return size * self.threshold.denominator // self.threshold.numerator - size


def _size_classes(min_size: int, max_size: int) -> Iterator[int]:
    """Yield the upper bounds of the size classes covering the positive sizes in a range."""
    lower_bound, upper_bound = 0, 4
    while lower_bound < max_size:
        if upper_bound >= min_size:
            yield upper_bound
        lower_bound = upper_bound
        upper_bound = upper_bound * 3 // 2
