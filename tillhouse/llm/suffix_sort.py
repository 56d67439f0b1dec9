"""Suffix sorting using a merge sort with comparisons based on prefix hashes.

Given the polynomial hashes of all prefixes of a text, any two substrings can be tested for equality
in constant time. A binary search then finds the longest common prefix (LCP) of two suffixes, and
the next byte determines their order. Every step is vectorized over many suffixes.
See Kärkkäinen, Kempa and I, "Faster sparse suffix sorting" (STACS 2014).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.tasks import concat_ranges, run_starts

HASH_BASE = 0x9E3779B97F4A7C15

_KEY_BYTES = 8
_VERIFY_BATCH_BYTES = 1 << 19


class PrefixHashes:
    """Polynomial hashes of all prefixes of a byte array, modulo 2**64. The base must be odd."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        self._data = data
        self._powers = _powers(base, len(data) + 1)
        terms = _powers(pow(base, -1, 2**64), len(data))
        terms *= data
        self._prefixes = np.cumulative_sum(terms, include_initial=True)
        self._prefixes *= self._powers

    def of_windows(self, length: int) -> np.ndarray:
        """Return the hash of every substring of the given length, indexed by start offset."""
        return self._prefixes[length:] - self._prefixes[:-length] * self._powers[length]

    def agree(
        self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        """Return whether the ``length``-byte substrings at ``a`` and ``b`` have equal hashes."""
        prefixes = self._prefixes
        prefix_diff = (prefixes[a] - prefixes[b]) * self._powers[length]
        return prefixes[a + length] - prefixes[b + length] == prefix_diff

    def common_extension(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """Return the LCP length of the suffixes at ``a`` and ``b``, capped at ``limit``."""
        lcp = np.full(len(a), limit)
        mismatches = np.flatnonzero(~self.agree(a, b, limit))
        if len(mismatches):
            a = a[mismatches]
            b = b[mismatches]
            match_length = np.zeros(len(mismatches), np.int64)
            for bit in reversed(range(limit.bit_length())):
                match_length += (
                    self.agree(a, b, np.minimum(match_length + 2**bit, limit)) * 2**bit
                )
            lcp[mismatches] = match_length
        return lcp

    def precedes(self, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
        """Return whether the ``depth`` bytes at ``a`` sort strictly before those at ``b``."""
        lcp = self.common_extension(a, b, depth - 1)
        return self._data[a + lcp] < self._data[b + lcp]


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers, out=powers)


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int, base: int = HASH_BASE
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``starts`` by the ``depth`` bytes at each offset.

    Return the sorted offsets and a mask marking substrings equal to their predecessor.

    Adjacent entries are verified byte by byte. If hash collisions produced an incorrect order, the
    sort is repeated on the raw bytes, so the result is always exact.
    """
    padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
    keys = np.ndarray(len(data), ">u8", padded, strides=1)[starts]
    keys = keys >> 8 * max(0, _KEY_BYTES - depth)
    key_order = np.argsort(keys)
    order = starts[key_order]
    is_group_start = run_starts(keys[key_order])

    group_starts = np.flatnonzero(is_group_start)
    _merge_sort(
        order,
        group_starts,
        np.diff(group_starts, append=len(order)),
        PrefixHashes(data, base),
        depth,
    )
    tied = np.flatnonzero(~is_group_start)
    comparisons = _compare_bytes(data, order[tied - 1], order[tied], depth)
    if (comparisons < 0).any():
        order = np.array(
            sorted(order, key=lambda start: data[start : start + depth].tobytes())
        )
        comparisons = _compare_bytes(data, order[tied - 1], order[tied], depth)
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[tied] = comparisons == 0
    return order, is_duplicate


def _merge_sort(
    order: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    hashes: PrefixHashes,
    depth: int,
) -> None:
    """Sort the given segments of ``order`` in place using a bottom-up merge sort."""
    width = 1
    while (unsorted := sizes > width).any():
        starts, sizes = starts[unsorted], sizes[unsorted]
        merge_counts = (sizes + width - 1) // (2 * width)
        midpoints = np.repeat(starts + width, merge_counts) + 2 * width * concat_ranges(
            0, merge_counts
        )
        ends = np.minimum(midpoints + width, np.repeat(starts + sizes, merge_counts))
        needs_merge = hashes.precedes(order[midpoints], order[midpoints - 1], depth)
        _merge(order, midpoints[needs_merge], ends[needs_merge], width, hashes, depth)
        width *= 2


def _merge(
    order: np.ndarray,
    midpoints: np.ndarray,
    ends: np.ndarray,
    width: int,
    hashes: PrefixHashes,
    depth: int,
) -> None:
    """Merge runs at ``midpoints`` by binary-searching the left run for each right-run suffix."""
    lengths = ends - midpoints
    right = order[concat_ranges(midpoints, lengths)]
    left = order[concat_ranges(midpoints - width, np.full(len(midpoints), width))]
    low = np.repeat(midpoints - width, lengths)
    high = np.repeat(midpoints, lengths)
    while len(active := np.flatnonzero(low < high)):
        probes = (low[active] + high[active]) // 2
        is_before = hashes.precedes(right[active], order[probes], depth)
        high[active[is_before]] = probes[is_before]
        low[active[~is_before]] = probes[~is_before] + 1

    # The running maximum keeps positions distinct after a hash collision and is otherwise a no-op.
    order[concat_ranges(midpoints - width, lengths + width)] = -1
    order[np.maximum.accumulate(low) + concat_ranges(0, lengths)] = right
    order[order < 0] = left


def _compare_bytes(
    data: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int
) -> np.ndarray:
    """Compare substrings: positive if the one at ``b`` is greater, 0 if equal, else negative."""
    windows = sliding_window_view(data, depth)
    first_mismatch = np.zeros(len(a), np.int64)
    batch_size = max(1, _VERIFY_BATCH_BYTES // depth)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        first_mismatch[batch] = (windows[a[batch]] != windows[b[batch]]).argmax(axis=1)
    return data[b + first_mismatch].astype(np.int16) - data[a + first_mismatch]
