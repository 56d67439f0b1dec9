"""Split text into hashed units for corpus-wide deduplication.

A *unit* is a non-blank paragraph, line or sentence. Sentences also end at line feeds, so sentence
matching finds every duplicate that line matching does. Units are compared after whitespace
collapsing, Unicode normalisation and case folding.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

Unit = Literal["paragraph", "line", "sentence"]

SCHEMA = (
    "array<struct<first_word: int, start: int, end: int, words: int, digest: binary>>"
)

# The delimiter that ends each type of unit.
_BOUNDARY_PATTERNS = {
    "paragraph": re.compile(r"\n\s*\n"),
    "line": re.compile(r"\n"),
    "sentence": re.compile(r"[\n.!?。！？](?:(?<![.!?])|\s)"),
}
# A separate hash seed keeps an excerpt from being flagged as a duplicate of its source unit.
_EXCERPT_SEED = 1
_WINDOW_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class ExcerptConfig:
    """Settings for excerpts: extra ``length``-word units for passages that start or end mid-unit.

    Each sliding window of ``stretch`` words yields one excerpt if its complete units total fewer
    than ``length`` words. Selection depends only on the window's content (winnowing), so identical
    windows yield the same excerpt and adjacent windows usually share one.
    """

    length: int
    stretch: int

    def __post_init__(self):
        if not 0 < self.length <= self.stretch:
            raise ValueError("an excerpt must have words, and no more than its stretch")

    def of(
        self, text: str, words: Sequence[str], unit_starts: Sequence[int]
    ) -> Iterator[tuple]:
        """Yield the excerpts of a text whose units begin at the word indices ``unit_starts``."""
        uncovered_starts = self._exposed(np.array([*unit_starts, len(words)]))
        if not len(uncovered_starts):
            return
        is_space = np.strings.isspace(np.frombuffer(text.encode("utf-32-le"), "<U1"))
        char_pos = np.flatnonzero(~is_space)
        offsets = np.cumulative_sum(
            np.fromiter(map(len, words), np.int64), include_initial=True
        )
        indices = self._choose(words, uncovered_starts)
        starts = char_pos[offsets[indices]]
        ends = char_pos[offsets[indices + self.length] - 1] + 1
        last_end_by_digest = {}
        for index, start, end in zip(indices.tolist(), starts.tolist(), ends.tolist()):
            digest = _hash_words(words[index : index + self.length], _EXCERPT_SEED)
            # Skip overlapping repeats in periodic text: removing one would truncate the original.
            if index >= last_end_by_digest.get(digest, 0):
                last_end_by_digest[digest] = index + self.length
                yield index, start, end + text[
                    end : end + 1
                ].isspace(), self.length, digest

    def _exposed(self, boundaries: np.ndarray) -> np.ndarray:
        """Return the starts of windows with too few words between their inner unit boundaries."""
        window_starts = np.arange(boundaries[-1] - self.stretch + 1)
        first = boundaries[np.searchsorted(boundaries, window_starts, "right")]
        last = boundaries[np.searchsorted(boundaries, window_starts + self.stretch) - 1]
        return window_starts[last - first < self.length]

    def _choose(self, words: Sequence[str], window_starts: np.ndarray) -> np.ndarray:
        """Return the distinct word indices at which each window's minimum-hash excerpt starts."""
        casefolded = " ".join(words).casefold().encode().split(b" ")
        hashes = np.fromiter(map(xxh3_64_intdigest, casefolded), np.uint64)
        prefix_sums = np.cumulative_sum(hashes, include_initial=True)
        rolling_hashes = prefix_sums[self.length :] - prefix_sums[: -self.length]
        windows = sliding_window_view(rolling_hashes, self.stretch - self.length + 1)
        batches = np.array_split(
            window_starts, len(window_starts) // _WINDOW_BATCH_SIZE + 1
        )
        return np.unique(
            np.concatenate([batch + windows[batch].argmin(axis=1) for batch in batches])
        )


def split_into_units(
    text: str, unit: Unit, excerpts: ExcerptConfig | None = None
) -> list[tuple]:
    """Return the units and excerpts of a text as tuples matching ``SCHEMA``."""
    units, words, start = [], [], 0
    for end in [
        *(match.end() for match in _BOUNDARY_PATTERNS[unit].finditer(text)),
        len(text),
    ]:
        if unit_words := text[start:end].split():
            units.append(
                (len(words), start, end, len(unit_words), _hash_words(unit_words))
            )
            words += unit_words
        start = end
    if excerpts and len(words) >= excerpts.stretch:
        units += excerpts.of(text, words, [entry[0] for entry in units])
    return units


def _hash_words(words: Sequence[str], seed: int = 0) -> bytes:
    return xxh3_128_digest(
        unicodedata.normalize("NFKC", " ".join(words)).casefold().encode(), seed
    )
