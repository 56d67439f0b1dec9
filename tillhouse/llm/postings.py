"""A document-partitioned positional inverted index with phrase search.

The index is a table of *segments*, each covering a few megabytes of whole documents. Building and
searching it therefore needs no shuffle, and even the most frequent term's posting list fits in a
task. A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

Word positions are consecutive across the documents in a segment. Each segment stores its
vocabulary and, for each term, a sorted, delta-encoded list of positions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import select_document_texts, encode_utf8
from tillhouse.llm.steps import store
from tillhouse.llm.tasks import (
    get_buffer_and_offsets,
    concat_ranges,
    run_starts,
    slice_batches,
)
from tillhouse.operators.frames import union_by_name

_SEGMENT_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms binary, postings binary"
)
_MATCH_SCHEMA = "doc_id long, start long, end long, matches long"
_CANDIDATE_BATCH_SIZE = 1 << 19

# Lowercases term bytes and maps every other byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def build_index(docs: DataFrame) -> DataFrame:
    """Build the index segments for a corpus. Write them to Parquet to reuse them across searches.

    Reads only ``doc_id`` and ``text``. Document IDs are handled as in ``corpus.deduplicate_by_id``.
    Null text counts as zero words. A segment grows as needed to fit a very long document.
    """
    texts = select_document_texts(docs).select(
        "doc_id", encode_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        lambda batches: map(_build_segment, slice_batches(batches)), _SEGMENT_SCHEMA
    )


def document_lengths(index: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for every indexed document."""
    return index.select(F.inline(F.arrays_zip("doc_ids", "lengths"))).toDF(
        "doc_id", "n_words"
    )


def search(
    index: DataFrame,
    items: DataFrame,
    window: int | None = None,
    slop: int = 0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Search the index for phrases from ``items``, which has ``item_id`` and ``text`` columns.

    An item's phrases are its n-grams of ``window`` words, or its full text if that is shorter or no
    window is given. An item with no words has no phrases. A phrase matches at a position if its
    terms appear in order from there, with at most ``slop`` intervening words in total.

    Overlapping matches for an item are merged into one row: ``item_id``, ``doc_id``, ``start`` and
    exclusive ``end`` word offsets, and the number of ``matches``. Rows with the same item_id,
    including null, are treated as one item. Items are sent to tasks in blocks of about
    ``block_bytes``, and each block requires one scan of the index.
    """
    if slop < 0 or (window is not None and window < 1):
        raise ValueError("the window must be positive, and the slop not negative")
    items = store(items.select("item_id", encode_utf8("text").alias("text")))
    schema = StructType([items.schema["item_id"], *StructType.fromDDL(_MATCH_SCHEMA)])
    total_bytes = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block_items = items.where(
            F.pmod(F.xxhash64("item_id"), F.lit(num_blocks)) == block_id
        )
        query = _Query(block_items.toArrow(), window, slop)
        return store(index.mapInArrow(query.run, schema))

    return union_by_name(map(search_block, range(num_blocks)))


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the term ID of each word, and the word count of each text."""
    normalised = pa.array(
        [text.translate(_NORMALIZATION_TABLE) for text in texts.to_pylist()],
        pa.binary(),
    )
    tokens = pc.split_pattern(normalised, " ")
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).dictionary_encode()
    word_offsets = np.cumulative_sum(is_word, include_initial=True)[
        tokens.offsets.to_numpy()
    ]
    return words.dictionary, words.indices.to_numpy(), np.diff(word_offsets)


def _build_segment(texts: pa.RecordBatch) -> pa.RecordBatch:
    terms, term_ids, lengths = _tokenise(texts["text"])
    keys = np.sort(term_ids * np.int64(len(term_ids)) + np.arange(len(term_ids)))
    # Most deltas are small, so grouping their bytes by significance improves compression.
    deltas = np.diff(keys, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T
    term_bytes, _ = get_buffer_and_offsets(
        pc.binary_join(pa.ListArray.from_arrays([0, len(terms)], terms), b" ")
    )
    return pa.record_batch(
        {
            "doc_ids": [texts["doc_id"].to_numpy()],
            "lengths": [lengths],
            "terms": [zstandard.compress(term_bytes, 1)],
            "postings": [zstandard.compress(deltas.tobytes(), 1)],
        }
    )


class _Segment:
    """A decoded index row. Each posting is encoded as the key ``term_id * size + position``."""

    def __init__(self, row: pa.RecordBatch):
        self.doc_ids = row["doc_ids"].flatten().to_numpy()
        self.bounds = np.cumulative_sum(
            row["lengths"].flatten().to_numpy(), include_initial=True
        )
        self.size = int(self.bounds[-1])
        terms, deltas = (
            zstandard.decompress(row[name][0].as_py()) for name in ("terms", "postings")
        )
        self.terms = pc.split_pattern(pa.array([terms]), " ").values
        deltas = np.stack(
            np.frombuffer(deltas, np.uint8).reshape(4, self.size), axis=1
        ).view("<u4")
        self._keys = np.append(
            np.cumsum(deltas, dtype=np.int64), np.iinfo(np.int64).max
        )

    def frequencies(self, term_ids: np.ndarray) -> np.ndarray:
        return self._seek(term_ids + 1, 0) - self._seek(term_ids, 0)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self._keys[
                concat_ranges(self._seek(term_ids, 0), self.frequencies(term_ids))
            ]
            % self.size
        )

    def next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or the segment size if none."""
        return np.minimum(
            self._keys[self._seek(term_ids, positions)] - term_ids * self.size,
            self.size,
        )

    def _seek(self, term_ids: np.ndarray, positions: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self._keys, term_ids * self.size + positions)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def intersect(
        self, phrases: np.ndarray, frequencies: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start and end of every match. Each phrase is a row of term IDs.

        Candidate starts are the positions of a phrase's rarest term minus its offset in the phrase.
        They are then filtered against the remaining posting lists, rarest first.
        """
        frequency_order = np.argsort(frequencies, axis=1)
        rows = np.arange(len(phrases))
        starts = self.positions(phrases[rows, frequency_order[:, 0]])
        rows = np.repeat(rows, frequencies.min(axis=1))
        starts -= frequency_order[rows, 0]
        if slop:
            shifted_starts = (starts[:, None] - np.arange(slop + 1)).ravel()
            rows, starts = np.unique(
                [np.repeat(rows, slop + 1), shifted_starts], axis=1
            )
        rows = rows[starts >= 0]
        starts = starts[starts >= 0]

        for offsets in frequency_order.T[1:]:
            expected = starts + offsets[rows]
            within_slop = (
                self.next_position(phrases[rows, offsets[rows]], expected)
                <= expected + slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]

        # Scan the few remaining candidates in term order to find their end positions.
        ends = starts
        for term_ids in phrases.T:
            ends = self.next_position(term_ids[rows], ends) + 1
        document_ends = self.bounds[self.document_at(starts) + 1]
        max_ends = np.minimum(starts + phrases.shape[1] + slop, document_ends)
        is_match = (self.next_position(phrases[rows, 0], starts) == starts) & (
            ends <= max_ends
        )
        return rows[is_match], starts[is_match], ends[is_match]


@dataclass(frozen=True)
class _Phrases:
    """Distinct phrases of equal length.

    Phrase ``n`` belongs to the items in ``owners[bounds[n] : bounds[n + 1]]``.
    """

    terms: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray


class _Query:
    """A block of items compiled into a query that can run against any segment."""

    def __init__(self, items: pa.Table, window: int | None, slop: int):
        self._slop = slop
        item_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self._item_ids = item_ids.dictionary
        self._terms, term_ids, lengths = _tokenise(items["text"].combine_chunks())
        item_offsets = np.cumsum(lengths) - lengths
        widths = np.minimum(lengths, window or lengths)
        self._phrases = []
        for width in np.unique(widths[widths > 0]):
            counts = np.where(widths == width, lengths - width + 1, 0)
            ngrams = sliding_window_view(term_ids, width)[
                concat_ranges(item_offsets, counts)
            ]
            ngram_items = np.unique(
                np.column_stack([ngrams, np.repeat(item_ids.indices, counts)]), axis=0
            )
            ngrams, bounds = np.unique(ngram_items[:, :-1], axis=0, return_index=True)
            self._phrases.append(
                _Phrases(
                    ngrams, ngram_items[:, -1], np.append(bounds, len(ngram_items))
                )
            )

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield self._matches(_Segment(batch.slice(row, 1)))

    def _matches(self, segment: _Segment) -> pa.RecordBatch:
        spans = np.empty((4, 0), np.int64)
        for new_spans in self._occurrences(segment):
            spans = _merge_spans(np.hstack([spans, new_spans]), segment.size)
        items, starts, ends, counts = spans
        doc_indices = segment.document_at(starts)
        return pa.record_batch(
            {
                "item_id": self._item_ids.take(items),
                "doc_id": segment.doc_ids[doc_indices],
                "start": starts - segment.bounds[doc_indices],
                "end": ends - segment.bounds[doc_indices],
                "matches": counts,
            }
        )

    def _occurrences(self, segment: _Segment) -> Iterator[np.ndarray]:
        """Yield item indices, starts, ends and counts (always 1) in batches of bounded size."""
        term_ids = (
            pc.index_in(self._terms, segment.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        frequencies = segment.frequencies(term_ids)
        for phrases in self._phrases:
            candidates = np.flatnonzero((frequencies > 0)[phrases.terms].all(axis=1))
            cumulative_cost = np.cumsum(
                frequencies[phrases.terms[candidates]].min(axis=1)
            ) * (self._slop + 1)
            split_points = (
                np.flatnonzero(np.diff(cumulative_cost // _CANDIDATE_BATCH_SIZE)) + 1
            )
            for batch in np.split(candidates, split_points):
                terms = phrases.terms[batch]
                rows, *spans = segment.intersect(
                    term_ids[terms], frequencies[terms], self._slop
                )
                owner_offsets = phrases.bounds[batch[rows]]
                owner_counts = phrases.bounds[batch[rows] + 1] - owner_offsets
                items = phrases.owners[concat_ranges(owner_offsets, owner_counts)]
                yield np.stack(
                    [
                        items,
                        *np.repeat(spans, owner_counts, axis=1),
                        np.ones_like(items),
                    ]
                )


def _merge_spans(spans: np.ndarray, segment_size: int) -> np.ndarray:
    """Merge overlapping spans for each item and sum their counts."""
    items, starts, ends, counts = spans[:, np.lexsort((spans[1], spans[0]))]
    running_max_end = (
        np.maximum.accumulate(items * segment_size + ends) - items * segment_size
    )
    is_group_start = run_starts(items)
    is_group_start[1:] |= starts[1:] >= running_max_end[:-1]
    group_starts = np.flatnonzero(is_group_start)
    ends = np.maximum.reduceat(ends, group_starts)
    counts = np.add.reduceat(counts, group_starts)
    return np.stack([items[group_starts], starts[group_starts], ends, counts])
