"""Exact substring deduplication: remove every long repeated byte string using suffix arrays.

Follows the criterion in Lee et al., "Deduplicating training data makes language models better"
(ACL 2022). A suffix array of the whole corpus would not fit on one machine, so suffixes are
partitioned to co-locate those that start with the same *window* of ``length`` bytes:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings, so identical
   windows have the same anchor. Consecutive windows usually share an anchor and form a *segment*.
2. Only the anchors are shuffled. A segment with a unique anchor contains no duplicate windows.
3. The bytes of the remaining segments are grouped by anchor into batches of bounded size. A task
   sorts each batch's suffixes and compares adjacent ones to find duplicate windows.
4. A hot anchor with too many segments is split across batches. One copy of each of its distinct
   segments per batch is then reprocessed with longer, more selective anchors.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import select_document_texts, encode_utf8
from tillhouse.llm.groups import filter_shared_keys
from tillhouse.llm.steps import store, stored_result
from tillhouse.llm.suffix_sort import HASH_BASE, PrefixHashes, suffix_array
from tillhouse.llm.tasks import (
    get_buffer_and_offsets,
    map_rows,
    concat_ranges,
    run_starts,
    slice_batches,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import SAMPLE_FRACTION

# Number of windows hashed at a time in very long texts.
_WINDOW_BATCH_SIZE = 1 << 15
# Approximate split interval, in windows, for periodic text, whose anchor never changes.
_PERIODIC_WINDOWS = 256

_REPEATS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "data": pa.binary()}
)


def remove_repeats(
    docs: DataFrame, length: int = 200, batch_segments: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings are matched on the original input and never cross documents. Returns ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` with ``start`` and ``end`` as UTF-8 byte offsets, and
    the ``kept`` bytes. A span may split a multibyte character, so decode ``kept`` leniently.

    Reads only ``doc_id`` and ``text``. Document IDs are handled as in ``corpus.deduplicate_by_id``.
    Null text is treated as empty. Empty input produces an empty result.
    """
    if length < 1 or batch_segments < 2:
        raise ValueError(
            "the length must be positive, and a batch must hold two segments"
        )
    texts = select_document_texts(docs).select(
        "doc_id", encode_utf8("text").alias("data")
    )
    return map_rows(
        texts.join(
            _find_repeated_spans(texts, length, batch_segments), "doc_id", "left"
        ),
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


@stored_result
def _find_repeated_spans(
    texts: DataFrame, length: int, batch_segments: int
) -> DataFrame:
    """Return span ``starts`` and ``ends`` covering exactly the repeats in each affected document."""
    pieces = texts.select("doc_id", F.lit(0).cast("long").alias("origin"), "data")
    spans_by_level = []
    for level, anchor_length in enumerate(
        chain([length // 4, length * 3 // 4], repeat(length))
    ):
        # Change the hash base at each level to separate windows that collided at the previous one.
        split_fn = partial(
            _split_into_segments, length, max(anchor_length, 1), HASH_BASE + 2 * level
        )
        results = _sort_shared_segments(pieces, split_fn, length, batch_segments)
        spans_by_level.append(results.where(F.isnull("data")).drop("data"))
        pieces = results.dropna().select(
            "doc_id", F.col("start").alias("origin"), "data"
        )
        if not pieces.count():
            break
    bounds = F.collect_list("start").alias("starts"), F.collect_list("end").alias(
        "ends"
    )
    return union_by_name(spans_by_level).groupBy("doc_id").agg(*bounds)


@stored_result
def _sort_shared_segments(
    pieces: DataFrame, cut: partial, length: int, batch_segments: int
) -> DataFrame:
    """Return repeated spans (null ``data``) and segments for the next level (non-null ``data``)."""

    def explode_segments(df: DataFrame) -> DataFrame:
        array_fields = "anchor array<long>, offset array<int>, size array<int>"
        segment_arrays = map_rows(df, cut, f"doc_id long, origin long, {array_fields}")
        return segment_arrays.select(
            "doc_id", "origin", F.inline(F.arrays_zip("anchor", "offset", "size"))
        )

    segment_key = ["doc_id", "origin", "offset"]
    sample = explode_segments(pieces.sample(SAMPLE_FRACTION, seed=0))
    candidates = store(
        filter_shared_keys(explode_segments(pieces), "anchor", sample, segment_key)
    )

    num_splits = F.ceil(F.col("crowd") / batch_segments)
    split_hash = F.xxhash64("anchor", "salt", F.pmod(F.hash(*segment_key), num_splits))
    fetch_request = F.struct(
        F.pmod(split_hash, F.lit(candidates.count() // batch_segments + 1)).alias(
            "batch"
        ),
        ((num_splits > 1) | F.isnotnull("salt")).alias("is_spread"),
        "offset",
        "size",
    )
    requests = store(
        candidates.groupBy("doc_id", "origin").agg(
            F.collect_list(fetch_request).alias("orders")
        )
    )

    def find_repeats(batch: pa.Table) -> pa.Table:
        return _find_batch_repeats(batch, length)

    return (
        pieces.join(requests, ["doc_id", "origin"])
        .mapInArrow(
            _fetch_segments,
            "batch long, is_spread boolean, doc_id long, start long, data binary",
        )
        .groupBy("batch")
        .applyInArrow(find_repeats, "doc_id long, start long, end long, data binary")
    )


def _split_into_segments(
    length: int, anchor_length: int, base: int, doc_id: int, origin: int, data: bytes
) -> Iterator[tuple]:
    """Split a piece of text into segments and yield their anchors, offsets and sizes."""
    for chunk_start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        chunk = np.frombuffer(data, np.uint8)[
            chunk_start : chunk_start + _WINDOW_BATCH_SIZE + length - 1
        ]
        hashes = PrefixHashes(chunk, base).of_windows(anchor_length).view(np.int64)
        anchors = _sliding_minimum(hashes, length - anchor_length + 1)
        is_start = run_starts(anchors)

        # If an anchor persists after its substring leaves the window, the segment may repeat itself.
        # Split it there so that two segments share the anchor and it isn't filtered out as unique.
        recurrences = (
            np.flatnonzero((hashes[: len(anchors) - 1] == anchors[1:]) & ~is_start[1:])
            + 1
        )
        if len(recurrences):
            segment_ids = np.searchsorted(np.flatnonzero(is_start), recurrences)
            is_start[
                recurrences[
                    run_starts(segment_ids)
                    | run_starts(recurrences // _PERIODIC_WINDOWS)
                ]
            ] = True

        offsets = np.flatnonzero(is_start)
        sizes = np.diff(offsets, append=len(anchors)) + length - 1
        yield doc_id, origin, anchors[offsets], np.int32(
            offsets + chunk_start
        ), np.int32(sizes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _fetch_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row, including its bytes, for each segment requested in ``orders``."""
    for pieces in slice_batches(batches):
        requests = pieces["orders"].flatten()
        piece_indices = np.repeat(
            np.arange(len(pieces)), pieces["orders"].value_lengths()
        )
        data, bounds = get_buffer_and_offsets(pieces["data"])
        offsets = requests.field("offset").to_numpy()
        starts = bounds[piece_indices] + offsets
        ends = starts + requests.field("size").to_numpy()
        view = memoryview(data)
        contents = [
            bytes(view[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "batch": requests.field("batch"),
                "is_spread": requests.field("is_spread"),
                "doc_id": pieces["doc_id"].take(piece_indices),
                "start": pieces["origin"].to_numpy()[piece_indices] + offsets,
                "data": pa.array(contents, pa.binary()),
            }
        )


def _find_batch_repeats(batch: pa.Table, length: int) -> pa.Table:
    """Return a batch's repeated spans, plus one copy of each distinct segment with a hot anchor."""
    encoded = batch["data"].combine_chunks().dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    data, bounds = get_buffer_and_offsets(encoded.dictionary)
    sizes = np.diff(bounds)

    suffixes, repeats = suffix_array(
        data, concat_ranges(bounds[:-1], sizes - length + 1), length
    )
    is_repeated = np.zeros(len(data) + 2, bool)
    is_repeated[suffixes[repeats | np.roll(repeats, -1)] + 1] = True
    # Find runs of repeated windows. A run must not cross a segment boundary.
    continues_run = is_repeated[:-1] & is_repeated[1:]
    continues_run[bounds] = False
    run_positions = np.flatnonzero(is_repeated[1:] & ~continues_run)
    run_sizes = (
        np.flatnonzero(is_repeated[:-1] & ~continues_run) - run_positions + length - 1
    )
    run_segment_ids = np.searchsorted(bounds, run_positions, side="right") - 1
    run_offsets = run_positions - bounds[run_segment_ids]

    # A segment with an exact duplicate is repeated in full.
    _, first_rows, counts = np.unique(
        segment_ids, return_index=True, return_counts=True
    )
    duplicate_rows = np.flatnonzero(counts[segment_ids] > 1)
    is_unique = counts[run_segment_ids] == 1
    hot_anchor_rows = np.flatnonzero(batch["is_spread"].to_numpy())
    next_level_rows = hot_anchor_rows[
        np.unique(segment_ids[hot_anchor_rows], return_index=True)[1]
    ]

    def build_spans(
        rows: np.ndarray, offset: np.ndarray | int, size: np.ndarray, contents=None
    ):
        start = batch["start"].to_numpy()[rows] + offset
        contents = pa.nulls(len(rows), pa.binary()) if contents is None else contents
        columns = batch["doc_id"].take(rows), start, start + size, contents
        return pa.table(list(columns), schema=_REPEATS_SCHEMA)

    return pa.concat_tables(
        [
            build_spans(
                first_rows[run_segment_ids[is_unique]],
                run_offsets[is_unique],
                run_sizes[is_unique],
            ),
            build_spans(duplicate_rows, 0, sizes[segment_ids[duplicate_rows]]),
            build_spans(
                next_level_rows,
                0,
                sizes[segment_ids[next_level_rows]],
                batch["data"].take(next_level_rows),
            ),
        ]
    )


def _remove_spans(
    doc_id: int, data: bytes, starts: list[int] | None, ends: list[int] | None
) -> Iterator[tuple]:
    spans, retained_chunks, position = [], [], 0
    # Sorting starts and ends independently preserves the union of the spans.
    for start, end in zip(sorted(starts or []), sorted(ends or [])):
        if spans and start <= position:
            start, _ = spans.pop()
        else:
            retained_chunks.append(data[position:start])
        spans.append((start, end))
        position = end
    yield doc_id, len(data), spans, b"".join([*retained_chunks, data[position:]])
