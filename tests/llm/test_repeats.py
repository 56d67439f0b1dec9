"""Test suffix sorting against Python's sort, and substring deduplication against brute force."""

import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import apply_random_edits, random_text
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.suffix_sort import HASH_BASE, PrefixHashes, suffix_array


@pytest.mark.parametrize("depth", [1, 5, 8, 9, 50, 200])
@pytest.mark.parametrize("base", [HASH_BASE, 1], ids=["sound hash", "colliding hash"])
def test_suffix_array(depth, base):
    rng = random.Random(depth)
    parts = [bytes(rng.choices(b"\x00a\xff", k=rng.randrange(1, 40))) for _ in range(6)]
    text = b"".join(rng.choices(parts, k=100)) + b"ab" * 300
    starts = np.arange(len(text) - depth + 1)
    sorted_starts, is_duplicate = suffix_array(
        np.frombuffer(text, np.uint8), starts, depth, base
    )
    windows = [text[start : start + depth] for start in sorted_starts]
    assert sorted(sorted_starts) == list(starts)
    assert windows == sorted(windows)
    assert list(is_duplicate) == [False, *(a == b for a, b in pairwise(windows))]


def test_suffix_array_skips_fallback_sort_without_hash_collisions(monkeypatch):
    monkeypatch.setattr("tillhouse.llm.suffix_sort.sorted", pytest.fail, raising=False)
    text = random_text(random.Random(1), 5000, vocabulary=3).encode()
    sorted_starts, _ = suffix_array(
        np.frombuffer(text, np.uint8), np.arange(len(text) - 59), 60
    )
    assert all(text[a : a + 60] <= text[b : b + 60] for a, b in pairwise(sorted_starts))


def test_longest_common_extension():
    hashes = PrefixHashes(np.frombuffer(b"abcabcabd-abcabcabcabc", np.uint8))
    match_lengths = hashes.common_extension(
        np.array([0, 0, 0, 10]), np.array([1, 3, 10, 13]), 9
    )
    assert list(match_lengths) == [0, 5, 8, 9]


def expected_rows(texts: dict[int, str | None], length: int) -> list[tuple]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def get_sliding_windows(data: bytes) -> list[bytes]:
        return [data[start : start + length] for start in range(len(data) - length + 1)]

    window_counts = Counter(
        window for data in encoded.values() for window in get_sliding_windows(data)
    )
    rows = []
    for doc_id, data in encoded.items():
        duplicate_mask = [False] * len(data)
        for start, window in enumerate(get_sliding_windows(data)):
            if window_counts[window] > 1:
                duplicate_mask[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        rows.append((doc_id, len(data), spans, retained_bytes))
    return rows


@pytest.mark.parametrize(("length", "batch_segments"), [(200, 2048), (30, 16)])
def test_remove_repeats_matches_brute_force(spark, length, batch_segments):
    rng = random.Random(length)
    passage = random_text(rng, 70)
    long_text = random_text(rng, 20_000)
    generated_texts = [
        f"{random_text(rng, rng.randrange(50))} {passage} {random_text(rng, 9)}"
        for _ in range(40)
    ]
    generated_texts += [
        apply_random_edits(rng, generated_texts[0], rng.randrange(3)) for _ in range(40)
    ]
    generated_texts += [long_text, long_text[32_700:33_000]]
    generated_texts += [long_text[5000 : 5000 + length], long_text[:length][1:]]
    generated_texts += [
        "x" * length,
        "y" * (length + 1),
        "la é " * 900,
        random_text(rng, 400, vocabulary=2),
    ]
    generated_texts += [
        f"{random_text(rng, 9)} {'zo' * (length // 2 + extra)}!" for extra in (-1, 0, 1)
    ]
    texts = corpora.assign_random_ids([*generated_texts, *corpora.EDGE_CASE_TEXTS])
    result_df = remove_repeats(
        corpora.create_edge_case_documents_df(spark, texts), length, batch_segments
    )
    assert_same_rows(result_df, expected_rows(texts, length))


def test_remove_repeats_handles_single_bytes_and_document_boundaries(spark):
    for length, texts in [
        (1, {1: "abca", 2: "dc", 3: "e"}),
        (4, {1: "ab", 2: "cd", 3: "abcd"}),
    ]:
        result_df = remove_repeats(corpora.create_documents_df(spark, texts), length)
        assert_same_rows(result_df, expected_rows(texts, length))


def test_handles_empty_input(spark):
    assert remove_repeats(corpora.create_documents_df(spark, {})).isEmpty()
