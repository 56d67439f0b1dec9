"""Tests for phrase search and contamination metrics against a brute-force scan."""

import random
import re

import pytest

from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm import corpora
from tests.llm.corpora import random_text
from tillhouse.llm import postings
from tillhouse.llm.decontamination import measure_contamination, drop_contaminated

BENCHMARK_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_occurrences(words: list, item: list, window: int, slop: int) -> list[range]:
    width = min(window, len(item))
    spans = []
    for offset in range(len(item) - width + 1 if item else 0):
        for start in (
            start for start, word in enumerate(words) if word == item[offset]
        ):
            remaining = item[offset : offset + width]
            for position in range(start, min(start + width + slop, len(words))):
                if (
                    remaining
                    and words[position] == remaining[0]
                    and not (remaining := remaining[1:])
                ):
                    spans.append(range(start, position + 1))
    return spans


@pytest.mark.parametrize(
    ("window", "slop", "block_bytes"), [(10, 0, 2**20), (4, 2, 300)]
)
def test_contamination_matches_brute_force(spark, window, slop, block_bytes):
    rng = random.Random(window)
    items = [
        (item_id, random_text(rng, rng.randrange(3, 25), vocabulary=6))
        for item_id in range(8, 14)
    ]
    items += [
        (20, items[0][1]),
        items[1],
        (9, "One"),
        (None, "漢字"),
        (21, None),
        (22, "?!"),
    ]
    items += [(23, "la " * 12), (24, "É é ß"), (25, "edge of text")]
    corpus = [random_text(rng, rng.randrange(90), vocabulary=6) for _ in range(30)]
    corpus += [
        f"{random_text(rng, 5)},{text.upper()[3:]}-{random_text(rng, 5)}"
        for _, text in items[:6]
    ]
    corpus += [
        random_text(rng, 9000) + " la" * 30,
        "la " * 9,
        "edge of",
        "text",
        "of text",
        "é é ß",
    ]
    texts = corpora.assign_random_ids([*corpus, *corpora.EDGE_CASE_TEXTS])

    expected = []
    for doc_id, text in texts.items():
        words = terms(text)
        matches = [
            (i, span)
            for i, item in items
            for span in find_occurrences(words, terms(item), window, slop)
        ]
        matched_positions = {position for _, span in matches for position in span}
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted({i for i, _ in matches} - {None}),
            )
        )
    index = postings.build_index(corpora.create_edge_case_documents_df(spark, texts))
    assert_same_rows(
        measure_contamination(
            index, create_df(spark, BENCHMARK_SCHEMA, items), window, slop
        ),
        expected,
    )

    blockwise_matches = postings.search(
        index, create_df(spark, BENCHMARK_SCHEMA, items), window, slop, block_bytes
    )
    assert_same_rows(
        blockwise_matches,
        postings.search(index, create_df(spark, BENCHMARK_SCHEMA, items), window, slop),
    )


def test_saved_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    docs = corpora.create_documents_df(
        spark, {1: "The quick brown fox, the quick fox.", 2: "fox quick"}
    )
    postings.build_index(docs).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    items = create_df(spark, "item_id string, text string", [("q", "Quick fox")])
    assert_same_rows(postings.search(index, items), [("q", 1, 5, 7, 1)])
    assert_same_rows(
        postings.search(index, items, slop=1), [("q", 1, 1, 4, 1), ("q", 1, 5, 7, 1)]
    )


def test_drop_contaminated_preserves_clean_documents_and_columns(spark):
    docs = corpora.create_edge_case_documents_df(
        spark, {1: "clean", 2: "so: to be or not", 3: None}
    )
    clean_docs = drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(1, "To be, or not")])
    )
    assert clean_docs.columns == docs.columns
    assert sorted(row[0] for row in collect_rows(clean_docs)) == [1, 3]


def test_handles_empty_tables_and_documents_without_terms(spark):
    items = create_df(spark, BENCHMARK_SCHEMA, [(1, "word")])
    assert measure_contamination(
        postings.build_index(corpora.create_documents_df(spark, {})), items
    ).isEmpty()
    null_text_index = postings.build_index(
        corpora.create_documents_df(spark, {1: None})
    )
    assert_same_rows(measure_contamination(null_text_index, items), [(1, 0, 0, [])])
    index = postings.build_index(corpora.create_documents_df(spark, {1: "word"}))
    assert_same_rows(measure_contamination(index, items.limit(0)), [(1, 1, 0, [])])
