"""Tests for paragraph, line and sentence deduplication."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm import corpora
from tests.llm.corpora import random_text
from tillhouse.llm import queries
from tillhouse.llm.passages import remove_repeated_units, repeated_units
from tillhouse.llm.units import ExcerptConfig, split_into_units


def test_deduplication_matches_sequential_reference(spark, no_broadcasts):
    rng = random.Random(1)
    pool = [random_text(rng, rng.randrange(6)) for _ in range(150)] + [
        "é 😀 hot line"
    ] * 80
    formatters = [str, str.upper, lambda line: f" {line.replace(' ', chr(9))}\r"]
    corpus = [
        "\n".join(rng.choice(formatters)(rng.choice(pool)) for _ in range(n_lines))
        for n_lines in [*range(1, 30), 20_000]
    ]
    texts = corpora.assign_random_ids([*corpus, *corpora.EDGE_CASE_TEXTS])

    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        lines = [*(f"{line}\n" for line in lines[:-1]), lines[-1]]
        flags = ""
        for normalized in (tuple(line.casefold().split()) for line in lines):
            flags += " " if not normalized else "x" if normalized in seen else "+"
            seen.add(normalized)
        flags = re.sub("(?<=x) +(?=x)", lambda match: "x" * len(match[0]), flags)
        expected[doc_id] = text and "".join(
            line for line, flag in zip(lines, flags) if flag != "x"
        )

    actual = collect_rows(
        remove_repeated_units(corpora.create_edge_case_documents_df(spark, texts))
    )
    assert sorted(row[:2] for row in actual) == sorted(expected.items())
    for doc_id, deduplicated, n_removed_chars, spans in actual:
        text = texts[doc_id]
        for span in reversed(spans):
            text = text[: span["start"]] + text[span["end"] :]
        assert text == deduplicated and n_removed_chars == len(
            texts[doc_id] or ""
        ) - len(deduplicated or "")


def test_keeps_highest_ranked_paragraph(spark):
    rows = [
        (1, "ﬁne\nday\n\nmine", None),
        (2, "x\n \n\nFine day", 5),
        (3, "fine day", 5),
    ]
    docs = create_df(spark, "doc_id long, text string, priority int", rows)
    actual = repeated_units(docs, "paragraph", rank=F.col("priority"))
    assert_same_rows(actual, [(1, 0, 0, 9, 2, 2, 5), (3, 0, 0, 8, 2, 2, 5)])


def test_removes_short_duplicates_only_within_a_long_passage(spark):
    docs = corpora.create_documents_df(
        spark, {1: "a b\nc d\nyes", 2: "yes\nown\na b\n\nc d\nend"}
    )
    expected = [
        (1, "a b\nc d\nyes", 0, []),
        (2, "yes\nown\nend", 9, [{"start": 8, "end": 17}]),
    ]
    assert_same_rows(remove_repeated_units(docs, min_words=4), expected)


def test_passage_dedup_counts_duplicates_too_short_to_remove(spark, tmp_path):
    # The texts are synthetic.
    long_line = random_text(random.Random(5), 30)
    texts = {
        1: f"a b\nc d\n{long_line}",
        2: f"a b\n\nc d\nown\n{long_line}",
        3: "new\nc d",
        4: None,
    }
    corpora.create_documents_df(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.passage_dedup(spark, str(tmp_path)).select(
        "doc_id", "text", "n_repeats_left"
    )
    expected = [
        (1, texts[1], 0),
        (2, "a b\n\nc d\nown\n", 2),
        (3, texts[3], 1),
        (4, None, 0),
    ]
    assert_same_rows(actual, expected)


def test_sentence_deduplication_finds_passage_within_a_line(spark):
    passage = "It rains. Pi is 3.14 today! Is it?"
    docs = corpora.create_documents_df(
        spark, {1: f"So {passage} Yes", 2: f"He said {passage} No"}
    )
    assert repeated_units(docs, "line").isEmpty()
    deduplicated = remove_repeated_units(docs, "sentence", min_words=6).select(
        "doc_id", "text"
    )
    assert_same_rows(
        deduplicated, [(1, f"So {passage} Yes"), (2, "He said It rains. No")]
    )


def random_punctuated_text(
    rng: random.Random, n_words: int, sentence_words: int
) -> str:
    separators = [". ", "!\n", *[" ", "\u00a0 "] * (sentence_words - 1)]
    return "".join(
        f"É😀{rng.getrandbits(40)}{rng.choice(separators)}" for _ in range(n_words)
    )


@pytest.mark.parametrize("unit", ["sentence", "paragraph"])
def test_detects_long_duplicates_regardless_of_unit_boundaries(spark, unit):
    rng = random.Random(2)
    texts = dict(enumerate(corpora.EDGE_CASE_TEXTS, 5000))
    duplicates = {}
    for original_id, sentence_words in enumerate([3, 12, 25, 1000] * 50):
        passage = random_punctuated_text(rng, 51, sentence_words)
        for doc_id in (original_id, original_id + 1000):
            prefix, suffix = (
                random_punctuated_text(rng, rng.randrange(40), sentence_words)
                for _ in range(2)
            )
            texts[doc_id] = prefix + passage + suffix
        duplicates[original_id + 1000] = passage

    docs = corpora.create_edge_case_documents_df(spark, texts)
    actual = collect_rows(
        remove_repeated_units(docs, unit, min_words=30, sure_words=51)
    )
    assert len(actual) == len(texts)
    assert {
        doc_id for doc_id, deduplicated, *_ in actual if deduplicated != texts[doc_id]
    } == set(duplicates)
    for doc_id, *_, spans in actual:
        for span in spans:
            removed_words = texts[doc_id][span["start"] : span["end"]].split()
            assert len(removed_words) >= 30 and set(removed_words) <= set(
                duplicates[doc_id].split()
            )


def test_never_removes_the_only_occurrence_of_an_excerpt(spark):
    rng = random.Random(3)
    texts = {
        doc_id: f"  {random_text(rng, 30)}\n{random_text(rng, 21)}"
        for doc_id in range(100)
    }
    texts |= {100: random_text(rng, 100_000), 101: "la " * 500}
    docs = corpora.create_documents_df(spark, texts)
    deduplicated = dict(
        collect_rows(
            remove_repeated_units(docs, "line", None, 30, 51).select("doc_id", "text")
        )
    )
    # Periodic text keeps its first excerpt and a suffix shorter than the 51-word window.
    assert 30 <= len(deduplicated.pop(101).split()) < 30 + 51
    assert deduplicated == {doc_id: texts[doc_id] for doc_id in range(101)}


def test_excerpts_are_sparse_and_limited_to_long_sentences():
    rng = random.Random(4)
    excerpt_config = ExcerptConfig(30, 51)
    short_sentences = " ".join(f"{random_text(rng, 8)}." for _ in range(500))
    assert len(split_into_units(short_sentences, "sentence", excerpt_config)) == 500
    assert (
        len(split_into_units(random_text(rng, 4000), "sentence", excerpt_config)) < 400
    )


def test_handles_empty_input(spark):
    assert remove_repeated_units(corpora.create_documents_df(spark, {})).isEmpty()
