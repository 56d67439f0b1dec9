"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from functools import partial
from itertools import combinations, product
from string import ascii_lowercase

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm import corpora
from tests.llm.corpora import apply_random_edits, random_text
from tillhouse.llm import fuzzy_lines, line_buckets, simhash
from tillhouse.llm.fuzzy_lines import deduplicate_lines
from tillhouse.llm.steps import store


def reference_simhashes(spark, lines) -> dict[str, int]:
    """Compute reference SimHash fingerprints bit by bit, using Spark only to hash the words."""
    words = create_df(
        spark, "word string", [(word,) for word in set(" ".join(lines).split())]
    )
    hashes = dict(collect_rows(words.select("word", F.xxhash64("word"))))

    def compute_fingerprint(line: str) -> int:
        word_hashes = np.array([hashes[word] for word in set(line.split())])
        return sum(
            1 << bit
            for bit in range(63)
            if 2 * (word_hashes >> bit & 1).sum() > len(word_hashes)
        )

    return {line: compute_fingerprint(line) for line in lines}


def test_fingerprints_match_reference_for_all_counter_widths(spark):
    lines = [
        " ".join(map(str, range(size)))
        for size in (1, 2, 3, 126, 127, 128, 511, 512, 5000)
    ]
    df = create_df(spark, "form string", [(line,) for line in lines])
    actual = simhash.with_fingerprint(
        df.withColumn("words", F.split("form", " ")), "words"
    )
    assert dict(
        collect_rows(actual.select("form", "fingerprint"))
    ) == reference_simhashes(spark, lines)


@pytest.mark.parametrize("count", [10, 10**6, 10**9, 10**12])
def test_any_three_differing_bits_are_excluded_by_some_mask(count):
    masks = simhash.pigeonhole_masks(3, count)
    for bits in combinations(range(simhash.BITS), 3):
        differing_bits = sum(1 << bit for bit in bits)
        assert any(not mask & differing_bits for mask in masks)


@pytest.mark.parametrize(
    ("distance", "similarity", "block_size"), [(3, 0.8, 256), (5, 0.975, 4)]
)
def test_deduplicate_lines_matches_brute_force(spark, distance, similarity, block_size):
    rng = random.Random(distance)
    bases = [random_text(rng, n_words) for n_words in (1, 8, 30, 60, 60, 60, 100)]
    pool = [
        apply_random_edits(rng, rng.choice(bases), rng.choice([0, 1, 1]))
        for _ in range(150)
    ]
    pool += [apply_random_edits(rng, bases[-1], rng.randrange(4)) for _ in range(60)]
    pool += [" ".join(reversed(base.split())) for base in bases]
    pool += ["", "---", bases[1].upper() + "!"]
    corpus = ["\n".join(rng.choices(pool, k=rng.randrange(1, 9))) for _ in range(70)]
    texts = corpora.assign_random_ids([*corpus, *corpora.EDGE_CASE_TEXTS])

    occurrences = defaultdict(list)
    for doc_id, text in texts.items():
        for line_no, line in enumerate((text or "").split("\n")):
            if normalized := " ".join(re.findall(r"[^\W_]+", line.lower())):
                occurrences[normalized].append((doc_id, line_no))

    def is_similar(a: str, b: str) -> bool:
        (edit_distance,) = duckdb.execute("SELECT levenshtein(?, ?)", [a, b]).fetchone()
        return edit_distance <= (1 - similarity) * max(len(a), len(b)) + 1e-9

    edges = [
        (min(occurrences[a]), min(occurrences[b]))
        for a, b in combinations(occurrences, 2)
        if is_similar(a, b)
    ]
    assert len(edges) > 50
    first_positions = set(
        corpora.reference_connected_components(
            map(min, occurrences.values()), edges
        ).values()
    )
    removed = {
        position for positions in occurrences.values() for position in positions
    } - first_positions
    expected = []
    for doc_id, text in texts.items():
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in removed
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    docs = corpora.create_edge_case_documents_df(spark, texts)
    assert_same_rows(
        deduplicate_lines(docs, distance, similarity, block_size), expected
    )


def test_removes_near_duplicates_regardless_of_fingerprint_distance(spark):
    # The lines and their typos are synthetic.
    rng = random.Random(2)
    pairs = [
        ("house", "mouse"),
        ("abcdefghij", "abXdefgYij"),
        ("漢字の文章", "漢字文章"),
    ]
    for size in [6, 10, 20, 41, 100] * 10:
        words = [f"{rng.getrandbits(24):06x}" for _ in range(size)]
        index = rng.randrange(size)
        pairs.append(
            (" ".join(words), " ".join([*words[:index], "other", *words[index + 1 :]]))
        )
    # These pairs straddle the length thresholds at which lines are bucketed differently.
    for length in (14, 24, 64, 512, 4096):
        line = rng.randbytes(length // 2).hex()
        pairs.append((line, f"{line}x"))
    originals, near_duplicates = ("\n".join(lines) for lines in zip(*pairs))
    dissimilar = "hoist\nabXdeZghQj"
    actual = deduplicate_lines(
        corpora.create_documents_df(
            spark, {1: originals, 2: near_duplicates, 3: dissimilar}
        )
    )
    count = len(pairs)
    assert_same_rows(
        actual, [(1, count, 0, originals), (2, count, count, ""), (3, 2, 0, dissimilar)]
    )


def test_deduplicates_very_long_lines_without_quadratic_cost(spark):
    rng = random.Random(1)
    first, other = (random_text(rng, 100_000, vocabulary=50) for _ in range(2))
    docs = corpora.create_documents_df(
        spark, {1: first, 2: other, 3: f"new {first} end"}
    )
    assert_same_rows(
        deduplicate_lines(docs), [(1, 1, 0, first), (2, 1, 0, other), (3, 1, 1, "")]
    )


def test_handles_empty_input(spark):
    assert deduplicate_lines(corpora.create_documents_df(spark, {})).isEmpty()


def test_latin_1_and_other_lines_are_tokenized_consistently(spark):
    lines = [
        f"a{codepoint}{chr(codepoint)}B"
        for codepoint in range(256)
        if chr(codepoint) != "\n"
    ]
    texts = {1: "\n".join(lines), 2: "\n".join(f"{line} \u2014" for line in lines)}
    actual = deduplicate_lines(
        corpora.create_documents_df(spark, texts), max_distance=0, min_similarity=1
    )
    assert_same_rows(actual.select("doc_id", "n_removed"), [(1, 0), (2, 255)])


def test_lines_sharing_only_a_phrase_are_rarely_candidate_pairs(spark):
    # The lines are synthetic.
    rng = random.Random(3)

    def random_words(count: int) -> list[str]:
        return [f"{rng.getrandbits(24):06x}" for _ in range(count)]

    phrases = [random_words(10) for _ in range(20)]
    lines = [(node, phrases[node % 20] + random_words(50)) for node in range(800)]
    tokenized = create_df(spark, "node int, words array<string>", lines)
    signatures = store(line_buckets._compute_signatures(tokenized, 0.8)).withColumn(
        "radius", F.lit(line_buckets._HAMMING_RADIUS)
    )
    features = signatures.select(
        F.col("node") % 20, F.struct("node", *line_buckets.FILTER_COLUMNS)
    )
    pairs = features.toDF("phrase", "a").join(features.toDF("phrase", "b"), "phrase")
    pairs = pairs.where("a.node < b.node")
    assert (
        pairs.where(line_buckets.is_candidate_pair(F.col("a"), F.col("b"))).count()
        < pairs.count() / 200
    )


def create_word_pairs_df(spark, pairs):
    rows = [(a.split(), b.split()) for a, b in pairs if a and b]
    return create_df(spark, "a array<string>, b array<string>", rows)


def test_bounds_accept_scattered_word_edits_without_full_edit_distance(
    spark, monkeypatch
):
    rng = random.Random(4)
    lines = [random_text(rng, n_words) for n_words in [40, 100, 400, 20_000] * 5]
    pairs = create_word_pairs_df(
        spark,
        [(line, apply_random_edits(rng, line, len(line) // 100)) for line in lines],
    )
    error_expr = F.raise_error(F.lit("no bound settled the pair")).cast("string")
    monkeypatch.setattr(
        fuzzy_lines, "_differing_middles", lambda a, b: [error_expr, error_expr]
    )
    assert pairs.where(
        fuzzy_lines._is_similar(F.col("a"), F.col("b"), 0.8)
    ).count() == len(lines)


def test_anchor_upper_bound_never_underestimates_edit_distance(spark):
    rng = random.Random(5)
    lines = [
        random_text(rng, rng.randrange(1, 25), rng.choice([2, 12, 5000]))
        for _ in range(1500)
    ]
    edited_pairs = [
        (line, apply_random_edits(rng, line, rng.randrange(line.count(" ") + 1)))
        for line in lines
    ]
    pairs = create_word_pairs_df(
        spark, [*edited_pairs, *zip(lines, lines[1:]), ("é 漢字 ß", "漢字 ß 𝒜")]
    )
    a, b = (F.array_join(column, " ") for column in "ab")
    is_upper_bound = fuzzy_lines._anchor_edit_upper_bound(a, b) >= F.levenshtein(a, b)
    assert pairs.where(is_upper_bound).count() == pairs.count()


def test_band_candidates_are_unchanged_when_only_row_ids_are_shuffled(spark):
    rng = random.Random(6)
    lines = [random_text(rng, rng.randrange(4, 100)) for _ in range(200)]
    lines += [apply_random_edits(rng, line, 1) for line in lines[:50]]
    tokenized = create_df(
        spark, "node int, words array<string>", list(enumerate(map(str.split, lines)))
    )
    signatures = line_buckets._compute_signatures(tokenized, 0.8).withColumn(
        "row", F.monotonically_increasing_id()
    )
    signatures = store(signatures).where(F.isnotnull("width"))
    assign_buckets = partial(line_buckets._bucket_by_bands, 0)
    expected = collect_rows(
        line_buckets._find_bucket_candidates(
            signatures, assign_buckets, line_buckets._HAMMING_RADIUS
        )
    )
    assert len(expected) > 100
    assert_same_rows(line_buckets._find_band_candidates(signatures, 0), expected)


def test_near_duplicates_sharing_multiple_bands_are_emitted_once(spark):
    # The lines are synthetic.
    rng = random.Random(7)
    lines = [[f"{rng.getrandbits(24):06x}" for _ in range(40)] for _ in range(20)]
    lines += [[*words, "more"] for words in lines]
    tokenized = create_df(
        spark, "node int, words array<string>", list(enumerate(lines))
    )
    distant_fingerprints = tokenized.select(
        "node", F.xxhash64("node").alias("fingerprint")
    )
    buckets = defaultdict(list)
    for member in line_buckets.members(
        distant_fingerprints, tokenized, 3, 0.8
    ).collect():
        buckets[member.bucket].append(member.node)
    assert sorted(map(sorted, buckets.values())) == [
        [node, node + 20] for node in range(20)
    ]


def test_bounds_reject_lines_sharing_a_passage_without_full_edit_distance(
    spark, monkeypatch
):
    # The lines are synthetic.
    rng = random.Random(8)

    def random_words(count: int) -> str:
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(count)
        )

    pairs = []
    for size in (10, 30, 100):
        passage = random_words(2 * size)
        variants = (
            [f"{passage} {random_words(size)}", f"{random_words(size)} {passage}"]
            for _ in "ab"
        )
        pairs += product(*variants)
    error_expr = F.raise_error(F.lit("no bound settled the pair")).cast("string")
    monkeypatch.setattr(
        fuzzy_lines, "_differing_middles", lambda a, b: [error_expr, error_expr]
    )
    is_similar = fuzzy_lines._is_similar(F.col("a"), F.col("b"), 0.8, likely=False)
    assert collect_rows(create_word_pairs_df(spark, pairs).select(is_similar)) == [
        (False,)
    ] * len(pairs)


@pytest.mark.parametrize("likely", [True, False])
def test_similarity_matches_levenshtein_with_bounds_in_either_order(spark, likely):
    rng = random.Random(9)
    lines = [
        random_text(rng, rng.randrange(1, 40), rng.choice([2, 12, 5000]))
        for _ in range(800)
    ]
    pairs = [
        (line, apply_random_edits(rng, line, rng.randrange(line.count(" ") + 1)))
        for line in lines
    ]
    pairs += [
        (f"{'é' * rng.randrange(30)}{line}", line + "𝒜" * rng.randrange(9))
        for line in lines
    ]
    pairs += [(a[::-1], b[::-1]) for a, b in pairs]
    a, b = (F.array_join(column, " ") for column in "ab")
    expected = 5 * F.levenshtein(a, b) <= F.greatest(F.length(a), F.length(b))
    actual = fuzzy_lines._is_similar(F.col("a"), F.col("b"), 0.8, likely)
    results = create_word_pairs_df(spark, pairs).select(
        expected.alias("expected"), actual.alias("found")
    )
    assert set(collect_rows(results)) == {(True, True), (False, False)}


def test_normalized_line_equals_words_joined_by_single_spaces(spark):
    chars = [
        chr(codepoint)
        for codepoint in [*range(0x400), 0x2003, 0x2014, 0x6F22, 0x1F600, 0x1D49C]
    ]
    lines = [
        (line,)
        for x in chars
        for line in (x, f"{x}A{x}b {x}c{x} d{x}{x}", f" a {x} b ")
    ]
    df = create_df(spark, "line string", [*lines, ("",)])
    is_same = fuzzy_lines._normalized_line() == F.array_join(fuzzy_lines._words(), " ")
    assert df.where(is_same).count() == len(lines) + 1
