"""Exact and fuzzy line-level deduplication of a corpus.

A line is *normalized* by lowercasing its alphanumeric tokens and joining them with spaces. Two
normalized lines match if they share a bucket and have a high edit similarity. Only the first line
of each connected component of matches is kept. Only native Spark expressions are used.

``line_buckets`` assigns similar lines to the same bucket. Clusters of near duplicates produce large
buckets, so pairs are never fully enumerated. The first pass verifies each line against a single
candidate per bucket, which connects most of a cluster. The second pass verifies only the pairs that
are still in different components, so no connection is lost.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import groups, line_buckets, simhash
from tillhouse.llm.corpus import select_document_texts
from tillhouse.llm.steps import materialize_for_join, store, stored_result
from tillhouse.operators.components import label_components, with_component
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sizing import shuffle_partition_count
from tillhouse.session import temporary_settings

_TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\p{M}]"
# Java matches Latin-1 character classes with a lookup table, far faster than Unicode categories.
_ALL_LATIN_1_PATTERN = r"\A[\x00-\xFF]*\z"
_LATIN_1_TOKEN_PATTERN = "[{}]+".format(
    "".join(rf"\x{n:02X}" for n in range(256) if chr(n).isalnum())
)
_LATIN_1_SEPARATOR_PATTERN = "[{}]".format(
    "".join(rf"\x{n:02X}" for n in range(256) if not chr(n).isalnum())
)
_FAST_CASE_MAPPING_CONF = {"spark.sql.icu.caseMappings.enabled": "false"}
_TILE_COLUMNS = ["bucket", "low", "high"]
# Very long lines can share a vocabulary and still differ, so word n-grams from this position
# onwards also contribute to the fingerprint.
_RUNS_FROM, _RUN_WORDS = 4096, 6
# Minimum segment length for aligning lines, and the length of the segment prefix used as an anchor.
_PIECE, _ANCHOR = 32, 12
# Maximum length ratio of aligned segments. A more distant anchor match is likely a repeated phrase.
_REACH = 3
# Segments that span more split points than this in both texts are treated as entirely different.
_MAX_GAP = 8
# Up to this length, the exact distance costs about as much as computing further bounds.
_CHEAP_LENGTH = 1024
# Unrelated text needs about three edits per four characters, so a prefix or suffix with this many
# characters per allowed edit is enough to reject a pair.
_END_LENGTH = 1.6
# Relative offsets, from either end, of the anchors used to estimate which end differs more.
_PROBES = (0.04, 0.12, 0.2, 0.28)


def deduplicate_lines(
    docs: DataFrame,
    max_distance: int = 3,
    min_similarity: float = 0.8,
    block_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and the deduplicated ``text`` of each document.

    Normalized lines match if one minus their Levenshtein distance divided by the longer length is
    at least ``min_similarity``. A match is always found if neither line exceeds 14 characters, or
    their fingerprints differ in at most ``max_distance`` bits. Other matches are found through
    character n-grams, with high probability at a similarity of 0.8 or above, unless the edits are
    scattered over most words. Each component keeps the line with the lowest doc_id, with ties
    broken by position in the document.

    Lines are split on line feeds and never truncated. Lines without a letter or digit are always
    kept. A null text stays null and has no lines. Only ``doc_id`` and ``text`` are read, ids are
    handled as in ``corpus.deduplicate_by_id``, and empty input gives an empty result.
    """
    if not 0 <= max_distance < 8 or not 0 <= min_similarity <= 1:
        raise ValueError(
            "the distance must be from 0 to 7, and the similarity from 0 to 1"
        )
    texts = select_document_texts(docs)
    with temporary_settings(docs.sparkSession, _FAST_CASE_MAPPING_CONF):
        canonical_lines = _find_canonical_lines(
            texts, max_distance, min_similarity, block_size
        )

    lines = F.col("lines")
    n_lines = F.zeroifnull(F.array_size(lines)).cast("long")
    tokenless_indices = F.transform(
        lines, lambda line, index: F.when(~line.rlike(_TOKEN_PATTERN), index)
    )
    retained_indices = F.sort_array(
        F.concat(F.array_compact(tokenless_indices), F.ifnull("firsts", F.array()))
    )
    return (
        texts.join(materialize_for_join(canonical_lines), "doc_id", "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("kept", retained_indices)
        .select(
            "doc_id",
            n_lines.alias("n_lines"),
            F.zeroifnull(n_lines - F.array_size("kept")).alias("n_removed"),
            F.array_join(F.transform("kept", lambda index: lines[index]), "\n").alias(
                "text"
            ),
        )
    )


@stored_result
def _find_canonical_lines(
    texts: DataFrame, max_distance: int, min_similarity: float, block_size: int
) -> DataFrame:
    """Return, per document, the indices of the lines that come first in their component."""
    fingerprints = _fingerprint_distinct_lines(_lines(texts))
    members = line_buckets.members(
        fingerprints,
        _fetch_normalized_lines(texts, fingerprints),
        max_distance,
        min_similarity,
    )
    normalized_lines = store(_fetch_normalized_lines(texts, members))

    members = groups.with_block_count(
        members.withColumn("weight", F.lit(1)), block_size
    )
    initial_pairs = store(_first_candidate_pairs(members))
    component_labels = label_components(
        _verify_pairs(initial_pairs, normalized_lines, min_similarity, likely=True)
    )

    tiles = groups.build_comparison_tiles(
        store(with_component(members, component_labels, "node")), block_size
    )
    remaining_pairs = _cross_group_candidate_pairs(store(tiles)).join(
        initial_pairs, ["a", "b"], "left_anti"
    )
    new_edges = store(
        _verify_pairs(
            store(remaining_pairs), normalized_lines, min_similarity, likely=False
        )
    )
    if not new_edges.isEmpty():
        component_labels = label_components(component_labels.union(new_edges))

    duplicates = component_labels.where(F.col("node") != F.col("component"))
    canonical_lines = fingerprints.join(duplicates, "node", "left_anti").select(
        "node.*"
    )
    return canonical_lines.groupBy("doc_id").agg(
        F.collect_list("number").alias("firsts")
    )


def _lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return lines.select(F.struct("doc_id", "number").alias("node"), "line")


def _fetch_normalized_lines(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with its normalized line in ``words``."""
    line_indices = (
        nodes.select("node.*")
        .groupBy("doc_id")
        .agg(F.collect_set("number").alias("numbers"))
    )

    def select_lines(lines: Column) -> Column:
        return F.transform("numbers", lambda index: F.struct(index, lines[index]))

    # Bind the split text to a lambda argument so that it is split only once.
    lines = F.transform(F.array(F.split("text", "\n")), select_lines)[0]
    return (
        texts.join(materialize_for_join(line_indices), "doc_id")
        .select("doc_id", F.inline(lines).alias("number", "line"))
        .select(
            F.struct("doc_id", "number").alias("node"),
            _normalized_line().alias("words"),
        )
    )


def _words() -> Column:
    def extract_tokens(pattern: str) -> Column:
        return F.regexp_extract_all(F.lower("line"), F.lit(pattern), 0)

    is_latin_1 = F.col("line").rlike(_ALL_LATIN_1_PATTERN)
    return F.when(is_latin_1, extract_tokens(_LATIN_1_TOKEN_PATTERN)).otherwise(
        extract_tokens(_TOKEN_PATTERN)
    )


def _normalized_line() -> Column:
    """Return ``_words`` joined by spaces, which is far cheaper to build and shuffle than an array."""

    def normalize(separator: str) -> Column:
        # Most words are already separated by a single space, so the pattern skips that case.
        return F.trim(
            F.regexp_replace(
                F.lower("line"), f"{separator}(?:{separator}+|(?<! ))", " "
            )
        )

    is_latin_1 = F.col("line").rlike(_ALL_LATIN_1_PATTERN)
    return F.when(is_latin_1, normalize(_LATIN_1_SEPARATOR_PATTERN)).otherwise(
        normalize(_SEPARATOR_PATTERN)
    )


def _word_ngrams(words: Column) -> Column:
    """Return the word n-gram starting at each position."""
    return F.transform(
        words,
        lambda _, start: F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(_RUN_WORDS))
        ),
    )


def _fingerprint_distinct_lines(lines: DataFrame) -> DataFrame:
    """Return the first ``node`` and the ``fingerprint`` of each distinct normalized line."""
    # SimHash votes are aggregated per line in a hash table, which is fastest with numeric keys.
    digest = {half: F.xxhash64(F.lit(half), "words") for half in ("high", "low")}
    tokenized = lines.select(
        "node.*", simhash.hash_features(_words()).alias("words")
    ).withColumns(digest)
    words = F.col("words")
    ngram_hashes = simhash.hash_features(
        F.slice(_word_ngrams(words), _RUNS_FROM, F.size(words))
    )
    features = F.when(F.size(words) < _RUNS_FROM, words).otherwise(
        F.concat(words, ngram_hashes)
    )
    return store(
        simhash.with_fingerprint_from_hashes(
            tokenized.withColumn("words", features), "words"
        )
        .groupBy("fingerprint", *digest)
        .agg(F.min(F.struct("doc_id", "number")).alias("node"))
        .select("node", "fingerprint")
    )


def _first_candidate_pairs(members: DataFrame) -> DataFrame:
    """Return pairs ``a`` < ``b``, where ``a`` is the first candidate for ``b`` in a bucket's block."""
    sorted_members = F.sort_array(
        F.collect_list(F.struct("node", *line_buckets.FILTER_COLUMNS))
    )
    blocks = (
        groups.assign_overlapping_blocks(members)
        .groupBy("bucket", "block")
        .agg(sorted_members.alias("forms"))
    )

    def build_pair(member: Column) -> Column:
        def is_candidate(other: Column) -> Column:
            return line_buckets.is_candidate_pair(member, other)

        first = F.col("forms")[0]
        candidate = F.when(is_candidate(first), first).otherwise(
            F.filter("forms", is_candidate)[0]
        )
        return F.struct(candidate["node"].alias("a"), member["node"].alias("b"))

    return (
        blocks.select(F.inline(F.transform("forms", build_pair)))
        .where("a < b")
        .distinct()
    )


def _cross_group_candidate_pairs(tiles: DataFrame) -> DataFrame:
    """Return the candidate pairs ``a`` < ``b`` whose nodes are in different components."""
    a, b = (
        F.struct(*(f"{side}.{name}" for name in line_buckets.FILTER_COLUMNS))
        for side in "ab"
    )
    should_compare = F.expr(
        "a.component != b.component AND (a.block < b.block OR a.node < b.node)"
    )
    return (
        tiles.where("block = low")
        .alias("a")
        .join(tiles.where("block = high").alias("b"), _TILE_COLUMNS)
        .where(line_buckets.is_candidate_pair(a, b) & should_compare)
        .selectExpr("least(a.node, b.node) AS a", "greatest(a.node, b.node) AS b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, normalized_lines: DataFrame, min_similarity: float, likely: bool
) -> DataFrame:
    """Return the pairs that meet ``min_similarity``. Set ``likely`` if most are expected to."""
    # Pair rows are small but expensive to verify, so size-based partitioning gives too few tasks.
    enriched_pairs = pairs.repartition(
        shuffle_partition_count(pairs.sparkSession), "a", "b"
    )
    for side in ("a", "b"):
        words = normalized_lines.toDF(side, f"{side}_words")
        enriched_pairs = skew_join(
            enriched_pairs, words, [side], traffic=pairs, spread_by=["a", "b"]
        )
    is_similar = _is_similar(F.col("a_words"), F.col("b_words"), min_similarity, likely)
    return enriched_pairs.where(is_similar).select("a", "b")


def _is_similar(
    a: Column, b: Column, min_similarity: float, likely: bool = True
) -> Column:
    """Check whether two normalized lines (strings or word arrays) are within the allowed edit distance.

    The exact distance takes quadratic time, so it is computed only if the cheaper bounds are
    inconclusive. ``likely`` hints that a match is expected and only affects the order of the bounds.
    """

    def check_char_bounds(x: Column, y: Column) -> Column:
        length = F.greatest(F.length(x), F.length(y))
        max_edits = line_buckets.allowed_edits(length, min_similarity)
        lower_bound_first = F.lit(not likely) & (
            max_edits * _END_LENGTH <= _CHEAP_LENGTH
        )
        words = F.split(x, " "), F.split(y, " ")
        return (
            F.when(
                lower_bound_first
                & (_edit_distance_lower_bound(x, y, max_edits) > max_edits),
                False,
            )
            .when(_anchor_edit_upper_bound(x, y) <= max_edits, True)
            .otherwise(
                _bind_once(check_word_bounds, *words, max_edits, length > _CHEAP_LENGTH)
            )
        )

    def check_word_bounds(
        x: Column, y: Column, max_edits: Column, is_long: Column
    ) -> Column:
        return (
            F.when(is_long & (_wordwise_edit_upper_bound(x, y) <= max_edits), True)
            .when(is_long & (_ngram_edit_upper_bound(x, y) <= max_edits), True)
            .otherwise(
                _bind_once(check_trimmed_distance, *_differing_middles(x, y), max_edits)
            )
        )

    def check_trimmed_distance(x: Column, y: Column, max_edits: Column) -> Column:
        is_within_limit = F.call_function("levenshtein", x, y, max_edits) >= 0
        return F.when(
            _edit_distance_lower_bound(x, y, max_edits) > max_edits, False
        ).otherwise(is_within_limit)

    return _bind_once(check_char_bounds, F.concat_ws(" ", a), F.concat_ws(" ", b))


def _bind_once(func: Callable[..., Column], *values: Column) -> Column:
    """Apply ``func`` to ``values``, evaluating each value once however often it is referenced."""
    fields = {f"value_{i}": value for i, value in enumerate(values)}
    packed_args = F.array(
        F.struct(*(value.alias(name) for name, value in fields.items()))
    )
    return F.transform(
        packed_args, lambda args: func(*(args[name] for name in fields))
    )[0]


def _join_words(words: Column) -> Column:
    """Concatenate the words, with a space after each."""
    return F.array_join(F.array_append(words, ""), " ")


def _joined_length(words: Column) -> Column:
    return F.length(_join_words(words))


def _edit_distance_lower_bound(a: Column, b: Column, max_edits: Column) -> Column:
    """Return a lower bound on the edit distance, suited to texts that only share a passage.

    Dropping the same number of characters from the same end of both texts never increases their
    distance. Only the end that appears to differ more is compared, using just enough characters to
    exceed ``max_edits``.
    """

    def trimmed_distance(start: Column, n_dropped: Column) -> Column:
        substrings = (
            F.substring(text, start, F.length(text) - n_dropped) for text in (a, b)
        )
        return F.levenshtein(*substrings)

    compare_length = F.ceil(max_edits * _END_LENGTH).cast("int")
    trim_length = F.greatest(F.length(a), F.length(b), compare_length) - compare_length
    return _bind_once(
        trimmed_distance,
        F.when(_differs_more_at_end(a, b), trim_length + 1).otherwise(1),
        trim_length,
    )


def _differs_more_at_end(a: Column, b: Column) -> Column:
    """Check whether two texts share more anchors taken near the start than near the end."""

    def contains_anchor(source: Column, target: Column, fraction: float) -> Column:
        start = ((F.length(source) - _ANCHOR) * fraction).cast("int") + 1
        return target.contains(F.substring(source, start, _ANCHOR)).cast("int")

    def count_matches(fraction: float) -> Column:
        return contains_anchor(a, b, fraction) + contains_anchor(b, a, fraction)

    return (
        sum(
            count_matches(fraction) - count_matches(1 - fraction)
            for fraction in _PROBES
        )
        > 0
    )


def _anchor_edit_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on the edit distance from aligned segments, suited to scattered edits.

    ``a`` is split at regular intervals, and ``b`` at the next occurrence of the anchor that follows
    each split point. Split points without a nearby match are skipped. Any segmentation gives an
    upper bound; aligning on anchors keeps it tight.
    """

    def segment_cost(x: Column, y: Column, segment_length: Column) -> Column:
        is_gap = F.least(F.length(x), F.length(y)) > _MAX_GAP * segment_length
        replacement_cost = F.greatest(F.length(x), F.length(y))
        return (
            F.when(x == y, 0)
            .when(is_gap, replacement_cost)
            .otherwise(F.levenshtein(x, y))
        )

    def make_state(pos_a: Column, pos_b: Column, total_edits: Column) -> Column:
        return F.struct(pos_a.alias("a"), pos_b.alias("b"), total_edits.alias("edits"))

    def sum_segment_costs(segment_length: Column) -> Column:
        def add_segment(acc: Column, pos_a: Column, pos_b: Column) -> Column:
            x = F.substring(a, acc["a"], pos_a - acc["a"])
            y = F.substring(b, acc["b"], pos_b - acc["b"])
            return make_state(
                pos_a,
                pos_b,
                acc["edits"] + _bind_once(segment_cost, x, y, segment_length),
            )

        def match_anchor(acc: Column, pos_a: Column) -> Column:
            def advance_if_near(pos_b: Column) -> Column:
                is_near = pos_b.between(
                    1, acc["b"] + _REACH * (pos_a - acc["a"]).cast("long")
                )
                return F.when(is_near, add_segment(acc, pos_a, pos_b)).otherwise(acc)

            return _bind_once(
                advance_if_near, F.position(F.substring(a, pos_a, _ANCHOR), b, acc["b"])
            )

        def finish(acc: Column) -> Column:
            return add_segment(acc, F.length(a) + 1, F.length(b) + 1)["edits"]

        split_points = F.sequence(
            F.lit(1), F.greatest(F.length(a) - _ANCHOR + 1, F.lit(1)), segment_length
        )
        return F.aggregate(
            split_points, make_state(F.lit(1), F.lit(1), F.lit(0)), match_anchor, finish
        )

    # Each split rescans the texts from the start, so use longer segments for long texts.
    return _bind_once(
        sum_segment_costs, F.greatest(F.sqrt(F.length(a)).cast("int"), F.lit(_PIECE))
    )


def _wordwise_edit_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on the edit distance by pairing words by position, suited to substitutions."""

    def word_cost(x: Column, y: Column) -> Column:
        unmatched_cost = F.length(F.coalesce(x, y)) + 1
        return F.when(x == y, 0).otherwise(
            F.coalesce(F.levenshtein(x, y), unmatched_cost)
        )

    return F.aggregate(
        F.zip_with(a, b, word_cost), F.lit(0), lambda acc, cost: acc + cost
    )


def _ngram_edit_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on the edit distance from shared n-grams, suited to inserted words.

    A word counts as unchanged only if its n-gram appears in the same order in both texts.
    """

    def find_aligned_words(ngrams: Column) -> Column:
        return F.zip_with(
            F.array_intersect(ngrams[0], ngrams[1]),
            F.array_intersect(ngrams[1], ngrams[0]),
            lambda x, y: F.when(x == y, F.substring_index(x, " ", 1)),
        )

    # Bind the n-grams to a lambda argument so that they are built only once.
    aligned_words = F.transform(
        F.array(F.array(_word_ngrams(a), _word_ngrams(b))), find_aligned_words
    )[0]
    return _joined_length(a) + _joined_length(b) - 2 * _joined_length(aligned_words)


def _differing_middles(a: Column, b: Column) -> list[Column]:
    """Strip common leading and trailing words from both texts, which preserves their edit distance."""

    def common_prefix_length(x: Column, y: Column) -> Column:
        matches = F.array_append(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return (F.array_position(matches, False) - 1).cast("int")

    def trim_affixes(
        words: Column, prefix_length: Column, suffix_length: Column
    ) -> Column:
        trim_length = F.least(prefix_length + suffix_length, F.size(a), F.size(b))
        return _join_words(
            F.slice(words, prefix_length + 1, F.size(words) - trim_length)
        )

    affix_lengths = common_prefix_length(a, b), common_prefix_length(
        F.reverse(a), F.reverse(b)
    )
    return [_bind_once(trim_affixes, words, *affix_lengths) for words in (a, b)]
