"""Candidate bucketing of similar normalized lines, using native Spark expressions.

For all but the longest lines, changing one word flips more SimHash bits than pigeonhole masks can
tolerate. Lines are therefore bucketed in three ways, and a collision in any one is enough:

* by their SimHash under each pigeonhole mask;
* short lines by their deletion neighborhood, which has no false negatives;
* longer lines by MinHash LSH bands over their character n-grams. Lines with 50% n-gram similarity
  share a band about seven times in eight, and at 60% about 99 times in 100.

A *member* of a ``bucket`` is a ``node`` with its ``FILTER_COLUMNS``, which ``is_candidate_pair``
uses to discard chance collisions before the edit distance is computed.
"""

import json
from collections.abc import Callable
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import groups, simhash
from tillhouse.llm.steps import store, stored_result
from tillhouse.operators.joins import SAMPLE_FRACTION
from tillhouse.session import temporary_settings

_BIT_COLUMNS = ["bits_0", "bits_1", "bits_2", "bits_3"]
FILTER_COLUMNS = ["length", "shortest", *_BIT_COLUMNS, "radius"]

_SHORT_LINE_LENGTH = 14
# Maps maximum line length to n-gram width. Long lines share short n-grams by chance.
_NGRAM_WIDTHS = {24: 3, 64: 4, 512: 5, 4096: 8, 32768: 12, 2**31 - 1: 24}
# Number of hashes per n-gram, by width. With too few hashes, a single one can dominate every band.
_COPIES = {3: 12, 4: 4}
_BANDS, _BAND_SIZE = 32, 4
_NUM_MINHASHES = _BANDS * _BAND_SIZE
# Each MinHash contributes two bits. About 48 of these bit pairs differ at 50% n-gram similarity, and
# 96 for unrelated lines. One bit admits many false positives, which grow quadratically with the corpus.
_HAMMING_RADIUS = 69
# Process bands in batches of this size to limit the shuffle data on disk.
_BANDS_PER_STEP = 8
# Number of points per arc of the hash ring. Each point lookup scans only its own arc.
_ARC = 16
# Signature expressions are unrolled because Spark has no codegen for lambdas. The JVM JIT-compiles
# the generated code only if it is split into short methods, which whole-stage codegen does not do.
_NO_WHOLE_STAGE_CODEGEN_CONF = {"spark.sql.codegen.wholeStage": "false"}
# Hashes rarely repeat, so Parquet would build dictionaries only to discard them.
_NO_DICTIONARY_ENCODING_CONF = {"parquet.enable.dictionary": "false"}


@stored_result
def members(
    fingerprints: DataFrame, spelt: DataFrame, max_distance: int, min_similarity: float
) -> DataFrame:
    """Return the members that may have a candidate match in their bucket.

    Both inputs have one row per ``node``: ``fingerprints`` holds its ``fingerprint``, and ``spelt``
    its ``words`` as an array or a space-separated string. Near duplicates collide in most bands, so
    buckets with identical members are merged, unless they are hot.
    """
    masks = simhash.pigeonhole_masks(max_distance, fingerprints.count())
    simhash_candidates = store(
        _find_bucket_candidates(
            fingerprints, partial(_bucket_by_masks, masks), max_distance
        )
    )
    signatures = _compute_signatures(spelt, min_similarity).withColumn(
        "row", F.monotonically_increasing_id()
    )
    with temporary_settings(
        spelt.sparkSession, _NO_WHOLE_STAGE_CODEGEN_CONF | _NO_DICTIONARY_ENCODING_CONF
    ):
        signatures = store(signatures)
    short_lines = (
        signatures.where(F.isnotnull("short"))
        .select("node", "length", "short")
        .distinct()
    )
    long_lines = signatures.where(F.isnotnull("width"))
    candidate_dfs = [
        _find_bucket_candidates(
            short_lines, partial(_bucket_by_deletions, min_similarity), 0
        ),
        _find_band_candidates(long_lines, *range(0, _BANDS, _BANDS_PER_STEP)),
    ]
    return reduce(DataFrame.union, map(store, candidate_dfs), simhash_candidates)


def is_candidate_pair(a: Column, b: Column) -> Column:
    """Check whether two ``FILTER_COLUMNS`` structs pass the length and Hamming distance filters."""
    bit_diffs = [a[name].bitwiseXOR(b[name]) for name in _BIT_COLUMNS]
    distance = sum(
        F.bit_count(bit_diffs[half].bitwiseOR(bit_diffs[half + 2])) for half in (0, 1)
    )
    lengths_compatible = (a["length"] >= b["shortest"]) & (b["length"] >= a["shortest"])
    return lengths_compatible & (distance <= a["radius"])


def allowed_edits(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance for a pair whose longer line has the given length."""
    return F.floor(length * (1 - min_similarity) + 1e-9).cast("int")


def _min_similar_length(length: int, min_similarity: float) -> int:
    """Return the minimum length of a similar line: ``length`` minus its ``allowed_edits``."""
    return length - int(length * (1 - min_similarity) + 1e-9)


def _find_bucket_candidates(
    rows: DataFrame, bucket_func: Callable[[DataFrame], DataFrame], radius: int
) -> DataFrame:
    """Return the members with a candidate match in their bucket, plus all members of hot buckets."""
    is_hot = _is_hot_bucket(rows, bucket_func)
    bucketed = bucket_func(rows)
    return _prune_buckets(bucketed.where(~is_hot), bucketed.where(is_hot), radius)


def _find_band_candidates(signatures: DataFrame, *batch_starts: int) -> DataFrame:
    """Like ``_find_bucket_candidates``, but for batches of LSH bands of signatures keyed by ``row``.

    Most band buckets are singletons, so only row ids are shuffled. The much wider filter columns
    are joined back once for all batches, and only for rows that share a bucket.
    """
    shared_dfs, hot_dfs = [], []
    for first in batch_starts:
        bucket_func = partial(_bucket_by_bands, first)
        is_hot = _is_hot_bucket(signatures, bucket_func)
        bucketed = bucket_func(signatures)
        bucket_size = F.count("*").over(Window.partitionBy("bucket")).alias("crowd")
        collisions = (
            bucketed.where(~is_hot)
            .select("bucket", "row", bucket_size)
            .where(F.col("crowd") > 1)
        )
        shared_dfs.append(store(_rekey_buckets_by_members(collisions.drop("crowd"))))
        hot_dfs.append(bucketed.where(is_hot))
    bucket_row_ids = reduce(DataFrame.union, shared_dfs).repartition("row").distinct()
    filter_values = signatures.select(hot_dfs[0].drop("bucket").columns)
    regular_members = bucket_row_ids.join(filter_values.hint("merge"), "row")
    return _prune_buckets(
        regular_members, reduce(DataFrame.union, hot_dfs), _HAMMING_RADIUS
    )


def _rekey_buckets_by_members(bucketed: DataFrame) -> DataFrame:
    """Replace each ``bucket`` key with a hash of its rows, so that identical buckets share a key.

    A hash collision only merges two buckets, so no pair is lost.
    """
    bucket_key = F.bit_xor(F.xxhash64(*bucketed.drop("bucket").columns)).over(
        Window.partitionBy("bucket")
    )
    return bucketed.withColumn("bucket", bucket_key)


def _is_hot_bucket(
    rows: DataFrame, bucket_func: Callable[[DataFrame], DataFrame]
) -> Column:
    return (
        groups.estimate_salt_counts(
            bucket_func(rows.sample(SAMPLE_FRACTION, seed=0)), "bucket"
        )
        > 1
    )


def _prune_buckets(
    regular_members: DataFrame, hot_members: DataFrame, radius: int
) -> DataFrame:
    """Return the ``regular_members`` with a candidate match in their bucket, plus all ``hot_members``.

    Regular buckets with identical members after pruning are merged. Missing filter columns default
    to zero, so they reject no pairs.
    """

    def filter_columns(prefix: str = "") -> list[Column]:
        available = {name: F.col(prefix + name) for name in regular_members.columns} | {
            "radius": F.lit(radius)
        }
        return [
            available.get(name, F.lit(0)).cast("long").alias(name)
            for name in FILTER_COLUMNS
        ]

    is_candidate = is_candidate_pair(
        F.struct(*filter_columns("a.")), F.struct(*filter_columns("b."))
    )
    is_other_member = F.expr("a.bucket = b.bucket AND a.node != b.node")
    matched = regular_members.alias("a").join(
        regular_members.alias("b").hint("merge"),
        is_candidate & is_other_member,
        "left_semi",
    )
    matched, hot_members = (
        rows.select("bucket", "node", *filter_columns())
        for rows in (matched, hot_members)
    )
    return _rekey_buckets_by_members(matched).distinct().union(hot_members)


def _bucket_by_masks(masks: list[int], rows: DataFrame) -> DataFrame:
    return rows.withColumn("mask", F.explode(F.lit(masks))).select(
        F.xxhash64("mask", F.expr("fingerprint & mask")).alias("bucket"),
        "node",
        F.col("fingerprint").alias("bits_0"),
    )


def _bucket_by_deletions(min_similarity: float, rows: DataFrame) -> DataFrame:
    """Bucket short lines by their deletion neighborhood.

    Similar lines share a subsequence whose length is that of the longer line minus the allowed edits.
    """

    def subsequence_positions(length: int) -> list[tuple[int, ...]]:
        sizes = {
            _min_similar_length(other_length, min_similarity)
            for other_length in range(length, _SHORT_LINE_LENGTH + 1)
        }
        return [
            positions
            for size in sizes
            for positions in combinations(range(1, length + 1), size)
        ]

    def hash_subsequence(positions: Column) -> Column:
        return F.xxhash64(
            F.transform(positions, lambda pos: F.substring("short", pos, 1))
        )

    positions_by_length = F.lit(
        json.dumps(
            [subsequence_positions(length) for length in range(_SHORT_LINE_LENGTH + 1)]
        )
    )
    position_sets = F.from_json(positions_by_length, "array<array<array<int>>>")[
        F.col("length")
    ]
    buckets = F.array_distinct(F.transform(position_sets, hash_subsequence))
    return rows.select(F.explode(buckets).alias("bucket"), "node")


def _bucket_by_bands(first: int, rows: DataFrame) -> DataFrame:
    bands = F.posexplode(f"bands_{first}").alias("at", "band")
    bucket = F.xxhash64("width", F.col("at") + first, "band").alias("bucket")
    return rows.select("*", bands).select(
        bucket, "row", "node", "length", "shortest", *_BIT_COLUMNS
    )


def _compute_signatures(spelt: DataFrame, min_similarity: float) -> DataFrame:
    """Compute each line's LSH bands and bits per n-gram ``width``, keeping short lines in ``short``.

    Two lines are compared at the width of the longer one, so a line just below a width boundary
    gets both widths. Bands are stored in ``bands_<first>`` columns so each batch reads only its own.
    """
    length = F.col("length")
    widths = [
        F.when(
            length.between(
                _min_similar_length(prev_max_length + 1, min_similarity), max_length
            ),
            width,
        )
        for prev_max_length, (max_length, width) in zip(
            [_SHORT_LINE_LENGTH, *_NGRAM_WIDTHS], _NGRAM_WIDTHS.items()
        )
    ]
    normalized_lines = (
        spelt.select("node", F.concat_ws(" ", "words").alias("form"))
        .withColumn("length", F.length("form"))
        .withColumn("width", F.explode_outer(F.array_compact(F.array(*widths))))
    )

    def band_hash_sql(band_index: int) -> str:
        return f"hash({', '.join(f'minhashes[{i}]' for i in range(band_index, _NUM_MINHASHES, _BANDS))})"

    def hash_bands(first: int) -> Column:
        return F.expr(
            f"array({', '.join(map(band_hash_sql, range(first, first + _BANDS_PER_STEP)))})"
        )

    def pack_bits(bit_index: int, half: int) -> Column:
        # Skip the lowest bit of each MinHash, which is always set.
        bit_exprs = (
            f"bigint(getbit(minhashes[{64 * half + i}], {bit_index + 1}))"
            for i in range(64)
        )
        return F.expr(
            " | ".join(f"shiftleft({bit}, {i})" for i, bit in enumerate(bit_exprs))
        )

    return _with_minhashes(normalized_lines).select(
        "node",
        "width",
        "length",
        (length - allowed_edits(length, min_similarity)).alias("shortest"),
        F.when(length <= _SHORT_LINE_LENGTH, F.col("form")).alias("short"),
        *(
            hash_bands(first).alias(f"bands_{first}")
            for first in range(0, _BANDS, _BANDS_PER_STEP)
        ),
        *(pack_bits(*divmod(i, 2)).alias(name) for i, name in enumerate(_BIT_COLUMNS)),
    )


def _with_minhashes(normalized_lines: DataFrame) -> DataFrame:
    """Add ``minhashes``, the first n-gram hash after each evenly spaced point on a hash ring.

    All MinHashes thus come from one set of hashes. Hashes are odd and points are even, so they can
    be distinguished when sorted together. Each step references the previous column twice; otherwise
    Spark would inline it and recompute it for every element.
    """
    step = 2**32 // _NUM_MINHASHES
    points = range(step // 2 - 2**31, 2**31, step)
    # UTF-32 is fixed-width, so an n-gram can be located without scanning from the start.
    encoded = "encode(concat(' ', form, ' '), 'UTF-32')"
    starts = "sequence(1, greatest(length(bytes) - span + 1, 1), 4)"
    ngram_hashes = f"transform({starts}, at -> hash(substring(bytes, at, span)) | 1)"
    n_copies = (
        f"CASE width {' '.join(f'WHEN {w} THEN {n}' for w, n in _COPIES.items())} END"
    )
    rehashed = f"transform(sequence(1, {n_copies}), copy -> transform(grams, g -> hash(g, copy) | 1))"
    ring = f"sort_array(concat(hashes, array({', '.join(map(str, points))})))"
    arc_boundaries = (
        f"int(array_position(ring, {point}))" for point in points[_ARC::_ARC]
    )
    arcs = {
        f"arc_{arc}": F.expr(f"slice(ring, cuts[{arc}], cuts[{arc + 1}] - cuts[{arc}])")
        for arc in range(_NUM_MINHASHES // _ARC)
    }
    hash_indices = (
        f"cuts[{i // _ARC}] + int(array_position(arc_{i // _ARC}, {point})) - {i + 2}"
        for i, point in enumerate(points)
    )
    minhashes = (f"hashes[({index}) % size(hashes)]" for index in hash_indices)
    return (
        normalized_lines.withColumn("span", 4 * F.col("width"))
        # Bind the bytes to a lambda argument to avoid copying them for every n-gram.
        .withColumn(
            "grams", F.expr(f"transform(array({encoded}), bytes -> {ngram_hashes})[0]")
        )
        .withColumn("grams", F.coalesce(F.flatten(F.expr(rehashed)), "grams"))
        .withColumn("hashes", F.sort_array("grams"))
        .withColumn("ring", F.expr(ring))
        .withColumn(
            "cuts", F.expr(f"array(1, {', '.join(arc_boundaries)}, size(ring) + 1)")
        )
        .withColumns(arcs)
        .withColumn("minhashes", F.expr(f"array({', '.join(minhashes)})"))
    )
