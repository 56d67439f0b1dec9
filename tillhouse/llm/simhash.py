"""SimHash fingerprints and their pigeonhole blocks, as Spark expressions.

See Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002), and Manku,
Jain and Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007).
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 63

# Counters of this width are packed into one long, so that an addition counts seven bits at once.
_LANE_WIDTH = 9
_LANE_LSB_MASK = sum(1 << bit for bit in range(0, BITS, _LANE_WIDTH))
# Pre-aggregate features in batches with narrower counters, so far fewer rows reach the aggregate.
_NARROW_LANE_WIDTH = 3
_NARROW_LANE_CAPACITY = 2**_NARROW_LANE_WIDTH - 1
_NARROW_LANE_LSB_MASK = sum(1 << bit for bit in range(0, BITS, _NARROW_LANE_WIDTH))
# Slow fallback for the rare rows with enough features to overflow a counter.
_BITWISE_SIMHASH_SQL = f"""
    aggregate(sequence(0, {BITS - 1}), 0L, (bits, bit) -> bits | shiftleft(
        bigint(size(filter(hashes, hash -> getbit(hash, bit) = 1)) > size(hashes) div 2), bit))
"""
# Unrelated texts share common words, so their bits match somewhat more often than by chance.
_RANDOM_BIT_MATCH_PROBABILITY = 0.57
_RANDOM_COLLISION_BUDGET = 32


def with_fingerprint(df: DataFrame, features_col: str) -> DataFrame:
    """Replace the array column ``features_col`` with a SimHash ``fingerprint``.

    The other columns must uniquely identify a row. Each bit is set if it is set in the majority of
    the distinct feature hashes. Rows with no features are dropped.
    """
    return with_fingerprint_from_hashes(
        df.withColumn(features_col, hash_features(F.col(features_col))), features_col
    )


def hash_features(features: Column) -> Column:
    return F.transform(features, lambda feature: F.xxhash64(feature))


def with_fingerprint_from_hashes(df: DataFrame, features_col: str) -> DataFrame:
    """Like ``with_fingerprint``, for features already hashed with ``hash_features``."""
    hashes = F.array_distinct(features_col)
    fits_in_lane = F.size("hashes") < 2**_LANE_WIDTH
    input_hashes = F.when(fits_in_lane, F.col("hashes")).otherwise(
        F.array(F.expr(_BITWISE_SIMHASH_SQL))
    )
    num_hashes = F.size("voters")
    batch_start = F.col("first_voter")
    batch_starts = F.when(
        num_hashes > 0,
        F.sequence(F.lit(0), num_hashes - 1, F.lit(_NARROW_LANE_CAPACITY)),
    )
    batch_columns = {
        f"voter_{i}": F.zeroifnull(F.get("voters", batch_start + i))
        for i in range(_NARROW_LANE_CAPACITY)
    }

    def count_batch_bits(shift: int) -> Column:
        return sum(
            F.shiftright(column, shift).bitwiseAND(_NARROW_LANE_LSB_MASK)
            for column in batch_columns
        )

    def compute_majority_bits(shift: int) -> Column:
        narrow_shift = shift % _NARROW_LANE_WIDTH
        counters = F.shiftright(f"tally_{narrow_shift}", shift - narrow_shift)
        bit_counts = F.sum(counters.bitwiseAND(_NARROW_LANE_CAPACITY * _LANE_LSB_MASK))
        # Bias each counter so that its top bit is set only when the count is a strict majority.
        bias = (
            2 ** (_LANE_WIDTH - 1) - 1 - F.shiftright(F.max(num_hashes), 1)
        ) * _LANE_LSB_MASK
        return F.shiftleft(
            F.shiftright(bias + bit_counts, _LANE_WIDTH - 1).bitwiseAND(_LANE_LSB_MASK),
            shift,
        )

    return (
        df.withColumn("hashes", hashes)
        .withColumn("voters", input_hashes)
        .withColumn("first_voter", F.explode_outer(batch_starts))
        .where(F.isnotnull(batch_start))
        .withColumns(batch_columns)
        .withColumns(
            {
                f"tally_{shift}": count_batch_bits(shift)
                for shift in range(_NARROW_LANE_WIDTH)
            }
        )
        .groupBy(*(column for column in df.columns if column != features_col))
        .agg(sum(map(compute_majority_bits, range(_LANE_WIDTH))).alias("fingerprint"))
    )


def pigeonhole_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that fingerprints within the Hamming distance match under at least one.

    The bits are split into blocks, and each mask omits ``max_distance`` of them. More blocks give
    more masks, but each covers more bits. Just enough blocks are used to keep random collisions per
    fingerprint low, so the cost of a join on the masked bits stays proportional to its input.
    """
    for num_blocks in range(max_distance + 1, 4 * max_distance + 2):
        mask_bits = BITS * (num_blocks - max_distance) / num_blocks
        if (
            num_fingerprints * _RANDOM_BIT_MATCH_PROBABILITY**mask_bits
            <= _RANDOM_COLLISION_BUDGET
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        sum(selected) for selected in combinations(blocks, num_blocks - max_distance)
    ]
