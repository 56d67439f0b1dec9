"""Learn ordered threshold rules by sequential covering.

Implements IREP (Fürnkranz and Widmer, "Incremental reduced error pruning", ICML 1994) with FOIL
information gain. Positive examples are the ones to reject. Each rule is grown on two thirds of the
examples until it covers only positives, then pruned on the remaining third. Covered examples are
removed before the next rule is learned.

Spark aggregates over all examples, and only bounded-size histograms are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.llm.steps import store

# Bin width is about _FINEST_BIN near zero and about 1/16 of the value at larger magnitudes.
_FINEST_BIN, _BINS_PER_E = 0.001, 16


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    operator: str
    threshold: float

    def __str__(self) -> str:
        return f"`{self.feature}` {self.operator} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. A row is rejected by the first rule whose conditions all match."""

    rules: tuple[Rule, ...]

    def sql(self) -> str:
        """Build a CASE expression for the first matching rule's 1-based index, or null if none."""
        indexed_rules = enumerate(self.rules, 1)
        cases = [
            f"  WHEN {_rule_to_sql(rule)} THEN {index}" for index, rule in indexed_rules
        ]
        return "\n".join(["CASE", *cases, "END"]) if cases else "CAST(NULL AS INT)"

    def rejecting_rule(self) -> Column:
        return F.expr(self.sql())


def fit_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    is_bad: Column,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Fit rules on numeric ``features`` to reject positive examples, where ``is_bad`` is true.

    Training stops at the first rule that covers fewer than ``min_support`` positives or has
    precision below ``min_precision``. Examples containing null or NaN are ignored, duplicates are
    counted individually, and ties are broken deterministically. If there are no positives, the
    decision list is empty.
    """
    # Split by feature hash so duplicates cannot leak between the growing and pruning sets.
    is_holdout = F.pmod(F.xxhash64(*features), F.lit(3)) == 0
    feature_cols = (F.col(feature).cast("double") for feature in features)
    remaining = store(
        examples.select(
            *feature_cols, is_bad.alias("_bad"), is_holdout.alias("_prunes")
        ).dropna()
    )
    rules = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(
            remaining.where(~F.col("_prunes")), features, max_conditions
        )
        if not unpruned_rule:
            break
        rule, n_pos, n_neg = _prune_rule(remaining, unpruned_rule)
        if n_pos < min_support or n_pos < min_precision * (n_pos + n_neg):
            break
        rules.append(rule)
        remaining = remaining.where(f"NOT ({_rule_to_sql(rule)})")
    return DecisionList(tuple(rules))


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    rule = ()
    while len(rule) < max_conditions:
        gain, _, condition, n_neg = max(
            _candidate_splits(_compute_histograms(examples, features)), default=[0] * 4
        )
        if gain <= 0:
            break
        rule += (condition,)
        if not n_neg:
            break
        examples = examples.where(str(condition))
    return rule


def _compute_histograms(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Return class counts and min/max values per log-scale bin, sorted by feature and bin."""
    scaled = F.log1p(F.abs("value") / (_FINEST_BIN * _BINS_PER_E)) * _BINS_PER_E
    bins = (
        examples.unpivot("_bad", list(features), "feature", "value")
        .groupBy("feature", (F.signum("value") * F.ceil(scaled)).alias("bin"))
        .agg(
            F.count_if("_bad").alias("bad"),
            F.count_if(~F.col("_bad")).alias("good"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
        )
    )
    return sorted(bins.collect())


def _candidate_splits(
    histograms: list[Row],
) -> Iterator[tuple[float, float, Condition, int]]:
    """Yield (FOIL gain, bin gap, condition, covered negative count) for each candidate split."""
    for feature, bins in groupby(histograms, key=lambda row: row.feature):
        bins = list(bins)
        total_pos = sum(row.bad for row in bins)
        total_neg = sum(row.good for row in bins)
        pos_below = neg_below = 0
        for lower, upper in pairwise(bins):
            pos_below = pos_below + lower.bad
            neg_below = neg_below + lower.good
            threshold = _round_between(lower.most, upper.least)
            counts_above = total_pos - pos_below, total_neg - neg_below
            for operator, n_pos, n_neg in ("<=", pos_below, neg_below), (
                ">",
                *counts_above,
            ):
                if n_pos:
                    gain = n_pos * math.log(
                        n_pos * (total_pos + total_neg) / (total_pos * (n_pos + n_neg))
                    )
                    yield gain, upper.bin - lower.bin, Condition(
                        feature, operator, threshold
                    ), n_neg


def _round_between(low: float, high: float) -> float:
    """Return a value near the midpoint with few significant digits, falling back to ``low``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in candidates if abs(value - midpoint) < (high - low) / 8), low
    )


def _prune_rule(examples: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """Return the best rule prefix on the pruning set and its overall positive/negative coverage."""
    match_depth = reduce(
        lambda acc, condition: F.when(F.expr(str(condition)), acc + 1).otherwise(0),
        reversed(rule),
        F.lit(0),
    )
    counts = examples.groupBy(match_depth, "_bad", "_prunes").count().collect()

    def count_covered(length: int, splits: Sequence[bool]) -> tuple[int, int]:
        covered = [
            (label, n)
            for depth, label, split, n in counts
            if depth >= length and split in splits
        ]
        return sum(n for label, n in covered if label), sum(
            n for label, n in covered if not label
        )

    def score_prefix(length: int) -> tuple[float, int]:
        n_pos, n_neg = count_covered(length, [True])
        # On ties, prefer the shorter rule only if it covers a positive in the pruning set.
        return (n_pos + 1) / (n_pos + n_neg + 2), -length if n_pos else length

    best_length = max(range(1, len(rule) + 1), key=score_prefix)
    return rule[:best_length], *count_covered(best_length, [True, False])
