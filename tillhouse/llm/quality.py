"""Classify document quality using two base rules and a decision list learned from labels.

Uses only built-in Spark expressions. Each row is classified by its text alone, regardless of its
ID. Null and empty texts fail the base rules. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import decision_lists
from tillhouse.llm.decision_lists import DecisionList
from tillhouse.llm.text_statistics import FEATURES

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def fails_base_rules() -> Column:
    """Return a predicate on text statistics that flags documents as too short or too repetitive."""
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


def learn_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Fit rules that detect low quality, using all labelled documents that pass the base rules.

    ``statistics`` is the output of ``text_statistics.compute_statistics`` and must include
    ``doc_id``. ``labels`` has ``doc_id`` and ``quality``, where 0 means low quality. Null labels
    are ignored, and conflicting labels resolve to the lowest value.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    examples = statistics.where(~fails_base_rules()).select("doc_id", *FEATURES)
    return decision_lists.fit_decision_list(
        examples.join(doc_labels, "doc_id"), FEATURES, F.col("quality") == 0
    )


def judge(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rule`` (the number of the learned rule rejecting the row)."""
    rejecting_rule = F.when(~fails_base_rules(), rules.rejecting_rule())
    is_accepted = ~fails_base_rules() & F.isnull(rejecting_rule)
    return statistics.withColumns(
        {"base_failed": fails_base_rules(), "kept": is_accepted, "rule": rejecting_rule}
    )
