"""Test text statistics against a Python reference, and learned rules on held-out rows."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm import corpora
from tests.llm.corpora import random_text
from tillhouse.llm import decision_lists, quality
from tillhouse.llm.text_statistics import FEATURES, compute_statistics

LABELS_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    tokens = ["a", "a", "a", "a", "b|", "É😀", "\n", "\n\n", "#\r", " "]
    generated_texts = [
        " ".join(rng.choices(tokens[: rng.randrange(4, 11)], k=size))
        for size in range(120)
    ]
    texts = [
        *generated_texts,
        random_text(rng, 100_000, vocabulary=4),
        *corpora.EDGE_CASE_TEXTS,
    ]
    docs_df = corpora.create_edge_case_documents_df(
        spark, corpora.assign_random_ids(texts)
    )
    stats_df = compute_statistics(docs_df, "text")
    expected = [
        (text, *counts(text or "")) for (text,) in collect_rows(docs_df.select("text"))
    ]
    assert_same_rows(stats_df.select("text", *COUNT_COLUMNS), expected)
    assert all(
        value >= 0 for row in collect_rows(stats_df.select(*FEATURES)) for value in row
    )


def test_recovers_decision_list_from_noisy_labels(spark):
    features_df = spark.range(6000, numPartitions=4).withColumn("x", F.rand(1))
    features_df = features_df.withColumns({"y": F.rand(100), "z": F.rand(200) - 0.5})
    true_label = F.expr("(x > 0.7 AND y <= 0.3) OR z <= -0.4")
    noisy_label = true_label != (F.col("id") % 50 == 0)
    rules = decision_lists.fit_decision_list(
        features_df.where("id < 4000"), ["x", "y", "z"], noisy_label
    )

    rule_features = {
        frozenset(condition.feature for condition in rule) for rule in rules.rules[:2]
    }
    assert rule_features == {frozenset("xy"), frozenset("z")}
    is_misclassified = true_label != rules.rejecting_rule().isNotNull()
    assert features_df.where("id >= 4000").where(is_misclassified).count() < 40


def test_rejects_only_low_quality_documents(spark):
    rng = random.Random(2)
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", "*** ")]
    texts = {
        i: transforms[i % 5](random_text(rng, rng.randrange(25, 200)))
        for i in range(300)
    }
    texts |= {300: None, 301: "too short", 302: "over and over " * 30}
    labels = [(i, int(i % 5 < 3)) for i in range(150)] + [
        (0, None),
        (None, 0),
        (3, 1),
        (999, 0),
    ]
    stats_df = compute_statistics(corpora.create_documents_df(spark, texts), "doc_id")
    rules = quality.learn_rules(stats_df, create_df(spark, LABELS_SCHEMA, labels))
    result_df = quality.judge(stats_df, rules).select("doc_id", "base_failed", "kept")
    assert_same_rows(result_df, [(i, i >= 300, i < 300 and i % 5 < 3) for i in texts])


def test_learns_no_rules_from_empty_input(spark):
    stats_df = compute_statistics(corpora.create_documents_df(spark, {}), "doc_id")
    rules = quality.learn_rules(stats_df, create_df(spark, LABELS_SCHEMA, []))
    assert rules.rules == ()
    assert quality.judge(stats_df, rules).isEmpty()
