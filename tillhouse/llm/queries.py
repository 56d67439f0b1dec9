"""Run the corpus operators with production settings on the tables in a folder.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``pages``, each as ``<name>.parquet``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.counting import log
from tillhouse.llm import (
    decontamination,
    fuzzy_lines,
    jaccard,
    mixing,
    passages,
    postings,
    quality,
    repeats,
    sharding,
    text_statistics,
    toxicity,
    warc,
)
from tillhouse.llm.corpus import select_document_texts, encode_utf8
from tillhouse.llm.shingles import Similarity
from tillhouse.llm.steps import store
from tillhouse.scratch import scratch_folder
from tillhouse.sources.extract import Extract

NUM_SHARDS = 16

_SOURCE_WEIGHTS = [3, 1, 2]
# Placeholder, because the pages table has no fetch timestamp.
_UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard.components(
        _read_documents(spark, folder), Similarity(width=3, threshold=0.9)
    )


def fuzzy_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return fuzzy_lines.deduplicate_lines(_read_documents(spark, folder))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = f"{scratch_folder(spark)}/archives"
    warc.write_archives(
        Extract(spark, folder).table("pages"), archive_dir, _UNKNOWN_TIME
    )
    return warc.read_archives(spark, archive_dir).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and locate the toxic sentences."""
    scores = train_toxicity_model(spark, folder).score(_read_documents(spark, folder))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    held_out = _is_held_out().alias("held_out")
    return scores.select(
        "doc_id", held_out, "score", predicted.alias("predicted"), "offending"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards balanced by row count, co-locating identical texts."""
    docs = select_document_texts(_read_documents(spark, folder))
    assignments = sharding.place(
        docs, sharding.equal_text_links(docs), NUM_SHARDS, balance="rows"
    )
    checksums = docs.select("doc_id", F.crc32(encode_utf8("text")).alias("text_crc32"))
    return assignments.join(checksums, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and summarise each text's removed and retained bytes."""
    return repeats.remove_repeats(_read_documents(spark, folder), length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of copies of each document in the training mix."""
    return plan_training_mix(_read_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute text statistics for every document and apply the base and learned quality rules."""
    statistics = store(
        text_statistics.compute_statistics(_read_documents(spark, folder), "doc_id")
    )
    rules = quality.learn_rules(statistics, Extract(spark, folder).table("labels"))
    log.info("Learned quality rules:\n%s", rules.sql())
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.judge(statistics, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of at least 30 words and report the removed spans.

    Duplicates longer than 50 words are detected even if they contain no complete sentence. Duplicate
    sentences in passages under 30 words are retained and counted in ``n_repeats_left``.
    """
    docs = _read_documents(spark, folder)
    return passages.remove_repeated_units(
        docs, "sentence", min_words=30, sure_words=51, count_left=True
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    index = store(postings.build_index(_read_documents(spark, folder)))
    report = decontamination.measure_contamination(
        index, Extract(spark, folder).table("benchmark"), 10
    )
    item_ids_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on 75% of the labels, holding out the rest for evaluation."""
    train_labels = Extract(spark, folder).table("labels").where(~_is_held_out())
    return toxicity.train(_read_documents(spark, folder), train_labels)


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus word count, capped at two epochs. Source weights cycle 3, 1, 2."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(_SOURCE_WEIGHTS)[source_index % len(_SOURCE_WEIGHTS)]
    weights = docs.select("source").distinct().withColumn("weight", weight)
    return mixing.plan_mix(docs, weights, volume=1.5, max_epochs=2)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Extract(spark, folder).table("documents")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
