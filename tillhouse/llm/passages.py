"""Deduplicate paragraphs, lines or sentences by digest, keeping the first occurrence.

See ``units`` for how text is split and normalised. Only digests are grouped, so a unit that
appears in a third of all documents costs no more than any other.

Reads only ``doc_id``, ``text`` and the columns referenced by ``rank``. Document IDs are handled as
in ``corpus.deduplicate_by_id``. Empty input produces an empty result.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import units
from tillhouse.llm.corpus import select_document_texts, deduplicate_by_id
from tillhouse.llm.groups import filter_shared_keys
from tillhouse.llm.steps import materialize_for_join, store, stored_result
from tillhouse.llm.tasks import map_rows
from tillhouse.llm.units import ExcerptConfig, Unit
from tillhouse.operators.joins import SAMPLE_FRACTION, skew_join


@stored_result
def repeated_units(
    docs: DataFrame,
    unit: Unit = "line",
    rank: Column | None = None,
    excerpts: ExcerptConfig | None = None,
) -> DataFrame:
    """Return all occurrences of each unit except the first by ``rank``, doc_id and position.

    ``rank`` is a numeric value per document, such as source priority; nulls rank last. Returns
    ``doc_id``, ``first_word`` (the unit's word offset), ``start`` and ``end`` (character offsets,
    including the trailing separator), ``words`` (word count), and the ``first_doc_id`` and
    ``first_start`` of the first occurrence. ``excerpts`` are reported like units and may overlap them.
    """
    rank = F.ifnull(
        (F.lit(0) if rank is None else rank).cast("double"), F.lit(float("inf"))
    )
    columns = (
        F.col("doc_id").cast("long"),
        rank.alias("rank"),
        F.col("text").cast("string"),
    )
    ranked_docs = deduplicate_by_id(docs.select(*columns))

    def split_document(doc_id: int, rank: float, text: str | None) -> Iterator[tuple]:
        yield doc_id, rank, units.split_into_units(text or "", unit, excerpts)

    def explode_units(df: DataFrame) -> DataFrame:
        unit_arrays = map_rows(
            df, split_document, f"doc_id long, rank double, units {units.SCHEMA}"
        )
        return unit_arrays.select("doc_id", "rank", F.inline("units"))

    sample = explode_units(ranked_docs.sample(SAMPLE_FRACTION, seed=0))
    shared_units = filter_shared_keys(
        explode_units(ranked_docs), "digest", sample, ["doc_id", "start"]
    )
    shared_units = store(shared_units.drop("salt", "crowd"))

    sort_key = F.struct("rank", "doc_id", "start")
    first_seen = shared_units.groupBy("digest").agg(F.min(sort_key).alias("first"))
    is_duplicate = sort_key != F.col("first")
    duplicates = skew_join(
        shared_units,
        first_seen,
        ["digest"],
        where=is_duplicate,
        spread_by=["doc_id", "start"],
    )
    first_seen_columns = {
        f"first_{name}": F.col("first")[name] for name in ("doc_id", "start")
    }
    return duplicates.withColumns(first_seen_columns).drop("rank", "digest", "first")


def remove_repeated_units(
    docs: DataFrame,
    unit: Unit = "line",
    rank: Column | None = None,
    min_words: int = 1,
    sure_words: int | None = None,
    count_left: bool = False,
) -> DataFrame:
    """Remove the duplicates found by ``repeated_units`` from each document.

    Consecutive duplicate units and the blank lines between them form a passage, which is removed if
    it has at least ``min_words`` words. Copied text that starts or ends mid-unit may contain too few
    complete units to reach that threshold. If it has at least ``sure_words`` words, it is still
    detected through its excerpts, and at least ``min_words`` words are removed.

    Returns ``doc_id``, the remaining ``text``, ``n_removed`` (character count), and the removed
    ``spans`` with ``start`` and ``end`` offsets into the original text. Null text stays null. With
    ``count_left``, ``n_repeats_left`` counts duplicate units in passages too short to remove.
    """
    excerpts = None if sure_words is None else ExcerptConfig(min_words, sure_words)
    doc_window = Window.partitionBy("doc_id").orderBy("first_word")
    max_end = F.max(F.col("first_word") + F.col("words"))
    prev_max_end = max_end.over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    should_remove = F.col("words") >= min_words
    spans = (
        repeated_units(docs, unit, rank, excerpts)
        .withColumn("follows_gap", F.col("first_word") > prev_max_end)
        .withColumn("passage", F.count_if("follows_gap").over(doc_window))
        .groupBy("doc_id", "passage")
        .agg(
            F.array(F.min("start"), F.max("end")).alias("span"),
            (max_end - F.min("first_word")).alias("words"),
            F.count("*").alias("units"),
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.when(should_remove, F.col("span")))).alias(
                "spans"
            ),
            F.sum(F.when(~should_remove, F.col("units"))).alias("n_repeats_left"),
        )
    )
    result = map_rows(
        select_document_texts(docs).join(materialize_for_join(spans), "doc_id", "left"),
        _remove_spans,
        "doc_id long, text string, n_removed long, spans array<struct<start: long, end: long>>, "
        "n_repeats_left long",
    )
    return result if count_left else result.drop("n_repeats_left")


def _remove_spans(
    doc_id: int,
    text: str | None,
    spans: list[list[int]] | None,
    repeats_left: int | None,
) -> Iterator[tuple]:
    if not spans:
        yield doc_id, text, 0, [], repeats_left or 0
        return
    starts, ends = zip(*spans)
    remaining = "".join(
        text[end:start] for end, start in zip([0, *ends], [*starts, None])
    )
    yield doc_id, remaining, len(text) - len(remaining), list(
        zip(starts, ends)
    ), repeats_left or 0
