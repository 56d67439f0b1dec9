"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import postings
from tillhouse.llm.corpus import deduplicate_by_id
from tillhouse.llm.steps import materialize_for_join, store, stored_result


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's overlap with a benchmark of (``item_id``, ``text``) rows.

    A word is a *hit* if it is part of a match for ``window`` consecutive words of an item, or for
    an entire shorter item; see ``postings.search``. Returns ``doc_id``, ``n_words``, ``n_hit`` and
    ``items``, the sorted IDs of matching items. Items with a null ID produce hits but are not
    listed. An empty benchmark produces no hits, and an empty index produces an empty result.
    """
    hits = (
        postings.search(index, benchmark, window, slop)
        .groupBy("doc_id")
        .agg(
            _count_covered_positions(
                F.sort_array(F.collect_set(F.struct("start", "end")))
            ).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
    )
    return (
        postings.document_lengths(index)
        .join(hits, "doc_id", "left")
        .withColumns(
            {"n_hit": F.zeroifnull("n_hit"), "items": F.ifnull("items", F.array())}
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Apply ``deduplicate_by_id`` and drop documents with benchmark hits, keeping all columns."""
    docs = deduplicate_by_id(docs)
    contaminated_ids = materialize_for_join(
        _find_contaminated_ids(docs, benchmark, window, slop)
    )
    return docs.join(contaminated_ids, "doc_id", "left_anti").select(docs["*"])


@stored_result
def _find_contaminated_ids(
    docs: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    index = store(postings.build_index(docs))
    return postings.search(index, benchmark, window, slop).select("doc_id").distinct()


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans must be sorted by start."""

    def make_state(count: Column, max_end: Column) -> Column:
        return F.struct(count.alias("count"), max_end.alias("reach"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["count"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(spans, make_state(zero, zero), merge_span)["count"]
