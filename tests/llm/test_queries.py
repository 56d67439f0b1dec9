"""Test the LLM data operators on the sample tables with production settings."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_matches_spec, assert_same_rows
from tests.llm.test_quality import COUNT_COLUMNS, counts
from tests.llm.test_repeats import expected_rows
from tests.llm.test_sharding import assert_contiguous_slots
from tillhouse.llm import queries


def column(folder: str, table_name: str, column_name: str) -> dict:
    """Read a column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in column(sample_dir, "documents", "text").items()
    }


@pytest.mark.parametrize(
    "query", [queries.jaccard_components, queries.benchmark_contamination]
)
def test_query_matches_sql_spec(spark, sample_dir, query):
    assert_matches_spec(query(spark, sample_dir), query.__name__, sample_dir)


def test_suffix_array_dedup(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected_rows(texts, 200)
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, sample_dir), expected)


def test_warc_round_trip(spark, sample_dir):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(column(sample_dir, "pages", "html").items()):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    assert_same_rows(queries.warc_round_trip(spark, sample_dir), expected)


def test_toxicity_scores_on_held_out_documents(spark, sample_dir):
    labels = column(sample_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.8 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.05 * confusion_matrix[0, 0]


def test_quality_verdicts(spark, sample_dir, texts):
    result_df = queries.quality_verdicts(spark, sample_dir)
    expected = [(doc_id, *counts(text)) for doc_id, text in texts.items()]
    assert_same_rows(result_df.select("doc_id", *COUNT_COLUMNS), expected)
    labels = column(sample_dir, "labels", "quality")
    base_passed_rows = result_df.where("NOT base_failed").collect()
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in base_passed_rows
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_balanced_shards(spark, sample_dir, texts):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert_contiguous_slots([(row.shard, row.slot) for row in rows])
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_source_mix(spark, sample_dir, texts):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        assert row.size == len(re.findall(r"[^ \t-\r]+", texts[row.doc_id]))
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source].append(row)

    source_groups = [
        rows_by_source[name]
        for name in sorted(rows_by_source, key=lambda name: (name is None, name))
    ]
    weights = [(3, 1, 2)[position % 3] for position in range(len(source_groups))]
    words_per_weight = max(
        rows[0].target / weight for rows, weight in zip(source_groups, weights)
    )
    for rows, weight in zip(source_groups, weights):
        sizes = [row.size for row in rows]
        assert rows[0].target == pytest.approx(
            min(words_per_weight * weight, 2 * sum(sizes))
        )
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(sizes) / 2
    total_words = sum(rows[0].source_size for rows in source_groups)
    assert sum(rows[0].target for rows in source_groups) == pytest.approx(
        1.5 * total_words
    )
