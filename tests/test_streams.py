"""Streams neither lose nor duplicate rows when an interrupted batch is retried."""

from dataclasses import replace

import pytest
from tests.helpers import day, create_df
from tillhouse.plans import bronze
from tillhouse.streaming.backlog import split_into_chunks

# The hour 9 load spans both batches. The second batch has a duplicate and a very late line.
FIRST_BATCH = [
    ("1", "MUG", "1", "1/1/2024 9:00", "7", day(1), 9),
    ("2", "MUG", "2", "1/1/2034 9:00", None, day(1), 9),
    ("3", "MUG", "3", "soon", "7", day(1), 9),
]
SECOND_BATCH = [
    ("4", "MUG", "4", "1/1/2024 9:30", "7", day(1), 9),
    ("1", "mug", "+1", "01/01/2024 09:00", "7", day(50), 8),
    ("3", "MUG", "3", "later", "7", day(50), 8),
    ("5", "UNLISTED", "5", "6/1/2020 9:00", "7", day(50), 8),
]


def test_splits_backlog_into_ordered_chunks_of_whole_days(spark):
    days = [day(number) for number in (5, 1, 2, 3, 3, 3, 3, 1, 4)]
    batch = create_df(spark, "ingestion_date date", [(date,) for date in (*days, None)])
    chunks = split_into_chunks(
        batch, batch.groupBy("ingestion_date").count(), max_rows=3
    )
    actual = [
        sorted(date.day if date else 0 for (date,) in chunk.collect())
        for chunk in chunks
    ]
    assert actual == [[0, 1, 1, 2], [3, 3, 3, 3], [4, 5]]
