"""Tests for the incremental jobs, using hand-written rows. Each job must be idempotent."""

from datetime import datetime

import pytest

from tests.helpers import assert_same_rows, day, create_df, create_raw_df
from tillhouse.plans import stages
from tillhouse.plans.invoice_days import InvoiceDays
from tillhouse.scratch import materialise
from tillhouse.sources.feeds import ORDERS
from tillhouse.sources.tables import FACT_ORDERS


@pytest.fixture
def set_bronze(spark, warehouse):
    return lambda feed, rows: warehouse.mount(
        feed.bronze, create_raw_df(spark, feed, rows)
    )


def order_rows(**hours_by_invoice: list[int]) -> list[tuple]:
    return [
        (
            invoice,
            "MUG",
            "1",
            None if invoice == "undated" else "1/1/2024 9:00",
            "7",
            day(1),
            hour,
        )
        for invoice, hours in hours_by_invoice.items()
        for hour in hours
    ]


def test_clean_orders_preserves_unprocessed_partitions(warehouse, set_bronze):
    def make_rows(day_number: int, *invoices: str) -> list[tuple]:
        return [
            (invoice, "MUG", "1", None, "7", day(day_number), 9) for invoice in invoices
        ]

    def read_silver():
        return warehouse.read(ORDERS.silver).select("invoice_no", "ingestion_date")

    set_bronze(
        ORDERS,
        [
            *make_rows(1, "expired"),
            *make_rows(2, "kept"),
            *make_rows(3, "gone"),
            *make_rows(5, "late"),
        ],
    )
    stages.CLEAN_ORDERS.run(warehouse)
    set_bronze(
        ORDERS,
        [
            *make_rows(2, "unread"),
            *make_rows(4, "expired", "new"),
            *make_rows(5, "late"),
        ],
    )

    counts = stages.CLEAN_ORDERS.run(warehouse, day(3), day(4))
    assert counts == {"rows_read": 2, "duplicates_removed": 1, "rows_written": 1}
    other_rows = [("expired", day(1)), ("new", day(4)), ("late", day(5))]
    assert_same_rows(read_silver(), [("kept", day(2)), *other_rows])
    stages.CLEAN_ORDERS.run(warehouse)
    assert_same_rows(read_silver(), [("unread", day(2)), *other_rows])


def test_non_contiguous_invoice_days_select_only_matching_lines(spark):
    timestamps = [
        None,
        datetime(1500, 3, 1),
        datetime(1969, 12, 31, 23, 59),
        datetime(9999, 12, 31, 23),
    ]
    timestamps += [
        datetime(2024, month, d, 23, 59) for month in range(1, 13) for d in (1, 2, 9)
    ]
    lines = materialise(
        create_df(spark, "invoice_date timestamp", [(ts,) for ts in timestamps])
    )
    for subset in (timestamps[::2], timestamps[1::2], []):
        rows = [(ts,) for ts in subset]
        days = InvoiceDays.of(create_df(spark, "invoice_date timestamp", rows))
        assert_same_rows(days.lines_in(lines), rows)
