"""Test reports and exclusions on a small dataset against hand-written results.

Broadcast joins are disabled so that the queries use the same join strategies as on large tables.
"""

from datetime import date, datetime

import pytest

from tests.extracts import write_extract
from tests.helpers import assert_same_rows, day
from tillhouse.analytics import queries as analytics
from tillhouse.quality import queries as quality

ONE, TWO, THREE = day(1), day(2), day(3)

# Customer 7 changes country and reverts; customer 8 has only conflicting records. MUG doubles in
# price, JUG has only conflicting records, and BOX's only description is an operational note.
CUSTOMER_ROWS = [
    ("7", "Peru", ONE),
    ("7", "Chile", TWO),
    ("7", "Peru", THREE),
    ("8", "Peru", ONE),
    ("8", None, ONE),
]
PRODUCT_ROWS = [
    ("MUG", "MUG", "1", ONE),
    ("mug", "MUG", "2", TWO),
    ("MUG", "MUG", "2.0", THREE),
    ("JUG", "JUG", "3", ONE),
    ("JUG", "JUG", "3", ONE),
    ("JUG", "JUG", "6", ONE),
    ("BOX", "damaged", "1", ONE),
]
ORDER_ROWS = [
    ("1", "MUG", "5", "1/1/2024 9:00", "7"),
    ("1", "mug", "5", "1/1/2024 9:00", "7"),
    ("1", "JUG", "2", "1/1/2024 9:05", "7"),
    ("2", "MUG", "1", "3/5/2024 9:00", "7"),
    ("C3", "MUG", "-2", "1/2/2024 9:00", "7"),
    ("4", "MUG", "3", None, "8"),
    ("4", "MUG", "many", None, "9"),
    ("", "MUG", "4", None, None),
    (None, "BOX", "1", None, None),
    (None, "CUP", "1", None, None),
    (None, None, "1", None, None),
]
FIRST_SALE = datetime(2024, 1, 1, 9)
CANCELLED = datetime(2024, 1, 2, 9)

EXPECTED = {
    quality.excluded_order_lines: [
        ("1", "JUG", 2, datetime(2024, 1, 1, 9, 5), "7", "conflicting"),
        (None, "BOX", 1, None, None, "unusable_description"),
        (None, "CUP", 1, None, None, "unlisted"),
        (None, None, 1, None, None, "no_code"),
    ],
    quality.unknown_customer_causes: [
        ("conflicting", 1, 1, 6.0),
        ("unlisted", 1, 1, None),
        ("missing", 1, 0, 8.0),
    ],
    quality.layer_reconciliation: [
        ("customers", ONE, 3, 0, 3, 2, 0, 1),
        ("customers", TWO, 1, 0, 1, 0, 0, 1),
        ("customers", THREE, 1, 0, 1, 0, 0, 1),
        ("products", ONE, 5, 1, 4, 3, 0, 1),
        ("products", TWO, 1, 0, 1, 0, 0, 1),
        ("products", THREE, 1, 0, 1, 0, 1, 0),
        ("orders", THREE, 11, 1, 10, 4, 0, 6),
    ],
    analytics.customer_value: [("7", "Peru", ONE, 1, 2, 12.0)],
    analytics.cohort_retention: [
        (date(2024, 1, 1), months, 1, 1, 1.0) for months in (0, 2)
    ],
    analytics.invoice_totals: [
        ("1", FIRST_SALE, 2, 1, 0, 10.0, False),
        ("2", datetime(2024, 3, 5, 9), 1, 0, 0, 2.0, True),
        ("C3", CANCELLED, 1, 0, 0, -4.0, True),
        ("4", None, 2, 0, 1, 6.0, False),
    ],
    analytics.match_cancellations: [
        ("C3", "MUG", -2, CANCELLED, "7", "1", FIRST_SALE, 5)
    ],
    analytics.revenue_restatement: [("MUG", 6, 3, 1, 8.0, 3.0, 5.0)],
    analytics.price_strategy_revenue: [("JUG", 1, 2, ONE, 6.0, 8.0, 12.0)],
    analytics.customer_country_moves: [
        ("Peru", "Chile", 1, 1, 1),
        ("Chile", "Peru", 1, 1, 0),
    ],
    analytics.customers_by_country_as_of: [
        (ONE, "Peru", 1),
        (TWO, "Chile", 1),
        (THREE, "Peru", 1),
    ],
    analytics.revenue_calendar_rollup: [
        ("month", 2024, 1, 1, 2, 2, 3, 6.0, -4.0),
        ("month", 2024, 1, 3, 1, 1, 1, 2.0, 0.0),
        ("quarter", 2024, 1, None, 3, 3, 4, 8.0, -4.0),
        ("year", 2024, None, None, 3, 3, 4, 8.0, -4.0),
        ("undated", None, None, None, 3, 2, 7, 14.0, 0.0),
        ("total", None, None, None, 6, 5, 11, 22.0, -4.0),
    ],
}


@pytest.fixture(scope="module")
def extract(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("reported"),
        bronze_customers=CUSTOMER_ROWS,
        bronze_products=PRODUCT_ROWS,
        bronze_orders=[(*row, THREE, 9) for row in ORDER_ROWS],
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_returns_expected_rows(spark, no_broadcasts, extract, query):
    assert_same_rows(query(spark, extract), EXPECTED[query])
