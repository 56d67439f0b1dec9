"""Test each profile on a small dataset against hand-written results. Dirty values are synthetic."""

from datetime import datetime

import pytest

from tests.extracts import write_landing_file, write_extract
from tests.helpers import assert_same_rows, day
from tillhouse.profiling import queries
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS

ONE, TWO = day(1), day(2)
NINE_AM = datetime(2024, 1, 1, 9)

CUSTOMER_ROWS = [
    ("7", "Peru", ONE),
    ("7", "peru", ONE),
    ("8", " ", ONE),
    (None, None, ONE),
    (None, None, ONE),
    ("7", "Peru", TWO),
]
MUG_ROWS = [("A", "MUG", "2.5", ONE), ("A", "MUG", "2.50", ONE), ("A", "Mug", "4", ONE)]
JUG_ROWS = [("b", "damaged ", "0", ONE), ("b", None, "1", ONE)]
PRODUCT_ROWS = [*MUG_ROWS, *JUG_ROWS, ("C", "123", "n/a", ONE), ("A", "MUG", None, TWO)]
ORDER_ROWS = [
    ("1", "A", "2", "1/1/2024 9:00", "7", ONE, 9),
    ("1", "A", "2", "1/1/2024 9:00", "7", ONE, 9),
    ("1", "A", "+2", "01/01/2024 09:00", " 7", TWO, 9),
    ("C2", "B", "-1", "1/3/2024 9:00", "9", TWO, 9),
    ("c3", "Z", "-5", "soon", None, TWO, 10),
    ("4", None, "1.0", None, "", TWO, 10),
]

EXPECTED = {
    queries.profile_sources: [
        ("customers", "customer_id", 6, 2, 2, 1),
        ("customers", "country", 6, 2, 3, 1),
        ("products", "stock_code", 7, 3, 0, 0),
        ("products", "description", 7, 3, 1, 0),
        ("products", "unit_price", 7, 3, 1, 0),
        ("orders", "invoice_no", 6, 5, 0, 1),
        ("orders", "stock_code", 6, 5, 1, 1),
        ("orders", "quantity", 6, 5, 0, 1),
        ("orders", "invoice_date", 6, 5, 1, 1),
        ("orders", "customer_id", 6, 5, 2, 1),
    ],
    queries.key_uniqueness: [
        ("customers", ONE, 5, 3, 2, False),
        ("customers", TWO, 1, 1, 0, True),
        ("products", ONE, 6, 3, 0, False),
        ("products", TWO, 1, 1, 0, True),
        ("orders", ONE, 2, 1, 0, False),
        ("orders", TWO, 4, 4, 0, True),
    ],
    queries.numeric_quality: [
        ("unit_price", 7, 0.0, 4.0, 1, 1, 1),
        ("quantity", 6, -5.0, 2.0, 2, 0, 1),
    ],
    queries.repeated_stock_codes: [(ONE, "A", 3, 2, 2), (ONE, "b", 2, 1, 2)],
    queries.repeated_customer_ids: [(ONE, "7", 2, 2), (ONE, None, 2, 0)],
    queries.country_frequency: [
        (ONE, None, 2, 1),
        (ONE, " ", 1, 2),
        (ONE, "Peru", 1, 3),
        (ONE, "peru", 1, 4),
        (TWO, "Peru", 1, 1),
    ],
    queries.orphan_customer_ids: [
        (" 7", 1, True),
        *((key, 1, False) for key in ("9", None, "")),
    ],
    queries.orphan_stock_codes: [
        ("B", "B", 1, False),
        ("Z", "Z", 1, True),
        (None, None, 1, True),
    ],
    queries.order_cardinalities: [(6, 4, 3, 4)],
    queries.cancellation_profile: [(1, 2, 1, 0)],
    queries.stock_adjustments_by_code: [("Z", 1, -5)],
    queries.invoice_grain_check: [("1", "A", 3, 2, True)],
    queries.duplicate_order_lines: [("1", "A", 2, NINE_AM, "7", 3, 2, 2, ONE, TWO)],
    queries.invoice_date_coverage: [
        (ONE, 2, 0, NINE_AM, NINE_AM, 0, 0, 0),
        (TWO, 4, 2, NINE_AM, datetime(2024, 1, 3, 9), 1, 1, 1),
    ],
    queries.description_case_profile: [(ONE, 3, 2, 1, 1, 1), (TWO, 1, 0, 0, 0, 0)],
    queries.non_uppercase_descriptions: [("Mug", 1, 1), ("damaged ", 1, 1)],
    queries.codes_without_uppercase_description: JUG_ROWS,
    queries.operational_term_matches: [("damaged ", "damaged", 1)],
    queries.price_ambiguity_histogram: [
        (ONE, "raw", 0, 1),
        (ONE, "raw", 2, 2),
        *((ONE, "described", price_count, 1) for price_count in (0, 1, 2)),
        *((ONE, "usable", price_count, 1) for price_count in (0, 2)),
        *((TWO, stage, 0, 1) for stage in ("raw", "described", "usable")),
    ],
    queries.price_spread: [(ONE, "A", 2, 2.5, 4.0, 1.5), (ONE, "b", 2, 0.0, 1.0, 1.0)],
    queries.two_price_product_rows: [
        *(("raw", *row) for row in MUG_ROWS + JUG_ROWS),
        *(("described", *row) for row in MUG_ROWS),
    ],
    queries.price_strategies: [(ONE, "A", 2.5, 4.0, 3.0, 2)],
    queries.ambiguity_impact: [
        ("products", ONE, 1, 3, 6, 50.0),
        ("products", TWO, 0, 0, 6, 0.0),
        ("customers", ONE, 1, 2, 6, 100 / 3),
        ("customers", TWO, 0, 0, 6, 0.0),
    ],
}


@pytest.fixture(scope="module")
def extract(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("profiled"),
        bronze_customers=CUSTOMER_ROWS,
        bronze_products=PRODUCT_ROWS,
        bronze_orders=ORDER_ROWS,
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_profile_returns_expected_rows(spark, extract, query):
    assert_same_rows(query(spark, extract), EXPECTED[query])


def test_landing_files_are_profiled_in_place_using_their_own_headers(spark, tmp_path):
    lines = ['1,"a,b"', '1,"a,b",dropped', " \t", "two", "Quantity, Note", "  ,x"]
    write_landing_file(tmp_path, ORDERS, 1, lines, ONE, header="Quantity, Note")
    write_landing_file(tmp_path, PRODUCTS, 2, [], ONE, header="UnitPrice")
    write_landing_file(tmp_path, CUSTOMERS, 3, ["7,Peru"], ONE, header=" ")
    assert_same_rows(
        queries.profile_landing_files(spark, str(tmp_path)),
        [
            (1, "orders", 1, "Quantity", 5, 2, 1, 2, 1),
            (1, "orders", 2, " Note", 5, 2, 1, None, 1),
            (2, "products", 1, "UnitPrice", 0, 1, 0, 0, 0),
        ],
    )
