"""Test the star schema and its four main reports on hand-written rows."""

import logging
from datetime import date

import pytest

from tests.extracts import write_extract
from tests.helpers import assert_same_rows, day, create_df, create_raw_df, collect_rows
from tillhouse.analytics import customers, prices, revenue
from tillhouse.analytics.queries import top_product_price_drops
from tillhouse.plans import dimensions, facts, silver
from tillhouse.plans.dimensions import CUSTOMER, PRODUCT
from tillhouse.scratch import materialise
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS

CUSTOMER_ROWS = [
    ("mover", "Peru", day(2)),
    ("mover", "Chile", day(4)),
    ("torn", "Peru", day(2)),
    ("torn", "Chile", day(2)),
    (None, "Peru", day(2)),
]
PRODUCT_ROWS = [
    ("MUG", "MUG", "6", day(2)),
    ("MUG", "MUG", "2.5", day(4)),
    ("VASE", "VASE", "1", day(2)),
    ("VASE", "VASE", "2", day(2)),
]
ORDER_ROWS = [
    ("too early", "mug", "1", "1/1/2024 9:00", "mover"),
    ("old price", "mug", "2", "1/3/2024 23:59", "mover"),
    ("C new price", "MUG", "-1", "1/4/2024 0:00", "mover"),
    ("anonymous", "MUG", "4", "1/4/2024 9:00", None),
    ("stranger", "MUG", "5", "1/4/2024 9:00", "nobody"),
    ("undated", "MUG", "6", "soon", "torn"),
    ("ambiguous", "VASE", "7", "2/29/2024 9:00", "mover"),
]


@pytest.fixture(scope="module")
def dim_customer(spark):
    return materialise(CUSTOMER.build(create_raw_df(spark, CUSTOMERS, CUSTOMER_ROWS)))


@pytest.fixture(scope="module")
def dim_product(spark):
    snapshots_df = silver.clean_products(create_raw_df(spark, PRODUCTS, PRODUCT_ROWS))
    return materialise(PRODUCT.build(snapshots_df))


@pytest.fixture(scope="module")
def lines(spark):
    raw_df = create_raw_df(spark, ORDERS, [(*row, day(70), 0) for row in ORDER_ROWS])
    return materialise(silver.clean_orders(raw_df))


@pytest.fixture(scope="module")
def fact(lines, dim_customer, dim_product):
    dim_date = dimensions.calendar(lines)
    return materialise(facts.fact_orders(lines, dim_customer, dim_product, dim_date))


def test_dim_customer_excludes_conflicts_and_adds_unknown_member(dim_customer):
    expected = [
        ("mover", "Peru", day(2), day(3), False),
        ("mover", "Chile", day(4), None, True),
        (None, "Unknown", None, None, True),
    ]
    assert_same_rows(dim_customer.drop("customer_key"), expected)
    assert_same_rows(dim_customer.where("customer_key < 0"), [(-1, *expected[-1])])


def test_dim_product_excludes_conflicts(dim_product):
    assert_same_rows(
        dim_product.select("stock_code", "unit_price"), [("MUG", 6.0), ("MUG", 2.5)]
    )


def test_surrogate_key_depends_only_on_natural_key_and_valid_from(spark, dim_customer):
    cuba_version_df = CUSTOMER.versions(
        create_raw_df(spark, CUSTOMERS, [("mover", "Cuba", day(4))])
    )
    chile_version_df = dim_customer.where("country = 'Chile'")
    assert cuba_version_df.first().customer_key == chile_version_df.first().customer_key
    assert dim_customer.select("customer_key").distinct().count() == 3


def test_dim_date_contains_only_dates_with_order_lines(lines):
    date_rows = sorted(collect_rows(dimensions.calendar(lines)))
    assert [row[0] for row in date_rows] == [20240101, 20240103, 20240104, 20240229]
    assert date_rows[-1] == (
        20240229,
        date(2024, 2, 29),
        29,
        2,
        "February",
        1,
        2024,
        "Thursday",
    )


def test_fact_revenue_uses_current_price_for_matched_products(fact):
    assert_same_rows(
        fact.select("invoice_no", "date_key", "revenue", "unknown_customer"),
        [
            ("too early", 20240101, 2.5, False),
            ("old price", 20240103, 5.0, False),
            ("C new price", 20240104, -2.5, False),
            ("anonymous", 20240104, 10.0, True),
            ("stranger", 20240104, 12.5, True),
            ("undated", None, 15.0, True),
        ],
    )


def test_fact_has_unique_keys_and_references_current_versions(
    fact, dim_customer, dim_product
):
    assert fact.select("order_key").distinct().count() == fact.count()
    for foreign_key, dimension_df in (
        ("customer_key", dim_customer),
        ("product_key", dim_product),
    ):
        assert_same_rows(
            fact.select(foreign_key).distinct(), dimension_df.where("is_current")
        )


def test_point_in_time_fact_uses_versions_valid_on_invoice_date(
    lines, dim_customer, dim_product
):
    fact_df = facts.point_in_time_fact(lines, dim_customer, dim_product)
    assert_same_rows(
        fact_df.select("invoice_no", "revenue", "country"),
        [
            ("old price", 12.0, "Peru"),
            ("C new price", -2.5, "Chile"),
            ("anonymous", 10.0, "Unknown"),
            ("stranger", 12.5, "Unknown"),
        ],
    )


def test_revenue_by_country_is_sorted_descending(fact, dim_customer):
    assert collect_rows(revenue.by_country(fact, dim_customer)) == [
        ("Unknown", 37.5),
        ("Chile", 5.0),
    ]


def test_sales_volume_is_net_of_cancellations(lines, dim_product):
    volumes_df = prices.price_vs_volume(lines, dim_product)
    assert_same_rows(volumes_df.drop("product_key"), [("MUG", 2.5, 17)])


def test_top_countries_breaks_ties_by_name_and_excludes_unknown_member(spark):
    countries = [None, "b", "B", "Z", "Z"]
    snapshot = [
        (str(customer_id), country, day(1))
        for customer_id, country in enumerate(countries)
    ]
    top_countries_df = customers.top_countries(
        CUSTOMER.build(create_raw_df(spark, CUSTOMERS, snapshot)), limit=3
    )
    assert collect_rows(top_countries_df) == [("Z", 2), ("B", 1), ("b", 1)]


def test_price_drops_cover_only_previous_calendar_month(spark):
    price_history = {
        "A": {1: 99.0, 31: 20.0, 32: 18.0, 60: 15.0, 61: 1.0},
        "B": {1: 9.0, 40: 7.0, 41: 8.0},
        "C": {1: 50.0, 40: None, 41: 1.0},
    }
    snapshots = [
        (code, "X", price_history[code][n], day(n))
        for code in price_history
        for n in price_history[code]
    ]
    dimension_df = PRODUCT.build(create_df(spark, PRODUCTS.silver.schema, snapshots))
    price_drops_df = prices.top_price_drops(dimension_df, date(2024, 3, 31), limit=9)
    assert collect_rows(price_drops_df.select("stock_code", "price_drop")) == [
        ("A", 3.0),
        ("A", 2.0),
        ("B", 2.0),
    ]


def test_logs_warning_when_month_has_no_price_drops(spark, tmp_path, caplog):
    extract = write_extract(tmp_path, bronze_products=PRODUCT_ROWS)
    with caplog.at_level(logging.WARNING, "tillhouse"):
        assert top_product_price_drops(spark, extract, date(2024, 6, 1)).isEmpty()
    assert "no price dropped" in caplog.text
