"""Tests for the silver cleaning rules, using hand-written rows."""

from datetime import datetime

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, day, create_raw_df
from tillhouse.plans import silver, stages
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS

NOON = datetime(2024, 1, 1, 12, 0)


def test_clean_customers_only_trims_whitespace(spark):
    raw_rows = [(" 7 ", " peru ", day(1)), ("7", "peru", day(1)), (None, "  ", day(1))]
    expected = [("7", "peru", day(1)), ("7", "peru", day(1)), (None, "", day(1))]
    assert_same_rows(
        silver.clean_customers(create_raw_df(spark, CUSTOMERS, raw_rows)), expected
    )


def test_clean_products_drops_blanks_and_operational_notes_but_keeps_invalid_prices(
    spark,
):
    retained_rows = [
        (" k1 ", " Mug ", "2.50", day(1)),
        ("K2", "damaged box", "n/a", day(1)),
    ]
    dropped_rows = [("K3", text, "1", day(1)) for text in (None, "  ", "Wet Damaged")]
    assert_same_rows(
        silver.clean_products(
            create_raw_df(spark, PRODUCTS, retained_rows + dropped_rows)
        ),
        [("K1", "Mug", 2.5, day(1)), ("K2", "damaged box", None, day(1))],
    )


def test_clean_products_accepts_custom_operational_terms(spark):
    df = create_raw_df(
        spark, PRODUCTS, [("K1", "Lost", "1", day(1)), ("K2", "found", "1", day(1))]
    )
    assert_same_rows(
        silver.clean_products(df, ["lost"]), [("K2", "found", 1.0, day(1))]
    )


def test_clean_orders_deduplicates_normalised_lines_keeping_earliest_load(spark):
    raw_rows = [
        ("1", "K1", "3", "1/1/2024 12:00", "7", day(3), 2),
        (" 1", " k1 ", "+3", "01/01/2024 12:00", "7 ", day(2), 11),
        ("1", "K1", "3", "1/1/2024 12:00", "7", day(2), 12),
    ]
    lines = silver.clean_orders(create_raw_df(spark, ORDERS, raw_rows))
    assert_same_rows(lines, [("1", "K1", 3, NOON, "7", day(2), 11, False)])


def test_clean_orders_keeps_cancellations_repeated_products_and_unparseable_rows(spark):
    raw_rows = [
        ("C1", "K1", "-5", "1/1/2024 12:00", "7", day(1), 0),
        ("C1", "K1", "-6", "1/1/2024 12:00", "7", day(1), 0),
        (None, None, "two", "soon", None, day(1), 0),
        (None, None, "1.0", None, None, day(1), 0),
    ]
    expected = [
        ("C1", "K1", -5, NOON, "7", day(1), 0, True),
        ("C1", "K1", -6, NOON, "7", day(1), 0, True),
        (None, None, None, None, None, day(1), 0, None),
    ]
    assert_same_rows(
        silver.clean_orders(create_raw_df(spark, ORDERS, raw_rows)), expected
    )


def test_clean_orders_accepts_custom_timestamp_parser(spark):
    df = create_raw_df(
        spark, ORDERS, [("1", "K1", "3", "01.01.2024 12:00", "7", day(1), 0)]
    )
    lines = silver.clean_orders(
        df, lambda text: F.try_to_timestamp(text, F.lit("d.M.yyyy H:mm"))
    )
    assert_same_rows(lines.select("invoice_date"), [(NOON,)])


def test_backfill_moves_line_to_earlier_partition_without_duplicating_it(
    spark, warehouse
):
    line = ("1", "K1", "3", "1/1/2024 12:00", "7")
    warehouse.mount(ORDERS.bronze, create_raw_df(spark, ORDERS, [(*line, day(2), 9)]))
    stages.CLEAN_ORDERS.run(warehouse)
    backfilled_rows = [(*line, day(2), 9), (*line, day(1), 9)]
    warehouse.mount(ORDERS.bronze, create_raw_df(spark, ORDERS, backfilled_rows))

    counts = stages.CLEAN_ORDERS.run(warehouse)

    assert counts == {"rows_read": 2, "duplicates_removed": 1, "rows_written": 1}
    assert_same_rows(
        warehouse.read(ORDERS.silver).select(*ORDERS.stamps), [(day(1), 9)]
    )
