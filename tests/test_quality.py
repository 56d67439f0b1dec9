"""Test persisted data quality results and hand-written cases. Corrupt values are synthetic."""

import pytest

from tests.extracts import write_extract
from tests.helpers import assert_same_rows, day, create_raw_df, collect_rows, run_spec
from tillhouse.analytics.queries import approx_order_cardinalities
from tillhouse.plans import bronze, silver
from tillhouse.quality import audits, completeness, deliveries, outliers, queries, rules
from tillhouse.sources.extract import Extract
from tillhouse.sources.feeds import CUSTOMERS, FEEDS, ORDERS
from tillhouse.sources.recording import Recording


def test_quarantine_is_idempotent(spark, warehouse):
    valid_row = ("C1", "K1", "-3", "1/1/2024 9:00", None, day(1), 9)
    invalid_row = (" ", "K1", "1.0", "1/1/2024 9:00", "7", day(1), 9)
    raw_df = create_raw_df(spark, ORDERS, [valid_row, invalid_row, invalid_row])
    for _ in range(2):
        assert rules.quarantine(warehouse, ORDERS, raw_df) == {
            "rows_checked": 3,
            "rows_failed": 2,
        }
    flags_df = warehouse.read(rules.QUARANTINE_TABLES[ORDERS]).select(
        *rules.violation_flags(ORDERS)
    )
    assert_same_rows(flags_df, [(True, False, True, False)] * 2)


@pytest.mark.parametrize(
    "job",
    [queries.quarantine_orders, queries.quality_scorecard, approx_order_cardinalities],
)
def test_incremental_run_overwrites_only_reprocessed_days(
    spark, warehouse, tmp_path, job
):
    def make_order(quantity, day_number):
        return ("1", "K1", quantity, "1/1/2024 9:00", "7", day(day_number), 9)

    def load_orders(*rows):
        bronze.import_history(warehouse, ORDERS, create_raw_df(spark, ORDERS, rows))

    for feed in FEEDS:
        warehouse.prepare(feed.bronze)
    load_orders(make_order("x", 1), make_order("x", 2))
    job(spark, warehouse.root)
    corrected = [make_order("1", 2), make_order("2", 2), make_order("y", 3)]
    load_orders(make_order("not read", 1), make_order("not read", 1), *corrected)

    expected_df = job(
        spark, write_extract(tmp_path, bronze_orders=[make_order("x", 1), *corrected])
    )
    assert_same_rows(job(spark, warehouse.root, since=day(2)), expected_df)


def test_malformed_lines_are_stored_with_file_and_line_ids(
    spark, warehouse, awkward_dir
):
    deliveries.validate(Recording.of(Extract(spark, awkward_dir)), warehouse)
    stored_df = (
        warehouse.read(deliveries.MALFORMED_LINES)
        .select("file_id", "line_id")
        .distinct()
    )
    file_stats = run_spec("validate_landing_files", awkward_dir)
    expected = file_stats.select("file_id, short_lines + long_lines AS lines").filter(
        "lines > 0"
    )
    assert_same_rows(stored_df.groupBy("file_id").count(), expected.fetchall())


def test_detects_overlaps_between_non_adjacent_validity_ranges(spark, tmp_path):
    ranges = {
        "gap": [(1, 2), (5, None)],
        "adjacent": [(1, 2), (3, 3), (4, None)],
        "nested": [(1, 20), (3, 4), (8, 9), (21, None)],
        "repeated": [(1, 2), (1, 2)],
        "malformed": [(None, 9), (5, 4), (1, None)],
    }
    versions = [
        (1, key, "Peru", start_day and day(start_day), end_day and day(end_day), True)
        for key in ranges
        for start_day, end_day in ranges[key]
    ]
    star_schema = audits.StarSchema.at(
        spark, write_extract(tmp_path, archive_dim_customer=versions)
    )
    assert_same_rows(
        audits.validity_ranges(star_schema).drop("dimension"),
        [("nested", 4, 0, 0, 3), ("repeated", 2, 0, 0, 2), ("malformed", 3, 1, 1, 0)],
    )


def test_audit_stores_check_results_and_all_violations(spark, warehouse, awkward_dir):
    audits.audit(audits.StarSchema.at(spark, awkward_dir), warehouse)
    for table in (
        "single_current",
        "validity_ranges",
        "fact_references",
        "duplicate_keys",
    ):
        stored_df = spark.table(f"{warehouse.name}_audit.{table}")
        assert_same_rows(stored_df, run_spec(f"audit_{table}", awkward_dir).fetchall())
    assert spark.table(f"{warehouse.name}_audit.verdicts").count() == 12


def test_only_regular_loads_are_reported_missing(spark):
    trading_days = [n for n in range(1, 23) if day(n).weekday() < 6]
    loads = {(day(n), hour) for n in trading_days for hour in (9, 10)}
    loads = loads - {(day(9), 10)} | {(day(3), 2)}
    raw_df = create_raw_df(spark, ORDERS, [(None,) * 5 + load for load in loads] * 4)
    assert collect_rows(completeness.find_missing_loads(ORDERS, raw_df, day(23))) == [
        (day(9), 10, 4.0)
    ]


def test_reports_past_and_ongoing_long_outages(spark):
    loaded_days = [*range(1, 15), *range(71, 74)]
    raw_df = create_raw_df(
        spark, CUSTOMERS, [("7", "Peru", day(n)) for n in loaded_days]
    )
    expected = [(day(n), 1.0) for n in range(1, 200) if n not in loaded_days]
    assert_same_rows(
        completeness.find_missing_loads(CUSTOMERS, raw_df, day(200)), expected
    )


def test_quantity_outliers_use_per_product_baseline(spark):
    quantities = {
        "MUG": [1, 2, 2, 2, 200, 201, -(2**31), 0, 0],
        "NAIL": [500, 600, 9000],
    }
    quantities["JUG"] = [5] * 20 + [500, 501]
    rows = [
        (str(invoice_no), code, str(quantity), None, None, day(1), 9)
        for code in quantities
        for invoice_no, quantity in enumerate(quantities[code])
    ]
    fact_df = silver.clean_orders(create_raw_df(spark, ORDERS, rows)).selectExpr(
        "*", "1.0 AS revenue"
    )
    outliers_df = outliers.find_quantity_outliers(fact_df).select(
        "stock_code", "quantity", "usual_units"
    )
    assert_same_rows(
        outliers_df, [("MUG", 201, 2), ("MUG", -(2**31), 2), ("JUG", 501, 5)]
    )
