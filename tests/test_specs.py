"""Compare every job that can be expressed in SQL against its SQL specification."""

import pytest

from tests.helpers import assert_matches_spec
from tillhouse.registry import all_queries
from tillhouse.session import temporary_settings
from tillhouse.specs import spec_names

QUERIES = all_queries()

# Most specs share their query's name. The ones listed here are named after their output.
SPECS = {name: name for name in QUERIES if name in spec_names()} | {
    "build_dim_customer": "dim_customer",
    "build_dim_product": "dim_product",
    "build_dim_date": "dim_date",
    "build_fact_orders": "fact_orders",
    "build_warehouse": "control_totals",
    "update_warehouse": "control_totals",
    "clean_date_range": "silver_partitions",
    "resume_warehouse_build": "lines_by_country_and_day",
}


def _mark_thorough_except(*always_run: str) -> list:
    return [
        name if name in always_run else pytest.param(name, marks=pytest.mark.thorough)
        for name in SPECS
    ]


@pytest.mark.parametrize("name", SPECS)
def test_matches_spec_on_edge_cases(spark, awkward_dir, name):
    assert_matches_spec(QUERIES[name](spark, awkward_dir), SPECS[name], awkward_dir)


@pytest.mark.parametrize(
    "name", _mark_thorough_except("build_warehouse", "revenue_by_country")
)
def test_matches_spec_on_sample_tables(spark, sample_dir, name):
    assert_matches_spec(QUERIES[name](spark, sample_dir), SPECS[name], sample_dir)


@pytest.mark.parametrize(
    "name", _mark_thorough_except("build_warehouse", "audit_star_schema")
)
def test_matches_spec_on_empty_tables(spark, empty_dir, name):
    assert_matches_spec(QUERIES[name](spark, empty_dir), SPECS[name], empty_dir)


@pytest.mark.parametrize(
    "name", _mark_thorough_except("build_fact_orders", "revenue_restatement")
)
def test_matches_spec_without_broadcasts_outside_utc(
    spark, no_broadcasts, awkward_dir, name
):
    overrides = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    }
    with temporary_settings(spark, overrides):
        assert_matches_spec(QUERIES[name](spark, awkward_dir), SPECS[name], awkward_dir)
