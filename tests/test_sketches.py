"""Sketch estimates match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.helpers import collect_rows, run_spec
from tillhouse.analytics import queries, sketches


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def close_to(exact: int):
    return pytest.approx(exact, rel=0.05, abs=3)


def test_daily_monthly_and_total_cardinalities_are_within_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3:] for row in run_spec("exact_cardinalities", data_dir).fetchall()
    }
    estimates = collect_rows(queries.approx_order_cardinalities(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(list(exact))
    for row in estimates:
        assert list(row[3:]) == list(map(close_to, exact[row[:3]]))


def test_buyers_per_product_are_within_tolerance(spark, data_dir):
    exact = run_spec("exact_buyers", data_dir).fetchall()
    estimates = dict(collect_rows(queries.approx_buyers_per_product(spark, data_dir)))
    assert estimates == {code: close_to(buyers) for code, buyers in exact}


def test_revenue_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    revenues = defaultdict(list)
    lines = (
        run_spec("located_lines", data_dir)
        .filter("revenue IS NOT NULL")
        .order("revenue")
    )
    for country, revenue in lines.select("country, revenue").fetchall():
        revenues[country].append(revenue)

    estimates = collect_rows(queries.approx_revenue_quantiles(spark, data_dir))

    assert len(estimates) == len(revenues)
    for country, count, *quantiles in estimates:
        values = revenues[country]
        tolerance = 0.002 * count + 1
        assert count == len(values)
        for q, value in zip((0.01, 0.5, 0.9, 0.99), quantiles, strict=True):
            lo_rank = bisect_left(values, value) + 1
            hi_rank = bisect_right(values, value)
            assert (
                lo_rank <= hi_rank
                and lo_rank - tolerance <= q * count <= hi_rank + tolerance
            )


def test_frequent_keys_include_all_heavy_hitters_and_exclude_rare_keys(spark, data_dir):
    rows = (
        run_spec("typed_orders", data_dir).select("customer_id, stock_code").fetchall()
    )
    keys = (
        key
        for row in rows
        for key in zip(("customer_id", "stock_code"), row, strict=True)
    )
    exact = Counter(key for key in keys if key[1] is not None)

    estimates = {
        row[:2]: row[2]
        for row in collect_rows(queries.approx_frequent_keys(spark, data_dir))
    }

    assert {key for key, count in exact.items() if count >= 0.01 * len(rows)} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact[key] >= 0.005 * len(rows)
        assert abs(estimate - exact[key]) <= 0.002 * len(rows) + 1


def test_finds_frequent_key_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 100 = 0, 'regular', string(id)) AS customer_id",
        "string(NULL) AS stock_code",
    )
    expected = [("customer_id", "regular", pytest.approx(3000, abs=601))]
    assert collect_rows(sketches.find_frequent_keys(df)) == expected
