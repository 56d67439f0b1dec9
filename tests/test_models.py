"""Evaluate the models on held-out data and check that their results are reproducible."""

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.extracts import write_extract
from tests.helpers import assert_same_rows, day, create_df, collect_rows, run_spec
from tillhouse.models import demand, notes, queries, segments
from tillhouse.plans import silver
from tillhouse.scratch import materialise
from tillhouse.session import temporary_settings
from tillhouse.sources.extract import Extract
from tillhouse.sources.feeds import ORDERS

REVIEWS_SCHEMA = "description string, is_operational boolean"
CUSTOMER_VALUE_SCHEMA = (
    "customer_id string, recency_days int, invoice_count bigint, spend double"
)
CUT_OFF = date(2024, 2, 21)


def test_note_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    scored_df = queries.classify_operational_descriptions(spark, sample_dir)
    correct_by_label = defaultdict(list)
    for _, label, score, predicted in collect_rows(scored_df):
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        correct_by_label[label].append(predicted == label)
    assert (
        np.mean([np.mean(correct_by_label[True]), np.mean(correct_by_label[False])])
        >= 0.9
    )


def test_own_labels_do_not_leak_into_description_score(spark):
    reviews = [
        ("lost in post", True),
        ("wet box", True),
        ("RED BOX", False),
        ("TEA POT", False),
    ]
    products_df = create_df(spark, "description string", [("lost box",)])
    scores = set()
    for own_reviews in ([], [("lost box", True)] * 3, [(" lost box ", False)]):
        scored_df = notes.classify(
            create_df(spark, REVIEWS_SCHEMA, reviews + own_reviews), products_df
        )
        scores.add(scored_df.where("description = 'lost box'").first().score)
    assert len(scores) == 1


def test_descriptions_are_labelled_by_majority_vote(spark):
    votes = {
        "a": [True, True, False],
        "tie": [True, False],
        "open": [None],
        " ": [True],
    }
    reviews = [
        (description, vote) for description in votes for vote in votes[description]
    ]
    products_df = create_df(spark, "description string", [(" a",), ("A",), (None,)])
    assert_same_rows(
        notes.label_descriptions(
            create_df(spark, REVIEWS_SCHEMA, reviews), products_df
        ),
        [("a", True), ("tie", None), ("open", None), ("A", None)],
    )


@pytest.fixture(scope="module")
def sample_lines(spark, sample_dir):
    return materialise(silver.clean_orders(Extract(spark, sample_dir).bronze(ORDERS)))


def test_forecast_beats_naive_two_week_baseline(sample_lines):
    forecasts_df = demand.forecast(sample_lines, CUT_OFF).drop("stock_code")
    baseline, actual, forecast = np.array(collect_rows(forecasts_df)).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert abs(forecast - actual).sum() < abs(baseline - actual).sum()


@pytest.mark.parametrize("daily_units", [200, 5000])
def test_forecast_tracks_steady_bulk_sales_despite_outliers(
    spark, sample_lines, daily_units
):
    # Add a synthetic product with daily bulk sales and a data entry error just before the cut-off.
    bulk_df = spark.range(-90, 14).select(
        F.lit("BULK").alias("stock_code"),
        F.when(F.col("id") == -3, 999_999).otherwise(daily_units).alias("quantity"),
        F.date_add(F.lit(CUT_OFF), F.col("id").cast("int"))
        .cast("timestamp")
        .alias("invoice_date"),
        F.lit(False).alias("is_cancellation"),
    )
    lines_df = sample_lines.select(*bulk_df.columns).union(bulk_df)
    forecasts = {
        code: units for code, *units in collect_rows(demand.forecast(lines_df, CUT_OFF))
    }
    assert forecasts.pop("BULK")[2] == pytest.approx(14 * daily_units, rel=0.2)
    baseline, actual, forecast = np.array(list(forecasts.values())).T
    assert abs(forecast - actual).sum() < abs(baseline - actual).sum()


def test_forecast_ignores_orders_on_or_after_cut_off(sample_lines):
    train_df = sample_lines.where(F.col("invoice_date") < CUT_OFF)
    forecasts_df = demand.forecast(train_df, CUT_OFF).select(
        "stock_code", "forecast_units"
    )
    assert_same_rows(forecasts_df, demand.forecast(sample_lines, CUT_OFF))


def test_forecast_baseline_and_actual_units_match_spec(spark, awkward_dir):
    forecasts_df = queries.forecast_product_demand(spark, awkward_dir).drop(
        "forecast_units"
    )
    assert_same_rows(
        forecasts_df, run_spec("units_around_cut_off", awkward_dir).fetchall()
    )


def test_segments_have_lower_inertia_than_spend_quintiles_and_are_reproducible(
    spark, sample_dir
):
    rows = sorted(collect_rows(queries.customer_segments(spark, sample_dir)))
    features = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in rows])
    quintiles = features[:, 2].argsort().argsort() * 5 // len(features)

    def sq_distances(assignments):
        centroids = np.array(
            [features[assignments == k].mean(axis=0) for k in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    idx = np.arange(len(features))
    assert set(labels) == set(range(5))
    assert (sq_distances(labels).argmin(axis=1) == labels).mean() >= 0.95
    assert (
        sq_distances(labels)[idx, labels].sum()
        < sq_distances(quintiles)[idx, quintiles].sum()
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sorted(collect_rows(queries.customer_segments(spark, sample_dir))) == rows
        )


def test_equivalent_customers_share_segment_in_small_dataset(spark):
    rows = [("a", 3, 1, -5.0), ("b", 3, 1, 0.0), ("c", 3, 9, 90.0)]
    segmented_df = segments.segment_customers(
        create_df(spark, CUSTOMER_VALUE_SCHEMA, rows)
    )
    segment_by_customer = dict(
        collect_rows(segmented_df.select("customer_id", "segment"))
    )
    assert (
        segment_by_customer["a"] == segment_by_customer["b"] != segment_by_customer["c"]
    )


def test_conflict_resolution_applies_criteria_in_priority_order(spark, tmp_path):
    # Each stock code names the criterion expected to resolve its day 2 conflict to MUG at price 5.
    snapshots = {
        "NOT_A_NOTE": {2: [("MUG", "5"), ("lost", "1"), ("lost", "1")]},
        "HAS_PRICE": {2: [("MUG", "5"), ("MUG", "0"), ("MUG", "n/a")]},
        "CONFIRMED_NEARBY": {
            1: [("MUG", "5")],
            2: [("MUG", "5"), ("MUG", "1"), ("MUG", "1")],
        },
        "RECURRING": {1: [("MUG", "5"), ("MUG", "2")], 2: [("MUG", "5"), ("MUG", "1")]},
        "UNDECIDED": {2: [("MUG", "5"), ("MUG", "6"), ("MUG", "6")]},
    }
    extract_dir = write_extract(
        tmp_path,
        bronze_products=[
            (code, *state, day(day_number))
            for code, states_by_day in snapshots.items()
            for day_number, states in states_by_day.items()
            for state in states
        ],
        bronze_orders=[
            ("1", code, "2", None, None, day(3), 0) for code in [*snapshots, "UNLISTED"]
        ],
        description_reviews=[(1, "MUG", False), (2, "lost", True)],
    )

    proposals_df = queries.resolve_ambiguous_products(spark, extract_dir)
    recovered_df = queries.recoverable_order_lines(spark, extract_dir)

    second_day_df = proposals_df.where(F.col("ingestion_date") == day(2))
    assert_same_rows(
        second_day_df.select("stock_code", "description", "unit_price", "basis"),
        [(code, "MUG", 5.0, code.lower()) for code in snapshots],
    )
    excluded = set(snapshots) - {"CONFIRMED_NEARBY"}
    assert_same_rows(
        recovered_df.select("stock_code", "revenue"),
        [(code, 10.0) for code in excluded],
    )


def test_conflict_resolution_recovers_true_states_from_noisy_data(spark, tmp_path):
    # Build a synthetic catalogue with operational notes and wrong prices on a third of the days.
    rng, rows, ground_truth = random.Random(5), [], {}
    for i in range(60):
        code = f"K{i}"
        description = f"OAK BOWL {i}"
        price = rng.randrange(5, 50)
        for load_date in map(day, range(1, 31)):
            price += rng.random() < 0.05
            rows.append((code, description, str(price), load_date))
            if rng.random() < 1 / 3:
                noise = rng.choice([description, f"lost in bay {rng.randrange(99)}"])
                rows.append(
                    (
                        code,
                        noise,
                        rng.choice(["n/a", f"{rng.randrange(60)}.5"]),
                        load_date,
                    )
                )
                ground_truth[code, load_date] = (description, price)
    reviews = [(i, f"lost in aisle {i}", True) for i in range(5)]
    reviews += [(i, f"ASH TRAY {i}", False) for i in range(5, 10)]
    extract_dir = write_extract(
        tmp_path, bronze_products=rows, description_reviews=reviews
    )

    proposals = collect_rows(queries.resolve_ambiguous_products(spark, extract_dir))

    assert len(proposals) == len(ground_truth)
    assert np.mean([ground_truth[row[:2]] == row[2:4] for row in proposals]) >= 0.97


def test_each_conflict_resolves_to_one_of_its_candidate_states(spark, awkward_dir):
    states = {
        row[:4] for row in run_spec("product_state_conflicts", awkward_dir).fetchall()
    }
    proposals = [
        row[:4]
        for row in collect_rows(queries.resolve_ambiguous_products(spark, awkward_dir))
    ]
    assert set(proposals) <= states
    assert sorted(row[:2] for row in proposals) == sorted(
        {state[:2] for state in states}
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_product_demand,
        queries.customer_segments,
        queries.recoverable_order_lines,
    ],
)
def test_models_accept_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
