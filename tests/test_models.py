"""Model tests covering holdout accuracy, data leakage and degenerate inputs."""

import math
from collections import defaultdict
from dataclasses import replace
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, expr, lit, when

from rentloom.plans.history import History
from rentloom.plans.market.indices import repeat_rent_index
from rentloom.plans.mart.sql import CURRENT_PROPERTIES, PROPERTY_FACT
from rentloom.plans.models import areas, delisting, forecast, rent, submarkets
from tests.builders import day, property_row
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_rows

FIRST_PRICES_SQL = """
SELECT prop_id, min(price_date) AS first_date, arg_min(price, price_date) AS first_price, address
FROM stored_prices JOIN stored_properties USING (prop_id) WHERE price > 0 GROUP BY ALL"""


def with_prices_changed_from(history, start_date):
    perturbed_price = when(
        (col("price_date") >= start_date) & (col("price") > 0),
        expr("int(prop_id % 999 + 1)"),
    )
    return replace(
        history,
        prices=history.prices.withColumn(
            "price", perturbed_price.otherwise(col("price"))
        ),
    )


def test_rent_estimates_beat_median_baseline_without_leakage(spark, sample):
    [(cutoff,)] = fetch_sql_rows(
        "SELECT max(price_date) - 56 FROM stored_prices", sample
    )
    first_prices = fetch_sql_rows(FIRST_PRICES_SQL, sample)
    estimates = collect_sorted_rows(rent.estimate_rent(spark, sample))
    assert_same_rows(
        (row[:3] for row in estimates),
        (row[:3] for row in first_prices if row[1] > cutoff),
    )

    baseline_price = median(
        price for _, first_date, price, _ in first_prices if first_date <= cutoff
    )
    median_abs_error = median(
        abs(estimate - price) for _, _, price, estimate in estimates
    )
    assert median_abs_error < 0.5 * median(
        abs(baseline_price - price) for _, _, price, _ in estimates
    )

    perturbed_history = with_prices_changed_from(
        History.open(spark, sample), date_add(lit(cutoff), 1)
    )
    assert [
        row[3]
        for row in collect_sorted_rows(rent.backtest_recent_rents(perturbed_history))
    ] == [row[3] for row in estimates]


def test_rent_estimates_with_one_or_no_training_examples(spark, tables):
    properties = [property_row(1), property_row(2, "Elsewhere", None, "-80", "900")]
    one_example_location = tables(
        properties=properties, prices=[(1, day(0), 1000), (2, day(57), 5)]
    )
    assert collect_sorted_rows(rent.estimate_rent(spark, one_example_location)) == [
        (2, day(57), 5, 1000.0)
    ]
    no_examples_location = tables(
        properties=properties, prices=[(1, day(0), 0), (2, day(57), 5)]
    )
    assert collect_sorted_rows(rent.estimate_rent(spark, no_examples_location)) == [
        (2, day(57), 5, None)
    ]


def test_area_inference_meets_accuracy_threshold_without_leakage(spark, sample):
    predictions = collect_sorted_rows(areas.infer_area_code(spark, sample))
    expected_sql = """SELECT prop_id, CASE WHEN postcode IS NOT NULL THEN coalesce(area_code, 'other') END
        FROM stored_properties LEFT JOIN area_codes ON area_code = split_part(postcode, ' ', 1)
        WHERE postcode IS NULL OR prop_id % 10 = 0"""
    assert_same_rows(
        (row[:2] for row in predictions), fetch_sql_rows(expected_sql, sample)
    )
    assert (
        mean(actual == predicted for _, actual, predicted in predictions if actual)
        > 0.9
    )

    history = History.open(spark, sample)
    postcode = when(col("prop_id") % 10 == 0, "ZZ1 1ZZ").otherwise(col("postcode"))
    perturbed_history = replace(
        history, properties=history.properties.withColumn("postcode", postcode)
    )
    assert [
        row[2]
        for row in collect_sorted_rows(areas.impute_missing_areas(perturbed_history))
    ] == [row[2] for row in predictions]


def test_area_inference_with_distant_or_no_training_examples(spark, tables):
    distant_property = property_row(2, postcode=None, latitude="-99", longitude="999")
    location = tables(
        properties=[property_row(1), distant_property], area_codes=[("A1", "Ash")]
    )
    assert collect_sorted_rows(areas.infer_area_code(spark, location)) == [
        (2, None, "A1")
    ]
    assert collect_sorted_rows(
        areas.infer_area_code(spark, tables(properties=[distant_property]))
    ) == [(2, None, "other")]


def test_forecast_error_is_within_tolerance_of_naive_baseline_without_leakage(
    spark, sample
):
    facts = fetch_sql_rows(f"{PROPERTY_FACT} ORDER BY price_date", sample)
    holdout_dates = sorted({row[0] for row in facts})[-8:]
    actuals = {(area, price_date): value for price_date, area, _, value, _ in facts}
    last_values = {
        area: value
        for (area, price_date), value in actuals.items()
        if price_date < holdout_dates[0] and value is not None
    }

    forecasts = collect_sorted_rows(forecast.forecast_area_rent(spark, sample))
    expected = [
        (area, price_date, actuals.get((area, price_date)))
        for area in last_values
        for price_date in holdout_dates
    ]
    assert_same_rows((row[:3] for row in forecasts), expected)
    mape = mean(
        abs(predicted - actual) / actual
        for _, _, actual, predicted in forecasts
        if actual
    )
    baseline_mape = mean(
        abs(last_values[area] - actual) / actual
        for area, _, actual, _ in forecasts
        if actual
    )
    assert mape <= baseline_mape + 0.01

    perturbed_history = with_prices_changed_from(
        History.open(spark, sample), holdout_dates[0]
    )
    assert [
        row[3] for row in collect_sorted_rows(forecast.backtest(perturbed_history))
    ] == [row[3] for row in forecasts]


def test_forecast_with_single_training_value(spark, tables):
    prices = [(1, day(0), 700), *((1, day(n), None) for n in range(1, 9))]
    forecasts = forecast.forecast_area_rent(
        spark, tables(properties=[property_row(1)], prices=prices)
    )
    assert collect_sorted_rows(forecasts) == [
        ("all", day(n), None, 700.0) for n in range(1, 9)
    ]


def test_forecast_extrapolates_upward_trend_from_short_history(spark, tables):
    location = tables(
        properties=[property_row(1)],
        prices=[(1, day(n), 1000 + 10 * n) for n in range(18)],
    )
    predictions = [
        row[3]
        for row in collect_sorted_rows(forecast.forecast_area_rent(spark, location))
    ]
    assert 1090 < predictions[0] and predictions == sorted(set(predictions))


def test_delisting_auc_beats_random_baseline(spark, large_sample):
    predictions = pd.DataFrame(
        collect_sorted_rows(delisting.predict_delisting(spark, large_sample))
    )
    is_delisted = predictions[2]
    ranks = predictions[3].rank()
    roc_auc = (ranks[is_delisted].mean() - (is_delisted.sum() + 1) / 2) / (
        ~is_delisted
    ).sum()
    assert roc_auc >= 0.57


def test_delisting_backtest_has_correct_labels_and_no_leakage(spark, awkward):
    predictions = collect_sorted_rows(delisting.predict_delisting(spark, awkward))
    labels_sql = """SELECT prop_id, price_date, NOT EXISTS (
            FROM stored_prices l WHERE l.prop_id = p.prop_id AND l.price_date - p.price_date BETWEEN 15 AND 28)
        FROM stored_prices p SEMI JOIN stored_properties USING (prop_id)
        WHERE price_date = (SELECT max(price_date) FROM stored_prices
                            WHERE price_date <= (SELECT max(price_date) - 28 FROM stored_prices))"""
    assert_same_rows(
        (row[:3] for row in predictions), fetch_sql_rows(labels_sql, awkward)
    )
    assert all(0 <= row[3] <= 1 for row in predictions)

    perturbed_history = with_prices_changed_from(
        History.open(spark, awkward), date_add(lit(predictions[0][1]), 1)
    )
    assert collect_sorted_rows(delisting.backtest(perturbed_history)) == predictions


def test_delisting_with_insufficient_history(spark, tables):
    no_training_location = tables(
        properties=[property_row(1)], prices=[(1, day(0), None), (1, day(28), 5)]
    )
    assert collect_sorted_rows(
        delisting.predict_delisting(spark, no_training_location)
    ) == [(1, day(0), False, 0.5)]
    no_holdout_location = tables(
        properties=[property_row(1)], prices=[(1, day(0), 5), (1, day(27), 5)]
    )
    assert (
        collect_sorted_rows(delisting.predict_delisting(spark, no_holdout_location))
        == []
    )


def test_submarket_clusters_are_compact_and_converged(spark, sample):
    assignments = {
        prop_id: cluster_id
        for prop_id, _, cluster_id in submarkets.submarket_clusters(
            spark, sample
        ).collect()
    }
    query = f"SELECT prop_id, latitude, longitude, ln(price) FROM ({CURRENT_PROPERTIES}) WHERE price > 0"
    listings = fetch_sql_rows(query, sample)
    assert set(assignments) == {row[0] for row in listings} and set(
        assignments.values()
    ) == set(range(8))

    points = np.array([row[1:] for row in listings], dtype=float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([assignments[row[0]] for row in listings])
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize("distinct", [0, 1, 8])
def test_submarkets_with_few_distinct_listings(spark, tables, distinct):
    rents = [*range(1000, 1000 + distinct), *[1000] * (300 if distinct else 0)]
    location = tables(
        properties=[property_row(n) for n in range(len(rents))],
        prices=[(n, day(0), price) for n, price in enumerate(rents)],
    )
    assert collect_sorted_rows(submarkets.submarket_clusters(spark, location)) == [
        (n, p, p - 1000) for n, p in enumerate(rents)
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_repeat_rent_index_matches_fixed_effects_regression(spark, request, data):
    location = request.getfixturevalue(data)
    rows_by_address = defaultdict(list)
    for _, first_date, price, address in fetch_sql_rows(FIRST_PRICES_SQL, location):
        rows_by_address[address].append((first_date.replace(day=1), math.log(price)))
    repeat_listings = pd.DataFrame(
        [
            (address, *row)
            for address, rows in rows_by_address.items()
            if len(dict(rows)) > 1
            for row in rows
        ]
    )
    month_dummies = pd.get_dummies(repeat_listings[1], dtype=float)
    design_matrix = np.hstack(
        [month_dummies.iloc[:, 1:], pd.get_dummies(repeat_listings[0], dtype=float)]
    )
    effects = [0, *np.linalg.lstsq(design_matrix, repeat_listings[2])[0]]
    expected = [
        (month, month_dummies[month].sum(), 100 * math.exp(effect))
        for month, effect in zip(month_dummies, effects)
    ]
    assert_same_rows(repeat_rent_index(spark, location), expected)


def test_repeat_rent_index_is_null_for_months_disconnected_from_base_month(
    spark, tables
):
    first_prices = [
        ("A", 0, 1000),
        ("A", 31, 1100),
        ("B", 60, 500),
        ("B", 91, 900),
        ("C", 121, 700),
        ("C", 122, 800),
    ]
    location = tables(
        properties=[
            property_row(n, address) for n, (address, _, _) in enumerate(first_prices)
        ],
        prices=[
            (n, day(day_offset), price)
            for n, (_, day_offset, price) in enumerate(first_prices)
        ],
    )
    expected = [
        (day(0), 1, 100.0),
        (day(31), 1, 110.0),
        (day(60), 1, None),
        (day(91), 1, None),
    ]
    assert_same_rows(repeat_rent_index(spark, location), expected)
