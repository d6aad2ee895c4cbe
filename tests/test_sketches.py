"""Test approximate and sampled reports against exact counts."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest

from rentloom.plans.market import sketches
from rentloom.plans.mart.sample import dashboard_sample
from rentloom.plans.mart.sql import HISTORY
from tests.builders import card
from tests.support import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["large_sample", "awkward"])
def location(request):
    return request.getfixturevalue(request.param)


def sightings(location):
    query = f"WITH {HISTORY} SELECT prop_id, price_date, area_code, price FROM sightings ORDER BY 1, 2"
    return fetch_sql_rows(query, location)


def test_quantile_rank_error_is_within_one_percent(spark, location):
    groups = defaultdict(list)
    for _, price_date, area_code, price in sightings(location):
        for area in {area_code, "all"} - {None} if price is not None else ():
            groups[price_date, area].append(price)

    quantile_rows = collect_sorted_rows(sketches.approx_rent_quantiles(spark, location))
    assert [row[:2] for row in quantile_rows] == sorted(groups)
    for price_date, area, price_count, *quantiles in quantile_rows:
        prices = groups[price_date, area]
        assert (
            price_count == len(prices)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(prices)
        )
        for percentile, value in zip(sketches.PERCENTILES, quantiles):
            assert (
                100 * sum(price < value for price in prices)
                <= (percentile + 1) * price_count
            )
            assert (
                100 * sum(price <= value for price in prices)
                >= (percentile - 1) * price_count
            )


def test_distinct_listing_count_error_is_within_five_percent(spark, location):
    groups = defaultdict(list)
    for prop_id, price_date, area_code, _ in sightings(location):
        for area in {area_code, "all"} - {None}:
            for period in (price_date.isoformat()[:7], str(price_date.year), "total"):
                groups[area, period].append(prop_id)

    estimates = collect_sorted_rows(sketches.approx_distinct_listings(spark, location))
    assert [row[:2] for row in estimates] == sorted(groups)
    for area, period, row_count, approx_count in estimates:
        exact_count = len(set(groups[area, period]))
        assert row_count == len(groups[area, period]) and abs(
            approx_count - exact_count
        ) <= max(2, 0.05 * exact_count)


def assert_frequent_ids_found(spark, location):
    counts = Counter(
        fetch_sql_rows(
            "SELECT search_id, id_text FROM scraped_cards WHERE id_text IS NOT NULL",
            location,
        )
    )
    search_sizes = Counter(search_id for search_id, _ in counts.elements())
    estimates = collect_sorted_rows(sketches.approx_frequent_listings(spark, location))
    assert {
        key for key, count in counts.items() if count >= 0.01 * search_sizes[key[0]]
    } <= {row[:2] for row in estimates}
    for search_id, id_text, size, estimate in estimates:
        assert size == search_sizes[search_id]
        assert (
            counts[search_id, id_text] >= 0.005 * size
            and abs(estimate - counts[search_id, id_text]) <= 0.005 * size
        )


def test_frequent_listings(spark, location):
    assert_frequent_ids_found(spark, location)


def test_detects_listing_at_frequency_threshold_among_many_rare_ids(spark, tables):
    ids = ["frequent"] * 600 + ["rare"] * 299 + [f"single{n}" for n in range(59_101)]
    assert_frequent_ids_found(
        spark, tables(scraped_cards=[card(n, id_text) for n, id_text in enumerate(ids)])
    )


def test_sample_draws_source_rows_from_every_stratum_without_bias(spark, location):
    def get_stratum(row):
        return row[1].replace(day=1), row[2]

    stratum_sizes, rank_by_row = Counter(), {}
    for row in sightings(location):
        stratum_sizes[get_stratum(row)] += 1
        rank_by_row[row] = stratum_sizes[get_stratum(row)]

    sampled_rows = collect_sorted_rows(dashboard_sample(spark, location))
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert Counter(map(get_stratum, sampled_rows)) == {
        key: min(100, size) for key, size in stratum_sizes.items()
    }
    assert all(
        row[4:] == (size := stratum_sizes[get_stratum(row)], size / min(100, size))
        for row in sampled_rows
    )
    assert abs(
        mean((rank_by_row[row[:4]] - 0.5) / row[4] for row in sampled_rows) - 0.5
    ) <= 2 / math.sqrt(len(sampled_rows))
