"""Test reports against manually computed expected rows."""

from rentloom.plans.market.lifecycle import listing_turnover, time_on_market_curve
from rentloom.plans.market.trends import monthly_rent_rollup
from rentloom.plans.quality.repairs import repairable_prices
from rentloom.plans.quality.scrapes import search_volume_drift
from tests.builders import card, day, property_row
from tests.support import assert_same_rows


def history(tables, runs_by_listing):
    """Write listings in area A1 with a price row for each given day. Listing 0 has no postcode."""
    return tables(
        area_codes=[("A1", "Ash")],
        properties=[
            property_row(prop_id, postcode="A1 1AA" if prop_id else None)
            for prop_id in runs_by_listing
        ],
        prices=[
            (prop_id, day(run), None)
            for prop_id, runs in runs_by_listing.items()
            for run in runs
        ],
    )


def test_listing_turnover(spark, tables):
    location = history(tables, {0: [0], 1: [0, 4, 7], 2: [0, 7], 3: [4]})
    expected = [
        # Listing counts: first seen, continuing, returned and delisted.
        (day(0), None, 1, 0, 0, 0),
        (day(0), "A1", 2, 0, 0, 0),
        (day(4), None, 0, 0, 0, 1),
        (day(4), "A1", 1, 1, 0, 1),
        (day(7), "A1", 0, 1, 1, 1),
    ]
    assert_same_rows(listing_turnover(spark, location), expected)


def test_time_on_market_right_censors_active_listings(spark, tables):
    excluded = {0: [4], 1: [0, 4]}
    ended = {2: [4], 3: [4, 11], 4: [7, 14]}
    active = {5: [18, 21], 6: [4, 21]}
    curve_df = time_on_market_curve(spark, history(tables, excluded | ended | active))
    assert_same_rows(curve_df, [("A1", 0, 5, 1, 4 / 5), ("A1", 7, 3, 2, 4 / 5 * 1 / 3)])


def test_rollup_computes_subtotal_medians_from_source_rows(spark, tables):
    location = tables(
        area_codes=[("A1", "Ash")],
        properties=[
            property_row(1),
            property_row(2),
            property_row(3, postcode="Z9 9ZZ"),
        ],
        prices=[
            (1, day(0), 100),
            (1, day(4), 200),
            (3, day(4), 900),
            (1, day(31), 600),
            (2, day(31), None),
        ],
    )
    expected = [
        # Metrics: price row count, listing count, mean and median.
        ("month_district", 2024, 1, "Ash", 2, 1, 150.0, 150.0),
        ("month_district", 2024, 2, "Ash", 2, 2, 600.0, 600.0),
        ("month", 2024, 1, None, 3, 2, 400.0, 200.0),
        ("month", 2024, 2, None, 2, 2, 600.0, 600.0),
        ("year_district", 2024, None, "Ash", 4, 2, 300.0, 200.0),
        ("year", 2024, None, None, 5, 3, 450.0, 400.0),
        ("total", None, None, None, 5, 3, 450.0, 400.0),
    ]
    assert_same_rows(monthly_rent_rollup(spark, location), expected)


def test_repairable_prices(spark, tables):
    repairs = {
        "£300 pw": ("weekly", 1300),
        "£1,000 - £1,101 pcm": ("range", 1051),
        "£999.49 pcm": ("pence", 999),
        " Â£1,200\xa0PCM": ("spelling", 1200),
    }
    cards = [
        card(n, f"prop{n}", text)
        for n, text in enumerate([*repairs, "POA", "€900 pcm"])
    ]
    cards += [
        card(7, "prop0", "£400 pw"),
        card(8, "prop8", "£300 pw"),
        card(9, "prop8"),
        card(10, "advert", "£1 pw"),
    ]
    expected = [
        (n, day(0), n, text, *repair)
        for n, (text, repair) in enumerate(repairs.items())
    ]
    assert_same_rows(
        repairable_prices(spark, tables(scraped_cards=cards * 2)), expected
    )


def test_search_volume_drift_compares_to_median_of_previous_runs(spark, tables):
    run_sizes = [4, 8, 2, 9, 3]
    cards = [
        card(10 * run + n, f"prop{n}", run=run)
        for run, size in enumerate(run_sizes)
        for n in range(size)
    ]
    cards += [card(98, "prop0"), card(99, "advert")]
    expected_drift = [
        (None, "first"),
        (4.0, "usual"),
        (6.0, "low"),
        (4.0, "high"),
        (6.0, "usual"),
    ]
    expected = [
        (1, day(run), size, *expected_drift[run]) for run, size in enumerate(run_sizes)
    ]
    assert_same_rows(search_volume_drift(spark, tables(scraped_cards=cards)), expected)
