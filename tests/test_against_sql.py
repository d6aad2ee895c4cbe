"""Compare every query that can be expressed in SQL against its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rentloom.plans.extract import cards, geocodes
from rentloom.plans.extract import sql as extract_sql
from rentloom.plans.ingest import backfill, loads, recovery, replay, store
from rentloom.plans.ingest import sql as ingest_sql
from rentloom.plans.market import (
    distribution,
    indicators,
    indices,
    lifecycle,
    relisting,
    spatial,
    trends,
)
from rentloom.plans.market import sql as market_sql
from rentloom.plans.mart import (
    dashboard,
    export,
    live,
    publish,
    refresh,
    schedule,
    views,
)
from rentloom.plans.mart import sql as mart_sql
from rentloom.plans.quality import keys, repairs, rules, scrapes
from rentloom.plans.quality import geocoding as geocoding_audits
from rentloom.plans.quality import sql as quality_sql
from rentloom.streaming import facts, listings, monitoring
from rentloom.streaming import geocoding as geocoding_stream
from rentloom.streaming import ingest as ingest_stream
from rentloom.streaming import sql as streaming_sql
from tests.support import NO_BROADCASTS, assert_same_rows, run_sql

QUERIES_AND_SQL = [
    (cards.parse_cards, extract_sql.PARSE_CARDS),
    (cards.dedupe_first_cards, extract_sql.DEDUPE_FIRST_CARDS),
    (geocodes.parse_geocode_primary, extract_sql.PARSE_GEOCODE_PRIMARY),
    (geocodes.parse_geocode_alternate, extract_sql.PARSE_GEOCODE_ALTERNATE),
    (geocodes.listing_frame, extract_sql.LISTING_FRAME),
    (geocodes.pending_geocode_requests, extract_sql.PENDING_GEOCODE_REQUESTS),
    (store.create_store, ingest_sql.CREATE_STORE),
    (loads.ingest_to_store, ingest_sql.INGEST_TO_STORE),
    (loads.load_properties, ingest_sql.LOAD_PROPERTIES),
    (loads.load_properties_with_fallback, ingest_sql.LOAD_PROPERTIES_WITH_FALLBACK),
    (loads.load_prices, ingest_sql.LOAD_PRICES),
    (loads.load_rates, ingest_sql.LOAD_RATES),
    (loads.load_closes, ingest_sql.LOAD_CLOSES),
    (replay.replay_rejected_rents, ingest_sql.REPLAY_REJECTED_RENTS),
    (backfill.backfill_runs, ingest_sql.BACKFILL_RUNS),
    (recovery.ingest_resume_after_stop, ingest_sql.INGEST_RESUME_AFTER_STOP),
    (keys.check_primary_keys, quality_sql.CHECK_PRIMARY_KEYS),
    (keys.check_foreign_keys, quality_sql.CHECK_FOREIGN_KEYS),
    (keys.check_store, quality_sql.CHECK_STORE),
    (repairs.repairable_prices, quality_sql.REPAIRABLE_PRICES),
    (rules.check_column_rules, quality_sql.CHECK_COLUMN_RULES),
    (rules.quarantine_cards, quality_sql.QUARANTINE_CARDS),
    (scrapes.reconcile_cards_with_store, quality_sql.RECONCILE_CARDS_WITH_STORE),
    (scrapes.stale_addresses, quality_sql.STALE_ADDRESSES),
    (scrapes.featured_listings, quality_sql.FEATURED_LISTINGS),
    (scrapes.missed_runs, quality_sql.MISSED_RUNS),
    (scrapes.search_volume_drift, quality_sql.SEARCH_VOLUME_DRIFT),
    (geocoding_audits.area_coverage, quality_sql.AREA_COVERAGE),
    (geocoding_audits.geocoder_agreement, quality_sql.GEOCODER_AGREEMENT),
    (geocoding_audits.misplaced_properties, quality_sql.MISPLACED_PROPERTIES),
    (views.property_fact, mart_sql.PROPERTY_FACT),
    (views.area_fact, mart_sql.AREA_FACT),
    (views.all_fact, mart_sql.ALL_FACT),
    (views.date_dim, mart_sql.DATE_DIM),
    (views.current_properties, mart_sql.CURRENT_PROPERTIES),
    (refresh.create_mart, mart_sql.CREATE_MART),
    (refresh.refresh_mart, mart_sql.PROPERTY_FACT),
    (refresh.refresh_mart_incremental, mart_sql.REFRESH_MART_INCREMENTAL),
    (schedule.scheduled_run, mart_sql.SCHEDULED_RUN),
    (live.live_mart_views, mart_sql.LIVE_MART_VIEWS),
    (publish.publish_mart_tables, mart_sql.PUBLISH_MART_TABLES),
    (export.export_dashboard_star, mart_sql.EXPORT_DASHBOARD_STAR),
    (dashboard.price_histogram, mart_sql.PRICE_HISTOGRAM),
    (dashboard.price_by_district, mart_sql.PRICE_BY_DISTRICT),
    (dashboard.rent_map_grid, mart_sql.RENT_MAP_GRID),
    (dashboard.cheapest_by_district, mart_sql.CHEAPEST_BY_DISTRICT),
    (dashboard.snapshot_changes, mart_sql.SNAPSHOT_CHANGES),
    (trends.area_rent_trends, market_sql.AREA_RENT_TRENDS),
    (trends.rent_year_over_year, market_sql.RENT_YEAR_OVER_YEAR),
    (trends.monthly_rent_rollup, market_sql.MONTHLY_RENT_ROLLUP),
    (distribution.price_with_medians, market_sql.PRICE_WITH_MEDIANS),
    (distribution.rent_outliers, market_sql.RENT_OUTLIERS),
    (lifecycle.price_changes, market_sql.PRICE_CHANGES),
    (lifecycle.listing_spells, market_sql.LISTING_SPELLS),
    (lifecycle.listing_turnover, market_sql.LISTING_TURNOVER),
    (lifecycle.time_on_market_curve, market_sql.TIME_ON_MARKET_CURVE),
    (indices.like_for_like_index, market_sql.LIKE_FOR_LIKE_INDEX),
    (indicators.rents_with_indicators, market_sql.RENTS_WITH_INDICATORS),
    (indicators.rent_indicator_correlation, market_sql.RENT_INDICATOR_CORRELATION),
    (spatial.nearest_comparables, market_sql.NEAREST_COMPARABLES),
    (spatial.rent_hotspots, market_sql.RENT_HOTSPOTS),
    (relisting.relisting_chains, market_sql.RELISTING_CHAINS),
    (ingest_stream.stream_ingest_listings, streaming_sql.INGESTED_LISTINGS),
    (facts.stream_rent_facts, mart_sql.PROPERTY_FACT),
    (listings.stream_current_listings, streaming_sql.CURRENT_LISTINGS),
    (listings.stream_price_drops, streaming_sql.PRICE_DROPS),
    (geocoding_stream.stream_geocode_match, streaming_sql.GEOCODE_MATCHES),
    (monitoring.stream_scrape_health, streaming_sql.SCRAPE_HEALTH),
    (monitoring.stream_scrape_sessions, streaming_sql.SCRAPE_SESSIONS),
]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def started(request, spark):
    """Yield the dataset location and a future for each selected query. Queries run concurrently to save time.

    The ``awkward`` dataset runs in a non-UTC time zone, with broadcasts disabled so joins shuffle as on large input.
    """
    location = request.getfixturevalue(request.param)

    def run_query(query):
        session = spark.newSession()
        if request.param == "awkward":
            for name, value in {
                **NO_BROADCASTS,
                "spark.sql.session.timeZone": "America/New_York",
            }.items():
                session.conf.set(name, value)
        result_df = query(session, location)
        return result_df.dtypes, result_df.collect()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        selected_queries = (
            case["query"] for case in cases if case["started"] == request.param
        )
        yield location, {
            query: pool.submit(run_query, query) for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_AND_SQL,
    ids=[query.__name__ for query, _ in QUERIES_AND_SQL],
)
def test_query_matches_reference_sql(started, query, sql):
    location, futures = started
    actual_dtypes, actual_rows = futures[query].result()
    expected_dtypes, expected_rows = run_sql(sql, location)
    assert actual_dtypes == expected_dtypes
    assert_same_rows(actual_rows, expected_rows)
