"""Test that streaming results match batch results regardless of input order, batch boundaries and restarts."""

import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rentloom.plans.extract.geocodes import build_location_lookup
from rentloom.plans.ingest import sql as ingest_sql
from rentloom.plans.ingest.loads import load_listings
from rentloom.plans.ingest.recovery import fail_after_writing
from rentloom.plans.ingest.replay import get_pending_cards
from rentloom.plans.ingest.screening import REJECTED_CARDS, CardBatch
from rentloom.plans.ingest.store import shallow_clone_store
from rentloom.plans.mart import sql as mart_sql
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import Warehouse
from rentloom.streaming import (
    facts,
    geocoding,
    ingest,
    listings,
    monitoring,
    pages,
    sql,
)
from rentloom.streaming.changelog import ChangeLog
from rentloom.tables import (
    AREA_CODES,
    DATE_DIM,
    GEOCODE_PRIMARY,
    PRICES,
    PROPERTIES,
    PROPERTY_FACT,
    RESULT_PAGES,
    SCRAPED_CARDS,
)
from tests import pages_by_hand
from tests.builders import card, day, property_row, land_rows, primary_body, response
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return TableFolder(spark, str(tmp_path / "inbox"))


def stream_in_batches(source_path, inbox, tables, start_query, target_path):
    """Stream randomly ordered rows in three batches, restarting the query for each and replaying the second."""
    rows_by_table = {
        table: fetch_sql_rows(f"FROM {table.file_name or table.name}", source_path)
        for table in tables
    }
    for table_rows in rows_by_table.values():
        random.Random(0).shuffle(table_rows)
    for batch_index in range(3):
        for table in tables:
            land_rows(inbox.location, table, rows_by_table[table][batch_index::3])
        start_query().awaitTermination()
        if batch_index == 1:
            # Simulate a crash after the output is written but before Spark commits the batch to the checkpoint.
            commit_files = list(
                Path(target_path.removeprefix("file:")).glob("_streams/*/commits/*1*")
            )
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()


@pytest.mark.parametrize(
    ("start", "read", "expected"),
    [
        (
            listings.start_latest_listings,
            listings.current_listings,
            sql.CURRENT_LISTINGS,
        ),
        (
            listings.start_price_drops,
            lambda target: target.read(listings.PRICE_DROPS),
            sql.PRICE_DROPS,
        ),
        (
            monitoring.start_scrape_health,
            lambda target: target.read(monitoring.SCRAPE_HEALTH),
            sql.SCRAPE_HEALTH,
        ),
        (
            monitoring.start_scrape_sessions,
            lambda target: target.read(monitoring.SCRAPE_SESSIONS),
            sql.SCRAPE_SESSIONS,
        ),
    ],
    ids=["latest_listings", "price_drops", "scrape_health", "scrape_sessions"],
)
def test_card_streams_match_batch(
    spark, awkward, inbox, warehouse, start, read, expected
):
    def restart():
        return start(inbox.stream(SCRAPED_CARDS), Warehouse(spark, warehouse.location))

    stream_in_batches(awkward, inbox, [SCRAPED_CARDS], restart, warehouse.location)
    assert_matches_sql(
        read(Warehouse(spark, warehouse.location)).drop("day"), expected, awkward
    )


def test_geocode_stream_matches_batch(spark, awkward, inbox, warehouse):
    def restart():
        streams = inbox.stream(SCRAPED_CARDS), inbox.stream(GEOCODE_PRIMARY)
        return geocoding.start_geocode_matches(
            *streams, Warehouse(spark, warehouse.location)
        )

    stream_in_batches(
        awkward, inbox, [SCRAPED_CARDS, GEOCODE_PRIMARY], restart, warehouse.location
    )
    matches_df = geocoding.GEOCODE_MATCHES.read(Warehouse(spark, warehouse.location))
    assert_matches_sql(matches_df, sql.GEOCODE_MATCHES, awkward)


def test_rent_facts_stream_matches_batch(spark, awkward, inbox, warehouse):
    def restart():
        return facts.start_rent_facts(
            inbox.stream(PRICES), awkward, Warehouse(spark, warehouse.location)
        )

    stream_in_batches(awkward, inbox, [PRICES], restart, warehouse.location)
    mart = Warehouse(spark, warehouse.location)
    assert_matches_sql(mart.read(PROPERTY_FACT), mart_sql.PROPERTY_FACT, awkward)
    assert_matches_sql(mart.read(DATE_DIM), mart_sql.DATE_DIM, awkward)


def test_page_cards_stream_matches_reference(spark, awkward, inbox, tmp_path):
    target = TableFolder(spark, str(tmp_path / "target"))

    def restart():
        return pages.start_page_cards(inbox.stream(RESULT_PAGES), target)

    stream_in_batches(awkward, inbox, [RESULT_PAGES], restart, target.location)
    assert_same_rows(
        target.read(pages.PAGE_CARDS), pages_by_hand.read_all_cards(awkward)
    )


def test_page_cards_stream_matches_reference_on_sample_data(spark, sample):
    assert_same_rows(
        pages.stream_page_cards(spark, sample), pages_by_hand.read_all_cards(sample)
    )


def test_ingest_stream_matches_batch(spark, awkward, inbox):
    source = TableFolder(spark, awkward)
    store_path = shallow_clone_store(source).location
    location_lookup = build_location_lookup(source)

    def restart():
        return ingest.start_ingest(
            inbox.stream(SCRAPED_CARDS), location_lookup, Warehouse(spark, store_path)
        )

    stream_in_batches(awkward, inbox, [SCRAPED_CARDS], restart, store_path)
    stream_store = Warehouse(spark, store_path)
    assert_matches_sql(
        stream_store.read(PROPERTIES), ingest_sql.LOAD_PROPERTIES, awkward
    )
    assert_matches_sql(stream_store.read(PRICES), ingest_sql.LOAD_PRICES, awkward)
    batch_store = shallow_clone_store(source)
    load_listings(batch_store, CardBatch(source.read(SCRAPED_CARDS)), location_lookup)
    assert (
        collect_sorted_rows(stream_store.read(REJECTED_CARDS))
        == collect_sorted_rows(batch_store.read(REJECTED_CARDS))
        != []
    )


def test_ingest_defers_price_until_property_exists_and_prefers_earliest_card(
    spark, tables, inbox, warehouse
):
    responses = [
        response(1),
        response(2, "2 Oak Road", primary_body(postcode="B2 2BB")),
    ]
    location_lookup = build_location_lookup(
        TableFolder(spark, tables(geocode_primary=responses))
    )

    def ingest_card(row):
        land_rows(inbox.location, SCRAPED_CARDS, [row])
        ingest.start_ingest(
            inbox.stream(SCRAPED_CARDS), location_lookup, warehouse
        ).awaitTermination()
        pending_df = get_pending_cards(warehouse).select(
            "prop_id", "run_date", "price", "card_id"
        )
        return [
            collect_sorted_rows(df)
            for df in (warehouse.read(PROPERTIES), warehouse.read(PRICES), pending_df)
        ]

    assert ingest_card(card(5, "prop1", "£500 pcm", address=None)) == [
        [],
        [],
        [(1, day(0), 500, 5)],
    ]
    assert ingest_card(card(9, "prop1", "£900 pcm")) == [
        [property_row(1)],
        [(1, day(0), 500)],
        [],
    ]
    earliest_card = card(2, "prop1", "£200 pcm", "2 Oak Road")
    assert ingest_card(earliest_card) == [
        [property_row(1, "2 Oak Road", "B2 2BB")],
        [(1, day(0), 200)],
        [],
    ]


@pytest.mark.parametrize(
    "name", ["price_drops", "scrape_health", "scrape_sessions", "rent_facts", "ingest"]
)
def test_incremental_batch_does_not_rewrite_existing_rows(
    spark, tables, inbox, warehouse, name
):
    store_path = tables(
        properties=[property_row(prop_id) for prop_id in range(6)],
        geocode_primary=[response(1)],
    )
    location_lookup = build_location_lookup(TableFolder(spark, store_path))
    start_query, output_tables = {
        "price_drops": (
            listings.start_price_drops,
            [listings.SEEN_PRICES, listings.PRICE_DROPS],
        ),
        "scrape_health": (
            monitoring.start_scrape_health,
            [monitoring.SEARCH_HEALTH, monitoring.SCRAPE_HEALTH],
        ),
        "scrape_sessions": (
            monitoring.start_scrape_sessions,
            [monitoring.SCRAPE_SESSIONS],
        ),
        "rent_facts": (
            lambda df, target: facts.start_rent_facts(df, store_path, target),
            [facts.RENT_HISTOGRAM, PROPERTY_FACT],
        ),
        "ingest": (
            lambda df, target: ingest.start_ingest(df, location_lookup, target),
            [PRICES, REJECTED_CARDS],
        ),
    }[name]
    input_table = PRICES if name == "rent_facts" else SCRAPED_CARDS

    def build_row(prop_id, run, rent):
        address = "1 Elm Road" if run == 0 and prop_id < 4 else None
        card_row = card(
            10 * run + prop_id, f"prop{prop_id}", f"£{rent} pcm", address, run
        )
        return (prop_id, day(run), rent) if input_table is PRICES else card_row

    def process_batch(records):
        land_rows(
            inbox.location, input_table, [build_row(*record) for record in records]
        )
        start_query(inbox.stream(input_table), warehouse).awaitTermination()

    process_batch(
        [(prop_id, run, 1000 - 100 * run) for prop_id in range(6) for run in range(4)]
    )
    snapshot = Warehouse(spark, warehouse.location)
    process_batch([(1, 7, 300)])
    for table in output_tables:
        assert len(snapshot.folders(table)) >= 3 and set(snapshot.folders(table)) < set(
            warehouse.folders(table)
        )
        assert warehouse.read_changes(table, snapshot).count() == 1


def test_late_card_retracts_price_drop_alert(inbox, warehouse):
    def process_cards(*rows):
        land_rows(inbox.location, SCRAPED_CARDS, rows)
        listings.start_price_drops(
            inbox.stream(SCRAPED_CARDS), warehouse
        ).awaitTermination()
        return collect_sorted_rows(warehouse.read(listings.PRICE_DROPS))

    assert process_cards(card(1, "prop1"), card(3, "prop1", "£950 pcm", run=4)) == [
        (1, day(4), day(0), 1000, 950)
    ]
    assert process_cards(card(2, "prop1", "£951 pcm", run=4)) == []


def test_late_card_merges_sessions_after_crash_recovery(spark, inbox, warehouse):
    def run_session_stream(target):
        monitoring.start_scrape_sessions(
            inbox.stream(SCRAPED_CARDS), target
        ).awaitTermination()
        return collect_sorted_rows(
            target.read(monitoring.SCRAPE_SESSIONS).select(
                "started_at", "ended_at", "cards"
            )
        )

    first_ts = datetime(2024, 1, 1, 23, 30)
    middle_ts = datetime(2024, 1, 2)
    last_ts = datetime(2024, 1, 2, 0, 30)
    land_rows(
        inbox.location,
        SCRAPED_CARDS,
        [card(1, "prop1", at=first_ts), card(3, "prop1", at=last_ts)],
    )
    assert run_session_stream(warehouse) == [
        (first_ts, first_ts, 1),
        (last_ts, last_ts, 1),
    ]

    land_rows(
        inbox.location,
        SCRAPED_CARDS,
        [card(2, None, at=middle_ts), card(1, "prop1", at=first_ts)],
    )
    with pytest.raises(StreamingQueryException):
        run_session_stream(
            Warehouse(
                spark,
                warehouse.location,
                on_written=fail_after_writing(monitoring.SCRAPE_SESSIONS),
            )
        )
    assert run_session_stream(Warehouse(spark, warehouse.location)) == [
        (first_ts, last_ts, 3)
    ]


def test_cards_are_partially_deduplicated_before_shuffle(inbox, warehouse):
    land_rows(
        inbox.location, SCRAPED_CARDS, [card(1, "prop1")] * 25_000 + [card(2, "prop2")]
    )
    query = monitoring.start_scrape_sessions(inbox.stream(SCRAPED_CARDS), warehouse)
    query.awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(monitoring.SCRAPE_SESSIONS).select("cards")
    ) == [(2,)]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_change_log_returns_latest_rows_before_and_after_compaction(spark, warehouse):
    change_log = ChangeLog(AREA_CODES, max_writes=2)

    def upsert_and_read(*rows):
        with warehouse.transaction():
            change_log.upsert(warehouse, AREA_CODES.literal(spark, rows))
        return len(warehouse.folders(AREA_CODES)), dict(
            change_log.read(warehouse).collect()
        )

    assert upsert_and_read(("A", "1"), ("B", "1")) == (1, {"A": "1", "B": "1"})
    assert upsert_and_read(("A", None)) == (2, {"A": None, "B": "1"})
    assert upsert_and_read(("C", "3")) == (1, {"A": None, "B": "1", "C": "3"})
    assert upsert_and_read(("B", "4")) == (2, {"A": None, "B": "4", "C": "3"})
