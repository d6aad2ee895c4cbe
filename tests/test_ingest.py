"""Tests for store initialization and ingestion. The invalid input records are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from rentloom.operators.constraints import ConstraintError
from rentloom.plans.extract.geocodes import build_location_lookup
from rentloom.plans.ingest.backfill import LATE_CARDS, backfill
from rentloom.plans.ingest.loads import LOAD_LOG, ingest, load_listings, load_rates
from rentloom.plans.ingest.recovery import InjectedFailure, fail_after_writing
from rentloom.plans.ingest.replay import REPLAY_LOG, replay_rents, get_pending_cards
from rentloom.plans.ingest.screening import (
    REJECTED_CARDS,
    REJECTED_PULLS,
    REJECTED_RATES,
    CardBatch,
)
from rentloom.plans.ingest.store import (
    HISTORY_CHECKS,
    initialize_store,
    shallow_clone_store,
)
from rentloom.plans.quality.keys import DUPLICATE_KEYS, audit_keys
from rentloom.plans.quality.rules import QUARANTINE, quarantine
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import Warehouse
from rentloom.tables import (
    AREA_CODES,
    CLOSES,
    PRICES,
    PROPERTIES,
    RATES,
    SCRAPED_CARDS,
    STORE_TABLES,
)
from tests.builders import (
    bar,
    card,
    day,
    property_row,
    land_rows,
    primary_body,
    response,
)
from tests.support import collect_sorted_rows

INITIAL_ROWS = {
    PROPERTIES: [property_row(1, "Old Address"), property_row(2)],
    PRICES: [(1, day(0), None), (1, day(4), 1200), (2, day(0), 900), (2, day(4), 1000)],
    RATES: [(day(1), Decimal(3)), (day(2), Decimal("3.2"))],
    CLOSES: [(day(3), Decimal("401.5"))],
}


@pytest.fixture
def landing(spark, tables):
    location = tables(
        properties=[property_row(1, "Old Address")],
        prices=[(1, day(0), None)],
        rates=[(day(1), Decimal(3))],
        scraped_cards=[
            card(1, "prop1"),
            card(2, "prop2", "£900 pcm", address=None),
            card(3, "prop3", address="Off The Map"),
            card(4, "advert"),
            card(5, "prop1", "POA", run=4),
            card(6, "prop1", "£1,200 pcm", run=4),
            card(7, "prop1", "£1,300 pcm", run=4),
            card(8, "prop02", run=4),
        ]
        * 2,
        geocode_primary=[
            response(1),
            response(2, "Off The Map", primary_body(latitude=123.5)),
        ],
        rate_downloads=[
            (
                1,
                day(4),
                200,
                "DATE,IUMSOIA\n01 Jan 2024,9\n02 Jan 2024,9\n03 Jan 2024,3.2\n06 Jan 2024,9\noops",
            ),
            (2, day(4), 200, "<html>"),
            (3, day(4), None, None),
        ],
        close_bars=[
            bar(1, 1, datetime(2024, 1, 3), 400.0),
            bar(2, 1, datetime(2024, 1, 4, 15), 401.5),
            bar(3, 2, datetime(2024, 1, 2), 399.0),
            bar(4, 2, datetime(2024, 1, 5), float("nan")),
        ],
    )
    return TableFolder(spark, location)


def read_store_tables(spark, location):
    store = Warehouse(spark, location)
    return {table: collect_sorted_rows(store.read(table)) for table in INITIAL_ROWS}


def test_ingest_is_idempotent_and_records_rejection_reasons(spark, landing):
    location = shallow_clone_store(landing).location
    assert [load.rows_loaded for load in ingest(spark, landing.location, location)] == [
        1,
        3,
        1,
        1,
    ]
    assert [load.rows_loaded for load in ingest(spark, landing.location, location)] == [
        0,
        0,
        0,
        0,
    ]
    assert read_store_tables(spark, location) == INITIAL_ROWS

    store = Warehouse(spark, location)
    assert store.read(LOAD_LOG).count() == 8
    assert collect_sorted_rows(
        store.read(REJECTED_CARDS).select("table_name", "card_id", "reason")
    ) == [
        ("prices", 3, "unknown_property"),
        ("prices", 4, "bad_id"),
        ("prices", 5, "bad_price"),
        ("properties", 2, "no_address"),
        ("properties", 3, "bad_location"),
        ("properties", 4, "bad_id"),
    ]
    assert collect_sorted_rows(
        store.read(REJECTED_RATES).select("download_id", "line_no", "reason")
    ) == [
        (1, 5, "future_date"),
        (1, 6, "invalid_line"),
        (2, 0, "no_header"),
        (3, 0, "failed_download"),
    ]
    assert collect_sorted_rows(
        store.read(REJECTED_PULLS).select("pull_id", "reason")
    ) == [(2, "no_usable_close")]


def test_ingest_recovers_from_failure_at_each_table(spark, landing):
    location = shallow_clone_store(landing).location
    for table in INITIAL_ROWS:
        with pytest.raises(InjectedFailure):
            ingest(
                spark, landing.location, location, on_written=fail_after_writing(table)
            )
        assert collect_sorted_rows(
            Warehouse(spark, location).read(table)
        ) == collect_sorted_rows(landing.read(table))
    assert [load.rows_loaded for load in ingest(spark, landing.location, location)] == [
        0,
        0,
        0,
        1,
    ]
    assert read_store_tables(spark, location) == INITIAL_ROWS


def test_since_filter_skips_earlier_runs(spark, landing):
    recent_landing = TableFolder(spark, landing.location, since=day(4))
    assert {row.card_id for row in recent_landing.read(SCRAPED_CARDS).collect()} == {
        5,
        6,
        7,
        8,
    }
    assert collect_sorted_rows(recent_landing.read(PRICES)) == collect_sorted_rows(
        landing.read(PRICES)
    )


def test_ingest_raises_when_store_is_missing(spark, landing, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest(spark, landing.location, str(tmp_path / "mistyped"))


def test_initial_rate_load_starts_one_week_before_first_download(spark, tables):
    body = "DATE,IUMSOIA\n02 Jan 2024,1\n03 Jan 2024,2\n04 Jan 2024,3"
    location = tables(rate_downloads=[(1, day(9), 500, None), (2, day(20), 200, body)])
    assert collect_sorted_rows(load_rates(spark, location)) == [
        (day(2), 2),
        (day(3), 3),
    ]


def test_backfill_matches_incremental_loads_and_is_idempotent(landing):
    cards = landing.read(SCRAPED_CARDS)
    locations = build_location_lookup(landing)
    incremental_store = shallow_clone_store(landing)
    backfill_store = shallow_clone_store(landing)
    for run_date in (day(0), day(4)):
        load_listings(
            incremental_store,
            CardBatch(cards.where(col("run_date") == run_date)),
            locations,
        )

    assert collect_sorted_rows(backfill(backfill_store, cards, locations)) == [
        (day(0), 4, 0, 0, 1, 1),
        (day(4), 4, 1, 2, 2, 3),
    ]
    assert collect_sorted_rows(backfill(backfill_store, cards, locations)) == []
    for table in (PROPERTIES, PRICES, REJECTED_CARDS):
        assert collect_sorted_rows(backfill_store.read(table)) == collect_sorted_rows(
            incremental_store.read(table)
        )


def test_late_arriving_card_is_quarantined_and_counted_once(spark, landing):
    cards = landing.read(SCRAPED_CARDS)
    locations = build_location_lookup(landing)
    store = shallow_clone_store(landing)
    backfill(store, cards, locations)
    rows_before = read_store_tables(spark, store.location)
    land_rows(landing.location, SCRAPED_CARDS, [card(9, "prop9")] * 2)
    for _ in range(2):
        backfill(store, landing.read(SCRAPED_CARDS), locations)
    assert read_store_tables(spark, store.location) == rows_before
    assert collect_sorted_rows(store.read(LATE_CARDS)) == [
        (9, day(0), "run_finished", "prop9", "£1,000 pcm", "1 Elm Road")
    ]
    assert collect_sorted_rows(
        store.read(LOAD_LOG).where("table_name = 'late_cards'").select("rows_loaded")
    ) == [(1,)]


def test_replay_loads_pending_rents_exactly_once_after_failure(spark, landing):
    store = shallow_clone_store(landing)
    backfill(store, landing.read(SCRAPED_CARDS), build_location_lookup(landing))
    with pytest.raises(InjectedFailure):
        replay_rents(
            Warehouse(
                spark, store.location, on_written=fail_after_writing(REJECTED_CARDS)
            )
        )
    pending_row = (3, day(0), 3, 1000, 1, "waiting")
    assert collect_sorted_rows(replay_rents(store)) == [
        (2, day(0), 2, 900, 1, "loaded"),
        pending_row,
    ]
    assert collect_sorted_rows(replay_rents(store)) == [pending_row]
    assert collect_sorted_rows(store.read(PRICES)) == INITIAL_ROWS[PRICES]
    assert collect_sorted_rows(get_pending_cards(store).select("card_id")) == [(3,)]
    assert collect_sorted_rows(store.read(REPLAY_LOG).drop("version")) == [
        (0, 1),
        (1, 1),
    ]


def test_new_store_contains_only_default_areas(warehouse):
    initialize_store(warehouse)
    assert all(map(warehouse.has, STORE_TABLES))
    assert [warehouse.read(table).count() for table in STORE_TABLES] == [0, 0, 0, 0, 14]
    assert ("SW19", "Wimbledon") in collect_sorted_rows(warehouse.read(AREA_CODES))


def test_reinitializing_store_does_not_duplicate_or_drop_rows(
    spark, landing, warehouse
):
    initialize_store(warehouse, landing)
    with warehouse.transaction():
        warehouse.append(PRICES, PRICES.literal(spark, [(1, day(9), 5)]))
    initialize_store(warehouse, landing)
    assert collect_sorted_rows(warehouse.read(PRICES)) == [
        (1, day(0), None),
        (1, day(9), 5),
    ]


def test_history_with_duplicate_key_is_rejected(spark, tables, warehouse):
    with pytest.raises(ConstraintError, match="unique"):
        initialize_store(
            warehouse,
            TableFolder(spark, tables(properties=[property_row(1), property_row(1)])),
        )
    assert Warehouse(spark, warehouse.location).version == 0


def test_orphaned_history_is_logged_by_default_and_rejected_in_strict_mode(
    spark, tables, warehouse
):
    history = TableFolder(spark, tables(prices=[(1, day(0), 5)]))
    with pytest.raises(ConstraintError, match="parent"):
        initialize_store(warehouse, history, strict=True)
    initialize_store(warehouse, history)
    assert collect_sorted_rows(
        warehouse.read(HISTORY_CHECKS).where("violations > 0")
    ) == [("prices", "parent", "properties", 1)]


def test_quarantine_is_idempotent(landing, warehouse):
    for _ in range(2):
        quarantine(
            landing.read(SCRAPED_CARDS), build_location_lookup(landing), warehouse
        )
    reasons = warehouse.read(QUARANTINE).select("card_id", "reason")
    assert collect_sorted_rows(reasons) == [
        (2, "no_address"),
        (3, "bad_location"),
        (4, "bad_id"),
        (5, "bad_price"),
    ]


def test_key_audit_records_duplicate_keys_with_counts(landing, warehouse):
    audit_keys(landing, landing, warehouse)
    assert collect_sorted_rows(warehouse.read(DUPLICATE_KEYS)) == [
        ("prices", 1, day(4), 3, False),
        ("properties", 1, None, 4, True),
        ("properties", 2, None, 2, False),
    ]
