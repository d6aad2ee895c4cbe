"""Tests for building, refreshing and exporting the mart, and for the scheduled pipeline run."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from rentloom.operators.constraints import ConstraintError
from rentloom.plans.history import History
from rentloom.plans.ingest.recovery import InjectedFailure, fail_after_writing
from rentloom.plans.ingest.store import shallow_clone_store
from rentloom.plans.mart import schedule
from rentloom.plans.mart.dashboard import compute_price_histogram
from rentloom.plans.mart.export import RENT_EXTRACT, export_star
from rentloom.plans.mart.live import register_views
from rentloom.plans.mart.publish import publish
from rentloom.plans.mart.refresh import (
    MART_TABLES,
    merge_changes,
    rebuild_mart,
    refresh,
)
from rentloom.sources.files import Files
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import TableCatalog, Warehouse
from rentloom.tables import (
    AREA_CODES,
    AREA_DIM,
    DATE_DIM,
    PRICES,
    PROPERTIES,
    PROPERTY_FACT,
)
from tests.builders import (
    alternate_body,
    bar,
    card,
    card_html,
    day,
    property_row,
    page,
    response,
)
from tests.support import collect_sorted_rows

FACT_ROWS = [
    (day(0), "A1", 1250, 1250, 3),
    (day(0), "all", 2500, 1501, 4),
    (day(4), "A1", None, None, 1),
    (day(4), "all", None, None, 1),
]


@pytest.fixture
def location(tables):
    return tables(
        area_codes=[("A1", "Ash")],
        properties=[
            property_row(1),
            property_row(2, postcode="A1"),
            property_row(3),
            property_row(4, postcode="Z9 9ZZ"),
        ],
        prices=[
            (1, day(0), 1000),
            (2, day(0), 1501),
            (3, day(0), None),
            (4, day(0), 5000),
            (3, day(4), None),
        ],
        scraped_cards=[card(1, "prop1", run=7)],
    )


@pytest.fixture
def store(spark, location):
    return shallow_clone_store(TableFolder(spark, location))


def add(store, table, *rows):
    with store.transaction():
        store.append(table, table.literal(store.spark, rows))


def read_mart_tables(spark, location):
    mart = Warehouse(spark, str(location))
    return {table: collect_sorted_rows(mart.read(table)) for table in MART_TABLES}


def test_views_reflect_only_committed_loads(spark, store):
    register_views(TableCatalog(spark, store.location))
    assert (
        collect_sorted_rows(
            spark.sql("SELECT * FROM area_fact UNION SELECT * FROM all_fact")
        )
        == FACT_ROWS
    )
    assert collect_sorted_rows(spark.sql("SELECT * FROM date_dim")) == [
        (day(0), "January", 2024),
        (day(4), "January", 2024),
    ]
    assert collect_sorted_rows(
        spark.sql("SELECT prop_id, area_code, price FROM current_properties")
    ) == [(3, "A1", None)]

    concurrent_writer = Warehouse(spark.newSession(), store.location)
    with concurrent_writer.transaction():
        concurrent_writer.append(
            PRICES, PRICES.literal(concurrent_writer.spark, [(4, day(7), 900)])
        )
        assert (
            collect_sorted_rows(spark.sql("SELECT * FROM property_fact")) == FACT_ROWS
        )
    assert collect_sorted_rows(spark.sql("SELECT * FROM property_fact")) == [
        *FACT_ROWS,
        (day(7), "all", 900, 900, 1),
    ]
    assert collect_sorted_rows(
        spark.sql("SELECT prop_id, area_code, price FROM current_properties")
    ) == [(4, None, 900)]


def test_price_histogram_rounds_half_away_from_zero(spark):
    prices = spark.createDataFrame(
        [(1499,), (1500,), (1700,), (-100,), (None,)], "price int"
    )
    assert collect_sorted_rows(compute_price_histogram(prices)) == [
        (None, 1),
        (-200, 1),
        (1400, 1),
        (1600, 1),
        (1800, 1),
    ]


def test_failed_refresh_leaves_mart_unchanged(spark, store, tmp_path):
    area_folders = refresh(spark, store.location, str(tmp_path)).folders(AREA_DIM)
    rows_before = read_mart_tables(spark, tmp_path)
    add(store, PRICES, (1, day(7), 900))
    with pytest.raises(InjectedFailure):
        rebuild_mart(
            History.of(store),
            Warehouse(
                spark, str(tmp_path), on_written=fail_after_writing(PROPERTY_FACT)
            ),
        )
    assert read_mart_tables(spark, tmp_path) == rows_before

    mart = refresh(spark, store.location, str(tmp_path))
    assert collect_sorted_rows(mart.read(PROPERTY_FACT)) == [
        *FACT_ROWS,
        (day(7), "A1", 900, 900, 1),
        (day(7), "all", 900, 900, 1),
    ]
    assert mart.folders(AREA_DIM) == area_folders


def test_facts_for_new_area_require_dimension_refresh(spark, store, tmp_path):
    refresh(spark, store.location, str(tmp_path))
    add(store, AREA_CODES, ("Z9", "Zed"))
    with pytest.raises(ConstraintError, match="area_dim"):
        refresh(spark, store.location, str(tmp_path))
    assert read_mart_tables(spark, tmp_path)[PROPERTY_FACT] == FACT_ROWS
    refreshed_mart = refresh(spark, store.location, str(tmp_path), renew_areas=True)
    assert (day(0), "Z9", 5000, 5000, 1) in collect_sorted_rows(
        refreshed_mart.read(PROPERTY_FACT)
    )


def test_merge_matches_full_refresh_and_skips_unchanged_partitions(
    spark, store, tmp_path
):
    mart = refresh(spark, store.location, str(tmp_path / "merged"))
    folders_before = set(mart.folders(PROPERTY_FACT))
    add(store, PRICES, (4, day(4), 700), (4, day(7), 800))

    assert collect_sorted_rows(
        merge_changes(store, mart).select("price_date", "area_code", "action")
    ) == [
        (day(4), "A1", "unchanged"),
        (day(4), "all", "updated"),
        (day(7), "all", "inserted"),
    ]
    assert [
        folder.split("/")[1]
        for folder in folders_before & set(mart.folders(PROPERTY_FACT))
    ] == ["price_date=2024-01-01"]
    version = mart.version
    assert (
        collect_sorted_rows(merge_changes(store, mart)) == []
        and mart.version == version
    )
    refresh(spark, store.location, str(tmp_path / "full"))
    assert read_mart_tables(spark, tmp_path / "merged") == read_mart_tables(
        spark, tmp_path / "full"
    )


def test_merge_detects_property_area_change(spark, store, tmp_path):
    add(store, PROPERTIES, property_row(5, postcode=None))
    add(store, PRICES, (5, day(4), 600))
    mart = refresh(spark, store.location, str(tmp_path))
    with store.transaction():
        store.upsert(PROPERTIES, PROPERTIES.literal(spark, [property_row(5)]))
    assert collect_sorted_rows(merge_changes(store, mart)) == [
        (day(4), "A1", 600, 600, 2, "updated"),
        (day(4), "all", 600, 600, 2, "unchanged"),
    ]


def test_merge_requires_prior_full_refresh(store, warehouse):
    with pytest.raises(ValueError, match="full refresh"):
        merge_changes(store, warehouse)


def test_partial_publish_failure_leaves_all_tables_unchanged(
    spark, store, tmp_path, monkeypatch
):
    def read_published_tables():
        paths = {
            table: f"{tmp_path}/published/{table.name}.parquet" for table in MART_TABLES
        }
        return {
            table: collect_sorted_rows(spark.read.parquet(path))
            for table, path in paths.items()
        }

    def fail_on_staged_fact_move(files, name, new_name, original_move=Files.move):
        if name.startswith("_drafts") and PROPERTY_FACT.name in name:
            raise OSError("storage went away")
        original_move(files, name, new_name)

    publish(refresh(spark, store.location, str(tmp_path)))
    rows_before = read_mart_tables(spark, tmp_path)
    add(store, PRICES, (1, day(7), 900))
    mart = refresh(spark, store.location, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Files, "move", fail_on_staged_fact_move)
        publish(mart)
    assert read_published_tables() == rows_before
    publish(mart)
    assert read_published_tables() == read_mart_tables(spark, tmp_path) != rows_before


def test_export_overwrites_previous_output_unless_facts_are_dropped(spark, tmp_path):
    facts = PROPERTY_FACT.literal(spark, FACT_ROWS[2:3])
    dates = DATE_DIM.literal(spark, [(day(4), "January", 2024)])
    target = export_star(
        facts, dates, AREA_DIM.literal(spark, [("A1", "Old")]), str(tmp_path)
    )
    export_star(
        facts, dates, AREA_DIM.literal(spark, [("A1", 'Ash, "Upper"')]), str(tmp_path)
    )
    with pytest.raises(ConstraintError):
        export_star(
            facts, dates, AREA_DIM.literal(spark, [("B2", "Birch")]), str(tmp_path)
        )

    assert collect_sorted_rows(target.read(RENT_EXTRACT)) == [
        (day(4), "January", 2024, "A1", 'Ash, "Upper"', None, None, 1)
    ]
    (csv_file,) = (tmp_path / "rent_extract.csv").rglob("*.csv")
    assert csv_file.read_text().splitlines() == [
        "price_date,month_name,year_number,area_code,district,avg_price,median_price,num_properties",
        '2024-01-05,January,2024,A1,"Ash, ""Upper""",,,1',
    ]


def test_failed_task_is_retried_after_two_hours(
    spark, location, store, tmp_path, monkeypatch
):
    original_ingest = schedule.ingest
    retry_delays = []

    def ingest_then_fail_once(*args, **kwargs):
        original_ingest(*args, **kwargs)
        if not retry_delays:
            raise OSError("storage went away")

    monkeypatch.setattr(schedule, "ingest", ingest_then_fail_once)
    monkeypatch.setattr(schedule, "sleep", retry_delays.append)
    reports = schedule.run(spark, location, store.location, str(tmp_path))
    assert retry_delays == [7200]
    assert reports == [
        schedule.TaskReport(
            "ingest",
            "succeeded",
            2,
            {"properties": 0, "prices": 1, "rates": 0, "closes": 0},
        ),
        schedule.TaskReport(
            "refresh",
            "succeeded",
            1,
            {"date_dim": 3, "property_fact": 6, "current_properties": 1},
        ),
    ]


def test_mart_refresh_is_skipped_after_failed_ingest(spark, store, tmp_path):
    with pytest.raises(
        schedule.RunFailed, match="ingest failed, refresh skipped"
    ) as exc_info:
        schedule.run(
            spark,
            str(tmp_path / "nothing"),
            store.location,
            str(tmp_path / "mart"),
            timedelta(0),
        )
    assert [report.attempts for report in exc_info.value.reports] == [2, 0]
    assert not (tmp_path / "mart").exists()


def test_pages_to_mart_builds_facts_per_geocoder(spark, tables):
    location = tables(
        area_codes=[("A1", "Ash"), ("B2", "Birch")],
        properties=[property_row(9)],
        prices=[(9, day(0), 700)],
        closes=[(day(4), None)],
        result_pages=[
            page(1, card_html() + card_html("prop2", "£2,000 pcm", "2 Oak Road"), run=4)
        ]
        * 2,
        geocode_primary=[response(1), response(2, "2 Oak Road")],
        geocode_alternate=[response(1, body=alternate_body(postcode="B2 2BB"))],
        rate_downloads=[(1, day(4), 200, "DATE,IUMSOIA\n03 Jan 2024,3.2")],
        close_bars=[bar(1, 1, datetime(2024, 1, 4), 401.5, run=4)],
    )
    as_of_values = Decimal("3.2"), Decimal("401.5")
    existing_facts = [(day(0), area, 700, 700, 1, None, None) for area in ("A1", "all")]
    assert collect_sorted_rows(schedule.pages_to_mart(spark, location)) == [
        *(("alternate", *fact) for fact in existing_facts),
        *(
            ("alternate", day(4), area, 1000, 1000, 1, *as_of_values)
            for area in ("B2", "all")
        ),
        *(("primary", *fact) for fact in existing_facts),
        *(
            ("primary", day(4), area, 1500, 1500, 2, *as_of_values)
            for area in ("A1", "all")
        ),
    ]
