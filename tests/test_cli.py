"""End-to-end CLI tests, from store creation to dashboard export."""

import json

import pytest

from rentloom.catalog import get_named_queries
from rentloom.cli import main
from rentloom.plans.mart.refresh import MART_TABLES, refresh
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import Warehouse
from rentloom.streaming.listings import current_listings
from rentloom.tables import GEOCODE_PRIMARY, PRICES, PROPERTY_FACT, SCRAPED_CARDS
from tests.builders import (
    alternate_body,
    card,
    day,
    property_row,
    land_rows,
    primary_body,
    request_for,
    response,
)
from tests.support import collect_sorted_rows


def test_pipeline_from_store_creation_to_dashboard_export(
    spark, tables, tmp_path, capsys
):
    landing = tables(
        scraped_cards=[card(1, "prop1")],
        geocode_primary=[response(1, body=primary_body(postcode="SW4"))],
    )
    store, mart, export, report = (
        str(tmp_path / name) for name in ("store", "mart", "export", "report")
    )
    main(["create-store", store], spark)
    main(["run", landing, store, mart], spark)
    land_rows(landing, SCRAPED_CARDS, [card(2, "prop1", "£900 pcm", run=4)])
    main(["backfill", landing, store], spark)
    main(["refresh", store, mart, "--incremental"], spark)
    assert Warehouse(spark, mart).read(PROPERTY_FACT).count() == 4

    main(["query", "price_by_district", store, "--output", report], spark)
    assert collect_sorted_rows(spark.read.parquet(report)) == [("Clapham", 900.0, 1)]

    capsys.readouterr()
    main(["export", mart, export], spark)
    extract_df = spark.read.csv(capsys.readouterr().out.strip(), header=True)
    assert (
        "2024-01-05",
        "January",
        "2024",
        "SW4",
        "Clapham",
        "900",
        "900",
        "1",
    ) in collect_sorted_rows(extract_df)


def test_stream_processes_backlog_one_file_per_batch(spark, tables, tmp_path):
    landing = tables(scraped_cards=[card(1, "prop1")])
    land_rows(landing, SCRAPED_CARDS, [card(2, "prop1", "£900 pcm", run=4)])
    main(
        ["stream", "latest-listings", landing, str(tmp_path), "--files-per-batch", "1"],
        spark,
    )
    target = Warehouse(spark, str(tmp_path))
    assert target.version == 2
    assert collect_sorted_rows(current_listings(target)) == [
        (1, day(0), day(4), 900, "1 Elm Road", True)
    ]


def test_rent_facts_stream_reads_only_published_store_data(spark, tables, tmp_path):
    landing = tables(
        area_codes=[("A1", "Ash")],
        properties=[property_row(1)],
        prices=[(1, day(0), 800)],
        scraped_cards=[card(1, "prop1", run=4), card(2, "prop2")],
        geocode_alternate=[response(1, body=alternate_body())],
    )
    store = str(tmp_path / "store")
    mart = str(tmp_path / "mart")
    with pytest.raises(FileNotFoundError):
        main(["stream", "rent-facts", store, mart], spark)
    main(["create-store", store, "--history", landing], spark)
    main(["stream", "rent-facts", store, mart], spark)
    assert Warehouse(spark, mart).read(PROPERTY_FACT).count() == 2

    main(["ingest", landing, store, "--geocoder", "alternate"], spark)
    Warehouse(spark, store).append(PRICES, PRICES.literal(spark, [(1, day(9), 1)]))
    main(["stream", "rent-facts", store, mart], spark)
    streamed = Warehouse(spark, mart)
    rebuilt = refresh(spark, store, str(tmp_path / "rebuilt"))
    assert [fact[2:] for fact in collect_sorted_rows(streamed.read(PROPERTY_FACT))] == [
        (900, 900, 2)
    ] * 2 + [(1000, 1000, 1)] * 2
    assert all(
        collect_sorted_rows(streamed.read(table))
        == collect_sorted_rows(rebuilt.read(table))
        for table in MART_TABLES
    )


def test_failed_geocoder_calls_are_written_to_new_table(spark, tmp_path):
    land_rows(tmp_path, SCRAPED_CARDS, [card(1, "prop1")])
    url_file = tmp_path / "url.txt"
    url_file.write_text(f"{tmp_path.as_uri()}/no-such-service/{{request}}\n")
    main(["geocode", str(tmp_path), "--url-file", str(url_file)], spark)
    responses_df = (
        TableFolder(spark, str(tmp_path))
        .read(GEOCODE_PRIMARY)
        .select("request", "http_status")
    )
    assert collect_sorted_rows(responses_df) == [(request_for("1 Elm Road"), None)]


def test_every_named_query_is_listed_with_a_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == get_named_queries().keys()
        and "refresh_mart" in descriptions
    )
