"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest
from pyspark.sql.functions import udf

from rentloom.plans.extract import cards, pages
from rentloom.plans.extract.geocodes import build_location_lookup
from rentloom.plans.history import History
from rentloom.plans.ingest.loads import load_listings
from rentloom.plans.ingest.screening import CardBatch, validate_cards
from rentloom.plans.market import distribution, indicators, lifecycle
from rentloom.plans.mart import dashboard, views
from rentloom.plans.mart.sample import dashboard_sample
from rentloom.plans.quality import scrapes
from rentloom.sources.folder import TableFolder
from rentloom.streaming.pages import start_page_cards
from rentloom.tables import PRICES, PROPERTIES, RESULT_PAGES, SCRAPED_CARDS
from tests.builders import card, card_html, day, page, response
from tests.support import NO_BROADCASTS, get_physical_plan, settings


def get_plan_operators(df):
    return re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plan(df).split("===== Subqueries")[0],
        re.MULTILINE,
    )


def test_property_fact_scans_prices_once_and_prunes_columns(
    spark, sample, no_broadcasts
):
    facts_df = views.property_fact(spark, sample)
    assert sorted(
        re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(facts_df))
    ) == [
        "area_code:string",
        "prop_id:bigint,postcode:string",
        "prop_id:bigint,price_date:date,price:int",
    ]
    assert "Window" not in get_plan_operators(facts_df)


def test_prices_are_never_the_broadcast_side(spark, sample):
    plan = get_physical_plan(views.property_fact(spark, sample))
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_price_with_medians_avoids_per_date_window_sort(spark, sample):
    assert "Window" not in get_plan_operators(
        distribution.price_with_medians(spark, sample)
    )


def test_top_n_queries_apply_partial_limit_before_shuffle(spark, sample):
    assert re.search(
        r"row_number\(\), 100, Partial",
        get_physical_plan(dashboard_sample(spark, sample)),
    )
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(dashboard.cheapest_by_district(spark, sample)),
    )


def test_listing_spells_and_price_changes_shuffle_once(spark, sample):
    for query in (lifecycle.listing_spells, lifecycle.price_changes):
        assert get_plan_operators(query(spark, sample)).count("Exchange") == 1


def test_indicator_correlation_uses_equi_joins(spark, sample, no_broadcasts):
    assert not re.search(
        "NestedLoop|Cartesian",
        get_physical_plan(indicators.rent_indicator_correlation(spark, sample)),
    )


def test_pages_are_tokenised_once_inside_the_jvm(spark, sample):
    for query in (pages.extract_page_cards, pages.crawl_completeness):
        result_df = query(spark, sample)
        assert get_physical_plan(result_df).count("regexp_extract_all(html") == 1
        assert not re.search(
            "Python|Arrow|Pandas", " ".join(get_plan_operators(result_df))
        )


def test_get_first_prices_parses_once_without_sorting(spark, sample):
    first_prices_df = cards.get_first_prices(
        cards.get_cards_with_valid_price(TableFolder(spark, sample).read(SCRAPED_CARDS))
    )
    assert get_physical_plan(first_prices_df).count("RLIKE") == 2
    assert not {"Sort", "SortAggregate"} & set(get_plan_operators(first_prices_df))


def test_snapshot_and_price_load_prune_date_partitions(spark, sample, warehouse):
    with warehouse.transaction():
        warehouse.append(PRICES, PRICES.literal(spark, [(1, day(0), 10)]))
    assert re.search(
        r"PartitionFilters: .*Subquery",
        get_physical_plan(History.of(warehouse).latest().prices),
    )

    landing = TableFolder(spark, sample)
    batch = CardBatch(landing.read(SCRAPED_CARDS))
    _, validated = validate_cards(
        batch, build_location_lookup(landing), warehouse.read(PROPERTIES)
    )
    assert re.search(
        r"PartitionFilters: .*>=.*<=",
        get_physical_plan(warehouse.read(PRICES).where(validated.accepted_within)),
    )


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS], ids=["broadcast", "shuffled"])
def test_load_listings_scans_cards_twice(spark, tables, warehouse, joins):
    rows = [card(1, "prop1"), card(2, "prop2", address="Nowhere"), card(3, "advert")]
    landing = TableFolder(
        spark, tables(scraped_cards=rows, geocode_primary=[response(1)])
    )
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    with settings(spark, joins):
        load_listings(
            warehouse,
            CardBatch(landing.read(SCRAPED_CARDS).where(count_row_udf())),
            build_location_lookup(landing),
        )
    assert rows_read.value == 2 * len(rows)


def test_date_tables_have_no_forced_broadcast(spark, sample, no_broadcasts):
    for query in (
        lifecycle.listing_turnover,
        scrapes.reconcile_cards_with_store,
        indicators.rents_with_indicators,
    ):
        assert "Broadcast" not in get_physical_plan(query(spark, sample))


def test_page_stream_drops_html_before_python_and_shuffle(
    spark, tables, tmp_path, capsys
):
    landing = TableFolder(spark, tables(result_pages=[page(1, card_html())]))
    query = start_page_cards(
        landing.stream(RESULT_PAGES), TableFolder(spark, str(tmp_path))
    )
    query.awaitTermination()
    query.explain()
    downstream_plan, python_operator, _ = re.split(
        "(MapInArrow.*)", capsys.readouterr().out
    )
    assert (
        "Exchange" in downstream_plan
        and "html" not in downstream_plan + python_operator
    )
