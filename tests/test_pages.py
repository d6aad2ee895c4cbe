"""Tests for extracting listing cards from result pages. The malformed and edge-case HTML is synthetic."""

from collections import defaultdict
from datetime import datetime

import pytest

from rentloom.plans.extract.pages import crawl_completeness, extract_page_cards
from rentloom.plans.ingest.pages import PAGE_LOG, ingest_pages, pages_to_store
from rentloom.plans.ingest.screening import REJECTED_PAGE_CARDS
from rentloom.plans.ingest.sql import LOADED_PRICES
from rentloom.sources.folder import TableFolder
from tests import pages_by_hand
from tests.builders import card_html, page, response
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_rows

VALID_CARD = ("prop1", "£1,000 pcm", "1 Elm Road")
NULL_CARD = (None, None, None)
PRICE_HTML = '<span class="propertyCard-priceValue">£5 pcm</span>'

EDGE_CASE_PAGES = [
    (None, []),
    (
        '<div class="l-searchResults L-SEARCHRESULT x-l-searchResult" data-class="l-searchResult">',
        [],
    ),
    ('<p title=" class=" id="l-searchResult">class="l-searchResult"</p>', []),
    (f"<!-- {card_html()} --><script>s = '{card_html()}'</script>", []),
    (
        f'{PRICE_HTML}<li class="a\tl-searchResult b"><link></li>{PRICE_HTML}{card_html()}',
        [NULL_CARD, VALID_CARD],
    ),
    (
        f'<DIV CLASS = "l-searchResult"><div><div></div></Div>{PRICE_HTML}</div>',
        [(None, "£5 pcm", None)],
    ),
    (f'<div class="l-searchResult"><div>{card_html()}', [NULL_CARD, VALID_CARD]),
    (
        card_html().replace(" id=", " data-id=").replace(" title=", " x-title="),
        [(None, "£1,000 pcm", None)],
    ),
    (
        card_html().replace("<a ", '<a class="propertyCard-anchor"></a><a '),
        [(None, *VALID_CARD[1:])],
    ),
    (card_html("", "", ""), [("", "", "")]),
    (card_html(address=" a > b </div> "), [("prop1", "£1,000 pcm", " a > b </div> ")]),
    (
        card_html(price_text="\n <span>&pound;1,</span>000<!-- x -->\r\n<b>pcm</b> "),
        [VALID_CARD],
    ),
    (
        card_html(address="1&comma; A &AMP; B &fjlig;"),
        [("prop1", "£1,000 pcm", "1, A & B fj")],
    ),
    (
        card_html(price_text="&nbsp;1 < 2 &lt;b&gt;"),
        [("prop1", "\xa01 < 2 <b>", "1 Elm Road")],
    ),
    (
        card_html(
            "prop&#49;",
            address="&amp;lt; &#x1F3E1;&#0233;&#146; &quot;A&B&unknown; amp &#99999999999;&#xD800;",
        ),
        [("prop1", "£1,000 pcm", '&lt; 🏡é’ "A&B&unknown; amp ��')],
    ),
    (
        card_html(address="x" * 200_000, price_text="<i>" * 3000 + "1" + "</i>" * 3000),
        [("prop1", "1", "x" * 200_000)],
    ),
]


@pytest.fixture(params=["sample", "awkward"])
def location(request):
    return request.getfixturevalue(request.param)


def test_extracts_cards_from_edge_case_html(spark, tables):
    location = tables(
        result_pages=[
            page(page_id, html) for page_id, (html, _) in enumerate(EDGE_CASE_PAGES)
        ]
        * 2
    )
    cards_by_page = defaultdict(list)
    for page_id, _, _, *fields in collect_sorted_rows(
        extract_page_cards(spark, location)
    ):
        cards_by_page[page_id].append(tuple(fields))
    assert [cards_by_page[page_id] for page_id in range(len(EDGE_CASE_PAGES))] == [
        cards for _, cards in EDGE_CASE_PAGES
    ]


def test_extracted_cards_match_reference_html_parser(spark, location):
    expected = [
        (page_id, pos, *rest)
        for page_id, pos, _, _, *rest in pages_by_hand.read_all_cards(location)
    ]
    assert_same_rows(extract_page_cards(spark, location), expected)


def test_crawl_completeness_matches_reference_implementation(spark, location):
    crawls = defaultdict(list)
    query = "SELECT DISTINCT page_id, search_id, run_date, page_no, html FROM result_pages ORDER BY page_id"
    for _, search_id, run_date, page_no, html in fetch_sql_rows(query, location):
        crawls[search_id, run_date].append((page_no, html))

    def summarize_crawl(fetches):
        pages = dict(fetches)
        card_counts = [
            len(pages_by_hand.extract_cards(html)) for html in pages.values()
        ]
        buttons = pages_by_hand.parse(pages[max(pages)]).iter("button")
        reached_last_page = any(
            button.get("title") == "Next page" and "disabled" in button.attrib
            for button in buttons
        )
        is_complete = (
            reached_last_page
            and all(card_counts)
            and sorted(pages) == list(range(1, max(pages) + 1))
        )
        return (
            len(fetches),
            len(pages),
            max(pages),
            sum(card_counts),
            card_counts.count(0),
            reached_last_page,
            is_complete,
        )

    expected = [
        (*crawl_key, *summarize_crawl(fetches)) for crawl_key, fetches in crawls.items()
    ]
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(crawl_completeness(spark, location), expected)


def test_page_ingestion_matches_card_ingestion(spark, tables, location):
    cards = [
        (
            page_id * 1000 + pos,
            search_id,
            run_date,
            datetime(2024, 1, 1),
            page_no,
            pos,
            *fields,
        )
        for page_id, pos, search_id, page_no, run_date, *fields in pages_by_hand.read_all_cards(
            location
        )
    ]
    cards_location = tables(
        scraped_cards=cards,
        geocode_primary=fetch_sql_rows("FROM geocode_primary", location),
        properties=fetch_sql_rows("FROM stored_properties", location),
        prices=fetch_sql_rows("FROM stored_prices", location),
    )
    expected_sql = f"""WITH {LOADED_PRICES}
        SELECT *, prop_id IN (SELECT prop_id FROM new_properties) FROM new_prices JOIN properties USING (prop_id)"""
    assert_same_rows(
        pages_to_store(spark, location), fetch_sql_rows(expected_sql, cards_location)
    )


def test_page_ingestion_is_idempotent(spark, tables, warehouse):
    pages = [page(1, card_html() + card_html("prop2", "POA")), page(2, None)]
    landing = TableFolder(
        spark, tables(result_pages=pages * 2, geocode_primary=[response(1)])
    )
    ingest_pages(landing, warehouse)
    ingest_pages(landing, warehouse)
    assert [row[1:] for row in collect_sorted_rows(warehouse.read(PAGE_LOG))] == [
        (2, 2, 2, 1),
        (2, 2, 0, 0),
    ]
    rejected_df = warehouse.read(REJECTED_PAGE_CARDS).select(
        "table_name", "page_id", "pos", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [("prices", 1, 2, "bad_price")]
