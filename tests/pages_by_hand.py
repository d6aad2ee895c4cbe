"""Reference result page parser built on ``html.parser``, used to independently check the Spark implementation."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tests.support import fetch_sql_rows


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("page")]

    def handle_starttag(self, tag, attrs):
        self.open.append(
            SubElement(
                self.open[-1],
                tag,
                {name: value or "" for name, value in reversed(attrs)},
            )
        )

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.open[-1], "text").text = data


def parse(html: str | None) -> Element:
    """Parse an HTML page into an element tree."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def find_by_class(parent: Element, class_name: str) -> Iterator[Element]:
    """Iterate over the elements with the given CSS class, in document order."""
    return (
        element
        for element in parent.iter()
        if class_name in element.get("class", "").split()
    )


def extract_cards(html: str | None) -> list[tuple]:
    """Extract the ID, price text and address of each card."""
    cards = []
    for card in find_by_class(parse(html), "l-searchResult"):
        price = next(find_by_class(card, "propertyCard-priceValue"), None)
        cards.append(
            (
                next(find_by_class(card, "propertyCard-anchor"), {}).get("id"),
                (
                    None
                    if price is None
                    else re.sub(r"[ \t\n\f\r]+", " ", "".join(price.itertext())).strip(
                        " "
                    )
                ),
                next(find_by_class(card, "propertyCard-address"), {}).get("title"),
            )
        )
    return cards


def read_all_cards(location: str) -> list[tuple]:
    """Return one row per card: page ID, position, search ID, page number, run date and the three extracted fields."""
    pages = fetch_sql_rows(
        "SELECT DISTINCT page_id, search_id, page_no, run_date, html FROM result_pages",
        location,
    )
    return [
        (page_id, pos, *page_metadata, *card_fields)
        for page_id, *page_metadata, html in pages
        for pos, card_fields in enumerate(extract_cards(html), start=1)
    ]
