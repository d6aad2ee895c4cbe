"""Small input tables covering edge cases: ties, boundary values, nulls, duplicates and skewed keys.

All data, including the malformed strings, is synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, time, timedelta
from decimal import Decimal
from html import escape
from pathlib import Path

from tests import builders
from tests.builders import day

_INT_MAX = 2**31 - 1

_ADDRESSES = [
    *(f"{number} Elm Road" for number in range(1, 13)),
    *(
        "",
        " ",
        "1%20Elm Road",
        "1 ELM ROAD",
        "1\xa0Elm Road",
        "1 Elm\nRoad",
        "🏡" * 100,
        "é" * 101,
        "x" * 2500,
    ),
]
_BAD_IDS = [
    None,
    "",
    "prop",
    "PROP1",
    "prop1\n",
    " prop1",
    "prop1a",
    "prop" + "9" * 19,
    "prop٣",
]
_PRICE_TEXTS = [
    *(
        "£1,000 pcm",
        "£950 pcm",
        "£951 pcm",
        "£1,0,0,0 pcm",
        "£0 pcm",
        "£0002000 pcm",
        "£2,147,483,647 pcm",
    )
    * 3,
    *(
        None,
        "",
        "POA",
        "£300 pw",
        "£, pcm",
        "£1 pcm\n",
        "£1\xa0pcm",
        "£1.50 pcm",
        "£2,147,483,648 pcm",
        "€1 pcm",
    ),
]
_POSTCODES = ["A1 1AA"] * 6 + [
    "A1",
    "A1 ",
    "B2  2BB",
    "B2 1AA",
    "C3 1AA",
    "Z9 9ZZ",
    "a1 1aa",
    " A1",
    "all",
    "",
    None,
]
_AREAS = [
    ("A1", "Ash"),
    ("B2", ' "B", \\ \r\nend '),
    ("C3", "Ash"),
    ("D4", "Unused"),
    ("", ""),
]
_STORED_RUNS = [0, 4, 7, 9, 14, 28, 43, 46, 60, 74, 88, 364, 368, 371, 375, 399, 403]
_LANDED_RUNS = [399, 403, 406, 410, 413]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write the edge-case tables and return their location."""
    rng = random.Random(seed)
    landing_tables = {
        "scraped_cards": _random_cards(rng),
        "result_pages": _random_pages(rng),
        "geocode_primary": _random_responses(rng, builders.primary_body),
        "geocode_alternate": _random_responses(rng, builders.alternate_body),
        "rate_downloads": _random_downloads(rng),
        "close_bars": _random_bars(rng),
    }
    for rows in landing_tables.values():
        rows += rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
        rng.shuffle(rows)
    return builders.write_tables(
        folder,
        **landing_tables,
        properties=[_random_property(rng, prop_id) for prop_id in range(1, 81)],
        prices=_random_prices(rng),
        rates=[
            (day(n), Decimal(rng.randint(300, 500)) / 100)
            for n in (5, 7, 30, 45, 300, 370, 399, 401)
        ],
        closes=[
            (day(n), rng.choice([None, Decimal(400), Decimal(410 + n)]))
            for n in (8, 14, 50, 370, 402, 403)
        ],
        area_codes=_AREAS,
    )


def _random_id_text(rng: random.Random) -> str | None:
    valid_id = f"prop{rng.choice(['', '', '00'])}{rng.randint(70, 110)}"
    return rng.choices(
        ["prop75", valid_id, "prop" + "9" * 18, rng.choice(_BAD_IDS)], [33, 55, 2, 10]
    )[0]


def _random_cards(rng: random.Random) -> list[tuple]:
    rows = []
    for card_id in rng.sample(range(-20, 2000), 400):
        run = rng.choice(_LANDED_RUNS)
        delay = timedelta(
            minutes=10 * rng.randint(0, 80), microseconds=rng.choice([0, 0, 0, 1])
        )
        address = rng.choice([_ADDRESSES[0], *rng.choices([None, *_ADDRESSES], k=2)])
        scrape_kwargs = {
            "run": run,
            "search": rng.randint(1, 3),
            "page": rng.randint(1, 3),
        }
        scraped_at = datetime.combine(day(run), time(13)) + delay
        rows.append(
            builders.card(
                card_id,
                _random_id_text(rng),
                rng.choice(_PRICE_TEXTS),
                address,
                at=scraped_at,
                **scrape_kwargs,
            )
        )
    return [*rows, builders.card(2001, "unreadable", run=420)]


def _random_pages(rng: random.Random) -> list[tuple]:
    def random_card_html() -> str:
        field_values = (
            _random_id_text(rng),
            rng.choice(_PRICE_TEXTS),
            rng.choice(_ADDRESSES),
        )
        markup = builders.card_html(*(escape(value or "") for value in field_values))
        missing_selector = rng.choice(
            [
                "propertyCard-anchor",
                "propertyCard-priceValue",
                "title",
                *["nothing"] * 9,
            ]
        )
        return (
            markup.replace(missing_selector, f"x-{missing_selector}")
            + '<i class="propertyCard-priceValue">£7 pcm</i>'
        )

    def random_page_html() -> str | None:
        button = f'<button title="Next page"{rng.choice(["", " disabled"])}>'
        return rng.choices(
            [
                None,
                "".join(random_card_html() for _ in range(rng.randint(0, 6))) + button,
            ],
            [1, 9],
        )[0]

    return [
        builders.page(
            page_id,
            random_page_html(),
            rng.choice(_LANDED_RUNS),
            rng.randint(1, 3),
            rng.randint(1, 2),
        )
        for page_id in range(40)
    ]


def _random_responses(rng: random.Random, build_body) -> list[tuple]:
    latitudes = [
        51.5,
        51,
        51.123456785,
        51.123456775,
        -0.000000004,
        95.0,
        99.999999996,
        1e300,
        "51.5",
        None,
        True,
    ]
    longitudes = [-0.1, 0, 0.0712345678901234, 179.9, -999.99999999, 1000]

    def random_body() -> str | None:
        json_body = build_body(
            rng.choice(latitudes),
            rng.choice(longitudes),
            rng.choice([*_POSTCODES, "A1 1AA 1AA1"]),
        )
        return rng.choices(
            [
                json_body,
                rng.choice(
                    [None, "", "[]", "null", "<html>", json_body[:-1], json_body + "x"]
                ),
            ],
            [4, 1],
        )[0]

    statuses = [200] * 8 + [299, 300, 500, None]
    return [
        builders.response(
            response_id,
            rng.choice([*_ADDRESSES, "Never Scraped"]),
            random_body(),
            rng.choice(statuses),
            datetime.combine(day(399), time(13))
            + timedelta(seconds=rng.uniform(-9e3, 9e4)),
        )
        for response_id in range(60)
    ]


def _random_downloads(rng: random.Random) -> list[tuple]:
    rate_values = [
        "3.5",
        "4",
        "-0.00005",
        "3.12345",
        "99.99994",
        "99.99995",
        "007.5",
        "",
        "n/a",
        "1e1",
        ".5",
        "3,x",
        " 3",
    ]

    def random_csv_line() -> str:
        rate_date = day(rng.randint(395, 415))
        date_strings = [f"{rate_date:%d %b %Y}"] * 4 + [
            f"{rate_date}",
            f"{rate_date:%d %b %Y}".upper(),
            "30 Feb 2025",
            "2025-2-3",
        ]
        return rng.choices(
            [
                f"{rng.choice(date_strings)},{rng.choice(rate_values)}",
                "",
                "DATE,IUMSOIA",
            ],
            [10, 1, 1],
        )[0]

    def random_body() -> str | None:
        header = rng.choice(["DATE,IUMSOIA"] * 6 + ["date,iumsoia", "DATE,IUMSOIA,X"])
        text = rng.choice(["\n", "\r\n"]).join(
            [header, *(random_csv_line() for _ in range(rng.randint(0, 12)))]
        )
        return rng.choice([None, "", text + "\r", *[text, text + "\n"] * 4])

    return [
        (
            n,
            day(rng.choice(_LANDED_RUNS)),
            rng.choice([200] * 6 + [302, None]),
            random_body(),
        )
        for n in range(40)
    ]


def _random_bars(rng: random.Random) -> list[tuple]:
    close_prices = [
        400.5,
        437.015625,
        437.046875,
        -1.0,
        9999999.999996,
        None,
        float("nan"),
        float("inf"),
    ]
    return [
        builders.bar(
            bar_id,
            rng.randint(1, 30),
            datetime.combine(
                day(rng.randint(400, 410)), rng.choice([time(0), time(23, 59)])
            ),
            rng.choice(close_prices),
            rng.choice(_LANDED_RUNS),
        )
        for bar_id in range(100)
    ]


def _random_property(rng: random.Random, prop_id: int) -> tuple:
    nearby_coords = Decimal("51.49") + Decimal("0.005") * rng.randint(0, 5), Decimal(
        "0.0025"
    ) * rng.randint(-6, 6)
    outlier_coords = rng.choice(["-99.99999999", "90", "0"]), rng.choice(
        ["999.99999999", "-180", "0"]
    )
    coords = rng.choices(
        [("51.5", "-0.001"), nearby_coords, outlier_coords], [33, 60, 7]
    )[0]
    address = rng.choice(["1 Elm Road", "2 Elm Road", "1 elm road!"])
    return builders.property_row(prop_id, address, rng.choice(_POSTCODES), *coords)


def _random_prices(rng: random.Random) -> list[tuple]:
    rows = []
    for prop_id in range(3, 83):
        start_index = rng.randrange(len(_STORED_RUNS))
        base_price = rng.choice([900, 1000, 1100, 1101, 1500, 1700])
        for run in _STORED_RUNS[start_index : start_index + rng.choice([1, 2, 5, 17])]:
            price = rng.choices(
                [base_price, base_price + 1, None, 0, -300, _INT_MAX, -_INT_MAX],
                [70, 10, 10, 4, 2, 3, 1],
            )[0]
            if rng.random() < 0.85:
                rows.append((prop_id, day(run), None if run == 9 else price))
    rng.shuffle(rows)
    return rows
