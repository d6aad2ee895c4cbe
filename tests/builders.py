"""Builders for small test input tables. All addresses, pages and service responses are synthetic."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rentloom import tables
from rentloom.tables import Table

INPUT_TABLES = (
    tables.SCRAPED_CARDS,
    tables.RESULT_PAGES,
    tables.GEOCODE_PRIMARY,
    tables.GEOCODE_ALTERNATE,
    tables.RATE_DOWNLOADS,
    tables.CLOSE_BARS,
    *tables.STORE_TABLES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(offset)


def land_rows(folder: Path | str, table: Table, rows: Sequence[Sequence]) -> None:
    """Append ``rows`` to ``table`` as a new Parquet file under ``folder``."""

    def to_arrow_type(data_type: str) -> pa.DataType:
        return _ARROW_TYPES.get(data_type) or pa.decimal128(
            *map(int, re.findall(r"\d+", data_type))
        )

    schema = pa.schema(
        {name: to_arrow_type(data_type) for name, data_type in table.columns.items()}
    )
    table_path = Path(folder) / f"{table.file_name or table.name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_path / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(folder: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write all input tables and return their location. Tables not in ``rows_by_table`` are empty."""
    assert set(rows_by_table) <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        land_rows(folder, table, rows_by_table.get(table.name, ()))
    return str(folder)


def card(
    card_id,
    id_text,
    price_text="£1,000 pcm",
    address="1 Elm Road",
    run=0,
    search=1,
    page=1,
    at=None,
) -> tuple:
    """Build a ``scraped_cards`` row."""
    return (
        card_id,
        search,
        day(run),
        at or datetime.combine(day(run), time(13)),
        page,
        1,
        id_text,
        price_text,
        address,
    )


def page(page_id, html, run=0, search=1, page_no=1) -> tuple:
    """Build a ``result_pages`` row."""
    return (
        page_id,
        search,
        day(run),
        datetime.combine(day(run), time(13)),
        page_no,
        html,
    )


def card_html(id_text="prop1", price_text="£1,000 pcm", address="1 Elm Road") -> str:
    """Build the HTML for a well-formed card."""
    return (
        f'<div class="l-searchResult"><div><a class="propertyCard-anchor" id="{id_text}"></a>'
        f'<address class="propertyCard-address" title="{address}">Map</address>'
        f'<span class="propertyCard-priceValue">{price_text}</span></div></div>'
    )


def request_for(address: str) -> str:
    """Build the geocoder request string for an address."""
    return f"{address}, London, UK".replace(" ", "%20")


def primary_body(latitude=51.5, longitude=-0.1, postcode="A1 1AA") -> str:
    """Build a JSON response body for the primary geocoder."""
    components = [{"long_name": "Elm Road", "types": ["route"]}]
    if postcode is not None:
        components.append({"long_name": postcode, "types": ["postal_code"]})
    geometry = {"location": {"lat": latitude, "lng": longitude}}
    return json.dumps(
        {"results": [{"address_components": components, "geometry": geometry}]}
    )


def alternate_body(latitude=51.5, longitude=-0.1, postcode="A1 1AA") -> str:
    """Build a JSON response body for the alternate geocoder."""
    resource = {
        "address": {"postalCode": postcode},
        "geocodePoints": [{"coordinates": [latitude, longitude]}],
    }
    return json.dumps({"resourceSets": [{"resources": [resource]}]})


def response(
    response_id, address="1 Elm Road", body=primary_body(), status=200, at=None
) -> tuple:
    """Build a ``geocode_primary`` or ``geocode_alternate`` row."""
    return (
        response_id,
        request_for(address),
        at or datetime(2024, 1, 1, 14),
        status,
        body,
    )


def bar(bar_id, pull_id, at: datetime, close_price, run=0) -> tuple:
    """Build a ``close_bars`` row."""
    return bar_id, pull_id, day(run), at, None, None, None, close_price, None


def property_row(
    prop_id, address="1 Elm Road", postcode="A1 1AA", latitude="51.5", longitude="-0.1"
) -> tuple:
    """Build a ``properties`` row."""
    return prop_id, address, postcode, Decimal(latitude), Decimal(longitude)
