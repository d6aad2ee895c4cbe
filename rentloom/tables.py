"""Table definitions for the landing zone, store and mart: schemas, keys and constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and storage layout.

    Attributes:
        name: The table's name in a warehouse or database.
        columns: Ordered mapping of column name to Spark SQL type.
        key: Primary key columns. In landing tables, rows with the same key are duplicates.
        required: Non-nullable columns, in addition to the key.
        max_lengths: Maximum length in characters per string column.
        parents: Tables referenced by foreign key. The foreign key columns have the same names as the parent's key.
        date_column: The column that holds the row's date, if any.
        partitioned: Whether the table is partitioned by ``date_column``.
        summary: Whether the table has only a few rows per date, regardless of source size.
        file_name: The table's name in a plain folder, if different from ``name``.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parents: tuple[Table, ...] = ()
    date_column: str | None = None
    partitioned: bool = False
    summary: bool = False
    file_name: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        return self.literal(spark, [[None] * len(self.columns)]).where(lit(False))

    def literal(self, spark: SparkSession, rows: Sequence[Sequence[Any]]) -> DataFrame:
        """Build a small DataFrame with this schema from Python values, e.g. for log entries."""
        structs = [
            struct(
                *(
                    lit(value).cast(data_type).alias(name)
                    for value, (name, data_type) in cells
                )
            )
            for cells in (zip(row, self.columns.items(), strict=True) for row in rows)
        ]
        return spark.range(1, numPartitions=1).select(inline(array(*structs)))


# Landing zone: raw records as written by the scraper and the download clients.

SCRAPED_CARDS = Table(
    "scraped_cards",
    {
        "card_id": "bigint",
        "search_id": "bigint",
        "run_date": "date",
        "scraped_at": "timestamp_ntz",
        "page_no": "int",
        "pos": "int",
        "id_text": "string",
        "price_text": "string",
        "address": "string",
    },
    key=("card_id",),
)

RESULT_PAGES = Table(
    "result_pages",
    {
        "page_id": "bigint",
        "search_id": "bigint",
        "run_date": "date",
        "scraped_at": "timestamp_ntz",
        "page_no": "int",
        "html": "string",
    },
    key=("page_id",),
)

_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "request": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
GEOCODE_PRIMARY = Table("geocode_primary", _RESPONSE_COLUMNS, key=("response_id",))
GEOCODE_ALTERNATE = Table("geocode_alternate", _RESPONSE_COLUMNS, key=("response_id",))

RATE_DOWNLOADS = Table(
    "rate_downloads",
    {
        "download_id": "bigint",
        "run_date": "date",
        "http_status": "int",
        "body": "string",
    },
    key=("download_id",),
)

CLOSE_BARS = Table(
    "close_bars",
    {
        "bar_id": "bigint",
        "pull_id": "bigint",
        "run_date": "date",
        "bar_ts": "timestamp_ntz",
        "open_price": "double",
        "high_price": "double",
        "low_price": "double",
        "close_price": "double",
        "volume": "bigint",
    },
    key=("bar_id",),
)

# Store: normalized, append-only history.

PROPERTIES = Table(
    "properties",
    {
        "prop_id": "bigint",
        "address": "string",
        "postcode": "string",
        "latitude": "decimal(10,8)",
        "longitude": "decimal(11,8)",
    },
    key=("prop_id",),
    required=("address", "latitude", "longitude"),
    max_lengths={"address": 100, "postcode": 10},
    file_name="stored_properties",
)

PRICES = Table(
    "prices",
    {"prop_id": "bigint", "price_date": "date", "price": "int"},
    key=("prop_id", "price_date"),
    parents=(PROPERTIES,),
    date_column="price_date",
    partitioned=True,
    file_name="stored_prices",
)

RATES = Table(
    "rates",
    {"rate_date": "date", "iumsoia": "decimal(6,4)"},
    key=("rate_date",),
    required=("iumsoia",),
    date_column="rate_date",
    file_name="stored_rates",
)

CLOSES = Table(
    "closes",
    {"close_date": "date", "close_price": "decimal(12,5)"},
    key=("close_date",),
    date_column="close_date",
    file_name="stored_closes",
)

AREA_CODES = Table(
    "area_codes",
    {"area_code": "string", "district": "string"},
    key=("area_code",),
    required=("district",),
    max_lengths={"area_code": 4, "district": 15},
)

STORE_TABLES = (PROPERTIES, PRICES, RATES, CLOSES, AREA_CODES)

# Mart: a star schema and a snapshot, small enough for a dashboard to import.

AREA_DIM = Table(
    "area_dim", AREA_CODES.columns, key=("area_code",), required=("district",)
)

DATE_DIM = Table(
    "date_dim",
    {"price_date": "date", "month_name": "string", "year_number": "int"},
    key=("price_date",),
    required=("month_name", "year_number"),
    date_column="price_date",
)

PROPERTY_FACT = Table(
    "property_fact",
    {
        "price_date": "date",
        "area_code": "string",
        "avg_price": "int",
        "median_price": "int",
        "num_properties": "bigint",
    },
    key=("price_date", "area_code"),
    parents=(DATE_DIM, AREA_DIM),
    date_column="price_date",
    partitioned=True,
    summary=True,
)

CURRENT_PROPERTIES = Table(
    "current_properties",
    {**PROPERTIES.columns, "area_code": "string", "price": "int", "price_date": "date"},
    key=("prop_id",),
    required=("latitude", "longitude", "price_date"),
    date_column="price_date",
)
