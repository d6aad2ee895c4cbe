"""Validate parsed and geocoded cards against the store's column constraints before loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length

from rentloom.functions.common import with_pushdown_barrier, first_matching_condition
from rentloom.plans.extract.cards import with_parsed_fields
from rentloom.plans.extract.geocodes import build_location_lookup, with_locations
from rentloom.session import new_scratch_folder
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import Warehouse
from rentloom.tables import PROPERTIES, SCRAPED_CARDS, Table

QUARANTINE = Table(
    "quarantined_cards",
    {
        "card_id": "bigint",
        "run_date": "date",
        "reason": "string",
        "id_text": "string",
        "price_text": "string",
        "address": "string",
    },
    key=("card_id",),
)


def column_rules() -> dict[str, Column]:
    """Return the violation condition of each property table constraint, for parsed and geocoded cards."""
    is_geocoded = col("latitude").isNotNull()
    return {
        "prop_id_null": col("prop_id").isNull(),
        "address_null": col("address").isNull(),
        "location_null": ~is_geocoded,
        "address_length": length("address") > PROPERTIES.max_lengths["address"],
        "postcode_length": length("postcode") > PROPERTIES.max_lengths["postcode"],
        "latitude_range": is_geocoded & col("stored_latitude").isNull(),
        "longitude_range": is_geocoded & col("stored_longitude").isNull(),
    }


def location_reject_rules() -> dict[str, Column]:
    """Return the reject conditions for a geocoded card's address and location, in order of precedence."""
    violations = column_rules()
    return {
        "no_address": violations["address_null"],
        "long_address": violations["address_length"],
        "no_location": violations["location_null"],
        "bad_location": violations["postcode_length"]
        | violations["latitude_range"]
        | violations["longitude_range"],
    }


def text_reject_rules() -> dict[str, Column]:
    """Return the reject conditions for a parsed card's id and rent, in order of precedence."""
    return {"bad_id": col("prop_id").isNull(), "bad_price": col("price").isNull()}


def select_rejects(df: DataFrame, reason: Column) -> DataFrame:
    """Add the reject ``reason`` column and return the rows where it is not null."""
    return df.select("*", with_pushdown_barrier(reason=reason)).where(
        "reason IS NOT NULL"
    )


def since_first_run(landed: DataFrame) -> Column:
    """Return a predicate for rows whose ``run_date`` is on or after the earliest one in ``landed``."""
    return col("run_date") >= landed.agg(F.min("run_date")).scalar()


def count_rule_violations(cards: DataFrame, locations: DataFrame) -> DataFrame:
    """Count the distinct cards ``checked`` and their ``violations``, per run and rule."""
    rules = column_rules()
    violation_flags = with_locations(with_parsed_fields(cards), locations).select(
        "card_id",
        "run_date",
        *(is_violated.alias(name) for name, is_violated in rules.items()),
    )
    return (
        violation_flags.distinct()
        .groupBy("run_date")
        .agg(
            count("*").alias("checked"), *(count_if(name).alias(name) for name in rules)
        )
        .unpivot(["run_date", "checked"], list(rules), "rule_name", "violations")
        .select("run_date", "rule_name", "checked", "violations")
    )


def quarantine(cards: DataFrame, locations: DataFrame, warehouse: Warehouse) -> None:
    """Append invalid cards' raw fields and reject reasons to the quarantine table, skipping existing cards."""
    rejects = select_rejects(
        with_locations(with_parsed_fields(cards), locations),
        first_matching_condition(text_reject_rules() | location_reject_rules()),
    )
    with warehouse.transaction():
        warehouse.append_absent(
            QUARANTINE, QUARANTINE.conform(rejects).distinct(), since_first_run(cards)
        )


def check_column_rules(spark: SparkSession, location: str) -> DataFrame:
    """Count the geocoded cards per run that violate the store's not-null, length and range constraints."""
    landing = TableFolder(spark, location)
    return count_rule_violations(
        landing.read(SCRAPED_CARDS), build_location_lookup(landing)
    )


def quarantine_cards(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine all invalid landed cards, and return the resulting quarantine table."""
    landing = TableFolder(spark, location)
    warehouse = Warehouse(spark, new_scratch_folder(spark, "quarantine"))
    quarantine(landing.read(SCRAPED_CARDS), build_location_lookup(landing), warehouse)
    return warehouse.read(QUARANTINE)
