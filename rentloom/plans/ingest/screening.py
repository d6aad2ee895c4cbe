"""Validate landed data, splitting it into accepted rows and rejects with a reason. The store isn't modified."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    date_sub,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from rentloom.functions.common import call_succeeded, first_matching_condition
from rentloom.operators.joins import lookup_join
from rentloom.operators.ranking import keep_first_per_key
from rentloom.plans.extract.cards import with_parsed_fields
from rentloom.plans.extract.finance import (
    FIRST_LOOKBACK_DAYS,
    is_rate_file,
    newest_bars,
    rate_lines,
)
from rentloom.plans.extract.geocodes import with_locations
from rentloom.plans.quality.rules import (
    location_reject_rules,
    since_first_run,
    text_reject_rules,
    select_rejects,
)
from rentloom.session import checkpoint, run_concurrently
from rentloom.tables import CLOSES, PRICES, PROPERTIES, RATES, Table

RAW_CARD = {
    "run_date": "date",
    "reason": "string",
    "id_text": "string",
    "price_text": "string",
    "address": "string",
}

# Reject reason for rents that stay pending until their listing can be stored.
UNKNOWN_PROPERTY = "unknown_property"

# A card can be rejected both as a property and as a price; ``table_name`` distinguishes the two.
REJECTED_CARDS = Table(
    "rejected_cards",
    {"table_name": "string", "card_id": "bigint", **RAW_CARD},
    key=("table_name", "card_id"),
    date_column="run_date",
    partitioned=True,
)
REJECTED_PAGE_CARDS = Table(
    "rejected_page_cards",
    {"table_name": "string", "page_id": "bigint", "pos": "int", **RAW_CARD},
    key=("table_name", "page_id", "pos"),
    date_column="run_date",
    partitioned=True,
)

# When an entire download is rejected, ``line_no`` is 0 and ``text`` holds the response body.
REJECTED_RATES = Table(
    "rejected_rates",
    {
        "download_id": "bigint",
        "line_no": "int",
        "run_date": "date",
        "reason": "string",
        "text": "string",
    },
    key=("download_id", "line_no"),
)
REJECTED_PULLS = Table(
    "rejected_pulls",
    {
        "pull_id": "bigint",
        "bar_id": "bigint",
        "run_date": "date",
        "close_date": "date",
        "reason": "string",
    },
    key=("pull_id", "bar_id"),
)


@dataclass(frozen=True)
class CardBatch:
    """A batch of raw cards, with the key columns that identify and order them, and their reject table."""

    cards: DataFrame
    identity: tuple[str, ...] = ("card_id",)
    reject_table: Table = REJECTED_CARDS

    @property
    def order(self) -> tuple[str, ...]:
        """The columns that define the cards' sort order."""
        return "run_date", *self.identity

    @cached_property
    def sightings(self) -> DataFrame:
        """The cards, parsed once and aggregated by ``prop_id``, ``address`` and ``run_date``, including null keys.

        Each row has the card ``count``, the first ``card_id``, and the first non-null ``price`` with its source
        card in ``priced_card_id``. Composite card keys are represented as structs.
        """
        card_id = (
            struct(*self.identity) if len(self.identity) > 1 else col(self.identity[0])
        )
        priced_card_id = when(col("price").isNotNull(), card_id)
        return checkpoint(
            with_parsed_fields(self.cards)
            .groupBy("prop_id", "address", "run_date")
            .agg(
                count("*").alias("count"),
                F.min(card_id).alias("card_id"),
                F.min(priced_card_id).alias("priced_card_id"),
                min_by("price", priced_card_id).alias("price"),
            )
        )


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating input for one store table.

    Attributes:
        table: The target table.
        accepted: Valid rows, deduplicated by key. Some may already exist in the table.
        reject_table: The table that rejected rows are written to.
        rejected: Invalid rows, one per key of ``reject_table``.
        rejected_within: A predicate that all rejected rows satisfy, used to prune the scan for existing rejects.
        accepted_within: A predicate that all accepted rows satisfy, used to prune the scan for existing keys.
    """

    table: Table
    accepted: DataFrame
    reject_table: Table
    rejected: DataFrame
    rejected_within: Column
    accepted_within: Column | None = None


def validate_addresses(batch: CardBatch, locations: DataFrame) -> DataFrame:
    """Return the first card per listing and address, with its location and any reject reason in ``defect``.

    Cards are heavily duplicated, so deduplicating first leaves only a small fraction to join to locations.
    """
    cards = batch.sightings.where("prop_id IS NOT NULL").select(
        "prop_id", "address", "run_date", "card_id"
    )
    deduped_cards = keep_first_per_key(cards, ["prop_id", "address"], ["run_date"])
    return with_locations(deduped_cards, locations, ["prop_id"]).select(
        *cards.columns,
        "postcode",
        col("stored_latitude").alias("latitude"),
        col("stored_longitude").alias("longitude"),
        first_matching_condition(location_reject_rules()).alias("defect"),
    )


def validate_cards(
    batch: CardBatch,
    locations: DataFrame,
    existing_properties: DataFrame,
    run_by_run: bool = False,
) -> tuple[ValidationResult, ValidationResult]:
    """Validate cards as properties and as prices, scanning them twice: for ``batch.sightings`` and for the rejects.

    Each property comes from the listing's earliest card with a valid address and location, regardless of rent.
    Each price is the first rent per listing and run, provided the listing is in ``existing_properties`` or the
    accepted properties. With ``run_by_run``, an accepted property only counts from its own run onward. Accepted
    rows keep their ``card_id``, and properties also keep their ``run_date``.
    """
    sightings = batch.sightings
    validated, (first_run, last_run) = run_concurrently(
        sightings.sparkSession,
        lambda: checkpoint(validate_addresses(batch, locations)),
        sightings.agg(F.min("run_date"), F.max("run_date")).first,
    )
    properties = keep_first_per_key(
        validated.where("defect IS NULL").drop("defect"),
        PROPERTIES.key,
        ["run_date", "card_id"],
    )

    # Validation failures are rare, so use them as the lookup side when joining to the full set of cards.
    invalid_addresses = (
        validated.where("defect IS NOT NULL").select("address", "defect").distinct()
    )
    known_from = F.min(when(col("defect").isNull(), col("run_date"))).alias(
        "known_from"
    )
    listings = validated.groupBy("prop_id").agg(known_from, lit(True).alias("is_new"))
    unknown_listings = listings if run_by_run else listings.where("known_from IS NULL")
    unknown_listings = checkpoint(
        unknown_listings.join(
            existing_properties.select("prop_id"), "prop_id", "left_anti"
        )
    )
    is_orphan = col("is_new").isNotNull() & ~(
        col("run_date") >= col("known_from")
    ).eqNullSafe(True)

    def build_prices() -> DataFrame:
        priced_cards = sightings.dropna(subset=["prop_id", "price"])
        rents = lookup_join(
            priced_cards, unknown_listings, ["prop_id"], ["card_id"]
        ).where(~is_orphan)
        rents = rents.selectExpr(
            "prop_id", "run_date AS price_date", "price", "priced_card_id AS card_id"
        )
        return keep_first_per_key(rents, PRICES.key, ["card_id"])

    def build_rejects() -> DataFrame:
        cards = lookup_join(
            with_parsed_fields(batch.cards),
            invalid_addresses,
            ["address"],
            batch.identity,
            tally=sightings,
        )
        cards = lookup_join(
            cards, unknown_listings, ["prop_id"], batch.identity, tally=sightings
        )
        null_checks = {
            "bad_id": col("prop_id").isNull(),
            "no_address": col("address").isNull(),
        }
        reasons = create_map(
            *(
                lit(PROPERTIES.name),
                coalesce(first_matching_condition(null_checks), "defect"),
            ),
            *(
                lit(PRICES.name),
                first_matching_condition(
                    text_reject_rules() | {UNKNOWN_PROPERTY: is_orphan}
                ),
            ),
        )
        flagged = cards.select("*", explode(reasons).alias("table_name", "reason"))
        return checkpoint(
            batch.reject_table.conform(flagged.where("reason IS NOT NULL")).distinct()
        )

    prices, rejected = run_concurrently(
        sightings.sparkSession, build_prices, build_rejects
    )
    run_filter, price_filter = (
        col(name).between(lit(first_run), lit(last_run))
        for name in ("run_date", "price_date")
    )
    property_rejects, price_rejects = (
        rejected.where(col("table_name") == table.name)
        for table in (PROPERTIES, PRICES)
    )
    return (
        ValidationResult(
            PROPERTIES, properties, batch.reject_table, property_rejects, run_filter
        ),
        ValidationResult(
            PRICES, prices, batch.reject_table, price_rejects, run_filter, price_filter
        ),
    )


def validate_rates(downloads: DataFrame, existing_rates: DataFrame) -> ValidationResult:
    """Validate rate files, keeping the first rate per date from the latest stored date to the download's run date.

    Gaps before the latest stored date aren't backfilled. An empty store starts a week before the earliest download.
    """
    first_run = downloads.agg(F.min("run_date")).first()[0]
    start = coalesce(
        existing_rates.agg(F.max("rate_date")).scalar(),
        date_sub(lit(first_run), FIRST_LOOKBACK_DAYS),
    )
    line_rules = {
        "invalid_line": ~col("is_valid"),
        "future_date": col("rate_date") > col("run_date"),
    }
    reason = first_matching_condition(line_rules)
    flagged = rate_lines(downloads).withColumns(
        {"reason": reason, "text": when(reason.isNotNull(), col("line"))}
    )
    lines = checkpoint(flagged.drop("line", "is_valid"))
    order_by = ["run_date", "download_id", "line_no"]
    valid_rates = lines.where(col("rate_date").between(start, col("run_date"))).select(
        *RATES.columns, *order_by
    )

    file_rules = {
        "failed_download": ~call_succeeded(col("http_status")),
        "no_header": ~is_rate_file(),
    }
    files = downloads.withColumns({"line_no": lit(0), "text": col("body")})
    rejected_files = REJECTED_RATES.conform(
        select_rejects(files, first_matching_condition(file_rules))
    )
    rejected = rejected_files.union(
        REJECTED_RATES.conform(lines.where("reason IS NOT NULL"))
    ).distinct()
    run_filter = col("run_date") >= lit(first_run)
    return ValidationResult(
        RATES,
        keep_first_per_key(valid_rates, RATES.key, order_by),
        REJECTED_RATES,
        rejected,
        run_filter,
    )


def validate_closes(bars: DataFrame) -> ValidationResult:
    """Validate the latest close of each history pull and deduplicate by date, keeping the earliest pull."""
    latest_bars = newest_bars(bars).drop("bars")
    accepted = keep_first_per_key(
        latest_bars.where(col("close_price").isNotNull()),
        CLOSES.key,
        ["run_date", "bar_id"],
    )
    rejected = latest_bars.where(col("close_price").isNull()).withColumn(
        "reason", lit("no_usable_close")
    )
    return ValidationResult(
        CLOSES, accepted, REJECTED_PULLS, rejected, since_first_run(bars)
    )
