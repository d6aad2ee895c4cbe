"""Repair rents that the loads reject as malformed but that can still be parsed unambiguously."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    upper,
    when,
)

from rentloom.functions.common import with_pushdown_barrier, first_matching_condition
from rentloom.operators.ranking import keep_first_per_key
from rentloom.plans.extract.cards import with_parsed_fields, get_cards_with_valid_price
from rentloom.sources.folder import TableFolder
from rentloom.tables import SCRAPED_CARDS

# Matches a monthly or weekly amount or range. "Â£" is a pound sign incorrectly decoded as Latin-1.
_AMOUNT_PATTERN = r"Â?£([0-9]{1,9}(?:\.[0-9]{2})?)"
_LENIENT_RENT_PATTERN = rf"\A{_AMOUNT_PATTERN}(?:-{_AMOUNT_PATTERN})?(PCM|PW)\z"


def repair_prices(cards: DataFrame) -> DataFrame:
    """Derive a monthly rent from the first repairable card of each listing and run that has no valid rent.

    ``repair`` records the issue: a ``weekly`` rent, a ``range`` (the midpoint is used), an amount with
    ``pence``, or only a formatting difference (``spelling``). Amounts are rounded half up to whole pounds.
    """

    def extract_group(group: int) -> Column:
        return nullif(regexp_extract("bare", _LENIENT_RENT_PATTERN, group), lit(""))

    low, high = (col(bound).cast("decimal(11,2)") for bound in ("low", "high"))
    is_weekly = col("period") == "PW"
    monthly_rent = (
        (low + coalesce(high, low)) * when(is_weekly, 52).otherwise(12) / (2 * 12)
    )
    repair_conditions = {
        "weekly": is_weekly,
        "range": high.isNotNull(),
        "pence": col("low").contains("."),
    }
    repairable = (
        with_parsed_fields(cards)
        .where(col("price").isNull() & col("prop_id").isNotNull())
        .withColumn("bare", upper(regexp_replace("price_text", r"[\s\xa0,]", "")))
        .select(
            "*",
            with_pushdown_barrier(
                low=extract_group(1), high=extract_group(2), period=extract_group(3)
            ),
        )
        .where(col("period").isNotNull())
        .select(
            "prop_id",
            "run_date",
            "card_id",
            "price_text",
            coalesce(
                first_matching_condition(repair_conditions), lit("spelling")
            ).alias("repair"),
            F.round(monthly_rent).try_cast("int").alias("price"),
        )
        .where(col("price").isNotNull())
    )
    key = ["prop_id", "run_date"]
    return keep_first_per_key(repairable, key, ["card_id"]).join(
        get_cards_with_valid_price(cards).select(*key).distinct(), key, "left_anti"
    )


def repairable_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return rents rejected for being weekly, ranges or badly formatted, converted to pounds per month."""
    return repair_prices(TableFolder(spark, location).read(SCRAPED_CARDS))
