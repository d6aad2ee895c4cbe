"""Detect properties that are relisted under new ids.

A listing *follows* another at the same address if it opens soon after that one closed, at a similar rent.
Large buildings can produce very many such pairs. Only the connected components matter, so a sweep line
avoids enumerating them: each day's openings are sorted by rent, each closing is linked only to the first
opening in its rent range, and consecutive openings are linked if some range contains both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    last,
    lit,
    struct,
    unix_date,
    when,
)

from rentloom.operators.components import with_components
from rentloom.operators.joins import lookup_join
from rentloom.plans.history import History, get_first_and_last_rents
from rentloom.session import checkpoint

_EVENT_COLUMNS = ["address", "is_opening", "day", "rent"]


def find_relisting_chains(
    history: History, max_gap_days: int = 28, tolerance_percent: int = 10
) -> DataFrame:
    """Return each listing with the minimum id, size and start date of its relisting chain."""
    addresses = history.properties.select("prop_id", "address")
    listings = checkpoint(
        get_first_and_last_rents(history.prices).join(addresses, "prop_id")
    )
    return with_components(
        listings.select("prop_id", "first_date"),
        "prop_id",
        _build_edges(listings, max_gap_days, tolerance_percent),
        chain_id=F.min("prop_id"),
        chain_size=count("*"),
        chain_start=F.min("first_date"),
    ).drop("first_date")


def relisting_chains(spark: SparkSession, location: str) -> DataFrame:
    """Group listings that are probably the same property, relisted within four weeks and 10% of the last rent."""
    return find_relisting_chains(History.open(spark, location))


def _build_edges(
    listings: DataFrame, max_gap_days: int, tolerance_percent: int
) -> DataFrame:
    """Build O(n) edges ``(a, b)`` between listings, with the same connected components as the "follows" graph."""

    def build_event(is_opening: bool, prefix: str) -> Column:
        day = unix_date(f"{prefix}_date")
        rent = col(f"{prefix}_price").cast("bigint")
        return struct(
            lit(is_opening).alias("is_opening"), day.alias("day"), rent.alias("rent")
        )

    # Events with the same address, type, day and rent are equivalent; use the minimum id as their representative.
    members = listings.select(
        "prop_id",
        "address",
        inline(array(build_event(True, "first"), build_event(False, "last"))),
    )
    events = checkpoint(
        members.groupBy(*_EVENT_COLUMNS).agg(
            F.min("prop_id").alias("a"), count("*").alias("members")
        )
    )
    linked_events = checkpoint(_link_events(events, max_gap_days, tolerance_percent))
    shared_events = (
        linked_events.where(col("members") > 1).select(*_EVENT_COLUMNS, "a").distinct()
    )
    member_edges = lookup_join(
        members, shared_events, _EVENT_COLUMNS, ["prop_id"], "inner"
    ).select("a", "prop_id")
    return (
        linked_events.where(col("b").isNotNull()).select("a", "b").union(member_edges)
    )


def _link_events(
    events: DataFrame, max_gap_days: int, tolerance_percent: int
) -> DataFrame:
    """Return the events linked to another event, each with the next opening ``b`` it connects to, if any."""
    openings = events.where("is_opening").withColumns(
        {"opening_day": col("day"), "position": col("rent")}
    )

    # Binned range join: match each closing only to its address's opening days in the same or the next period.
    period = floor(col("day") / max_gap_days)
    opening_days = openings.select(
        "address", period.alias("period"), "opening_day"
    ).distinct()
    tolerance = expr(f"rent * {tolerance_percent} div 100")
    rent_ranges = (
        events.where(~col("is_opening"))
        .withColumn("period", explode(array(period, period + 1)))
        .join(opening_days, ["address", "period"])
        .where((col("opening_day") - col("day")).between(1, max_gap_days))
        .withColumns(
            {"position": col("rent") - tolerance, "up_to": col("rent") + tolerance}
        )
        .drop("period")
    )

    # Each window partition has one row per distinct rent and closing day, however many listings share the address.
    sweep_window = Window.partitionBy("address", "opening_day")
    asc_window = sweep_window.orderBy("position", "is_opening").rowsBetween(
        Window.unboundedPreceding, 0
    )
    desc_window = sweep_window.orderBy(
        desc("position"), desc("is_opening")
    ).rowsBetween(Window.unboundedPreceding, -1)
    next_opening = last(
        when(col("is_opening"), struct("rent", "a")), ignorenulls=True
    ).over(desc_window)
    is_opening_in_range = col("is_opening") & (col("rent") <= col("reach"))
    return (
        rent_ranges.unionByName(openings, allowMissingColumns=True)
        .withColumns(
            {
                "reach": coalesce("up_to", F.max("up_to").over(asc_window)),
                "next": next_opening,
            }
        )
        .withColumn("b", when(col("next.rent") <= col("reach"), col("next.a")))
        .where(col("b").isNotNull() | is_opening_in_range)
        .select(*_EVENT_COLUMNS, "members", "a", "b")
    )
