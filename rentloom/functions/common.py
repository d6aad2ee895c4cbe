"""Column helpers shared across input types."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    inline,
    lit,
    struct,
    transform,
    when,
)


def call_succeeded(http_status: Column) -> Column:
    """Check whether an HTTP request succeeded. A null status indicates a timeout."""
    return coalesce(http_status < 300, lit(False))


def to_decimal(number: Column, precision: int, scale: int) -> Column:
    """Cast a double to a decimal with half-even rounding. Return null for NaN, infinity or overflow."""
    return bround(number, scale).try_cast(f"decimal({precision},{scale})")


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it inside array functions."""
    return transform(array(value), body)[0]


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive columns in a generator so that predicate pushdown doesn't recompute them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, but it
    doesn't push a filter through a generator whose output the filter references.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
