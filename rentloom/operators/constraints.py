"""Validation of declared table constraints, which Parquet itself doesn't enforce."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from rentloom.tables import Table


class ConstraintError(ValueError):
    """Raised when rows violate their table's constraints."""


def count_violations(
    tables: Iterable[Table], read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return one row per constraint of ``tables``: ``table_name``, ``rule``, ``subject`` and ``violations``.

    ``rule`` is ``unique``, ``required``, ``length`` or ``parent``, and ``subject`` names the relevant columns or
    parent table. ``violations`` counts rows; for ``unique``, it excludes the first row of each key.
    """
    counts = []
    for table in tables:
        df = read_table(table)
        counts.append(_count_table_violations(table, df))
        for parent in table.parents:
            join_keys = list(parent.key)
            orphans = (
                df.groupBy(*join_keys)
                .count()
                .join(read_table(parent).select(*join_keys), join_keys, "left_anti")
            )
            counts.append(
                orphans.agg(
                    _violation_struct(table, "parent", parent.name, F.sum("count"))
                ).select("f.*")
            )
    return reduce(DataFrame.unionByName, counts)


def raise_on_violations(violations: DataFrame) -> None:
    """Raise ``ConstraintError`` if any constraint has violations."""
    failures = violations.where(col("violations") > 0).collect()
    if failures:
        messages = (
            f"{row.table_name}: {row.violations} rows break {row.rule}({row.subject})"
            for row in failures
        )
        raise ConstraintError("; ".join(messages))


def _count_table_violations(table: Table, df: DataFrame) -> DataFrame:
    """Count uniqueness, not-null and length violations in a single pass."""
    checks = {
        ("required", name): col(name).isNull() for name in (*table.key, *table.required)
    }
    checks |= {
        ("length", name): length(name) > limit
        for name, limit in table.max_lengths.items()
    }
    per_key = df.groupBy(*table.key).agg(
        (count("*") - 1).alias("repeats"),
        *(
            count_if(condition).alias(f"{rule}_{name}")
            for (rule, name), condition in checks.items()
        ),
    )
    results = array(
        _violation_struct(table, "unique", ", ".join(table.key), F.sum("repeats")),
        *(
            _violation_struct(table, rule, name, F.sum(f"{rule}_{name}"))
            for rule, name in checks
        ),
    )
    return per_key.agg(results.alias("findings")).select(inline("findings"))


def _violation_struct(
    table: Table, rule: str, subject: str, violations: Column
) -> Column:
    return struct(
        lit(table.name).alias("table_name"),
        lit(rule).alias("rule"),
        lit(subject).alias("subject"),
        coalesce(violations, lit(0)).alias("violations"),
    ).alias("f")
