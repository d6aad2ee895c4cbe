"""Skew-resistant joins between a large table and a lookup table with few rows per key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    expr,
    lead,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

BROADCAST_LIMIT_SETTING = "spark.rentloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
_HOT_KEY_LOAD_THRESHOLD = 0.25

# Salts hash to arbitrary partitions, so an even distribution requires many salts per partition.
_SALTS_PER_PARTITION = 128

# Fraction of rows sampled to estimate key frequencies.
_SAMPLE_FRACTION = 0.02


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    tally: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to ``lookup``, which has few rows per key.

    The lookup is broadcast if its measured size is within the session's limit. Otherwise, hot keys are salted
    using the ``spread_by`` columns, which should vary within a key. Either side may be evaluated twice, so
    checkpoint expensive inputs. To avoid re-evaluating ``rows``, pass its precomputed key counts as ``tally``,
    with the ``on`` columns and a ``count`` column.
    """
    broadcast_limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    if size_in_bytes(lookup) <= broadcast_limit:
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, spread_by, how, tally)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    tally: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their rows across partitions.

    Each hot key gets salts in proportion to its estimated frequency, and its lookup rows are replicated once
    per salt. The estimate only affects partition balance, never the result. Salts are hash-based, so task
    retries are deterministic.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join can't keep unmatched lookup rows, as {how!r} would."
        )
    if rows.select(*on).dtypes != lookup.select(*on).dtypes:
        raise ValueError(
            "Both sides need the same key types, as equal keys must hash alike."
        )
    if tally is None:
        tally = rows.sample(_SAMPLE_FRACTION, seed=0).select(*on, lit(1).alias("count"))
    num_salts = _salt_count(tally, on)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` as 8 bytes per field and per row, plus variable-length data."""
    row_size = lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0


def as_of_join(
    df: DataFrame, as_of_date: Column, series: DataFrame, date_column: str
) -> DataFrame:
    """Left join each row to the latest row of ``series`` dated on or before ``as_of_date``.

    ``series`` must have at most one row per date. It is forward-filled to one row per calendar day, which allows
    an equi-join whose small side Spark broadcasts once its size is known.
    """
    day_before_next = date_sub(lead(date_column).over(Window.orderBy(date_column)), 1)
    daily_series = (
        series.withColumn("_until", coalesce(day_before_next, date_column))
        .withColumn("_day", explode(sequence(date_column, "_until")))
        .drop("_until")
    )
    max_date = series.agg(F.max(date_column)).scalar()
    keyed_df = df.withColumn(
        "_day", when(as_of_date > max_date, max_date).otherwise(as_of_date)
    )
    return keyed_df.join(daily_series, "_day", "left").drop("_day")


def _salt_count(tally: DataFrame, on: Sequence[str]) -> Column:
    """Build an expression for the salt count of a row's key: 1 unless the key is hot. Null counts as a key."""
    num_partitions = int(tally.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = f"xxhash64({', '.join(on)})"
    totals = (
        tally.selectExpr(f"{key_hash} AS key", "count")
        .rollup("key")
        .agg(F.sum("count").alias("count"))
    )
    key_counts = dict(
        totals.orderBy(desc("count")).take(
            1 + math.ceil(num_partitions / _HOT_KEY_LOAD_THRESHOLD)
        )
    )
    rows_per_partition = key_counts.pop(None, 0) / num_partitions
    map_entries = [
        f"{key}L, {math.ceil(_SALTS_PER_PARTITION * count / rows_per_partition)}"
        for key, count in key_counts.items()
        if count > max(1, _HOT_KEY_LOAD_THRESHOLD * rows_per_partition)
    ]
    return (
        expr(f"coalesce(map({', '.join(map_entries)})[{key_hash}], 1)")
        if map_entries
        else lit(1)
    )
