"""Per-group deduplication and top-N selection, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ascending ``order_by``, with ``extra_aggs`` computed over the whole group.

    The ``order_by`` columns must be non-null, and rows that tie on them must be exact duplicates.
    """
    value_columns = [name for name in df.columns if name not in keys]
    agg_exprs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    if len(order_by) == 1:
        # Per-column aggregation keeps fixed-width values in a hash aggregate; a struct would force a sort.
        first_rows = df.groupBy(*keys).agg(
            *(min_by(name, order_by[0]).alias(name) for name in value_columns),
            *agg_exprs,
        )
    else:
        first_struct = min_by(struct(*value_columns), struct(*order_by)).alias("_first")
        first_rows = (
            df.groupBy(*keys)
            .agg(first_struct, *agg_exprs)
            .select(*keys, "_first.*", *extra_aggs)
        )
    return first_rows.select(*df.columns, *extra_aggs)


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``rank_column``.

    Spark plans this pattern as a window group limit, so each input partition emits at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= n)
