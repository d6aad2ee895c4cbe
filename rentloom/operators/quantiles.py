"""Exact means, medians and quantiles without shuffling all of a group's rows to one task.

Rows are first aggregated into a histogram with one row per group and value. The shuffle key includes the value,
so skewed groups are distributed across the cluster, and the output scales with the number of distinct values
rather than the row count. Histograms are additive, so they can be rolled up to any coarser grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    percentile,
    shiftright,
    when,
)

FREQUENCY = "frequency"

_BAND_BITS = 16


def histogram(
    df: DataFrame, keys: Sequence[Column | str], value_column: str
) -> DataFrame:
    """Count the ``frequency`` of each value per key, including nulls."""
    return df.groupBy(*keys, value_column).agg(count("*").alias(FREQUENCY))


def merged(
    histograms: DataFrame, keys: Sequence[Column | str], value_column: str
) -> DataFrame:
    """Merge partial histograms into one histogram per key."""
    return histograms.groupBy(*keys, value_column).agg(row_count().alias(FREQUENCY))


def row_count() -> Column:
    """Return a histogram aggregate for the number of source rows."""
    return F.sum(FREQUENCY)


def quantile(value_column: str, fraction: float) -> Column:
    """Return a histogram aggregate for the exact, linearly interpolated quantile of the non-null values."""
    return percentile(value_column, fraction, col(FREQUENCY))


def median(value_column: str) -> Column:
    """Return a histogram aggregate for the median, averaging the two middle values if the count is even."""
    return quantile(value_column, 0.5)


def mean(value_column: str) -> Column:
    """Return a histogram aggregate for the mean of an integer column, ignoring nulls."""
    return _weighted_sum(value_column) / _count_non_null(value_column)


def truncated_mean(value_column: str) -> Column:
    """Return a histogram aggregate for the mean of an integer column, truncated toward zero with no rounding error."""
    return call_function(
        "div", _weighted_sum(value_column), _count_non_null(value_column)
    )


def banded_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute the exact ``median`` per key of a high-cardinality integer column, such as scaled coordinates.

    A full histogram would be as large as the input, so values are first bucketed into bands of 65,536
    consecutive integers. Only the one or two bands containing the middle values are then searched.
    """
    banded_df = df.where(col(value_column).isNotNull()).withColumn(
        "_band", shiftright(value_column, _BAND_BITS)
    )
    group_window = Window.partitionBy(*keys)
    contains_median = (2 * col("_before") <= col("_size")) & (
        2 * (col("_before") + col(FREQUENCY)) >= col("_size")
    )
    median_bands = (
        histogram(banded_df, keys, "_band")
        .withColumn("_size", row_count().over(group_window))
        .withColumn(
            "_before", row_count().over(group_window.orderBy("_band")) - col(FREQUENCY)
        )
        .where(contains_median)
        .drop(FREQUENCY)
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_column)
    return (
        histogram(banded_df, [*keys, "_band"], value_column)
        .join(median_bands, [*keys, "_band"])
        .withColumn(
            "_before", col("_before") + row_count().over(band_window) - col(FREQUENCY)
        )
        .where(contains_median)
        .groupBy(*keys)
        .agg(avg(value_column).alias("median"))
    )


def _weighted_sum(value_column: str) -> Column:
    return F.sum(col(value_column) * col(FREQUENCY))


def _count_non_null(value_column: str) -> Column:
    return F.sum(when(col(value_column).isNotNull(), col(FREQUENCY)))
