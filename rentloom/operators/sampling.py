"""Stratified sampling with a fixed sample size per stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from rentloom.operators.ranking import top_n


def stratified_sample(
    df: DataFrame,
    stratum_columns: Sequence[str],
    id_columns: Sequence[str],
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum without replacement, adding ``stratum_rows`` and ``weight``.

    Rows with the lowest seeded hash of ``id_columns`` are selected, so the sample is deterministic regardless
    of partitioning. Nulls in ``stratum_columns`` are treated like any other value.
    """
    sampled_df = top_n(
        df,
        stratum_columns,
        [xxhash64(lit(seed), *id_columns), *id_columns],
        sample_size,
        "_rank",
    )
    join_key = struct(*stratum_columns).alias("_stratum")
    return (
        sampled_df.select(*df.columns, join_key)
        .join(
            df.groupBy(*stratum_columns)
            .count()
            .select(join_key, col("count").alias("stratum_rows")),
            "_stratum",
        )
        .withColumn(
            "weight", col("stratum_rows") / least("stratum_rows", lit(sample_size))
        )
        .drop("_stratum")
    )
