"""Deduplicate streaming records that are delivered more than once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, id_col: str) -> DataFrame:
    """Keep the first record for each ``id_col`` value in a stream. Rows with the same ID must be exact duplicates.

    Unlike an aggregation, Spark's streaming deduplication has no map-side step before the shuffle, so a heavily
    duplicated record would overload one task. Each task therefore deduplicates its own Arrow batches first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_col].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_col])
