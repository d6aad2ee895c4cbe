"""Shared helpers for corpus operators: table loading, text hashing, Python worker setup and Arrow UDFs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

# Workers process this much text at a time to keep their arrays small regardless of Spark's batch size.
_SLICE_BYTES = 512 * 1024
_BYTES_PER_ROW = 256

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from the directory ``base_path``."""
    return spark.read.parquet(f"{base_path.rstrip('/')}/{table_name}.parquet")


def text_or_empty(text_col: str = "text") -> Column:
    """Return ``text_col`` with nulls replaced by empty strings."""
    return coalesce(col(text_col), lit(""))


def text_hash_key(text_col: str = "text") -> Column:
    """Return a 64-bit hash of the text for use as a key in narrow tables. Exact duplicates share a key."""
    return xxhash64(text_or_empty(text_col))


def wrap_in_doc_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``doc`` struct to avoid name collisions with an operator's own columns."""
    return docs.select(struct("*").alias("doc"))


def prepare_workers(spark: SparkSession) -> None:
    """Configure the session for this package's Python workers.

    Extends ``PYTHONPATH`` so workers can import the package from a checkout; on a cluster it is installed or shipped
    with the job. Also sets a small Arrow batch size unless one is already configured, since executors hold several
    off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * _SLICE_BYTES)
    environment = spark.sparkContext.environment
    python_paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys(filter(None, python_paths))
    )


def iter_batch_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or binary array into slices of about 512 KiB, always on row boundaries."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy() + _BYTES_PER_ROW
    )
    bounds = [
        0,
        *(np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES)) + 1).tolist(),
        len(values),
    ]
    return map(slice, bounds, bounds[1:])


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` one slice at a time. The first input must be the text column."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in iter_batch_slices(columns[0])
            ]
        )

    prepare_workers(spark)
    return arrow_udf(apply_in_slices, return_type)
