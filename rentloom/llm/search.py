"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and vectors into shards, both of bounded size. Each block-shard pair runs in
one task; nothing is broadcast. The task multiplies one tile of queries at a time by its shard and selects the top k
without sorting. Per-shard results are then merged by tree reduction, so no task holds all of a query's partial results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from rentloom.llm.arrays import expand_counts
from rentloom.llm.corpus import prepare_workers
from rentloom.operators.ranking import top_n
from rentloom.session import scratch_table

_SCORES_PER_TILE = 1 << 20
_MAX_SCORE = np.iinfo(np.int64).max
_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score", "branch")]
)


def quantise_vector(vector: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` element-wise. Return null if the vector is null or has a null or non-finite value."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    rows_per_block: int = 16_384,
    merge_fan_in: int = 64,
) -> DataFrame:
    """Find the top ``k`` ``vectors`` by inner product for each query, excluding vectors with the query's own id.

    Both inputs have an integer ``vec_id`` and an integer array ``vector``, e.g. from :func:`quantise_vector`. Returns
    ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller ``vec_id``. Each task
    holds about ``rows_per_block`` rows from each input.

    Rows with a null id, vector or component are dropped, and duplicate rows count once. Shorter vectors are
    zero-padded, and scores that overflow 64 bits saturate. A query with fewer than ``k`` candidates returns all of
    them, or no rows if it has none. Other columns are ignored.
    """
    spark = vectors.sparkSession
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_blocks = max(1, math.ceil(queries.count() / rows_per_block))
    num_shards = math.ceil(
        max(
            vectors.count() / rows_per_block,
            spark.sparkContext.defaultParallelism / num_blocks,
        )
    )

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        replicas = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicas.withColumn(
            bucket_col, pmod(F.hash("vec_id"), lit(num_buckets))
        ).groupBy("block", "shard")

    def search(
        key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table
    ) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return _HITS_SCHEMA.empty_table()
        hits = _search_shard(block, shard, k)
        return pa.table(
            [*hits, np.full(hits.shape[1], key[1].as_py())], schema=_HITS_SCHEMA
        )

    prepare_workers(spark)
    grid = replicate_and_group(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(replicate_and_group(vectors, "shard", num_shards, "block", num_blocks))
    hits = grid.applyInArrow(
        search, ", ".join(f"{name} bigint" for name in _HITS_SCHEMA.names)
    )
    order_by = [desc("score"), "vec_id"]
    num_branches = num_shards
    while num_branches > merge_fan_in:
        num_branches = math.ceil(num_branches / merge_fan_in)
        merged = hits.withColumn("branch", col("branch") % num_branches)
        hits = top_n(merged, ["query_id", "branch"], order_by, k, "rank")
    return top_n(hits, ["query_id"], order_by, k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return scratch_table(
        df.where(col("vec_id").isNotNull() & forall("vector", isnotnull)).distinct()
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> np.ndarray:
    """Return each query's top ``k`` hits in the shard as a ``(3, n)`` array of query ids, vector ids and scores."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries, vectors = _to_matrices(
        block["vector"].combine_chunks(), shard["vector"].combine_chunks()
    )
    tile_rows = max(1, _SCORES_PER_TILE // len(vec_ids))
    hits = []
    for start in range(0, len(query_ids), tile_rows):
        tile_ids = query_ids[start : start + tile_rows]
        scores = queries[start : start + tile_rows] @ vectors.T
        if scores.dtype == object:
            scores = scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        sentinel = -np.inf if scores.dtype.kind == "f" else -_MAX_SCORE - 1
        scores[tile_ids[:, None] == vec_ids] = sentinel
        for _ in range(min(k, len(vec_ids))):
            # On ties argmax returns the first index, which has the smallest id.
            best = np.arange(len(tile_ids)), scores.argmax(axis=1)
            has_hit = scores[best] != sentinel
            hits.append(
                np.stack(
                    [
                        tile_ids[has_hit],
                        vec_ids[best[1][has_hit]],
                        scores[best][has_hit].astype(np.int64),
                    ]
                )
            )
            scores[best] = sentinel
    return np.hstack(hits)


def _to_matrices(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Convert to zero-padded matrices of equal width, in the fastest dtype that keeps every partial sum exact."""
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = max(1, *(int(array.max()) for array in lengths))
    matrices = [np.zeros((len(array), width), np.int64) for array in arrays]
    for matrix, array, row_lengths in zip(matrices, arrays, lengths):
        matrix[expand_counts(row_lengths)] = array.flatten().to_numpy()
    score_bound = width * math.prod(
        max(1, int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    max_exact_int = {
        np.float32: 2**24,
        np.float64: 2**53,
        np.int64: _MAX_SCORE,
        object: math.inf,
    }
    dtype = next(
        candidate for candidate, limit in max_exact_int.items() if score_bound <= limit
    )
    return [matrix.astype(dtype) for matrix in matrices]
