"""Test exact top-k search against brute-force scoring in Python."""

import math
import random

import pytest
from pyspark.sql.functions import col

from rentloom.llm.queries import nearest_vectors
from rentloom.llm.search import quantise_vector, search_top_k
from rentloom.llm.sql import NEAREST_VECTORS
from tests.llm.texts import table, with_clashing_columns
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows

INT64_MAX = 2**63 - 1


def make_vectors(spark, rows):
    return with_clashing_columns(
        table(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scores = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        top_k = sorted(
            (-max(-INT64_MAX, min(score, INT64_MAX)), vec_id)
            for score, vec_id in scores
        )[:k]
        yield from (
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("largest", [2, 10**5, 10**9, 10**15])
def test_scores_and_tie_breaks_are_exact_across_blocks_shards_and_merge_tree(
    spark, largest
):
    rng = random.Random(largest)
    rows = [
        (
            vec_id,
            [rng.randint(-largest, largest) for _ in range(rng.choice([0, 3, 6, 6]))],
        )
        for vec_id in range(-20, 100)
    ]
    rows += [(vec_id, [largest] * 6) for vec_id in range(100, 160)]
    ignored_rows = [(None, [1] * 6), (200, None), (201, [1, None]), rows[0]]
    result_df = search_top_k(
        make_vectors(spark, rows[::4] + ignored_rows),
        make_vectors(spark, rows + ignored_rows),
        5,
        20,
        merge_fan_in=3,
    )
    assert collect_sorted_rows(result_df) == sorted(
        brute_force_top_k(rows[::4], rows, 5)
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    two_row_df, one_row_df, empty_df = (
        make_vectors(spark, [(1, [2]), (2, [-3])][:count]) for count in (2, 1, 0)
    )
    assert collect_sorted_rows(search_top_k(two_row_df, one_row_df, 5)) == [
        (2, 1, 1, -6)
    ]
    assert (
        collect_sorted_rows(search_top_k(two_row_df, empty_df, 5))
        == collect_sorted_rows(search_top_k(empty_df, two_row_df, 5))
        == []
    )


def test_only_finite_vectors_are_quantised(spark):
    rows = [
        ([0.5, -0.001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    actual = (
        table(spark, rows, "embedding array<float>")
        .select(quantise_vector(col("embedding"), 256))
        .collect()
    )
    assert [row[0] for row in actual] == [[128, -1], [], None, None, None, None]


def test_sample_matches_sql_without_join_or_broadcast(spark, sample):
    result_df = nearest_vectors(spark, sample)
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, NEAREST_VECTORS, sample)
