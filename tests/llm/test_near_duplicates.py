"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rentloom.llm.arrays import mix64
from rentloom.llm.linking import overlap_candidates
from rentloom.llm.near_duplicates import (
    weighted_minhash,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    reference_connected_components,
    random_words,
    table,
)
from tests.support import collect_sorted_rows

TOKEN_SETS_SCHEMA = (
    "node bigint, tokens array<bigint>, scope int, group bigint, group_rank int"
)


def bag(text):
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def is_similar(left, right):
    overlap = (left & right).total()
    return 5 * overlap >= 4 * (left.total() + right.total() - overlap)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1], [3]),
        ([5, 7], [6, 2]),
        ([1000, 1, 0], [700, 0, 50]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
    ],
)
def test_minhash_match_rate_estimates_weighted_jaccard(left, right):
    n_trials = 200
    weights = np.array([left, right] * 200)
    row_indices, column_indices = np.nonzero(weights)
    elements = mix64((row_indices // 2 * 1000 + column_indices).astype(np.uint64))
    signatures = weighted_minhash(
        row_indices, elements, weights[row_indices, column_indices], 2 * n_trials, 125
    )
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    jaccard = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert match_rates.mean() == pytest.approx(jaccard, abs=0.012)
    assert match_rates.var() == pytest.approx(jaccard * (1 - jaccard) / 125, rel=0.4)


def test_clusters_match_connected_components_of_all_similar_pairs(spark, no_broadcasts):
    rng = random.Random(3)
    original = random_words(rng, 120)
    passage = random_words(rng, 100)
    chain = [random_words(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(120)
    ]
    edited_variants = [apply_random_edits(rng, variant, 2) for variant in variants[:30]]
    shared_prefix_docs = [
        passage + random_words(rng, rng.randint(5, 60)) for _ in range(60)
    ]
    repetitive_docs = [original[:8] * count for count in (2, 10, 11, 40)]
    threshold_pair = [passage[::-1][:44], passage[::-1][:54]]
    texts = [
        " ".join(words)
        for words in (
            *chain,
            *variants,
            *edited_variants,
            *shared_prefix_docs,
            *repetitive_docs,
            *threshold_pair,
        )
    ]
    rng.shuffle(texts)

    shingle_counts = list(map(bag, texts))
    pairs = combinations(range(len(texts)), 2)
    clusters = reference_connected_components(
        range(len(texts)),
        ((a, b) for a, b in pairs if is_similar(shingle_counts[a], shingle_counts[b])),
    )
    cluster_sizes = Counter(clusters.values())
    result_df = find_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df) == [
        (doc_id, cluster_id, cluster_sizes[cluster_id])
        for doc_id, cluster_id in clusters.items()
    ]


def test_handles_edge_case_rows_and_keeps_one_document_per_cluster(spark):
    long_doc_words = random_words(random.Random(1), 170_000)
    retained_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, ""),
        (11, "Two Words"),
        (13, "again"),
        (14, " ".join(long_doc_words)),
    ]
    duplicate_rows = [
        (12, "two\n words"),
        (None, "Two Words"),
        (13, "again"),
        (15, " ".join(long_doc_words[1000:])),
    ]
    docs_df = documents(spark, [*duplicate_rows, *retained_rows, (None, "alone")])
    expected_singletons = [
        (doc_id, doc_id, 1) for doc_id in (None, *range(len(EDGE_CASE_TEXTS)), 10)
    ]
    expected_clustered = [
        (None, 11, 3),
        (11, 11, 3),
        (12, 11, 3),
        (13, 13, 2),
        (13, 13, 2),
        (14, 14, 2),
        (15, 14, 2),
    ]
    assert collect_sorted_rows(find_near_duplicates(docs_df)) == collect_sorted_rows(
        expected_singletons + expected_clustered
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_rows(
        deduplicated_df
    ) == collect_sorted_rows(documents(spark, [*retained_rows, (None, "alone")]))


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_rows(find_near_duplicates(documents(spark, []))) == []


def test_many_sets_just_below_threshold_produce_no_candidate_pairs(spark):
    below_threshold_rows = [
        (n, [*range(85), *range(1000 * n, 1000 * n + 15)], 0, n, 0)
        for n in range(1, 400)
    ]
    same_group_rows = [
        (n, [*range(95), *range(1000 * n, 1000 * n + 5)], 0, 500, 1)
        for n in range(500, 900)
    ]
    near_duplicate_row = (999, below_threshold_rows[0][1][:-1], 0, 999, 0)
    token_sets_df = table(
        spark,
        [*below_threshold_rows, *same_group_rows, near_duplicate_row],
        TOKEN_SETS_SCHEMA,
    )
    postings_df = token_sets_df.selectExpr(
        "*", "size(tokens) AS size", "explode(tokens) AS token", "1 AS weight"
    )
    assert set(collect_sorted_rows(overlap_candidates(postings_df, 4 / 9))) == {
        (1, 999)
    }
