"""Test substring deduplication against brute-force n-gram counting."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from rentloom.llm.arrays import TokenizedTexts
from rentloom.llm.queries import repeated_substrings
from rentloom.llm.sql import REPEATED_SUBSTRINGS
from rentloom.llm.substrings import factorise, remove_repeated_substrings
from tests.llm.texts import EDGE_CASE_TEXTS, documents, apply_random_edits, random_words
from tests.support import assert_matches_sql, collect_sorted_rows


def brute_force_dedup_substrings(rows, window):
    tokenized_docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for _, words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, words), ngrams in zip(tokenized_docs, ngrams_by_doc):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), [
            (span[0], span[-1] + 1) for span in spans
        ], deduplicated_text


def test_detects_repeat_spanning_a_factor_boundary():
    tokenized_texts = TokenizedTexts(
        pa.array(["a b c d e f", "a b c d x", "y c d e z"])
    )
    assert sorted(zip(*factorise(tokenized_texts, np.zeros(3, bool), 3))) == [
        (0, 4),
        (2, 5),
        (6, 10),
        (12, 15),
    ]


@pytest.mark.parametrize(
    ("window", "passages_per_anchor"), [(2, 2000), (9, 2000), (11, 5)]
)
def test_matches_brute_force_on_small_vocabulary_texts(
    spark, window, passages_per_anchor
):
    rng = random.Random(window)
    vocabulary = [str(i) for i in range(60 if window == 2 else 2)]
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))))
        for doc_id in range(30)
    ]
    result_df = remove_repeated_substrings(
        documents(spark, rows), window, passages_per_anchor
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        brute_force_dedup_substrings(rows, window)
    )


def test_handles_edge_case_rows_duplicates_and_boilerplate(spark, no_broadcasts):
    rng = random.Random(6)
    passage = random_words(rng, 200)
    boilerplate = random_words(rng, 34)
    long_text = random_words(rng, 170_000)
    texts = [apply_random_edits(rng, passage, 4) for _ in range(5)] + [
        ["la"] * 36,
        ["li"] * 35,
        random_words(rng, 20) * 3,
    ]
    texts += [
        [
            *random_words(rng, 30),
            *boilerplate,
            rng.choice(["one", *random_words(rng, 3)]),
            *random_words(rng, 30),
        ]
        for _ in range(40)
    ]
    texts += [
        long_text,
        long_text[-35:],
        long_text[:34],
        [word.upper() for word in passage],
    ]
    duplicate_text, null_id_text = (
        " \t\n".join(random_words(rng, 40)) for _ in range(2)
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(" ".join, texts)]),
        (99, duplicate_text),
        (99, duplicate_text),
        *[(None, null_id_text)] * 2,
    ]
    assert collect_sorted_rows(
        remove_repeated_substrings(documents(spark, rows), passages_per_anchor=10)
    ) == collect_sorted_rows(brute_force_dedup_substrings(rows, 35))


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeated_substrings(documents(spark, []))) == []


def test_sample_matches_sql(spark, sample):
    assert_matches_sql(repeated_substrings(spark, sample), REPEATED_SUBSTRINGS, sample)
