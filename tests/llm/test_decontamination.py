"""Test benchmark decontamination against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from rentloom.llm.arrays import TokenizedTexts
from rentloom.llm.decontamination import WuManber, drop_contaminated, find_contamination
from rentloom.llm.queries import benchmark_contamination
from rentloom.llm.sql import BENCHMARK_CONTAMINATION
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    table,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows


def benchmark(spark, items):
    return with_clashing_columns(table(spark, items, "item_id bigint, text string"))


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_decontaminate(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text):
            for start in range(max(len(words) - 12, 1)):
                ngram_index[words[start : start + 13]].add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    item_ids |= ngram_index[words[start : start + size]]
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, item_ids - {None})
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


@pytest.mark.parametrize("shard_bytes", [10**6, 700])
def test_matches_brute_force_across_item_lengths_on_edge_case_and_repetitive_texts(
    spark, shard_bytes
):
    rng = random.Random(10)
    item_words = random_words(rng, 30)

    def make_repetitive_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(n_words)
        )

    items = [
        (size, make_repetitive_text(size)) for size in (6, 7, 9, 12, 13, 14, 40)
    ] + [(100, " ".join(item_words))] * 2
    items += [
        (2, " ".join(item_words[5:25])),
        (None, "no id"),
        (3, None),
        (4, "?!"),
        (5, "É🏡"),
        (5, "x"),
        (8, "b " * 50),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "No, ID",
        "b " * 500,
        " ".join(item_words[:7]),
        " ".join(item_words[7:19]),
    ]
    texts += [make_repetitive_text(60) for _ in range(80)]
    texts += [
        " ".join(random_words(rng, n_words) + item_words[:13])
        for n_words in (247, 248, 170_000)
    ] + ["-".join(item_words).upper()]
    rows = [*enumerate(texts), (None, "X"), (3, "x")]
    expected = list(brute_force_decontaminate(rows, items))

    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, items)
    assert collect_sorted_rows(
        find_contamination(docs_df, benchmark_df, shard_bytes=shard_bytes)
    ) == collect_sorted_rows(expected)
    clean_df = documents(
        spark, (row for row, result in zip(rows, expected) if not result[-1])
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df, shard_bytes=shard_bytes)
    ) == collect_sorted_rows(clean_df)


def test_shift_table_skips_most_positions_in_clean_text():
    rng = random.Random(1)
    benchmark_text, clean_text = (
        TokenizedTexts(pa.array([" ".join(random_words(rng, n_words))]))
        for n_words in (2000, 20_000)
    )
    assert len(
        WuManber(benchmark_text, *benchmark_text.shingles(13)[1:]).stops(clean_text)
    ) < 0.02 * len(clean_text)


def test_empty_tables(spark):
    assert collect_sorted_rows(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    ) == [(1, 2, [], [], False)]
    assert (
        collect_sorted_rows(
            find_contamination(documents(spark, []), benchmark(spark, [(1, "a b")]))
        )
        == []
    )


def test_sample_matches_sql_without_shuffle(spark, sample):
    result_df = benchmark_contamination(spark, sample)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, BENCHMARK_CONTAMINATION, sample)
