"""Test token counts and ids against the tokenizers library."""

import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from rentloom.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from rentloom.llm.tokens import Encoder, count_tokens, tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_words
from tests.support import get_physical_plan, collect_sorted_rows, fetch_sql_rows

# Splitting text at the boundaries of these fragments could affect normalisation, pre-tokenization or special tokens.
EDGE_CASE_FRAGMENTS = (
    *" \t\n\r\v\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000.,;:!?)\"'<|>-aZΣİßéÀ中7🏡\u0301",
    *("  ", "\n\n", "'s", "'LL", "word", "<|endoftext|>", "<|startoftext|>", "q" * 70),
)


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name, with_ids):
    return Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"), with_ids)


def reference_token_ids(text, name=COUNTING_TOKENIZER):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=20
        ).map("".join),
        max_size=5,
    )
)
def test_cached_encoder_matches_reference_tokenizer(name, texts):
    expected = [reference_token_ids(text, name) for text in texts]
    token_ids, offsets = encoder(name, True).encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder(name, False).count(pa.array(texts, pa.string())).to_pylist() == list(
        map(len, expected)
    )


def test_tokenizes_only_fragments_missing_from_both_cache_tiers(monkeypatch):
    fresh_encoder = Encoder(
        Path(tokenizer_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8"),
        with_ids=False,
    )
    fresh_encoder.learn_frequent(pa.array([" often often once"]))
    tokenize_calls = []
    original_tokenize = fresh_encoder._tokenize
    monkeypatch.setattr(
        fresh_encoder,
        "_tokenize",
        lambda fragments: tokenize_calls.append(fragments.to_pylist())
        or original_tokenize(fragments),
    )
    for _ in range(2):
        fresh_encoder.count(pa.array([" often once once often"]))
    assert tokenize_calls == [[" once"], []]


def test_texts_are_not_split_when_tokenizer_merges_across_words():
    cross_word_tokenizer = Tokenizer(
        models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    )
    assert Encoder(cross_word_tokenizer.to_str(), with_ids=False).count(
        pa.array(["a a a", None])
    ).to_pylist() == [3, 0]


def test_counts_tokens_per_row_for_edge_cases(spark):
    long_text = " ".join(random_words(random.Random(1), 2000) * 120)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "No id."),
        (20, "Twice."),
        (20, "Twice."),
        (21, long_text),
    ]
    counts_df = count_tokens(documents(spark, rows), tokenizer_path(COUNTING_TOKENIZER))
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(
            count_tokens(documents(spark, []), tokenizer_path(COUNTING_TOKENIZER))
        )
        == []
    )


def test_only_workers_load_the_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(
        Encoder,
        "_tokenizer",
        property(lambda _: pytest.fail("The tokenizer was loaded here.")),
    )
    rows = [(1, " often often once"), (2, " often")]
    counts_df = count_tokens(documents(spark, rows), tokenizer_path(COUNTING_TOKENIZER))
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len(text), len(reference_token_ids(text))) for doc_id, text in rows
    ]


def test_sample_token_counts_match_reference_without_shuffle(spark, sample):
    counts_df = token_counts(spark, sample)
    assert "Exchange" not in get_physical_plan(counts_df)
    expected = [
        (doc_id, len(reference_token_ids(text)))
        for doc_id, text in fetch_sql_rows("SELECT doc_id, text FROM documents", sample)
    ]
    assert collect_sorted_rows(counts_df.drop("n_bytes")) == sorted(
        (doc_id, count, count > 2048) for doc_id, count in expected
    )
