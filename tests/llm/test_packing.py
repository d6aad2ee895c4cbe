"""Test sequence packing against a sequential deficit round-robin and check that token ids round-trip."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rentloom.llm.packing import (
    CREDIT_PER_TOKEN,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
    allocate_quanta,
)
from rentloom.llm.queries import PACKING_TOKENIZER, packed_pieces
from rentloom.llm.tokens import tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, table, with_clashing_columns
from tests.support import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def packed(spark, rows, **options):
    docs_df = with_clashing_columns(
        table(spark, rows, "doc_id bigint, text string, source string")
    )
    return pack_documents(docs_df, tokenizer_path(PACKING_TOKENIZER), **options)


def make_corpus(sources):
    rng = random.Random(4)
    return [
        (doc_id, " ".join(random_words(rng, rng.randint(1, 60))), source)
        for doc_id, source in enumerate(sources)
    ]


def reference_round_robin(totals, weights, window):
    """Return the queue index of each output token, using the standard deficit round-robin loop."""
    remaining = list(totals)
    deficits = [0] * len(totals)
    schedule = []
    while any(remaining):
        for queue, quantum in sorted(
            allocate_quanta(
                {q: weights[q] for q in range(len(remaining)) if remaining[q]}, window
            ).items()
        ):
            n_served = min(
                remaining[queue], (deficits[queue] + quantum) // CREDIT_PER_TOKEN
            )
            deficits[queue] += quantum - n_served * CREDIT_PER_TOKEN
            remaining[queue] -= n_served
            schedule += [queue] * n_served
    return schedule


def assert_gapless(chunks, window):
    position = 0
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, window)
        assert 0 < chunk.length <= window - chunk.offset
        position += chunk.length


@pytest.mark.parametrize("seed", range(20))
def test_closed_form_schedule_matches_reference_loop(seed):
    rng = random.Random(seed)
    totals = [
        rng.choice([0, 1, rng.randint(2, 2000)]) for _ in range(rng.randint(1, 8))
    ]
    weights = rng.choice([totals, [rng.randint(0, 50) for _ in totals]])
    window = rng.randint(8, 100)
    scheduler = DeficitRoundRobin(totals, weights, window)
    expected_schedule = np.array(reference_round_robin(totals, weights, window))
    for queue, total in enumerate(totals):
        queues = np.full(total, queue)
        token_indices = np.arange(total)
        round_indices = scheduler.round_of(queues, token_indices)
        positions = (
            scheduler.turn_start(queues, round_indices)
            + token_indices
            - scheduler.served(queues, round_indices)
        )
        assert positions.tolist() == np.flatnonzero(expected_schedule == queue).tolist()


@pytest.mark.parametrize("windows_per_round", [1, 7])
def test_token_ids_round_trip_for_edge_case_rows(
    spark, ids_of, no_broadcasts, windows_per_round
):
    rows = [
        *make_corpus("aaabcde" * 5),
        *((100 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    rows += [
        (None, "No id.", "a"),
        (200, "Twice <|endoftext|>", "b"),
        (200, "Twice <|endoftext|>", "b"),
    ]
    rows.append((201, "a very long text " * 20_000, "a"))
    result_df = packed(
        spark, rows, window=64, max_queues=3, windows_per_round=windows_per_round
    )
    chunks = result_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(result_df, 64, pad_id=7).collect()
    }
    assert_gapless(chunks, 64)

    actual = Counter()
    for chunk in chunks:
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset : chunk.offset + chunk.length
        ]
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *token)
            for token in enumerate(token_ids.tolist(), chunk.start)
        )
    encoded_docs = [(doc_id, ids_of(text)) for doc_id, text, _ in rows]
    assert actual == Counter(
        (doc_id, len(token_ids), *token)
        for doc_id, token_ids in encoded_docs
        for token in enumerate(token_ids)
    )


def test_pads_only_non_power_of_two_lengths(spark):
    token_bytes = (1).to_bytes(4, "little")
    schema = "sequence_id int, offset int, length int, ids binary"
    chunks_df = table(
        spark, [(0, 0, 2, token_bytes * 2), (1, 0, 3, token_bytes * 3)], schema
    )
    padded = [
        np.frombuffer(token_ids, "<u4").tolist()
        for _, _, token_ids in collect_sorted_rows(
            assemble_sequences(chunks_df, 8, pad_id=7)
        )
    ]
    assert padded == [[1, 1], [1, 1, 1, 7, 7, 7, 7, 7]]


def test_each_window_matches_target_shares_until_a_queue_is_exhausted(spark):
    chunks = packed(
        spark, make_corpus("abc" * 40), window=100, shares={"a": 0.605, "b": 0.295}
    ).collect()
    assert_gapless(chunks, 100)
    counts_by_sequence = defaultdict(Counter)
    for chunk in chunks:
        counts_by_sequence[chunk.sequence_id][chunk.source] += chunk.length
    last_sequence_a, last_sequence_b = (
        max(
            sequence_id
            for sequence_id, counts in counts_by_sequence.items()
            if counts[source]
        )
        for source in "ab"
    )
    assert 50 < last_sequence_a < last_sequence_b - 20
    for sequence_id in range(last_sequence_a):
        assert dict(counts_by_sequence[sequence_id]) == pytest.approx(
            {"a": 60.5, "b": 29.5, "c": 10}, abs=2
        )
    for sequence_id in range(last_sequence_a + 1, last_sequence_b):
        assert dict(counts_by_sequence[sequence_id]) == pytest.approx(
            {"b": 74.7, "c": 25.3}, abs=2
        )
    assert sum(
        counts_by_sequence[sequence_id]["b"] for sequence_id in range(last_sequence_a)
    ) == pytest.approx(29.5 * last_sequence_a, abs=1.5)


def test_longer_rounds_produce_longer_chunks_and_preserve_shares_per_batch(spark):
    rows = make_corpus("abcd" * 30)
    options = {"window": 100, "shares": {"a": 0.4, "b": 0.3, "c": 0.2}}
    chunks = packed(spark, rows, windows_per_round=8, **options).collect()
    assert_gapless(chunks, 100)
    assert len(chunks) < 0.6 * packed(spark, rows, **options).count()
    counts_by_batch = defaultdict(Counter)
    for chunk in chunks:
        counts_by_batch[chunk.sequence_id // 8][chunk.source] += chunk.length
    assert [counts_by_batch[batch_id] for batch_id in range(5)] == [
        {"a": 320, "b": 240, "c": 160, "d": 80}
    ] * 5


def test_preserves_shares_of_many_sources_even_below_one_token_per_window(spark):
    chunks = packed(
        spark,
        make_corpus(["large"] * 100 + [f"small {i}" for i in range(100)]),
        window=128,
    ).collect()
    assert_gapless(chunks, 128)
    totals, served = Counter(), Counter()
    for chunk in chunks:
        totals[chunk.source] += chunk.length
    assert totals.total() == sum(
        {chunk.doc_id: chunk.doc_tokens for chunk in chunks}.values()
    )
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        share = totals[chunk.source] / totals.total()
        assert (
            abs(served[chunk.source] - share * (128 * chunk.sequence_id + chunk.offset))
            <= 128 * share + 1
        )
        served[chunk.source] += chunk.length


def test_output_is_independent_of_input_order(spark):
    rows = make_corpus("aab" * 20)
    assert collect_sorted_rows(packed(spark, rows, window=50)) == collect_sorted_rows(
        packed(spark, rows[::-1], window=50)
    )


def test_empty_input_returns_no_chunks(spark):
    assert collect_sorted_rows(packed(spark, [])) == []


def test_sample_checksums_match_reference_token_ids(spark, sample, ids_of):
    token_ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text in fetch_sql_rows("SELECT doc_id, text FROM documents", sample)
    }
    chunks = packed_pieces(spark, sample).collect()
    doc_offsets = dict.fromkeys(token_ids_by_doc, 0)
    assert_gapless(chunks, 1024)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(chunks):
        assert (start, checksum, doc_tokens) == (
            doc_offsets[doc_id],
            zlib.crc32(token_ids_by_doc[doc_id][start:][:length]),
            len(token_ids_by_doc[doc_id]),
        )
        doc_offsets[doc_id] += length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
