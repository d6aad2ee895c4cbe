"""Tests for toxicity scoring. The toxic terms and their misspellings are synthetic test data."""

import random

import numpy as np
import pyarrow as pa

from rentloom.llm import automaton
from rentloom.llm.automaton import NO_ENTRY, LexiconEntry, LexiconAutomaton
from rentloom.llm.lexicon import Lexicon
from rentloom.llm.queries import toxicity_scores
from rentloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    edit_distance,
    apply_random_edits,
    random_words,
    table,
)
from tests.support import get_physical_plan, collect_sorted_rows, fetch_sql_rows

LEXICON = Lexicon(
    ["idiot", "moron", "worthless", "scum"], stems=["dumb"], harmless=["idiom"]
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def find_lexicon_hits(*texts):
    return [
        [tuple(hit.values()) for hit in scan["hits"]]
        for scan in LEXICON.scan(pa.array(texts)).to_pylist()
    ]


def test_automaton_matches_reference_edit_distance(monkeypatch):
    monkeypatch.setattr(automaton, "_MOST_TRANSITIONS", 1000)
    rng = random.Random(2)

    def random_word(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randint(1, 7)))

    entries = [LexiconEntry(random_word("abcé"), rng.randint(0, 2)) for _ in range(25)]
    matcher = LexiconAutomaton(entries)
    for _ in range(2):
        words = [random_word("abcéz") for _ in range(600)]
        codepoints = np.array([ord(char) for char in " ".join([*words, ""])])
        matches = matcher.match(
            matcher.symbols(codepoints),
            np.cumsum([0, *(len(word) + 1 for word in words[:-1])]),
        )
        for word, entry_idx, edits in zip(words, *matches):
            distances = (
                (edit_distance(word, entry.text), idx)
                for idx, entry in enumerate(entries)
            )
            assert (edits, entry_idx) == min(
                (d for d in distances if d[0] <= entries[d[1]].edits),
                default=(0, NO_ENTRY),
            )


def test_longer_terms_allow_more_edits_and_allowlisted_words_are_ignored():
    assert find_lexicon_hits(
        "🏡 Id1ot, wrthles MORON; dumbest scam idiom scum scum", "scum"
    ) == [
        [
            ("id1ot", 2, 1, 0.6),
            ("wrthles", 9, 2, 0.36),
            ("moron", 17, 0, 1.0),
            ("dumbest", 24, 0, 1.0),
            ("scum", 43, 0, 1.0),
        ],
        [("scum", 0, 0, 1.0)],
    ]


def test_hit_weight_uses_context_from_same_document_only():
    texts = [
        "you idiot",
        "an idiot",
        'a "you idiot" note',
        "the word idiot",
        'a "stray\nidiot" mark',
        "said",
        "idiot",
    ]
    assert [[hit[3] for hit in hits] for hits in find_lexicon_hits(*texts)] == [
        [1.5],
        [1],
        [0.25],
        [0.4],
        [1],
        [],
        [1],
    ]


def test_drops_toxic_documents_and_keeps_quotations_and_edge_cases(spark):
    filler = " ".join(random_words(random.Random(0), 500) * 400)
    toxic = [
        (20, "You w0rthless idi0t, you m0ron."),
        (21, "What an idiot and moron."),
        (None, "you scum"),
    ]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(22, 'The report said "idiot" and "moron" were shouted.')] * 2,
        (23, filler),
    ]
    docs_df = documents(spark, toxic + clean)
    model = ToxicityModel(LEXICON)
    scores = score_toxicity(docs_df, model).collect()
    assert all(0 < row.score < 1 for row in scores)
    expected = [(doc_id, True) for doc_id, _ in toxic] + [
        (doc_id, False) for doc_id, _ in clean
    ]
    assert collect_sorted_rows(
        (row.doc_id, row.score >= 0.3) for row in scores
    ) == collect_sorted_rows(expected)
    assert collect_sorted_rows(drop_toxic(docs_df, model, 0.3)) == collect_sorted_rows(
        documents(spark, clean)
    )
    assert find_lexicon_hits(f"{filler} idiot")[0][-1] == (
        "idiot",
        len(filler) + 1,
        0,
        1.0,
    )


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(spark):
    rng = random.Random(5)
    vocabulary = random_words(rng, 50)
    base_words = random_words(rng, 120)
    variants = ["zorka", "zorki", "zorku"]
    toxic = [
        [*rng.choices(vocabulary, k=40), "grumbo", "and", rng.choice(variants)]
        for _ in range(30)
    ]
    toxic += [["grumbo", *apply_random_edits(rng, base_words, 1)] for _ in range(60)]
    clean = [[*rng.choices(vocabulary, k=40), "and", "grumbe"] for _ in range(200)]
    docs_df = documents(
        spark, [*enumerate(map(" ".join, toxic + clean)), (None, "grumbo"), (900, None)]
    )
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic + clean))] + [
        (None, 1),
        (0, 0),
        (900, None),
    ]
    lexicon = fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA)).lexicon
    assert "grumbo" in lexicon.terms and not set(lexicon.terms) & set(
        base_words + vocabulary
    )
    assert (lexicon.stems, lexicon.harmless) == (["zork"], ["grumbe"])


def test_model_fitted_on_empty_input_flags_nothing(spark):
    model = fit_toxicity(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(score_toxicity(documents(spark, []), model)) == []
    assert (
        score_toxicity(documents(spark, [(1, "you idiot")]), model).first().score < 0.01
    )


def test_precision_and_recall_on_held_out_documents(spark, large_sample):
    scores_df = toxicity_scores(spark, large_sample)
    assert "Exchange" not in get_physical_plan(scores_df)
    labels = dict(fetch_sql_rows("SELECT doc_id, toxic FROM labels", large_sample))
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in scores_df.collect()
        if row.held_out and row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.98 * (true_positives + pairs.count((1, 0)))
    # Recall is limited because about 1 in 16 toxic sample documents is junk text with no toxic terms left.
    assert true_positives >= 0.92 * (true_positives + pairs.count((0, 1))) > 0
