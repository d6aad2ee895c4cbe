"""Lexicon-based detection of abusive terms, with each match weighted by edit distance and context."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentloom.llm.arrays import to_list_array, lengths_to_offsets
from rentloom.llm.automaton import SEPARATOR, LexiconEntry, LexiconAutomaton

# Context cues for reported or discussed speech and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = (
    *(
        "said",
        "says",
        "wrote",
        "called",
        "quote",
        "quoted",
        "word",
        "term",
        "slur",
        "insult",
    ),
    *("sagte", "schrieb", "nannte", "wort", "begriff"),
    *("écrit", "traité", "mot", "terme", "insulte"),
    *("dijo", "escribió", "llamó", "palabra", "insulto"),
)
ADDRESSING_WORDS = (
    "you",
    "your",
    "yourself",
    "dich",
    "dein",
    "bist",
    "toi",
    "vous",
    "tú",
    "usted",
)

SCAN_SCHEMA = "struct<n_words: bigint, hits: array<struct<word: string, start: bigint, edits: int, weight: double>>>"

# Minimum term lengths for allowing one and two edits, respectively.
_MIN_LENGTHS_FOR_EDITS = (5, 9)

_CONTEXT_WORDS = 4
_MAX_QUOTATION_DISTANCE = 200
_QUOTATION_MARKS = [ord(mark) for mark in '"“”„«»']

# Each match has a base weight of 1, multiplied by every factor that applies.
_PER_EDIT = 0.6
_QUOTED = 0.25
_REPORTED = 0.4
_ADDRESSED = 1.5

_REPORTING, _ADDRESSING, _ABUSIVE, _HARMLESS = range(4)


class Lexicon:
    """A lexicon of abusive ``terms`` (fuzzy-matched) and ``stems`` (prefix-matched).

    ``harmless`` is an allowlist of words that resemble a term or start with a stem but never count as hits.
    """

    def __init__(
        self,
        terms: Iterable[str],
        stems: Iterable[str] = (),
        harmless: Iterable[str] = (),
    ):
        self.terms, self.stems, self.harmless = (
            sorted(map(str.lower, words)) for words in (terms, stems, harmless)
        )

    def __reduce__(self) -> tuple:
        return Lexicon, (self.terms, self.stems, self.harmless)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return ``n_words`` and ``hits`` (``word``, ``start``, ``edits``, ``weight``) for each text.

        Consecutive words matching the same entry count as a single hit.
        """
        automaton, entry_roles = self._matcher
        lowercased = pc.utf8_lower(texts.fill_null(""))
        text_offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
        joined = "\n".join([*lowercased.to_pylist(), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        symbols = automaton.symbols(code_points)
        word_bounds = np.flatnonzero(np.diff(symbols != SEPARATOR, prepend=False))
        starts, ends = word_bounds[::2], word_bounds[1::2]
        first_word_ids = np.searchsorted(starts, text_offsets)

        entry_ids, edits = automaton.match(symbols, starts)
        word_roles = entry_roles[entry_ids]
        is_run_start = np.diff(entry_ids, prepend=-1, append=-1) != 0
        is_run_start[first_word_ids] = True
        hits = np.flatnonzero((word_roles == _ABUSIVE) & is_run_start[:-1])
        text_ids = np.searchsorted(first_word_ids, hits, "right") - 1
        context_window = np.maximum(
            hits - _CONTEXT_WORDS, first_word_ids[text_ids]
        ), np.minimum(hits + _CONTEXT_WORDS + 1, first_word_ids[text_ids + 1])
        reported, addressed = (
            _count_in_ranges(np.flatnonzero(word_roles == cue), *context_window) > 0
            for cue in (_REPORTING, _ADDRESSING)
        )
        quoted = _is_quoted(code_points, starts[hits])
        weights = (
            _PER_EDIT ** edits[hits]
            * _QUOTED**quoted
            * _REPORTED**reported
            * _ADDRESSED ** (addressed & ~quoted)
        )

        words = pa.array(
            [
                joined[start:end]
                for start, end in zip(starts[hits].tolist(), ends[hits].tolist())
            ],
            pa.string(),
        )
        columns = [words, starts[hits] - text_offsets[text_ids], edits[hits], weights]
        hit_structs = pa.StructArray.from_arrays(
            columns, ["word", "start", "edits", "weight"]
        )
        hits_by_text = to_list_array(np.searchsorted(hits, first_word_ids), hit_structs)
        return pa.StructArray.from_arrays(
            [np.diff(first_word_ids), hits_by_text], ["n_words", "hits"]
        )

    @cached_property
    def _matcher(self) -> tuple[LexiconAutomaton, np.ndarray]:
        """The automaton and the role of each entry. An extra trailing role applies to unmatched words."""
        terms = [
            LexiconEntry(
                term, sum(len(term) >= length for length in _MIN_LENGTHS_FOR_EDITS)
            )
            for term in self.terms
        ]
        entries_by_role = {
            _REPORTING: [LexiconEntry(word) for word in REPORTING_WORDS],
            _ADDRESSING: [LexiconEntry(word) for word in ADDRESSING_WORDS],
            _HARMLESS: [LexiconEntry(word) for word in self.harmless],
            _ABUSIVE: [*terms, *(LexiconEntry(stem, stem=True) for stem in self.stems)],
        }
        roles = [role for role, entries in entries_by_role.items() for _ in entries]
        automaton = LexiconAutomaton(
            [entry for entries in entries_by_role.values() for entry in entries]
        )
        return automaton, np.array([*roles, _HARMLESS], np.int8)


def _count_in_ranges(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the sorted ``positions`` that fall in each half-open range."""
    return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)


def _is_quoted(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position is enclosed by nearby quotation marks on the same line."""
    quotes = np.flatnonzero(np.isin(code_points, _QUOTATION_MARKS, kind="sort"))
    line_ends = np.append(-1, np.flatnonzero(code_points == ord("\n")))
    line_ids = np.searchsorted(line_ends, positions)
    has_open_quote = (
        _count_in_ranges(quotes, line_ends[line_ids - 1], positions) % 2 == 1
    ) & (_count_in_ranges(quotes, positions - _MAX_QUOTATION_DISTANCE, positions) > 0)
    return has_open_quote & (
        _count_in_ranges(
            quotes,
            positions,
            np.minimum(line_ends[line_ids], positions + _MAX_QUOTATION_DISTANCE),
        )
        > 0
    )
