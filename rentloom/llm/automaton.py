"""Fuzzy matching of words against a lexicon, using Levenshtein automata intersected with the lexicon's trie.

Each state of the intersection is the set of trie nodes reachable from the input so far, each with its minimum edit
distance. Terms with a common prefix share states, so matching costs one table lookup per character regardless of
lexicon size, and most words reach the dead state within a few characters. States are built lazily.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

SEPARATOR, _OTHER_LETTER = 0, 1
NO_ENTRY = -1

_UNKNOWN, _DEAD, _START = -1, 0, 1

# The state cache is reset once it exceeds this many transitions.
_MOST_TRANSITIONS = 1 << 23


@dataclass(frozen=True)
class LexiconEntry:
    """A lowercase word matched within edit distance ``edits``, or as a prefix if ``stem`` is set."""

    text: str
    edits: int = 0
    stem: bool = False


@dataclass(eq=False)
class _TrieNode:
    """A trie node. ``edits`` is the maximum edit distance allowed by any entry in its subtree."""

    children: dict[int, _TrieNode] = field(default_factory=dict)
    entries: list[int] = field(default_factory=list)
    edits: int = 0
    after_stem: _TrieNode | None = None


class LexiconAutomaton:
    """Finds the closest lexicon entry for each word in a batch. Ties go to the earliest entry."""

    def __init__(self, entries: Sequence[LexiconEntry]):
        self._entries = entries
        self._symbols = np.strings.isalnum(
            np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        ).astype(np.int32)
        letters = sorted(
            {
                ord(letter)
                for entry in entries
                for letter in entry.text
                if letter.isalnum()
            }
        )
        self._symbols[letters] = _OTHER_LETTER + 1 + np.arange(len(letters))
        self._alphabet_size = _OTHER_LETTER + 1 + len(letters)
        self._root = _TrieNode()
        for entry_id, entry in enumerate(entries):
            self._insert(entry_id, entry)
        self._forget_states()

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        """Map code points to automaton symbols. Non-alphanumeric characters map to ``SEPARATOR``."""
        return self._symbols.take(code_points)

    def match(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's entry index (or ``NO_ENTRY``) and edit distance. Words end at the next separator."""
        if len(self._states) * self._alphabet_size > _MOST_TRANSITIONS:
            self._forget_states()
        final_states = np.full(len(starts), _DEAD)
        word_ids = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START)
        while len(word_ids):
            states = self._advance(states, symbols[positions])
            positions = positions + 1
            at_word_end = symbols[positions] == SEPARATOR
            final_states[word_ids[at_word_end]] = states[at_word_end]
            active = np.flatnonzero(~at_word_end & (states != _DEAD))
            word_ids = word_ids[active]
            positions = positions[active]
            states = states[active]
        return self._accepted[final_states, 1], self._accepted[final_states, 0]

    def _insert(self, entry_id: int, entry: LexiconEntry) -> None:
        path = [self._root]
        for letter in entry.text:
            path.append(
                path[-1].children.setdefault(
                    int(self._symbols[ord(letter)]), _TrieNode()
                )
            )
        for node in path:
            node.edits = max(node.edits, entry.edits)
        path[-1].entries.append(entry_id)
        if entry.stem:
            wildcard_node = path[-1].after_stem = _TrieNode(
                entries=[entry_id], edits=entry.edits
            )
            wildcard_node.after_stem = wildcard_node

    def _forget_states(self) -> None:
        self._states: list[frozenset[tuple[_TrieNode, int]]] = []
        self._numbers: dict[frozenset[tuple[_TrieNode, int]], int] = {}
        self._transitions = np.full((2, self._alphabet_size), _UNKNOWN, np.int32)
        self._accepted = np.zeros((2, 2), np.int32)
        self._state([])
        self._state([(self._root, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        flat_indices = states * self._alphabet_size + symbols
        for flat_index in np.unique(
            flat_indices[self._transitions.take(flat_indices) == _UNKNOWN]
        ).tolist():
            state, symbol = divmod(flat_index, self._alphabet_size)
            reachable = []
            for node, edits in self._states[state]:
                reachable += [
                    (child, edits)
                    for child in (node.children.get(symbol), node.after_stem)
                    if child
                ]
                if edits < node.edits:
                    # Treat the character as an insertion or a substitution.
                    reachable += [
                        (target, edits + 1)
                        for target in (node, *node.children.values())
                    ]
            next_state = self._state(reachable)
            self._transitions[state, symbol] = next_state
        return self._transitions.take(flat_indices)

    def _state(self, reachable: list[tuple[_TrieNode, int]]) -> int:
        """Return the ID of the state for these nodes and those reachable by deletions, creating it if needed."""
        min_edits: dict[_TrieNode, int] = {}
        while reachable:
            node, edits = reachable.pop()
            if edits < min_edits.get(node, node.edits + 1):
                min_edits[node] = edits
                reachable += [
                    (child, edits + 1)
                    for child in node.children.values()
                    if edits < child.edits
                ]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._transitions):
                self._transitions = np.vstack(
                    [self._transitions, np.full_like(self._transitions, _UNKNOWN)]
                )
                self._accepted = np.vstack([self._accepted, self._accepted])
            candidates = (
                (edits, entry_id) for node, edits in state for entry_id in node.entries
            )
            valid_matches = (
                match
                for match in candidates
                if match[0] <= self._entries[match[1]].edits
            )
            self._accepted[state_id] = min(valid_matches, default=(0, NO_ENTRY))
        return self._numbers[state]
