"""Fuzzy matching of words against a lexicon, using Levenshtein automata intersected with a trie.

Each state of the product automaton is the set of trie nodes reachable by editing the prefix read so far, each with
its minimum edit distance. States are built lazily and cached, so words with a common prefix share the work, and a
word is rejected at the first character that leaves no reachable node.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.words import to_byte_buffer

NO_TERM = -1
SUFFIX_WILDCARD = "*"
DEAD, INITIAL = 0, 1
NUM_CODE_POINTS = 0x110000
TRANSITION_CACHE_SIZE = 1 << 18


class Term(NamedTuple):
    """A lowercase word, or a stem followed by ``SUFFIX_WILDCARD``, and the maximum edit distance for a match."""

    spelling: str
    edits: int

    @classmethod
    def of(cls, spelling: str) -> "Term":
        """Create a term with a length-based edit limit. Short terms must match exactly to avoid false positives."""
        length = len(spelling.removesuffix(SUFFIX_WILDCARD))
        return cls(spelling.lower(), (length >= 5) + (length >= 9))


@dataclass
class _TrieNode:
    children: dict[str, int] = field(default_factory=dict)
    term: int = NO_TERM
    most_edits: int = 0
    takes_any_letter: bool = False


class FuzzyLexicon:
    """Matches each word to the term with the smallest Levenshtein distance. Ties go to the earliest term."""

    def __init__(self, terms: Sequence[Term]):
        self._terms = terms
        self._nodes = [
            _TrieNode(most_edits=max((term.edits for term in terms), default=0))
        ]
        for term_id, term in enumerate(terms):
            node = self._nodes[0]
            for char in term.spelling:
                if char not in node.children:
                    node.children[char] = len(self._nodes)
                    self._nodes.append(
                        _TrieNode(takes_any_letter=char == SUFFIX_WILDCARD)
                    )
                node = self._nodes[node.children[char]]
                node.most_edits = max(node.most_edits, term.edits)
            node.term = term_id
        self._forget()

    def match(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's term index (or ``NO_TERM``) and edit distance. Matching is vectorized across words."""
        if len(self._steps) > TRANSITION_CACHE_SIZE:
            self._forget()
        code_points = np.frombuffer(
            to_byte_buffer(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        ends = np.cumsum(pc.utf8_length(words).to_numpy())
        positions = np.append(0, ends)[:-1]
        states = np.full(len(words), INITIAL)
        active = np.flatnonzero(positions < ends)
        while len(active):
            transitions, transition_indices = np.unique(
                states[active] * NUM_CODE_POINTS + code_points[positions[active]],
                return_inverse=True,
            )
            states[active] = np.array(
                [self._step(transition) for transition in transitions.tolist()]
            )[transition_indices]
            positions[active] += 1
            active = active[
                (states[active] != DEAD) & (positions[active] < ends[active])
            ]
        final_states, state_indices = np.unique(states, return_inverse=True)
        edits, term_ids = (
            np.array([self._outcomes[state] for state in final_states.tolist()], int)
            .reshape(-1, 2)[state_indices]
            .T
        )
        return term_ids, edits

    def _forget(self) -> None:
        self._steps: dict[int, int] = {}
        self._numbers: dict[tuple, int] = {}
        self._states: list[tuple] = []
        self._outcomes: list[tuple[int, int]] = []
        self._state_of([])
        self._state_of([(0, 0)])

    def _step(self, transition: int) -> int:
        if transition not in self._steps:
            state, code_point = divmod(transition, NUM_CODE_POINTS)
            char, frontier = chr(code_point), []
            for node, edits in zip(*self._states[state]):
                frontier.append(
                    (node, edits + (not self._nodes[node].takes_any_letter))
                )
                frontier += [
                    (child, edits + (label != char))
                    for label, child in self._nodes[node].children.items()
                ]
            self._steps[transition] = self._state_of(frontier)
        return self._steps[transition]

    def _state_of(self, frontier: list[tuple[int, int]]) -> int:
        """Return the state id for the epsilon closure of ``frontier``, which adds nodes reached by skipping term characters."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits <= self._nodes[node].most_edits and edits < min_edits.get(
                node, edits + 1
            ):
                min_edits[node] = edits
                frontier += [
                    (child, edits + (label != SUFFIX_WILDCARD))
                    for label, child in self._nodes[node].children.items()
                ]
        nodes = tuple(sorted(min_edits))
        state = nodes, bytes(min_edits[node] for node in nodes)
        if state not in self._numbers:
            candidates = (
                (edits, self._nodes[node].term) for node, edits in min_edits.items()
            )
            matches = (
                (edits, term_id)
                for edits, term_id in candidates
                if term_id != NO_TERM and edits <= self._terms[term_id].edits
            )
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._outcomes.append(min(matches, default=(0, NO_TERM)))
        return self._numbers[state]


@lru_cache(maxsize=1)
def lexicon_of(terms: tuple[Term, ...]) -> FuzzyLexicon:
    """Return a matcher that is cached per worker, so automaton states are reused across batches."""
    return FuzzyLexicon(terms)
