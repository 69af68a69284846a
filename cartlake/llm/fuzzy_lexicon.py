"""Fuzzy matching of words against a lexicon within a bounded edit distance.

A Levenshtein automaton is intersected with a trie of all terms. Each state is the set of trie
nodes reachable from the input so far, with the minimum edit count for each. States are built
lazily and cached, so matching costs one lookup per character regardless of lexicon size, and most
words are rejected after three or four characters.

Transposing two adjacent characters, a common typo and obfuscation, counts as one edit.

:class:`ObfuscatedTerms` matches obfuscated spellings of terms too short for arbitrary edits.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

_MAX_TRANSITIONS = 500_000
_SHORT_TERM_LENGTH = 4
_MASK_CHAR = "*"


class Match(NamedTuple):
    term: str
    edits: int
    strength: float


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 for short terms, where one edit yields ordinary words."""
    return 0 if len(term) <= _SHORT_TERM_LENGTH else 1 if len(term) < 10 else 2


def best_match(matches: Iterable[Match | None]) -> Match | None:
    """Return the match with the fewest edits, breaking ties by highest strength, then by term."""
    candidates = filter(None, matches)
    return min(candidates, key=lambda m: (m.edits, -m.strength, m.term), default=None)


class ObfuscatedTerms:
    """Matcher for short terms with one letter doubled, or masked by a digit or symbol.

    Masking must leave at least two letters, since a single letter cannot identify a term.
    """

    def __init__(self, strengths: Mapping[str, float]):
        self._matches: dict[str, Match] = {}
        for term, strength in strengths.items():
            if len(term) <= _SHORT_TERM_LENGTH:
                match = Match(term, 1, strength)
                for i, char in enumerate(term):
                    for replacement in (
                        (2 * char, _MASK_CHAR) if len(term) > 2 else (2 * char,)
                    ):
                        variant = term[:i] + replacement + term[i + 1 :]
                        self._matches[variant] = best_match(
                            [match, self._matches.get(variant)]
                        )

    def match(self, word: str) -> Match | None:
        """Return the best match for ``word`` as an obfuscated term, or None."""
        if len(word) > _SHORT_TERM_LENGTH or word.isalpha():
            return self._matches.get(word)
        non_alpha_indexes = (i for i, char in enumerate(word) if not char.isalpha())
        masked_variants = (
            word[:i] + _MASK_CHAR + word[i + 1 :] for i in non_alpha_indexes
        )
        return best_match(map(self._matches.get, (word, *masked_variants)))


@dataclass(eq=False, slots=True)
class _Node:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term with this prefix."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    term: str | None = None
    budget: int = 0


class _PendingTransposition(NamedTuple):
    """A partially read transposition that reaches ``node`` if the next character is ``awaited``."""

    awaited: str
    node: _Node
    edits: int


@dataclass(slots=True)
class _State:
    reached: dict[_Node, int]
    swaps: frozenset[_PendingTransposition]
    match: Match | None
    following: dict[str, "_State"] = field(default_factory=dict)


class FuzzyLexicon:
    """Weighted lexicon that tolerates insertions, deletions, substitutions and transpositions."""

    def __init__(self, strengths: Mapping[str, float]):
        self._strengths = strengths
        self._root = _Node()
        for term in strengths:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _Node()))
            path[-1].term = term
            for node in path:
                node.budget = max(node.budget, allowed_edits(term))
        self._forget()

    def match(self, word: str) -> Match | None:
        """Return the closest match for ``word`` as ranked by :func:`best_match`, or None."""
        if self._n_transitions > _MAX_TRANSITIONS:
            self._forget()
        state = self._start
        for char in word:
            state = state.following.get(char) or self._advance(state, char)
            if not state.reached:
                return None
        return state.match

    def _forget(self) -> None:
        self._states: dict[tuple[frozenset, frozenset], _State] = {}
        self._n_transitions = 0
        self._start = self._state_of([(self._root, 0)], frozenset())

    def _advance(self, state: _State, char: str) -> _State:
        moves = [
            (swap.node, swap.edits) for swap in state.swaps if swap.awaited == char
        ]
        swaps = set()
        for node, edits in state.reached.items():
            if char in node.children:
                moves.append((node.children[char], edits))
            if edits < node.budget:
                moves.extend(
                    (target, edits + 1) for target in (node, *node.children.values())
                )
                for skipped, child in node.children.items():
                    if char in child.children:
                        swaps.add(
                            _PendingTransposition(
                                skipped, child.children[char], edits + 1
                            )
                        )
        self._n_transitions += 1
        state.following[char] = self._state_of(moves, frozenset(swaps))
        return state.following[char]

    def _state_of(
        self, moves: list[tuple[_Node, int]], swaps: frozenset[_PendingTransposition]
    ) -> _State:
        """Get or create the state for ``moves`` and all nodes reachable from them by deletions."""
        reached: dict[_Node, int] = {}
        while moves:
            node, edits = moves.pop()
            if edits < reached.get(node, node.budget + 1):
                reached[node] = edits
                if edits < node.budget:
                    moves.extend((child, edits + 1) for child in node.children.values())
        key = frozenset(reached.items()), swaps
        if key not in self._states:
            matches = [
                Match(node.term, edits, self._strengths[node.term])
                for node, edits in reached.items()
                if node.term and edits <= allowed_edits(node.term)
            ]
            self._states[key] = _State(reached, swaps, best_match(matches))
        return self._states[key]
