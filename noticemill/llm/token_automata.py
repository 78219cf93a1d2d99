"""Compile templates with optional and replaceable regions into word-level finite automata.

In a template, ``[words]`` is optional, ``(these|those)`` is an alternation, and ``<name 1-8>`` is a wildcard
matching one to eight words. Regions can be nested. All other text is mandatory. Words are runs of ASCII
letters, digits and any non-ASCII characters. Matching ignores ASCII case, whitespace and punctuation.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

_NORMALISED_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_MARKUP = re.compile(
    r"<\w+ (?P<fewest>\d+)-(?P<most>\d+)>|(?P<wording>[^\[\]()|<>]+)|(?P<sign>.)"
)
_CLOSING_BRACKETS = {"(": ")", "[": "]"}
_ANY_WORD = None
_START_STATE = 0


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into normalised words."""
    return text.translate(_NORMALISED_BYTES).split()


class TokenAutomaton:
    """A nondeterministic finite automaton (NFA) that accepts the word sequences matching a template.

    Attributes:
        mandatory: The words outside all regions. A text that lacks one of them cannot match.
    """

    def __init__(self, template: str):
        transitions, epsilon_edges, self._accepting, self.mandatory = (
            _thompson_construction(template)
        )
        closures = {
            state: frozenset(_epsilon_closure(state, epsilon_edges))
            for state in {_START_STATE, *(target for _, _, target in transitions)}
        }
        self._initial = closures[_START_STATE]
        self._moves: dict[tuple[int, bytes | None], frozenset[int]] = {}
        for state, word, target in transitions:
            self._moves[state, word] = closures[target].union(
                self._moves.get((state, word), ())
            )
        self._first_words = {
            word for state, word in self._moves if state in self._initial
        }
        if self._accepting in self._initial or _ANY_WORD in self._first_words:
            raise ValueError(
                f"a template must begin with wording and cannot be optional as a whole: {template!r}"
            )

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the longest match at each start as a half-open word range, unless an earlier match contains it."""
        last_match_end = 0
        for start in [
            position for position, word in enumerate(words) if word in self._first_words
        ]:
            states, end = self._initial, 0
            for position in range(start, len(words)):
                targets = (
                    self._moves.get((state, word), ())
                    for state in states
                    for word in (words[position], _ANY_WORD)
                )
                states = frozenset().union(*targets)
                if not states:
                    break
                if self._accepting in states:
                    end = position + 1
            if end > last_match_end:
                yield start, end
                last_match_end = end


def _thompson_construction(
    template: str,
) -> tuple[list[tuple], dict[int, list[int]], int, frozenset[bytes]]:
    """Return the NFA's transitions (state, word, next state), epsilon edges, accepting state and mandatory words."""
    transitions = []
    epsilon_edges = defaultdict(list)
    mandatory = set()
    # Stack of open regions, each as (closing bracket, entry state, exit state).
    open_regions: list[tuple[str, int, int]] = []
    current_state = max_state = _START_STATE
    for token in _MARKUP.finditer(template):
        if token["sign"] in _CLOSING_BRACKETS:
            max_state += 1
            open_regions.append(
                (_CLOSING_BRACKETS[token["sign"]], current_state, max_state)
            )
            if token["sign"] == "[":
                epsilon_edges[current_state].append(max_state)
        elif open_regions and token["sign"] in ("|", open_regions[-1][0]):
            epsilon_edges[current_state].append(open_regions[-1][2])
            current_state = (
                open_regions[-1][1] if token["sign"] == "|" else open_regions.pop()[2]
            )
        elif token["sign"] or int(token["fewest"] or 0) > int(token["most"] or 0):
            raise ValueError(
                f"unexpected {token[0]!r} at character {token.start()} of {template!r}"
            )
        else:
            words = (
                split_words(token["wording"].encode())
                if token["wording"]
                else [_ANY_WORD] * int(token["most"])
            )
            min_words = int(token["fewest"] or len(words))
            exit_state = max_state + len(words)
            for num_consumed, word in enumerate(words):
                if num_consumed >= min_words:
                    epsilon_edges[current_state].append(exit_state)
                max_state += 1
                transitions.append((current_state, word, max_state))
                current_state = max_state
            mandatory.update(words if token["wording"] and not open_regions else ())
    if open_regions:
        raise ValueError(f"a {open_regions[-1][0]!r} is missing in {template!r}")
    return transitions, epsilon_edges, current_state, frozenset(mandatory)


def _epsilon_closure(state: int, epsilon_edges: dict[int, list[int]]) -> set[int]:
    visited, stack = set(), [state]
    while stack:
        visited.add(state := stack.pop())
        stack += set(epsilon_edges.get(state, ())) - visited
    return visited
