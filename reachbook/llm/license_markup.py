"""Compile license templates into word-level nondeterministic finite automata (NFAs).

Templates use the markup of the SPDX license list::

    <<beginOptional>>wording that may be absent<<endOptional>>
    <<var;name="holder";original="THE AUTHORS";match=".{1,12}">>

A replaceable region's ``match`` is one of: ``|``-separated alternatives; ``.*``, ``.+`` or
``.{m,n}`` for that many arbitrary words; or ``.+?`` for a name of any length. A name ends where the
following text begins and never repeats the preceding text, so it cannot span two licenses.
All other text is required and must match word for word, ignoring case, punctuation and
whitespace.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from reachbook.llm.corpus import ASCII_SEPARATORS

# Maximum words matched by ``.*`` and ``.+``, so that a region doesn't span unrelated passages.
MAX_WILDCARD_WORDS = 60

_NORMALIZATION_TABLE = bytes(
    32 if chr(n) in ASCII_SEPARATORS else n for n in range(256)
).lower()
_TAG = re.compile(r"""<<((?:"[^"]*"|[^">])*)>>""")
_MATCH = re.compile(r'var;.*\bmatch="([^"]*)"', re.DOTALL)
_BOUNDED_WILDCARDS = {
    ".*": f".{{0,{MAX_WILDCARD_WORDS}}}",
    ".+": f".{{1,{MAX_WILDCARD_WORDS}}}",
}
_ACCEPT_STATE = -1

States = frozenset[int]


def split_words(text: bytes) -> list[bytes]:
    """Split text into words on ASCII separators, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class TemplateAutomaton:
    """An NFA for a template, in which each state consumes either a specific word or any word.

    It is built backwards from the end of the template, so each state's successors already exist.

    Attributes:
        required: the words that every match contains, used to prefilter texts.
    """

    def __init__(self, template: str) -> None:
        self.states: list[tuple[bytes | None, States]] = []
        self.required: set[bytes] = set()
        self.stops: dict[int, list[list[bytes]]] = {}
        next_states = frozenset([_ACCEPT_STATE])
        optional_stack = []
        parts = _TAG.split(template)
        for i, part in reversed(list(enumerate(parts))):
            if i % 2 == 0:
                words = split_words(part.encode())
                next_states = self._chain(words, next_states)
                self.required.update(() if optional_stack else words)
            elif part == "endOptional":
                optional_stack.append(next_states)
            elif part.startswith("beginOptional") and optional_stack:
                next_states |= optional_stack.pop()
            elif (var_match := _MATCH.match(part)) and var_match[1] == ".+?":
                next_states = self._name(parts[i - 1], parts[i + 1], next_states)
            elif var_match:
                next_states = self._replaceable(var_match[1], next_states)
            else:
                raise ValueError(f"Unknown or unpaired markup: <<{part}>>")
        if optional_stack or not self.required:
            raise ValueError(
                "A template needs paired markup and some mandatory wording"
            )
        self.entries = next_states

    def _chain(self, words: Sequence[bytes | None], next_states: States) -> States:
        for word in reversed(words):
            self.states.append((word, next_states))
            next_states = frozenset([len(self.states) - 1])
        return next_states

    def _name(self, prefix: str, suffix: str, next_states: States) -> States:
        """Add a self-looping wildcard state that consumes words until a stop sequence begins."""
        state = len(self.states)
        self.stops[state] = [
            split_words(prefix.encode())[-3:],
            split_words(suffix.encode())[:2],
        ]
        if not all(self.stops[state]):
            raise ValueError("A region of any length needs wording on both sides")
        self.states.append((None, next_states | {state}))
        return frozenset([state])

    def _replaceable(self, pattern: str, next_states: States) -> States:
        if quantifier := re.fullmatch(
            r"\.\{(\d+),(\d+)\}", _BOUNDED_WILDCARDS.get(pattern, pattern)
        ):
            min_words = int(quantifier[1])
            max_words = int(quantifier[2])
            entry_states = next_states
            for _ in range(max_words - min_words):
                entry_states = self._chain([None], entry_states) | next_states
            return self._chain([None] * min_words, entry_states)
        if re.search(r"[][(){}*+?\\]", pattern):
            raise ValueError(
                f"A region must be alternatives or a number of words, not {pattern}"
            )
        branches = [
            self._chain(split_words(choice.encode()), next_states)
            for choice in pattern.split("|")
        ]
        return frozenset().union(*branches)

    def find(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each match, keeping the longest for each start.

        All active states advance together in a single pass, so there is no backtracking.
        """
        first_words = {self.states[state][0] for state in self.entries}
        starts_with_wildcard = None in first_words
        active = {}
        end_by_start = {}
        for pos, word in enumerate(words):
            if starts_with_wildcard or word in first_words:
                active = dict.fromkeys(self.entries, pos) | active
            elif not active:
                continue
            next_active: dict[int, int] = {}
            for state, start in active.items():
                expected, successors = self.states[state]
                if state in self.stops and any(
                    list(words[pos : pos + len(stop)]) == stop
                    for stop in self.stops[state]
                ):
                    continue
                if expected is None or expected == word:
                    for successor in successors:
                        next_active[successor] = min(
                            start, next_active.get(successor, start)
                        )
            if _ACCEPT_STATE in next_active:
                end_by_start[next_active.pop(_ACCEPT_STATE)] = pos + 1
            active = next_active
        return list(end_by_start.items())
