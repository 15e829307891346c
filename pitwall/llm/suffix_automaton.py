"""A word-level suffix automaton that tracks the end position of each substring's first occurrence.

The construction follows Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as parallel lists indexed by state.

    ``moves`` holds the transitions, ``link`` the suffix link, ``longest`` the maximum substring length and
    ``first`` the end position of the first occurrence. Positions are consecutive integers, one per word of a text.
    """

    moves: list[dict]
    link: list[int]
    longest: list[int]
    first: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence[Hashable]]]) -> SuffixAutomaton:
        """Build an automaton from (start position, words) pairs, which must be in ascending position order."""
        transitions = [{}]
        link = [-1]
        max_length = [0]
        first_end = [0]
        last = 0
        for start, words in passages:
            # Append a None sentinel so that matches cannot cross passage boundaries.
            for position, word in enumerate([*words, None], start):
                state, last = last, len(transitions)
                transitions.append({})
                link.append(0)
                max_length.append(max_length[state] + 1)
                first_end.append(position)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = link[state]
                if state < 0:
                    continue
                target = transitions[state][word]
                if max_length[target] == max_length[state] + 1:
                    link[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                link.append(link[target])
                max_length.append(max_length[state] + 1)
                first_end.append(first_end[target])
                link[target] = link[last] = clone
                while state >= 0 and transitions[state].get(word) == target:
                    transitions[state][word] = clone
                    state = link[state]
        return cls(transitions, link, max_length, first_end)

    def matching_statistics(
        self, start: int, words: Iterable[Hashable]
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word that was indexed at an earlier position.

        ``start`` is the position of the first word.
        """
        transitions, link, max_length, first_end = self
        state = length = 0
        for position, word in enumerate(words, start):
            while True:
                target = transitions[state].get(word)
                if target is not None and first_end[target] < position:
                    state, length = target, length + 1
                    break
                if state == 0:
                    break
                state = link[state]
                length = max_length[state]
            yield length

    def maximal_spans(
        self, start: int, words: Iterable[Hashable], min_words: int
    ) -> list[list[int]]:
        """Return the merged half-open ranges of ``words`` covered by earlier matches of at least ``min_words``."""
        spans: list[list[int]] = []
        for end, length in enumerate(self.matching_statistics(start, words), 1):
            if length < min_words:
                continue
            if spans and end - length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - length, end])
        return spans
