"""A double-array trie with vectorized matching of all keys at every position of a text.

Based on Aoe, "An Efficient Digital Search Algorithm by Using a Double-Array Structure" (1989):
the child of ``node`` for ``symbol`` is ``base[node] + symbol``, provided ``check[child] == node``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from pitwall.llm.batches import code_points

NO_KEY = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """``symbols`` maps the keys' code points to 1-based ids. Its last entry, 0, covers all higher code points."""

    symbols: np.ndarray
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[str, int]) -> DoubleArrayTrie:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        # Frequent characters get small symbol ids, which keeps most nodes' children close together.
        alphabet = {
            char: symbol
            for symbol, (char, _) in enumerate(
                Counter("".join(values)).most_common(), 1
            )
        }
        children = defaultdict(set)
        for key in values:
            for depth, char in enumerate(key):
                children[key[:depth]].add(char)

        prefixes = sorted(children, key=lambda prefix: (-len(children[prefix]), prefix))
        child_symbols = (
            sorted(alphabet[char] for char in children[prefix]) for prefix in prefixes
        )
        bases = dict(zip(prefixes, _first_fit_bases(child_symbols)))

        size = max(bases.values(), default=0) + len(alphabet) + 1
        base = np.zeros(size, np.int32)
        check = np.full(size, -1, np.int32)
        value = np.full(size, NO_KEY, np.int32)
        for prefix, offset in bases.items():
            node = bases[prefix[:-1]] + alphabet[prefix[-1]] if prefix else 0
            base[node] = offset
            for char in children[prefix]:
                check[offset + alphabet[char]] = node
                value[offset + alphabet[char]] = values.get(prefix + char, NO_KEY)

        symbols = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int32)
        symbols[code_points("".join(alphabet))] = list(alphabet.values())
        return cls(symbols, base, check, value)

    def matches(
        self, text_code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and values of matching keys for each key length 1, 2, ... in turn."""
        symbols = np.append(
            self.symbols.take(text_code_points, mode="clip"), np.int32(0)
        )
        starts = np.arange(len(text_code_points), dtype=np.int32)
        nodes = np.zeros(len(text_code_points), np.int32)
        while len(starts):
            children = self.base[nodes] + symbols[starts]
            active_indices = np.flatnonzero(self.check[children] == nodes)
            starts = starts[active_indices]
            nodes = children[active_indices]
            symbols = symbols[1:]
            values = self.value[nodes]
            match_indices = np.flatnonzero(values != NO_KEY)
            yield starts[match_indices], values[match_indices]


def _first_fit_bases(child_symbols: Iterator[list[int]]) -> Iterator[int]:
    """For each node's sorted child symbols, yield the lowest base at which all their slots are free.

    ``occupied`` is a bitmask of slots, so a few shifts find a node's conflicts at every candidate base.
    """
    occupied = 0
    for symbols in child_symbols:
        conflicts = 0
        for symbol in symbols:
            conflicts |= occupied >> symbol
        base = (conflicts ^ (conflicts + 1)).bit_length() - 1
        occupied |= sum(1 << symbol for symbol in symbols) << base
        yield base
