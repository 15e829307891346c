"""Pure-Python reference implementations of the operators. Input texts are keyed by document id."""

from __future__ import annotations

import itertools
import re
from fractions import Fraction


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n, 0) + 1)}
        if words
        else set()
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def deduplicate_substrings(
    texts: dict[int, str | None], window_size: int
) -> dict[int, list[str]]:
    """Return each text's words, dropping those covered by a previously seen n-gram of ``window_size`` words."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return deduplicated


def cluster_similar_texts(
    texts: dict[int, str | None], n: int, threshold: str
) -> dict[int, tuple[int, int, int]]:
    """Return each text's shingle count, connected component and link count from an all-pairs Jaccard comparison."""
    shingle_sets = {
        doc_id: shingles((text or "").encode().lower().decode(), n)
        for doc_id, text in texts.items()
    }
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    neighbours = {doc_id: [] for doc_id in texts}
    for left_id, right_id in itertools.combinations(texts, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if (
            overlap
            and overlap * denominator
            >= (len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap)
            * numerator
        ):
            neighbours[left_id].append(right_id)
            neighbours[right_id].append(left_id)
    component_ids = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            doc_id = stack.pop()
            if doc_id not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbours[doc_id]
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            len(neighbours[doc_id]),
        )
        for doc_id in texts
    }
