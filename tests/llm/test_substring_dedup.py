"""Tests for substring deduplication, checked against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitwall.llm.substring_dedup import (
    MAX_BROADCAST_BYTES,
    assign_broadcast_shards,
    remove_repeated_spans,
)
from pitwall.llm.suffix_automaton import SuffixAutomaton
from tests.llm.brute_force import deduplicate_substrings, split_words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    conflicting_columns_preserved,
    make_corpus,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.rows import count_values


@given(
    st.lists(st.text("ab", max_size=12), max_size=4),
    st.text("abc", max_size=12),
    st.integers(0, 4),
)
def test_matching_statistics_return_longest_earlier_match_lengths(
    reference, text, doc_index
):
    automaton = SuffixAutomaton.of(
        (100 * n, passage) for n, passage in enumerate(reference)
    )
    expected = []
    for end in range(1, len(text) + 1):
        earlier_passages = [
            "",
            *reference[:doc_index],
            *(passage[: end - 1] for passage in reference[doc_index : doc_index + 1]),
        ]
        starts = (
            start
            for start in range(end + 1)
            if any(text[start:end] in candidate for candidate in earlier_passages)
        )
        expected.append(end - min(starts))
    assert list(automaton.matching_statistics(100 * doc_index, text)) == expected


def make_repetitive_texts() -> dict[int, str | None]:
    """Build exact and near duplicates, a frequent line in varying contexts, periodic texts and two long, similar texts."""
    rng = random.Random(3)
    page = random_text(rng, 90)
    line = random_text(rng, 17)
    long_text = random_text(rng, 7000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[page] * 20,
        *(apply_random_edits(rng, page, 2) for _ in range(30)),
        long_text,
        apply_random_edits(rng, long_text, 3),
    ]
    texts += [
        f"{random_text(rng, 8, 2)} {line}\n{random_text(rng, 8, 2)}" for _ in range(40)
    ]
    texts += [random_text(rng, 200, 2) for _ in range(20)]
    texts += [
        "x " * 21,
        "y " * 20,
        "z " * 5000,
        "p q r " * 9,
        f"{random_text(rng, 25)} " * 3,
    ]
    texts += ["too short " * 9] * 2
    rng.shuffle(texts)
    return {7 * n - 300: text for n, text in enumerate(texts)}


@pytest.mark.parametrize(
    "window, shard_words, broadcast_words",
    [(20, 20_000, 200_000), (20, 40, 500), (3, 200, 0)],
    ids=str,
)
def test_broadcast_and_shuffled_shards_match_brute_force(
    spark, window, shard_words, broadcast_words
):
    texts = make_repetitive_texts()
    deduplicated_df = remove_repeated_spans(
        make_corpus(spark, texts), window, shard_words, broadcast_words
    )
    actual = collect_by_id(deduplicated_df, "text", "n_words", "n_removed")
    for doc_id, expected_words in deduplicate_substrings(texts, window).items():
        text, n_words, n_removed = actual[doc_id]
        assert (split_words(text), n_words, n_words - n_removed) == (
            expected_words,
            len(split_words(texts[doc_id])),
            len(expected_words),
        )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "new\n\na b\tc d  end"),
        (None, "a b c d"),
        (3, None),
    ]
    documents = with_conflicting_columns(make_corpus(spark, rows))
    deduplicated_df = remove_repeated_spans(documents, min_words=3)
    assert count_values(deduplicated_df, "doc_id", "text", "string(removed_spans)") == {
        (1, "a b c d", "[]"): 1,
        (2, "new\n\nend", "[{1, 5}]"): 1,
        (None, "a b c d", "[]"): 1,
        (3, "", "[]"): 1,
    }
    assert deduplicated_df.columns[
        :-3
    ] == documents.columns and conflicting_columns_preserved(deduplicated_df)


def test_topics_exceeding_word_or_byte_limit_are_not_broadcast():
    topics = [(1, 30, 200), (2, 20, MAX_BROADCAST_BYTES), (3, 90, 500), (4, 40, 300)]
    assert assign_broadcast_shards(topics, shard_words=25, broadcast_words=100) == {
        1: 0,
        4: 1,
    }
