"""Tests comparing the Jaccard self-join with a brute-force all-pairs reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitwall.llm import jaccard_join
from pitwall.llm.divide_skip import InvertedIndex, merge_skip
from pitwall.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tests.llm.brute_force import cluster_similar_texts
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

SETS = st.sets(st.integers(0, 12), min_size=1).map(sorted)


@given(st.lists(SETS, max_size=8), st.integers(1, 8))
def test_merge_skip_finds_all_values_meeting_count_threshold(posting_lists, threshold):
    counts = [
        (value, sum(value in postings for postings in posting_lists))
        for value in range(13)
    ]
    assert list(merge_skip(posting_lists, threshold)) == [
        (value, count) for value, count in counts if count >= threshold
    ]


@given(
    st.lists(st.tuples(SETS, st.booleans()), min_size=1, max_size=8),
    SETS,
    st.integers(1, 8),
)
def test_search_finds_all_eligible_sets_meeting_overlap_threshold(
    sets, query, threshold
):
    index = InvertedIndex([np.array(tokens) for tokens, _ in sets])
    matches = index.search(
        np.array(query), threshold, np.array([eligible for _, eligible in sets])
    )
    overlaps = {
        set_id: len(set(tokens) & set(query))
        for set_id, (tokens, eligible) in enumerate(sets)
        if eligible
    }
    assert dict(zip(*matches)) == {
        set_id: overlap for set_id, overlap in overlaps.items() if overlap >= threshold
    }


def make_similar_texts() -> dict[int, str | None]:
    """Generate clusters of varying similarity, an edit chain, texts sharing only a passage, and near-threshold pairs."""
    rng = random.Random(5)
    base_text = random_text(rng, 150)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    chain = [random_text(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É",
        "é",
        *chain,
        *[base_text] * 10,
        base_text.upper(),
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(70)]
    texts += [f"{passage} {random_text(rng, rng.randint(0, 25), 3)}" for _ in range(40)]
    texts += [random_text(rng, rng.randint(1, 60), 2) for _ in range(40)]
    texts += [" ".join(f"n{n}" for n in range(length)) for length in (19, 20, 23, 24)]
    rng.shuffle(texts)
    return {3 * n - 100: text for n, text in enumerate(texts)}


@pytest.mark.parametrize(
    "words, threshold, block_sets",
    [(4, "0.85", 8), (5, "0.8", 256), (1, "0.5", 16)],
    ids=str,
)
def test_components_and_link_counts_match_brute_force(
    spark, words, threshold, block_sets
):
    texts = make_similar_texts()
    result_df = find_near_duplicates(
        make_corpus(spark, texts), words, float(threshold), block_sets
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "n_links"
    ) == cluster_similar_texts(texts, words, threshold)


def test_dense_cluster_links_are_counted_without_index_search(spark, monkeypatch):
    rng = random.Random(6)
    base_text = random_text(rng, 200)
    monkeypatch.setattr(jaccard_join, "InvertedIndex", None)
    result_df = find_near_duplicates(
        make_corpus(spark, {n: f"{base_text} page{n}" for n in range(600)})
    )
    assert count_values(result_df, "component_id", "n_links") == {(0, 599): 600}


def test_deduplication_keeps_one_row_per_cluster_and_all_blank_or_null_id_rows(spark):
    base_text = random_text(random.Random(7), 100)
    rows = [
        (4, base_text),
        (4, base_text),
        (2, f"{base_text} more"),
        (None, base_text),
        (5, ""),
        (6, None),
        (7, "other"),
    ]
    documents_df = with_conflicting_columns(make_corpus(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert count_values(deduplicated_df, "doc_id") == {2: 1, None: 1, 5: 1, 6: 1, 7: 1}
    assert (
        deduplicated_df.columns == documents_df.columns
        and conflicting_columns_preserved(deduplicated_df)
    )
