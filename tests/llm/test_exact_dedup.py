"""Tests for exact deduplication."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitwall.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates, sha256
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    conflicting_columns_preserved,
    make_corpus,
    with_conflicting_columns,
)
from tests.rows import count_values


def by_length(content):
    """Return a weak, length-based digest to force hash collisions."""
    return (F.length(content) % 3).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, by_length])
def test_groups_by_full_content_regardless_of_digest(spark, digest):
    long_text = "very long " * 100_000
    variants = [
        *EDGE_CASE_TEXTS * 2,
        "a b",
        "a\t\r\n b",
        "a  b",
        " a b",
        "A b",
        *["hot"] * 300,
    ]
    variants += [long_text + "x", long_text + "x", long_text + "y"]
    random.Random(1).shuffle(variants)
    texts = {100 * n: text for n, text in enumerate(variants, -5)}
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = {
        doc_id: (ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    }
    result_df = find_exact_duplicates(
        make_corpus(spark, texts, partitions=6), salts=4, digest=digest
    )
    assert collect_by_id(result_df, "keep_id", "group_size", "kept") == expected


def test_deduplication_keeps_one_row_per_id_and_all_null_id_rows(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "a b"),
        (3, "y"),
        (3, "z"),
        (None, "z"),
        (None, "z"),
    ]
    documents_df = with_conflicting_columns(make_corpus(spark, rows))
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert count_values(deduplicated_df, "doc_id", "text") == {
        (1, "a\nb"): 1,
        (3, "z"): 1,
        (None, "z"): 2,
    }
    assert (
        deduplicated_df.columns == documents_df.columns
        and conflicting_columns_preserved(deduplicated_df)
    )
