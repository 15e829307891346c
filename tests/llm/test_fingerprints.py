"""Tests comparing bottom-k sketches with exact shingle sets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitwall.llm.fingerprints import (
    BottomKSketcher,
    sketch_to_hex,
    compare_sketches,
    fingerprint_documents,
    merge_sketches_by_key,
)
from tests.llm.brute_force import jaccard, shingles
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    conflicting_columns_preserved,
    make_corpus,
    random_text,
    with_conflicting_columns,
)
from tests.rows import count_values


def estimate_similarity(spark, pairs, sketcher):
    sketches_df = fingerprint_documents(
        make_corpus(spark, [(n, *pair) for n, pair in enumerate(pairs)]), sketcher
    )
    estimates_df = compare_sketches(sketches_df, F.col("lang"), "other", sketcher)
    return collect_by_id(
        estimates_df, "distinct_shingles", "other_resemblance", "other_containment"
    )


def compute_exact_similarity(text, other_text):
    left = shingles(text, 5)
    right = shingles(other_text, 5)
    return (
        len(left),
        jaccard(left, right),
        len(left & right) / len(left) if left else 1.0,
    )


def test_sketches_below_capacity_are_exact_for_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d e f g", "c d e f g h", "a a a a a a a a a a"]
    pairs = [(text, other_text) for text in texts for other_text in texts]
    assert estimate_similarity(spark, pairs, BottomKSketcher()) == {
        n: compute_exact_similarity(*pair) for n, pair in enumerate(pairs)
    }


def test_estimates_for_long_texts_are_within_tolerance(spark):
    rng = random.Random(1)
    words = random_text(rng, 60_000).split()
    pairs = [
        (" ".join(words[:size]), " ".join(words[offset : 2 * size]))
        for size in (3000, 30_000)
        for offset in (0, 1500)
    ]
    for n, (count, resemblance, containment) in estimate_similarity(
        spark, pairs, BottomKSketcher(size=1024)
    ).items():
        expected = compute_exact_similarity(*pairs[n])
        assert count == pytest.approx(expected[0], rel=0.1)
        assert (resemblance, containment) == pytest.approx(expected[1:], abs=0.07)


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = random_text(random.Random(2), 400).split()
    sketcher = BottomKSketcher(size=32)
    chunks = [
        (start, " ".join(words[start : start + 104]), None, "book")
        for start in range(0, 400, 100)
    ]
    merged_df = merge_sketches_by_key(
        fingerprint_documents(
            make_corpus(spark, [*chunks, *chunks, (9, None)]), sketcher
        ),
        "source",
        sketcher,
    )
    full_text_df = make_corpus(spark, {1: " ".join(words)})
    full_sketch, chunked_sketch = (
        fingerprint_documents(full_text_df, BottomKSketcher(32, 5, size)).first().sketch
        for size in (4096, 7)
    )
    assert len(full_sketch) == 32 and chunked_sketch == full_sketch
    assert dict(merged_df.collect()) == {"book": full_sketch, None: []}


def test_preserves_edge_case_rows_and_columns_without_python_udfs(spark, capsys):
    sketches_df = fingerprint_documents(
        with_conflicting_columns(
            make_corpus(spark, [(1, "a b"), (1, "a b"), (None, "a\nb")])
        )
    )
    ((fingerprint, row_count),) = count_values(
        sketches_df.select(sketch_to_hex(F.col("sketch")).alias("hex")), "hex"
    ).items()
    assert (len(fingerprint), row_count) == (16, 3) and conflicting_columns_preserved(
        sketches_df
    )
    sketches_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert fingerprint_documents(make_corpus(spark, [])).count() == 0
