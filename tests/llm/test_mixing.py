"""Tests for temperature-based source mixing."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitwall.llm.mixing import MixtureTarget, choose_exponent, mix_sources
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_corpus,
    with_conflicting_columns,
)
from tests.rows import count_values

SIZES = [9000, 500, 250, 250]


def weights(exponent: float) -> list[float]:
    return [
        size**exponent / sum(other_size**exponent for other_size in SIZES)
        for size in SIZES
    ]


def test_exponent_achieves_target_entropy():
    exponent = choose_exponent(
        Counter(SIZES), 10_000, MixtureTarget(entropy=0.8, max_epochs=100)
    )
    assert -sum(
        weight * math.log(weight) for weight in weights(exponent)
    ) == pytest.approx(0.8 * math.log(4))


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = choose_exponent(
        Counter(SIZES), 10_000, MixtureTarget(entropy=1, max_epochs=3)
    )
    assert weights(exponent)[-1] * 10_000 / 250 == pytest.approx(3)


def test_exponent_is_one_when_entropy_is_met_and_infeasible_budget_raises():
    assert choose_exponent(Counter(SIZES), 10_000, MixtureTarget(entropy=0.1)) == 1
    with pytest.raises(ValueError, match="cannot be drawn"):
        choose_exponent(Counter(SIZES), 50_000, MixtureTarget(max_epochs=4))


def test_each_source_meets_quota_and_is_sampled_evenly(spark):
    rng = random.Random(1)
    sources = Counter({"hot": 1500, "mid": 200, None: 60}).elements()
    rows = [
        (n, "w " * rng.randint(0, 19), None, source) for n, source in enumerate(sources)
    ]
    mixture = mix_sources(
        make_corpus(spark, rows),
        MixtureTarget(entropy=0.9, max_epochs=10, budget=20_000),
    )
    quotas = {row.source: row.quota for row in mixture.sources.collect()}
    sampled_rows = mixture.documents.collect()
    assert (
        sum(quotas.values()) == pytest.approx(20_000, abs=2)
        and 0 < mixture.exponent < 1
    )

    sample_counts = Counter(row.doc_id for row in sampled_rows)
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    for source, quota in quotas.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        assert sum(row.mix_tokens for row in source_rows) == pytest.approx(
            quota, abs=10
        )
        assert sum(
            row.mix_tokens for row in source_rows if row.mix_position < 0.3
        ) == pytest.approx(0.3 * quota, abs=10)
        counts = [sample_counts[row[0]] for row in rows if row[3] == source]
        assert max(counts) - min(counts) == 1

    def count_sampled_ids(partitions: int, seed: int) -> Counter:
        return count_values(
            mix_sources(
                make_corpus(spark, rows, partitions),
                MixtureTarget(0.9, 10, 20_000),
                seed,
            ).documents,
            "doc_id",
        )

    assert (
        count_sampled_ids(partitions=7, seed=0)
        == sample_counts
        != count_sampled_ids(partitions=3, seed=1)
    )


def test_sampling_of_null_id_rows_depends_on_seed(spark):
    documents_df = make_corpus(spark, [(None, f"text {n}") for n in range(200)])
    first_counts, second_counts = (
        count_values(
            mix_sources(documents_df, MixtureTarget(budget=150), seed).documents, "text"
        )
        for seed in (1, 2)
    )
    assert (
        first_counts.total() == second_counts.total() == 50
        and len(first_counts & second_counts) < 25
    )


def test_single_source_preserves_edge_case_and_duplicate_rows(spark):
    rows = [
        (doc_id, text)
        for doc_id in (None, 1, 1)
        for text in [*EDGE_CASE_TEXTS, "long " * 100_000]
    ]
    documents_df = with_conflicting_columns(make_corpus(spark, rows))
    for tokens in (None, F.length("text")):
        sampled_df = mix_sources(documents_df, tokens=tokens).documents
        assert count_values(sampled_df, "doc_id", "text") == Counter(rows)
    assert conflicting_columns_preserved(sampled_df)
