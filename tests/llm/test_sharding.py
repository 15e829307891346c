"""Tests for stratified sharding."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq

from pitwall.llm.sharding import assign_shards, write_shards
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    conflicting_columns_preserved,
    make_corpus,
    with_conflicting_columns,
)
from tests.rows import count_values, list_data_files

SIZES = {"hot": 1400, "a": 300, "b": 300, None: 45, "lone": 1}
ROWS = [
    (n, f"text {n}", None, source) for n, source in enumerate(Counter(SIZES).elements())
]


def test_shards_match_global_sort_by_fractional_rank(spark):
    hashes = collect_by_id(
        make_corpus(spark, ROWS), "shiftrightunsigned(xxhash64(5L, doc_id), 1)"
    )
    sort_keys = []
    for source, size in SIZES.items():
        shuffled_ids = sorted(
            (row[0] for row in ROWS if row[3] == source), key=hashes.get
        )
        sort_keys += [
            (Fraction(2 * rank + 1, 2 * size), source or "", doc_id)
            for rank, doc_id in enumerate(shuffled_ids)
        ]
    expected, shard_sizes = {}, Counter()
    for position, (_, _, doc_id) in enumerate(sorted(sort_keys)):
        shard = position * 7 // len(ROWS)
        expected[doc_id] = (shard, shard_sizes[shard])
        shard_sizes[shard] += 1
    for partitions in (1, 5):
        assert (
            collect_by_id(
                assign_shards(make_corpus(spark, ROWS, partitions), 7, seed=5),
                "shard",
                "slot",
            )
            == expected
        )


def test_written_shards_are_stratified_and_sorted_by_slot(spark, tmp_path):
    write_shards(make_corpus(spark, ROWS), str(tmp_path / "shards"), 16)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(count_values(written_df, "shard").values()) == {127, 128}
    counts = count_values(written_df, "shard", "source")
    assert all(
        abs(counts[shard, source] - size / 16) < 3
        for shard in range(16)
        for source, size in SIZES.items()
    )
    for file in list_data_files(tmp_path):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_edge_case_rows_get_unique_slots_without_python_udfs(spark, capsys):
    rows = [
        (doc_id, text)
        for doc_id in (None, 1, 1)
        for text in [*EDGE_CASE_TEXTS, "long " * 100_000]
    ]
    sharded_df = assign_shards(with_conflicting_columns(make_corpus(spark, rows)), 3)
    assert count_values(sharded_df, "shard", "slot") == {
        (shard, slot): 1 for shard in range(3) for slot in range(10)
    }
    assert conflicting_columns_preserved(sharded_df)
    sharded_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_document_epochs_are_shuffled_independently(spark):
    mixture_df = make_corpus(spark, ROWS[:200]).selectExpr(
        "*", "explode(array(0, 1, 2)) AS epoch"
    )
    sharded_df = assign_shards(mixture_df, 10, told_apart_by=["epoch"])
    assert len(count_values(sharded_df, "doc_id", "shard")) > 500
    assert count_values(sharded_df, "shard", "slot") == {
        (shard, slot): 1 for shard in range(10) for slot in range(60)
    }


def test_null_id_rows_are_shuffled_by_seed(spark):
    documents = make_corpus(spark, [(None, f"text {n}") for n in range(200)])
    first_counts, second_counts = (
        count_values(assign_shards(documents, 4, seed), "text", "shard")
        for seed in (1, 2)
    )
    assert (
        first_counts.total() == second_counts.total() == 200
        and len(first_counts & second_counts) < 80
    )


def test_rows_get_separate_shards_when_shards_outnumber_rows(spark):
    assert count_values(
        assign_shards(make_corpus(spark, ROWS[:2]), 16), "shard", "slot"
    ) == {(0, 0): 1, (8, 0): 1}
