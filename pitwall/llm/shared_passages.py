"""Find candidate duplicate passages in a corpus and partition them into small groups, called topics.

Each window of words is anchored at its n-gram with the minimum hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Identical windows have identical anchors, so a window with a unique anchor has no
duplicate, and all occurrences of any other window are assigned the same topic. Adjacent windows usually
share an anchor, so far fewer anchors than windows are shuffled.

An anchor with more than ``FREQUENT_ANCHOR_THRESHOLD`` occurrences would cause skew, as its topic would grow with
the corpus. Its windows are re-anchored on their full content, after which only their first document needs indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import (
    TokenizedTexts,
    as_bytes,
    list_array,
    ngram_hashes,
    lengths_to_segment_ids,
    expand_ranges,
    with_computed_columns,
)
from pitwall.llm.corpus import Workspace
from pitwall.operators.joins import look_up

FREQUENT_ANCHOR_THRESHOLD = 16
TOPIC_WINDOWS = 2048

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class SharedPassages:
    """Passages that cover every duplicated window. ``start`` is a passage's word offset in its document.

    ``distinct`` has the columns ``doc_id``, ``start``, ``n_words``, ``text``, ``topic`` and ``reference``. The
    first occurrence of each of its windows is in a reference passage of the same topic. ``copies`` has the
    ``doc_id``, ``start`` and ``n_words`` of passages that exactly duplicate the words of an earlier one.
    """

    distinct: DataFrame
    copies: DataFrame


def find_shared_passages(
    documents: DataFrame, window_size: int, workspace: Workspace
) -> SharedPassages:
    """Find candidate duplicate passages and materialise them in ``workspace``. Document ids must be unique."""
    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.lit(0).alias("start"), "text"
    )
    topic_if_rare = F.when(F.col("places") <= FREQUENT_ANCHOR_THRESHOLD, F.col("topic"))
    coarse = _find_passages_by_anchor(
        texts_df,
        window_size,
        max(2 * window_size // 5, 1),
        topic_if_rare,
        F.lit(True),
        workspace,
    )
    frequent_df = coarse.distinct.filter("topic IS NULL").select(*texts_df.columns)
    fine = _find_passages_by_anchor(
        frequent_df,
        window_size,
        window_size,
        F.col("topic"),
        F.col("doc_id") == F.col("first_doc_id"),
        workspace,
    )
    distinct_df = coarse.distinct.filter("topic IS NOT NULL").unionByName(fine.distinct)
    return SharedPassages(distinct_df, coarse.copies.unionByName(fine.copies))


def _find_passages_by_anchor(
    texts_df: DataFrame,
    window_size: int,
    ngram_size: int,
    topic: Column,
    is_reference: Column,
    workspace: Workspace,
) -> SharedPassages:
    """Extract the runs of windows whose anchor, an n-gram of ``ngram_size`` words, occurs more than once."""
    with Workspace(texts_df.sparkSession, "anchors") as scratch:
        schema = "runs array<struct<anchor: long, first: int, windows: int>>"
        anchored_df = with_computed_columns(
            texts_df,
            schema,
            lambda: lambda batch: [_find_anchor_runs(batch, window_size, ngram_size)],
        )
        runs_df = scratch.pin(anchored_df.select("doc_id", "start", F.inline("runs")))

        # A topic id is the hash of one document region, so consecutive anchors tend to share a topic.
        region_hash = F.xxhash64(
            "doc_id", F.expr(f"(start + first) div {TOPIC_WINDOWS}")
        )
        anchors_df = runs_df.groupBy("anchor").agg(
            F.count("*").alias("places"),
            F.min(region_hash).alias("topic"),
            F.min("doc_id").alias("first_doc_id"),
        )
        run = F.struct(
            "first", "windows", topic.alias("topic"), is_reference.alias("reference")
        )
        shared_runs = look_up(
            runs_df, anchors_df.filter("places > 1"), "anchor"
        ).groupBy("doc_id", "start")
        shared_runs = scratch.pin(
            shared_runs.agg(F.sort_array(F.collect_list(run)).alias("runs"))
        )

        schema = "passages array<struct<first: int, n_words: int, text: string, topic: long, reference: boolean>>"
        extracted_df = with_computed_columns(
            texts_df.join(shared_runs, ["doc_id", "start"]),
            schema,
            lambda: lambda batch, runs: [_extract_passages(batch, runs, window_size)],
            F.col("runs"),
        )
        passages_df = extracted_df.select("doc_id", "start", F.inline("passages"))
        passages_df = scratch.pin(
            passages_df.withColumn("start", F.col("start") + F.col("first")).drop(
                "first"
            )
        )

        earliest = F.min(
            F.struct("doc_id", "start", "n_words", "topic", "reference")
        ).alias("earliest")
        distinct_df = workspace.pin(
            passages_df.groupBy("text").agg(earliest).select("text", "earliest.*")
        )
        duplicates_df = passages_df.select("doc_id", "start", "n_words").join(
            distinct_df, ["doc_id", "start"], "left_anti"
        )
        return SharedPassages(distinct_df, workspace.pin(duplicates_df))


def _find_anchor_runs(
    texts: pa.Array, window_size: int, ngram_size: int
) -> pa.ListArray:
    """Return each text's runs of consecutive windows that share an anchor position."""
    words = TokenizedTexts.of(texts)
    hashes = ngram_hashes(words.hashes(), ngram_size)
    # Pack the position into the low 32 bits so that the minimum also gives the argmin, taking the leftmost on ties.
    packed = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    window_counts = np.maximum(words.counts - window_size + 1, 0)
    window_starts = expand_ranges(words.offsets[:-1], window_counts)
    positions = (
        _sliding_minimum(packed, window_size - ngram_size + 1)[window_starts]
        & _LOW_32_BITS_MASK
    ).astype(np.int64)

    run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
    text_indices = lengths_to_segment_ids(window_counts)[run_starts]
    columns = [
        hashes[positions[run_starts]].view(np.int64),
        (window_starts[run_starts] - words.offsets[text_indices]).astype(np.int32),
        np.diff(run_starts, append=len(window_starts)).astype(np.int32),
    ]
    runs = pa.StructArray.from_arrays(columns, ["anchor", "first", "windows"])
    return list_array(np.searchsorted(text_indices, np.arange(len(texts) + 1)), runs)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_passages(
    texts: pa.Array, runs: pa.ListArray, window_size: int
) -> list[list[tuple]]:
    """Merge each text's adjacent runs with equal topic and reference flag, then split into bounded-length passages."""
    starts, counts, topics, reference_flags = runs.flatten().flatten()
    merge_keys = list(zip(topics.to_pylist(), reference_flags.to_pylist()))
    starts, ends = starts.to_numpy().tolist(), np.add(starts, counts).tolist()
    offsets = (runs.offsets.to_numpy() - runs.offsets[0].as_py()).tolist()

    result = []
    for text, first_run, stop in zip(as_bytes(texts), offsets, offsets[1:]):
        words, passages = text.split(), []
        for run in range(first_run, stop):
            if (
                run + 1 < stop
                and starts[run + 1] == ends[run]
                and merge_keys[run + 1] == merge_keys[run]
            ):
                continue
            for start in range(starts[first_run], ends[run], TOPIC_WINDOWS):
                chunk = words[
                    start : min(start + TOPIC_WINDOWS, ends[run]) + window_size - 1
                ]
                passages.append((start, len(chunk), b" ".join(chunk), *merge_keys[run]))
            first_run = run + 1
        result.append(passages)
    return result
