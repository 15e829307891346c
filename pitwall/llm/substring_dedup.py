"""Deduplicate long word sequences across a corpus using suffix automata over reference shards.

The reference set is the corpus filtered to passages that may be duplicated later. It is split into
shards, each indexed by a suffix automaton. Each passage is queried against the automaton of its topic's
shard to compute matching statistics, and maximal spans that meet the length threshold are removed.

The most heavily queried automata are broadcast, up to fixed word and byte limits. Broadcasting all of
them would route the corpus through the driver, so each remaining shard is built in the tasks that its
query passages are shuffled to. Both strategies produce the same spans.

Words are compared exactly, so hash collisions cannot cause false positives. Hashes only select the shard,
and a 64-bit collision could at worst cause one window of a very common passage to be missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import as_bytes, with_computed_columns
from pitwall.llm.corpus import Workspace, columns_except, deduplicate_by_id
from pitwall.llm.shared_passages import find_shared_passages
from pitwall.llm.suffix_automaton import SuffixAutomaton
from pitwall.operators.joins import look_up
from pitwall.operators.parallelism import repartition_by_keys
from pitwall.sources.scratch import pinned

_SPAN_SCHEMA = "doc_id long, start int, end int"
_READERS_PER_REFERENCE_WORD = 8
_MAX_RANKED_TOPICS = 10_000
# Words can be arbitrarily long, so a word limit alone would not bound the broadcast size.
MAX_BROADCAST_BYTES = 16 << 20


def remove_repeated_spans(
    documents: DataFrame,
    min_words: int = 20,
    shard_words: int = 20_000,
    broadcast_words: int = 200_000,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then position, and are matched against the original input. Adds
    ``n_words``, ``n_removed`` and ``removed_spans``, the maximal half-open ranges of removed word indices.
    Whitespace in the remaining text is preserved, and null text becomes an empty string. Rows are deduplicated
    by id first. No words are removed from rows with a null id.
    """
    if min(min_words, shard_words) < 1:
        raise ValueError("A run and a shard need at least one word")
    documents = deduplicate_by_id(documents)
    with Workspace(documents.sparkSession, "substrings") as workspace:
        shared = find_shared_passages(
            documents.filter("doc_id IS NOT NULL"), min_words, workspace
        )
        matched_df = _match_passages(
            shared.distinct, min_words, shard_words, broadcast_words, workspace
        )
        spans = matched_df.unionByName(
            shared.copies.selectExpr("doc_id", "start", "start + n_words AS end")
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
            "removed_spans"
        )
        doc_spans_df = pinned(
            spans.groupBy("doc_id").agg(sorted_spans), "repeated-spans"
        )

    schema = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"
    joined_df = documents.drop("removed_spans").join(doc_spans_df, "doc_id", "left")
    added_cols = ["n_words", "n_removed", "removed_spans"]
    deduped_df = with_computed_columns(
        joined_df, schema, lambda: _remove_spans_from_batch, F.col("removed_spans")
    )
    return deduped_df.select(*columns_except(documents, *added_cols), *added_cols)


def _match_passages(
    passages_df: DataFrame,
    min_words: int,
    shard_words: int,
    broadcast_words: int,
    workspace: Workspace,
) -> DataFrame:
    size_exprs = [
        "sum(if(reference, n_words, 0))",
        "sum(if(reference, octet_length(text), 0))",
        "sum(n_words)",
    ]
    topics_df = passages_df.groupBy("topic").agg(*map(F.expr, size_exprs))
    topics_df = workspace.pin(
        topics_df.toDF("topic", "indexed", "indexed_bytes", "streamed")
    )

    top_topics_df = topics_df.orderBy(
        (F.col("indexed") - F.col("streamed")), "topic"
    ).limit(_MAX_RANKED_TOPICS)
    shard_by_topic = assign_broadcast_shards(
        top_topics_df.drop("streamed").collect(), shard_words, broadcast_words
    )
    table = pa.table(
        {
            "topic": pa.array(shard_by_topic, pa.int64()),
            "shard": pa.array(shard_by_topic.values(), pa.int64()),
        }
    )
    broadcast_topics_df = F.broadcast(passages_df.sparkSession.createDataFrame(table))

    broadcast_spans_df = _match_broadcast(
        passages_df.join(broadcast_topics_df, "topic"), min_words
    )
    remaining_dfs = (
        df.join(broadcast_topics_df, "topic", "left_anti")
        for df in (passages_df, topics_df)
    )
    return broadcast_spans_df.unionByName(
        _match_shuffled(*remaining_dfs, min_words, shard_words)
    )


def assign_broadcast_shards(
    topics: Iterable[tuple[int, int, int]], shard_words: int, broadcast_words: int
) -> dict[int, int]:
    """Greedily assign shards to the topics that fit the broadcast limits, given (topic, words, bytes) tuples."""
    shard_by_topic, used_words, used_bytes = {}, 0, 0
    for topic, n_words, n_bytes in topics:
        if (
            used_words + n_words <= broadcast_words
            and used_bytes + n_bytes <= MAX_BROADCAST_BYTES
        ):
            shard_by_topic[topic] = used_words // shard_words
            used_words = used_words + n_words
            used_bytes = used_bytes + n_bytes
    return shard_by_topic


def _match_broadcast(passages_df: DataFrame, min_words: int) -> DataFrame:
    """Match passages against broadcast automata without a shuffle. The reference set must be small."""
    reference = passages_df.filter("reference").toArrow()
    shards = reference["shard"].to_numpy()
    tables = {
        shard: tuple(_build_automaton(reference.filter(shards == shard)))
        for shard in np.unique(shards).tolist()
    }
    broadcast = passages_df.sparkSession.sparkContext.broadcast(tables)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = {
            shard: SuffixAutomaton(*fields) for shard, fields in broadcast.value.items()
        }
        for batch in batches:
            yield from _find_repeated_spans(
                pa.table(batch), automata.__getitem__, min_words
            ).to_batches()

    return passages_df.mapInArrow(match_partition, _SPAN_SCHEMA)


def _match_shuffled(
    passages_df: DataFrame, topics_df: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Co-partition and match reference and query passages by shard, replicating hot shards across tasks."""
    indexed_words = topics_df.agg(F.sum("indexed")).first()[0] or 1
    shard = F.pmod(
        F.xxhash64("topic"), F.lit(math.ceil(indexed_words / shard_words))
    ).alias("shard")
    n_replicas = F.ceil(
        F.sum("streamed") / (_READERS_PER_REFERENCE_WORD * shard_words)
    ).cast("int")
    sharded_df = look_up(
        passages_df.select("*", shard),
        topics_df.groupBy(shard).agg(n_replicas.alias("replicas")),
        "shard",
    )
    salt = F.pmod(F.hash("doc_id", "start"), "replicas")
    replica_ids = F.when(
        F.col("reference"), F.sequence(F.lit(0), F.col("replicas") - 1)
    ).otherwise(F.array(salt))
    salted_df = sharded_df.withColumn("replica", F.explode(replica_ids)).withColumn(
        "reads", F.col("replica") == salt
    )

    def match_shard(table: pa.Table) -> pa.Table:
        automaton = _build_automaton(table.filter(table["reference"]))
        return _find_repeated_spans(
            table.filter(table["reads"]), lambda _: automaton, min_words
        )

    return (
        repartition_by_keys(salted_df, "shard", "replica")
        .groupBy("shard", "replica")
        .applyInArrow(match_shard, _SPAN_SCHEMA)
    )


def _iter_passages(table: pa.Table) -> Iterator[tuple[int, int, list[bytes]]]:
    words = map(bytes.split, as_bytes(table["text"]))
    return zip(table["doc_id"].to_pylist(), table["start"].to_pylist(), words)


def _encode_position(doc_id: int, start: int) -> int:
    return (doc_id << 32) + start


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    sorted_table = reference.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    return SuffixAutomaton.of(
        (_encode_position(doc_id, start), words)
        for doc_id, start, words in _iter_passages(sorted_table)
    )


def _find_repeated_spans(
    queries: pa.Table, get_automaton: Callable[[int], SuffixAutomaton], min_words: int
) -> pa.Table:
    spans = [
        {"doc_id": doc_id, "start": start + begin, "end": start + end}
        for shard, (doc_id, start, words) in zip(
            queries["shard"].to_pylist(), _iter_passages(queries)
        )
        for begin, end in get_automaton(shard).maximal_spans(
            _encode_position(doc_id, start), words, min_words
        )
    ]
    return pa.Table.from_pylist(
        spans, pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()})
    )


def _remove_spans_from_batch(texts: pa.Array, spans: pa.ListArray) -> list[tuple]:
    return list(
        zip(
            *(
                _remove_spans_from_text(text, doc_spans or [])
                for text, doc_spans in zip(as_bytes(texts), spans.to_pylist())
            )
        )
    )


def _remove_spans_from_text(
    text: bytes, sorted_spans: list[dict]
) -> tuple[bytes, int, int, list[dict]]:
    """Merge sorted spans that overlap or are adjacent, then remove each along with its trailing whitespace."""
    spans: list[dict] = []
    for span in sorted_spans:
        if spans and span["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], span["end"])
        else:
            spans.append(span)

    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    boundaries = [
        0,
        *(word_starts[span[key]] for span in spans for key in ("start", "end")),
        len(text),
    ]
    remaining_text = b"".join(
        text[begin:end] for begin, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        remaining_text,
        len(word_starts) - 1,
        sum(span["end"] - span["start"] for span in spans),
        spans,
    )
