"""Shared executor-side helpers for processing Arrow batches of text and representing words as flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pitwall.llm.corpus import columns_except, text_or_empty

SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already sets a limit.

    By default a batch holds up to 64 MB, and each task keeps several copies of it outside the JVM heap.
    The setting is not restored, because Spark only reads it at execution time. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def map_batches(
    df: DataFrame, batch_fn: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` over text rows in small batches, releasing unused Arrow memory after each partition."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batch_fn(batches)
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def with_computed_columns(
    df: DataFrame,
    schema: str,
    init_worker: Callable[[], Callable[..., Sequence]],
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
    slice_rows: int = 10_000,
) -> DataFrame:
    """Add the columns in ``schema``, computed by an Arrow UDF from ``text`` and any ``extra_cols``.

    ``init_worker`` runs once per Python worker and returns a function that maps a slice of texts to one
    array per output column. Only the UDF inputs leave the JVM. Invalid UTF-8 in ``text`` becomes U+FFFD.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))
    # A worker reuses its copy of a broadcast variable across tasks, which preserves the function's caches.
    worker_state = df.sparkSession.sparkContext.broadcast([])

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not worker_state.value:
            worker_state.value.append(init_worker())
        process_slice = worker_state.value[0]
        for batch in batches:
            for row_slice in iter_slices(batch.field(0), slice_bytes, slice_rows):
                columns = process_slice(*batch[row_slice].flatten())
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        pa.default_memory_pool().release_unused()

    computed = F.arrow_udf(compute, output_schema)(
        F.struct(F.make_valid_utf8(text_or_empty()).alias("text"), *extra_cols)
    )
    # Unpack with a generator so that predicate pushdown cannot evaluate the UDF a second time.
    return df.select(
        *columns_except(df, *output_schema.names), F.inline(F.array(computed))
    )


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 10_000
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, sized to bound task memory. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def as_strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts`` on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
        encoded = word_lists.values.dictionary_encode()
        offsets = lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[is_non_empty], offsets
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        vocabulary_hashes = map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary))
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash for each full window of ``n`` consecutive words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, n):
        hashes ^= hashes >> np.uint64(29)
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[offset : offset + num_ngrams]
    return hashes


class WordCache:
    """Cache of per-word integers that are expensive to compute.

    Once full, it stops adding entries and never evicts. Frequent words appear early, so they get cached first.
    """

    def __init__(
        self, compute: Callable[[list[str]], Sequence[int]], capacity: int = 600_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[str, int] = {}

    def __call__(self, vocabulary: pa.Array) -> np.ndarray:
        words = as_strings(vocabulary)
        values = list(map(self._known.get, words))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        has_capacity = len(self._known) < self._capacity
        for i, value in zip(
            miss_indices, self._compute([words[i] for i in miss_indices]), strict=True
        ):
            values[i] = value
            if has_capacity and len(words[i]) <= 64:
                self._known[words[i]] = value
        return np.array(values, np.int64)
