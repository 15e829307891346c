"""Document fingerprints: bottom-k sketches of shingle hashes, using only built-in Spark functions.

A sketch is the sorted array of the ``size`` smallest distinct hashes of a text's shingles (Broder,
"On the resemblance and containment of documents", 1997). The smallest hashes of a union are among the
smallest of its inputs, so sketches merge losslessly. A sketch with fewer than ``size`` hashes holds its
entire set and gives exact estimates. Otherwise the error is about ``1 / sqrt(size)``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.corpus import WORD

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Column expressions for sketches of ``size`` hashes over shingles of ``shingle_words`` words.

    A text with fewer words forms a single shingle. A text that is null or has no words produces an empty
    sketch. Long texts are sketched in chunks of ``part_shingles`` shingles, which are then merged.
    """

    size: int = 128
    shingle_words: int = 5
    part_shingles: int = 4096

    def __post_init__(self):
        if min(self.size - 1, self.shingle_words, self.part_shingles) < 1:
            raise ValueError(
                "A sketch needs two hashes, a shingle one word and a part one shingle at least"
            )

    def of_text(self, text: Column) -> Column:
        words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)
        return _let(F.transform(words, lambda word: F.xxhash64(word)), self._of_words)

    def _of_words(self, word_hashes: Column) -> Column:
        last_start = F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
        empty = F.array().cast("array<bigint>")

        def hash_shingle(start: Column) -> Column:
            # ``get`` returns null past the last word, and ``xxhash64`` ignores nulls.
            return F.shiftrightunsigned(
                F.xxhash64(
                    *(F.get(word_hashes, start + i) for i in range(self.shingle_words))
                ),
                1,
            )

        def merge_chunk(sketch: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + self.part_shingles - 1, last_start)
            )
            return self.merge(sketch, F.transform(starts, hash_shingle))

        chunk_starts = F.sequence(F.lit(0), last_start, F.lit(self.part_shingles))
        return F.when(F.size(word_hashes) == 0, empty).otherwise(
            F.aggregate(chunk_starts, empty, merge_chunk)
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of their union."""
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.size)

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles with the k-minimum values (KMV) estimator."""
        estimate = (
            (self.size - 1)
            * float(_MAX_HASH)
            / (self._horizon(sketch).cast("double") + 1)
        )
        return F.when(
            F.size(sketch) < self.size, F.size(sketch).cast("double")
        ).otherwise(estimate)

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two sketched sets. Returns 1 if both are empty."""
        return self._share_in_both(F.array_union(left, right), left, right, F.lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

        Returns 1 if ``query`` is empty, and null if ``reference`` is so much larger that every hash in
        ``query`` is above its sketch's threshold.
        """
        return self._share_in_both(
            query, query, reference, F.when(F.size(query) == 0, 1.0)
        )

    def _horizon(self, sketch: Column) -> Column:
        """Return the threshold up to which the sketch contains every hash in its set."""
        return F.coalesce(F.get(sketch, self.size - 1), F.lit(_MAX_HASH))

    def _share_in_both(
        self, hashes: Column, left: Column, right: Column, default: Column
    ) -> Column:
        """Estimate the fraction of ``hashes`` in both sets, or return ``default`` if the sample is empty.

        Both sketches are complete up to the lower threshold, so the hashes up to it are an unbiased sample.
        """
        threshold = F.least(self._horizon(left), self._horizon(right))
        sample_size = _let(
            threshold,
            lambda bound: F.size(F.filter(hashes, lambda value: value <= bound)),
        )
        return F.coalesce(
            F.try_divide(F.size(F.array_intersect(left, right)), sample_size), default
        )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def fingerprint_documents(
    documents_df: DataFrame, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Add each text's ``sketch`` and its estimated number of ``distinct_shingles``."""
    sketches_df = documents_df.withColumn("sketch", sketcher.of_text(F.col("text")))
    return sketches_df.withColumn(
        "distinct_shingles", sketcher.distinct_count(F.col("sketch"))
    )


def compare_sketches(
    sketches_df: DataFrame,
    other_text: Column,
    prefix: str,
    sketcher: BottomKSketcher = BottomKSketcher(),
) -> DataFrame:
    """Compare each row's ``sketch`` with another text in the same row.

    Adds ``<prefix>_sketch``, ``<prefix>_resemblance`` and ``<prefix>_containment``, the fraction of the
    document's shingles that occur in ``other_text``.
    """
    sketch = F.col("sketch")
    other_sketch = F.col(f"{prefix}_sketch")
    estimates = {
        f"{prefix}_resemblance": sketcher.resemblance(sketch, other_sketch),
        f"{prefix}_containment": sketcher.containment(sketch, other_sketch),
    }
    return sketches_df.withColumn(
        f"{prefix}_sketch", sketcher.of_text(other_text)
    ).withColumns(estimates)


def merge_sketches_by_key(
    sketches_df: DataFrame, key_col: str, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Merge sketches into one per ``key_col`` value (including null), e.g. chapter sketches into a book sketch.

    Each task emits only its smallest hashes per key, so skewed keys are safe.
    """
    hashes_df = sketches_df.select(
        F.col(key_col).alias("key"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.col("hash").asc_nulls_last())
    )
    bottom_k_df = hashes_df.withColumn("place", rank).filter(
        F.col("place") <= sketcher.size
    )
    return (
        bottom_k_df.groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")))
        .toDF(key_col, "sketch")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
