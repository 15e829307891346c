"""Temperature mixing: flatten the token distribution across sources and sample a corpus with those weights.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``. An exponent of 1 keeps the
original distribution and 0 makes it uniform. Lowering the exponent monotonically increases both the entropy
of the mixture and the upsampling of small sources, so it is found by bisection.

Each source is then read in epochs until its token quota is reached. Its documents are hashed into
blocks, and every epoch reads the blocks in a new seeded order. No document is therefore repeated
until every document in its source has been sampled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.corpus import (
    WORD,
    Workspace,
    choose_bucket_bits,
    text_or_empty,
    row_as_struct,
)
from pitwall.operators.joins import look_up
from pitwall.sources.scratch import pinned


@dataclass(frozen=True)
class MixtureTarget:
    """Constraints on the sampled mixture.

    ``entropy`` is a fraction of the uniform distribution's entropy; use 1 to flatten as far as ``max_epochs``
    allows. ``max_epochs`` limits how often a source is read and takes precedence when the two conflict.
    ``budget`` is the number of tokens to sample and defaults to the corpus token count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                "The entropy must lie in [0, 1], the epochs be positive and the budget not negative"
            )


@dataclass(frozen=True)
class Mixture:
    """A sampled corpus and its sampling plan.

    ``documents`` has one row per sampled occurrence, with its zero-based ``epoch``, its ``mix_tokens`` and its
    ``mix_position`` from 0 to 1. When sorted by position, every contiguous range follows the target weights.
    ``sources`` has one row per ``source`` with its ``tokens``, ``weight`` and token ``quota``.
    """

    documents: DataFrame
    sources: DataFrame
    exponent: float


def mix_sources(
    documents: DataFrame,
    target: MixtureTarget = MixtureTarget(),
    seed: int = 0,
    source_col: str = "source",
    tokens: Column | None = None,
) -> Mixture:
    """Sample documents so that every source meets its token quota to within half a document.

    ``tokens`` is the document length and defaults to the word count. One token is added for the trailing
    separator, so null and empty texts count as 1. A null source is treated as a separate source. Duplicate rows
    count as separate documents, and ties in the seeded order are broken by text hash. Rows with a null id
    are assigned to blocks by hashing their text.
    """
    length = F.regexp_count(text_or_empty(), F.lit(WORD)) if tokens is None else tokens
    fallback_key = F.when(F.col("doc_id").isNull(), F.col("text"))
    sampling_hash = F.xxhash64(
        F.lit(seed).cast("long"), F.lit("mixing"), "doc_id", fallback_key
    )
    bucketed = documents.select(
        row_as_struct(documents, "epoch", "mix_tokens", "mix_position").alias("row"),
        F.array(source_col).alias("stratum"),
        F.pmod(sampling_hash, F.lit(2 ** choose_bucket_bits(documents.count()))).alias(
            "block"
        ),
        sampling_hash.alias("draw"),
        (F.greatest(length.cast("long"), F.lit(0)) + 1).alias("tokens"),
    )
    with Workspace(documents.sparkSession, "mixing") as workspace:
        blocks = workspace.pin(
            bucketed.groupBy("stratum", "block").agg(
                F.sum("tokens").alias("block_tokens")
            )
        )
        sources, exponent = _compute_source_weights(
            blocks.groupBy("stratum").agg(F.sum("block_tokens").alias("tokens")), target
        )
        block_reads = pinned(_plan_block_reads(blocks, sources, seed), "mixing-visits")

    block_window = Window.partitionBy("stratum", "block").orderBy(
        "draw", "row.doc_id", F.xxhash64("row.text")
    )
    cumulative_tokens = F.sum("tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_midpoints = bucketed.join(block_reads, ["stratum", "block"]).withColumn(
        "middle", cumulative_tokens - F.col("tokens") / 2
    )
    occurrences = with_midpoints.select(
        "row", "tokens", "middle", "quota", F.inline("visits")
    )
    position = (F.col("before") + F.col("middle")) / F.col("quota")
    sampled = occurrences.filter(position < 1).select(
        "row.*",
        "epoch",
        F.col("tokens").alias("mix_tokens"),
        position.alias("mix_position"),
    )
    return Mixture(
        sampled,
        sources.select(
            F.col("stratum")[0].alias("source"), "tokens", "weight", "quota"
        ),
        exponent,
    )


def choose_exponent(
    source_counts_by_size: Mapping[int, int], budget: int, target: MixtureTarget
) -> float:
    """Return the largest exponent that meets the entropy target, increased if needed to satisfy ``max_epochs``.

    ``source_counts_by_size`` maps each token count to the number of sources of that size.
    """
    sizes = np.array(list(source_counts_by_size.keys()), float)
    counts = np.array(list(source_counts_by_size.values()), float)
    if counts.size and budget > target.max_epochs * (sizes @ counts):
        raise ValueError(
            f"{budget} tokens cannot be drawn in {target.max_epochs} epochs of {sizes @ counts:.0f}"
        )
    if counts.size < 2:
        return 1.0

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def meets_entropy_target(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(weights * np.log(weights)) @ counts >= target.entropy * math.log(
            counts.sum()
        )

    def meets_epoch_limit(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / sizes).max() <= target.max_epochs

    return max(
        _bisect(meets_entropy_target, safe=0.0, wanted=1.0),
        _bisect(meets_epoch_limit, safe=1.0, wanted=0.0),
    )


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Return the value closest to ``wanted`` that satisfies ``predicate``, which must be true at ``safe``."""
    if predicate(wanted):
        return wanted
    while abs(wanted - safe) > 1e-12:
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def _compute_source_weights(
    sources: DataFrame, target: MixtureTarget
) -> tuple[DataFrame, float]:
    # Safe to collect: T tokens allow at most sqrt(2 T) distinct sizes, regardless of the number of sources.
    counts_by_size = dict(sorted(sources.groupBy("tokens").count().collect()))
    budget = (
        sum(size * count for size, count in counts_by_size.items())
        if target.budget is None
        else target.budget
    )
    exponent = choose_exponent(counts_by_size, budget, target)
    total_weight = math.fsum(
        count * size**exponent for size, count in counts_by_size.items()
    )
    weighted_sources = sources.withColumn(
        "weight", F.try_divide(F.pow("tokens", exponent), F.lit(total_weight))
    )
    quota = F.least(
        F.round(F.col("weight") * budget), F.ceil(F.col("tokens") * target.max_epochs)
    ).cast("long")
    return (
        pinned(weighted_sources.withColumn("quota", quota), "mixing-sources"),
        exponent,
    )


def _plan_block_reads(blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return the epochs in which each block is read, with the source's token offset (``before``) at each read."""
    epochs = F.sequence(F.lit(0), F.expr("int((quota - 1) div tokens)"))
    block_epochs = look_up(blocks, sources.filter("quota > 0"), "stratum").withColumn(
        "epoch", F.explode(epochs)
    )
    sort_key = F.xxhash64(F.lit(seed).cast("long"), "stratum", "epoch", "block")
    cumulative_tokens = F.sum("block_tokens").over(
        Window.partitionBy("stratum", "epoch").orderBy(sort_key, "block")
    )
    with_offsets = block_epochs.withColumn(
        "before",
        F.col("epoch") * F.col("tokens") + cumulative_tokens - F.col("block_tokens"),
    )
    reads_by_block = with_offsets.filter("before < quota").groupBy(
        "stratum", "block", "quota"
    )
    return reads_by_block.agg(
        F.collect_list(F.struct("epoch", "before")).alias("visits")
    )
