"""Stratified sharding that preserves the corpus' source distribution, using only built-in Spark functions.

Rows are ranked within each source by a seeded hash. Row ``r`` of ``n`` gets the fractional rank
``(r + 0.5) / n``, so sorting by it interleaves the sources proportionally and any contiguous range
reflects the source distribution. Shards are equal-sized ranges of that order.

Both rankings are computed within small buckets and offset by the row counts of the preceding buckets, so no
source is processed by a single task. The full rows are shuffled twice and need no further shuffle to be written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitwall.llm.corpus import choose_bucket_bits, row_as_struct
from pitwall.operators.parallelism import repartition_by_keys
from pitwall.sources.scratch import pinned


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    seed: int = 0,
    source_col: str = "source",
    told_apart_by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot`` that numbers the rows of each shard consecutively from 0.

    Shard sizes differ by at most one row; some shards are empty if there are fewer rows than shards. The result
    is deterministic for the given rows and seed, regardless of partitioning. Null is treated as a separate source.
    Ties in fractional rank are broken by source name.

    Every row gets a slot. Rows are ordered by a hash of their id, or of their text if the id is null. For duplicate
    ids, ``told_apart_by`` lists additional columns to hash, such as a mixture's ``epoch``. Rows that still tie are
    adjacent within their source and ordered by text hash.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    n_rows = documents.count()
    bucket_bits = choose_bucket_bits(n_rows)

    def assign_hash_buckets(df: DataFrame, key_col: str) -> DataFrame:
        row_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed).cast("long"), key_col, *told_apart_by), 1
        )
        return df.select(
            row_as_struct(df, "shard", "slot").alias("row"),
            F.array(source_col).alias("stratum"),
            row_hash.alias("draw"),
            F.shiftright(row_hash, 63 - bucket_bits).alias("cell"),
        )

    # Scan rows with and without ids separately, so counting reads no text where Parquet statistics show no null ids.
    has_id = F.col("doc_id").isNotNull()
    bucketed_df = assign_hash_buckets(documents.filter(has_id), "doc_id").union(
        assign_hash_buckets(documents.filter(~has_id), "text")
    )

    source_window = Window.partitionBy("stratum")
    counts_df = bucketed_df.groupBy("stratum", "cell").count()
    cell_stats = {
        "before": _count_before(source_window, "cell"),
        "source_rows": F.sum("count").over(source_window),
    }
    cells_df = pinned(counts_df.withColumns(cell_stats), "shard-cells")

    cell_window = Window.partitionBy("stratum", "cell").orderBy(
        "draw", "row.doc_id", F.xxhash64("row.text")
    )
    rank = F.col("before") + F.row_number().over(cell_window) - 1
    ranked_df = bucketed_df.join(cells_df, ["stratum", "cell"]).select(
        "row", "stratum", _fractional_rank(rank).alias("fraction")
    )

    band = F.floor(F.col("fraction") * 2**bucket_bits).alias("band")
    band_window = Window.partitionBy("band").orderBy("fraction", "stratum")
    interleaved_df = ranked_df.select("*", band).join(
        _compute_band_offsets(cells_df, band), "band"
    )
    interleaved_df = interleaved_df.withColumn(
        "position", F.col("before") + F.row_number().over(band_window) - 1
    )

    sharded_df = interleaved_df.withColumn(
        "shard", F.expr(f"position * {n_shards} div {max(n_rows, 1)}")
    )
    slot = F.expr(f"position - (shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    return sharded_df.select("row.*", F.col("shard").cast("int"), slot.alias("slot"))


def write_shards(
    documents: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    source_col: str = "source",
    told_apart_by: Sequence[str] = (),
) -> None:
    """Write Parquet partitioned into ``shard=N`` directories, each file sorted by slot. ``path`` must not exist."""
    sharded_df = assign_shards(documents, n_shards, seed, source_col, told_apart_by)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _fractional_rank(rank: Column) -> Column:
    return (rank + 0.5) / F.col("source_rows")


def _count_before(window: WindowSpec, order_col: str) -> Column:
    return F.sum("count").over(window.orderBy(order_col)) - F.col("count")


def _compute_band_offsets(cells_df: DataFrame, band: Column) -> DataFrame:
    """Count the rows ``before`` each fractional-rank band from the cell counts, without reading any documents."""
    ranks = F.explode(F.sequence("before", F.col("before") + F.col("count") - 1)).alias(
        "rank"
    )
    ranks_df = repartition_by_keys(cells_df, "stratum", "cell").select(
        "source_rows", ranks
    )
    bands_df = (
        ranks_df.withColumn("fraction", _fractional_rank(F.col("rank")))
        .groupBy(band)
        .count()
    )
    return pinned(
        bands_df.select(
            "band", _count_before(Window.partitionBy(), "band").alias("before")
        ),
        "shard-bands",
    )
