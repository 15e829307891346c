"""Exact deduplication, salted to avoid skew when one text has many duplicates.

Duplicates are aggregated in three stages: map-side within each batch, by digest and salt, and across
salts. The digest is only used to co-locate candidates. Every stage compares the full text, so the
result is correct even when digests collide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.batches import map_batches, iter_slices
from pitwall.llm.corpus import (
    WHITE_SPACE,
    Workspace,
    columns_except,
    deduplicate_by_id,
    text_or_empty,
)
from pitwall.sources.scratch import pinned

_LOCAL_COMBINE_BYTES = 16 << 20
_IDS_PER_SALT = 1024


def collapse_white_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The pattern skips single spaces, which need no change."""
    return F.regexp_replace(text, rf"{WHITE_SPACE}{{2,}}|[\x09-\x0D]", " ")


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def find_exact_duplicates(
    documents_df: DataFrame,
    salts: int = 64,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace.

    Returns one row per document with ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size``,
    ``kept`` and the ``digest`` of its normalized text. Null and empty texts form one group. Rows that
    share an id count as one document. Each row with a null id forms its own group and is kept.
    """
    return _find_duplicates(
        deduplicate_by_id(documents_df.select("doc_id", "text")), salts, digest
    )


def drop_exact_duplicates(documents_df: DataFrame, salts: int = 64) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with their columns and texts unchanged."""
    documents_df = deduplicate_by_id(documents_df)
    duplicates_df = (
        _find_duplicates(documents_df, salts, sha256)
        .filter("NOT kept")
        .select("doc_id")
    )
    return documents_df.join(duplicates_df, "doc_id", "left_anti").select(
        *columns_except(documents_df)
    )


def _find_duplicates(
    documents_df: DataFrame, salts: int, digest: Callable[[Column], Column]
) -> DataFrame:
    texts_df = documents_df.select(
        "doc_id", collapse_white_space(text_or_empty()).alias("content")
    )
    texts_df = texts_df.withColumn("digest", digest(F.col("content")))
    has_id = F.col("doc_id").isNotNull()
    with Workspace(documents_df.sparkSession, "exact-dedup") as workspace:
        digests_df = workspace.pin(texts_df.drop("content"))
        groups_df = workspace.pin(
            _group_duplicates(texts_df.filter(has_id), digests_df.filter(has_id), salts)
        )
        members_df = _find_group_members(
            texts_df.filter(has_id), digests_df.filter(has_id), groups_df
        )
        keep_id = F.coalesce("keep_id", "doc_id")
        result_df = digests_df.join(members_df, "doc_id", "left").select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("copies", F.lit(1)).alias("group_size"),
            keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            "digest",
        )
        return pinned(result_df, "exact-copies")


def _group_duplicates(
    texts_df: DataFrame, digests_df: DataFrame, salts: int
) -> DataFrame:
    """Return one row per distinct text with a repeated digest. ``content`` is null unless digests collide."""
    # Derive the salt from the id alone so that a retried task partitions documents the same way, regardless
    # of batching. Adjacent ids share a salt so that duplicates within a batch can be combined map-side.
    salt = F.pmod(
        F.xxhash64(F.expr(f"doc_id div {_IDS_PER_SALT}")), F.lit(salts)
    ).alias("salt")

    def merge_groups(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, "content").agg(
            F.min("keep_id").alias("keep_id"), F.sum("copies").alias("copies")
        )

    salted_df = texts_df.select(
        "digest",
        salt,
        "content",
        F.col("doc_id").alias("keep_id"),
        F.expr("1L AS copies"),
    )
    combined_df = map_batches(salted_df, _combine_locally, salted_df.schema)

    # A text with a unique digest has no duplicates, so filter it out at the first shuffle to skip the second.
    digest_counts_df = digests_df.groupBy("digest").agg(
        F.count("*").alias("n"), F.collect_set(salt).alias("salts")
    )
    duplicate_keys_df = digest_counts_df.filter("n > 1").select(
        "digest", F.explode("salts").alias("salt")
    )
    salted_groups_df = merge_groups(
        combined_df.join(duplicate_keys_df, ["digest", "salt"], "left_semi"),
        "digest",
        "salt",
    )

    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups_df = merge_groups(salted_groups_df.repartition("digest"), "digest")
    return groups_df.withColumn("content", F.when(has_collision, F.col("content")))


def _combine_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["content"], _LOCAL_COMBINE_BYTES):
            grouped = pa.table(batch[row_slice]).group_by(
                ["digest", "salt", "content"], use_threads=False
            )
            aggregated = grouped.aggregate([("keep_id", "min"), ("copies", "sum")])
            reordered = aggregated.select(
                ["digest", "salt", "content", "keep_id_min", "copies_sum"]
            )
            yield from reordered.rename_columns(batch.schema.names).to_batches()


def _find_group_members(
    texts_df: DataFrame, digests_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Join documents to their groups on digest, or on digest and content where digests collide."""
    members_df = digests_df.join(groups_df.filter("content IS NULL"), "digest")
    collisions_df = groups_df.filter("content IS NOT NULL")
    if not collisions_df.isEmpty():
        members_df = members_df.unionByName(
            texts_df.join(collisions_df, ["digest", "content"])
        )
    return members_df.select("doc_id", "keep_id", "copies")
