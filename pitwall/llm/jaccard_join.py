"""Exact Jaccard similarity self-join over the word shingles of documents.

Similar pairs (links) are found by T-occurrence search in many small inverted indexes. The preceding steps
introduce no false negatives. They select the candidates to compare and keep every index small:

1. Prune documents that have too many shingles unique to them to reach the threshold with any other document.
2. Deduplicate identical shingle sets into equivalence classes, each representing all of its copies.
3. Apply prefix filtering: similar sets share one of their rarest shingles (Chaudhuri, Ganti and Kaushik,
   "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). A set's blocking keys are the leaders
   of those shingles, where a leader is the smallest id of a class containing the shingle. Each pair is
   compared only under its smallest shared key.
4. Jaccard distance is a metric, so sets within half the maximum distance of a large group's consensus set
   are all linked to each other. Links in such a clique are counted without pairwise comparison.
5. Split groups into blocks of bounded size. Each task searches one block with the sets of another (a tile).

Tasks emit only link counts and a spanning forest, never the pairs. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.batches import (
    TokenizedTexts,
    list_array,
    ngram_hashes,
    lengths_to_offsets,
    expand_ranges,
    with_computed_columns,
)
from pitwall.llm.corpus import (
    Workspace,
    broadcast_if_small,
    columns_except,
    deduplicate_by_id,
)
from pitwall.llm.divide_skip import InvertedIndex
from pitwall.operators.components import connected_components
from pitwall.operators.joins import look_up
from pitwall.operators.parallelism import repartition_by_keys
from pitwall.sources.scratch import pinned

_BLOCK_SHINGLES_PER_SET = 2048
# Step 1 samples (1 - threshold) of the hash range, plus this margin.
_SCREENING_MARGIN = 0.07


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_block: int = 256,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns each document's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links``. Text is split on ASCII whitespace and only A to Z are lowercased. A text with
    fewer than ``shingle_words`` words yields one shingle. Null and blank texts have no shingles and no links.
    Rows are deduplicated by id. A row with a null id has no links and a null component.
    """
    return _run_similarity_join(
        deduplicate_by_id(documents.select("doc_id", "text")),
        shingle_words,
        threshold,
        sets_per_block,
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_block: int = 256,
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` component, with columns unchanged."""
    documents = deduplicate_by_id(documents)
    duplicate_ids = (
        _run_similarity_join(documents, shingle_words, threshold, sets_per_block)
        .filter("component_id <> doc_id")
        .select("doc_id")
    )
    return documents.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select(*columns_except(documents))


def _run_similarity_join(
    documents: DataFrame, shingle_words: int, threshold: float, sets_per_block: int
) -> DataFrame:
    if not 0 < threshold <= 1 or min(shingle_words, sets_per_block) < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and shingles and blocks must not be empty"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    with Workspace(documents.sparkSession, "jaccard-join") as workspace:
        screened = _screen_candidates(texts, shingle_words, min_similarity, workspace)
        candidates = texts.join(
            broadcast_if_small(screened.filter("suspect").select("doc_id")),
            "doc_id",
            "left_semi",
        )
        classes, members = _group_identical_sets(candidates, shingle_words, workspace)
        blocking_keys = workspace.pin(_compute_blocking_keys(classes, min_similarity))
        cliques = workspace.pin(
            _find_cliques(
                classes, blocking_keys, min_similarity, sets_per_block, workspace
            )
        )
        links = _find_similarity_links(
            classes,
            blocking_keys.join(cliques, "class_id", "left"),
            min_similarity,
            sets_per_block,
        )
        clique_links = cliques.selectExpr(
            "class_id", "clique_links AS links", "clique AS root"
        )
        links = workspace.pin(links.unionByName(clique_links))

        components = connected_components(
            links.selectExpr("class_id AS a", "root AS b"), workspace
        )
        class_stats = links.groupBy("class_id").agg(F.sum("links").alias("links"))
        class_stats = class_stats.join(
            components.withColumnRenamed("node", "class_id"), "class_id"
        )
        result = screened.join(
            look_up(members, class_stats, "class_id", "left"), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, class_id, doc_id) AS component_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        )
        return pinned(result, "similar-documents")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than a shingle still yields a single shingle.
    padded_offsets = lengths_to_offsets(words.counts + shingle_words - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[expand_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    hashes = ngram_hashes(padded, shingle_words)[
        expand_ranges(padded_offsets[:-1], counts)
    ].view(np.int64)

    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets]


def _meets_threshold(
    overlap: Column, total: Column, min_similarity: Fraction
) -> Column:
    return (
        overlap.cast("long") * min_similarity.denominator
        >= total.cast("long") * min_similarity.numerator
    )


def _screen_candidates(
    texts: DataFrame, shingle_words: int, min_similarity: Fraction, workspace: Workspace
) -> DataFrame:
    """Return each document's ``n_shingles`` and a ``suspect`` flag that is false only if it cannot have a link.

    Ruling out a document only requires finding enough shingles that no other document contains. The search
    is limited to part of the hash range, within which document frequencies are exact.
    """
    max_hash = min(int((1 - min_similarity + _SCREENING_MARGIN) * 2**64), 2**64 - 1)

    def sample_shingles(batch: pa.Array) -> list:
        hashes, offsets = shingle_sets(batch, shingle_words)
        in_sample = hashes.view(np.uint64) <= np.uint64(max_hash)
        return [
            np.diff(offsets),
            list_array(lengths_to_offsets(in_sample)[offsets], hashes[in_sample]),
        ]

    with Workspace(texts.sparkSession, "screening") as temp_workspace:
        sampled = temp_workspace.pin(
            with_computed_columns(
                texts, "n_shingles long, probes array<long>", lambda: sample_shingles
            ).drop("text")
        )
        postings = sampled.filter("doc_id IS NOT NULL").select(
            "doc_id", F.explode("probes").alias("shingle")
        )
        doc_frequencies = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        )
        singleton_counts = (
            doc_frequencies.filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("own"))
        )
        size = F.col("n_shingles")
        is_candidate = (size > 0) & _meets_threshold(
            size - F.coalesce("own", F.lit(0)), size, min_similarity
        )
        return workspace.pin(
            sampled.join(singleton_counts, "doc_id", "left").select(
                "doc_id", size, is_candidate.alias("suspect")
            )
        )


def _group_identical_sets(
    texts: DataFrame, shingle_words: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets with their ``class_id``, ``size`` and ``copies``, and a document-to-class mapping."""

    def hash_shingle_sets(batch: pa.Array) -> list:
        hashes, offsets = shingle_sets(batch, shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(hashes, offsets[1:-1])
        ]
        return [digests, list_array(offsets, hashes)]

    with Workspace(texts.sparkSession, "shingle-sets") as temp_workspace:
        shingled = temp_workspace.pin(
            with_computed_columns(
                texts, "digest binary, shingles array<long>", lambda: hash_shingle_sets
            ).drop("text")
        )
        classes = shingled.groupBy("digest").agg(
            F.min("doc_id").alias("class_id"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
        )
        classes = workspace.pin(classes.withColumn("size", F.size("shingles")))
        members = (
            shingled.select("doc_id", "digest")
            .join(classes, "digest")
            .select("doc_id", "class_id", "copies")
        )
        return classes.drop("digest"), workspace.pin(members)


def _compute_blocking_keys(classes: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return the ``leaders`` of each candidate class's rarest shingles, and its most frequent leader as ``home``."""
    postings = classes.select(
        "class_id", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"), F.min("class_id").alias("leader")
    )
    shared_shingles = look_up(postings, shingle_stats.filter("length > 1"), "shingle")
    shared_shingles = shared_shingles.groupBy(
        "class_id", "size", "length", "leader"
    ).agg(F.count("*").alias("n"))

    # Prefix filter: the whole overlap of two linked sets lies at or after their rarest shared shingle.
    frequency_window = Window.partitionBy("class_id").orderBy(
        F.desc("length"), F.desc("leader")
    )
    in_prefix = _meets_threshold(
        F.sum("n").over(frequency_window), F.col("size"), min_similarity
    )
    by_leader = shared_shingles.withColumn("rare", in_prefix).groupBy(
        "class_id", "size", "leader"
    )
    by_class = by_leader.agg(
        F.sum("n").alias("n"), F.max("rare").alias("rare")
    ).groupBy("class_id", "size")
    leaders = F.sort_array(
        F.collect_list(F.when(F.col("rare"), F.col("leader")))
    ).alias("leaders")
    return by_class.agg(
        leaders, F.max(F.struct("n", "leader"))["leader"].alias("home")
    ).filter(F.size("leaders") > 0)


def _find_cliques(
    classes: DataFrame,
    blocking_keys: DataFrame,
    min_similarity: Fraction,
    sets_per_block: int,
    workspace: Workspace,
) -> DataFrame:
    """Find the classes near the consensus set of each ``home`` group that is larger than one block.

    Returns each such class's ``clique`` id and its link count within the clique.
    """
    large_groups = (
        blocking_keys.groupBy("home")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > sets_per_block)
    )
    group_members = workspace.pin(
        look_up(blocking_keys.select("class_id", "home"), large_groups, "home")
    )
    group_members = workspace.pin(classes.join(group_members, "class_id"))
    group_shingles = group_members.select(
        "home", "crowd", F.explode("shingles").alias("shingle")
    )
    majority_shingles = (
        group_shingles.groupBy("home", "crowd", "shingle")
        .count()
        .filter("2 * count > crowd")
    )
    consensus_sets = majority_shingles.groupBy("home").agg(
        F.collect_list("shingle").alias("centre")
    )

    overlap = F.size(F.array_intersect("shingles", "centre"))
    is_near_consensus = _meets_threshold(
        overlap, F.col("size") + F.size("centre") - overlap, (1 + min_similarity) / 2
    )
    clique_members = workspace.pin(
        look_up(group_members, consensus_sets, "home")
        .filter(is_near_consensus)
        .select("class_id", "home", "copies")
    )
    clique_totals = clique_members.groupBy("home").agg(
        F.min("class_id").alias("clique"), F.sum("copies").alias("total")
    )
    return look_up(clique_members, clique_totals, "home").selectExpr(
        "class_id", "clique", "total - copies AS clique_links"
    )


def _find_similarity_links(
    classes: DataFrame,
    blocking_keys: DataFrame,
    min_similarity: Fraction,
    sets_per_block: int,
) -> DataFrame:
    """Return the link count and local component ``root`` for each class in every tile where it has links."""
    memberships = blocking_keys.withColumn("leader", F.explode("leaders"))
    load = F.sum(F.ceil(F.col("size") / _BLOCK_SHINGLES_PER_SET)).alias("load")
    clique_stats = memberships.groupBy("leader", "clique").agg(
        load, F.count("*").alias("sets")
    )
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("load", "clique"))
    ).alias("main")
    group_stats = clique_stats.groupBy("leader").agg(
        F.sum("load").alias("load"), F.sum("sets").alias("sets"), largest_clique
    )
    block_counts = group_stats.filter("sets > 1").selectExpr(
        "leader",
        "main.clique AS main_clique",
        f"int(ceil((load - nvl(main.load, 0)) / {sets_per_block})) AS `outer`",
        f"int(ceil(nvl(main.load, 0) / {sets_per_block})) AS `inner`",
    )

    in_main_clique = F.col("clique") == F.col("main_clique")
    # The blocks of a group's largest clique are numbered last and never need to be compared with each other.
    class_hash = F.hash("class_id")
    block = F.when(
        in_main_clique, F.col("outer") + F.pmod(class_hash, "inner")
    ).otherwise(F.pmod(class_hash, "outer"))
    blocks_to_compare = F.sequence(
        F.lit(0),
        F.col("outer") - 1 + F.when(in_main_clique, 0).otherwise(F.col("inner")),
    )
    block_assignments = look_up(
        memberships, block_counts.filter("`outer` > 0"), "leader"
    ).select(
        "class_id",
        "leader",
        "leaders",
        "clique",
        block.alias("block"),
        blocks_to_compare.alias("others"),
    )

    tiles = (
        block_assignments.join(classes.drop("size"), "class_id")
        .withColumn("other", F.explode("others"))
        .drop("others")
    )
    tiles = tiles.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )

    def search_tile(rows: pa.Table) -> pa.Table:
        return _search_tile(rows, min_similarity)

    tile_keys = ["leader", "low", "high"]
    return (
        repartition_by_keys(tiles, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(search_tile, "class_id long, links long, root long")
    )


def _search_tile(rows: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Index the tile's ``high`` block and query it with each set in the ``low`` block.

    When both are the same block, each set is compared only with later sets.
    """
    rows = rows.sort_by([("block", "descending"), ("class_id", "ascending")])
    class_ids, blocks, copy_counts = (
        rows[name].to_numpy() for name in ("class_id", "block", "copies")
    )
    cliques = pc.coalesce(rows["clique"], rows["class_id"]).to_numpy()
    blocking_key, low_block, high_block = (
        rows[name][0].as_py() for name in ("leader", "low", "high")
    )
    earlier_keys = [
        {key for key in keys if key < blocking_key}
        for keys in rows["leaders"].to_pylist()
    ]
    sizes = pc.list_value_length(rows["shingles"]).to_numpy().astype(np.int64)
    sets = np.split(pc.list_flatten(rows["shingles"]).to_numpy(), np.cumsum(sizes)[:-1])

    indexed_rows = np.arange(np.count_nonzero(blocks == high_block))
    index = None
    link_counts = np.zeros(len(class_ids), np.int64)
    roots = class_ids.copy()
    for query in np.flatnonzero(blocks == low_block).tolist():
        min_overlap = math.ceil(min_similarity * len(sets[query]))
        eligible = (sizes[indexed_rows] >= min_overlap) & (
            sizes[indexed_rows] <= math.floor(len(sets[query]) / min_similarity)
        )
        eligible &= (cliques[indexed_rows] != cliques[query]) & (
            (indexed_rows > query) | (low_block != high_block)
        )
        if earlier_keys[query]:
            eligible &= np.array(
                [
                    earlier_keys[query].isdisjoint(earlier_keys[other])
                    for other in indexed_rows
                ],
                bool,
            )
        if not eligible.any():
            continue
        index = index or InvertedIndex(sets[: len(indexed_rows)])
        candidates, overlaps = index.search(sets[query], min_overlap, eligible)
        union_sizes = sizes[query] + sizes[candidates] - overlaps
        matches = candidates[
            overlaps * min_similarity.denominator
            >= union_sizes * min_similarity.numerator
        ]
        link_counts[query] += copy_counts[matches].sum()
        link_counts[matches] += copy_counts[query]
        roots_to_merge = np.append(roots[matches], roots[query])
        roots[(roots[:, None] == roots_to_merge).any(axis=1)] = roots_to_merge.min()
    return pa.table(
        {"class_id": class_ids, "links": link_counts, "root": roots}
    ).filter(link_counts > 0)
