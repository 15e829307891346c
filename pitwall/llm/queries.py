"""Queries that run each operator with its production settings on the tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.corpus import read_table, text_or_empty, tokenizer_path
from pitwall.llm.exact_dedup import collapse_white_space, find_exact_duplicates
from pitwall.llm.jaccard_join import find_near_duplicates
from pitwall.llm.language_id import identify_languages, train_language_model
from pitwall.llm.mixing import mix_sources
from pitwall.llm.sentence_pieces import encode_documents
from pitwall.llm.sharding import assign_shards
from pitwall.llm.substring_dedup import remove_repeated_spans
from pitwall.llm.token_counts import count_tokens
from pitwall.llm.toxicity import score_toxicity, train_toxicity

COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
SHARDS = 16
TOXICITY_THRESHOLD = 0.7


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the retained copy among those with identical whitespace-normalized text."""
    duplicate_groups = find_exact_duplicates(read_table(spark, sf_dir, "documents"))
    return duplicate_groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 20-word spans seen earlier in the corpus, and return word counts and a hash of each remaining text."""
    deduplicated = remove_repeated_spans(
        read_table(spark, sf_dir, "documents"), min_words=20
    )
    normalized_text = F.trim(collapse_white_space(F.col("text")))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on ``labels`` with one third held out."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = _fold_id(3) == 1
    model = train_toxicity(
        documents, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted.alias("predicted"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    with_token_counts = count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    is_over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return with_token_counts.select(
        "doc_id", _text_bytes().alias("n_bytes"), "n_tokens", is_over_limit
    )


def stratified_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a manifest of 16 shards, balanced by row count and stratified by source."""
    return assign_shards(read_table(spark, sf_dir, "documents"), SHARDS).select(
        "doc_id",
        (_text_bytes() + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def temperature_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the corpus to the same token count so that no source dominates or exceeds four epochs."""
    return mix_sources(read_table(spark, sf_dir, "documents")).documents


def sentence_piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, and whether they decode to exactly the original text."""
    encoded = encode_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "lossless",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training the prototypes with one fifth of the documents held out."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = _fold_id(5) == 0
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's link count and component, using four-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=4, threshold=0.85
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _text_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long")
