"""From raw documents to token ids: identify languages, drop copies, mix the sources and encode.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve their input columns, regardless of name. Every stage processes texts
without truncation, treats null text as empty, and returns no rows for empty input. Rows with duplicate ids
pass through the first stage and are deduplicated in the second, which keeps the row whose text sorts last.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.corpus import (
    Workspace,
    columns_except,
    read_table,
    load_or_compute,
    tokenizer_path,
    row_as_struct,
)
from pitwall.llm.exact_dedup import drop_exact_duplicates
from pitwall.llm.jaccard_join import drop_near_duplicates
from pitwall.llm.language_id import filter_by_language, train_language_model
from pitwall.llm.mixing import mix_sources
from pitwall.llm.queries import PIECE_MODEL
from pitwall.llm.sentence_pieces import encode_documents
from pitwall.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop documents that match no known language.

    Texts that are null or contain no letters are dropped. Documents without a ``lang`` label are
    classified by their text in the same way as labelled ones.
    """
    return filter_by_language(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Rows with a null id are kept."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Texts with
    no words and rows with a null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and upsample the rest, targeting the original token count.

    A document sampled twice produces two identical rows. Null is treated as a separate source.
    """
    packed = docs.select(
        "doc_id", "text", "source", row_as_struct(docs, "text").alias("rest")
    )
    sampled = mix_sources(packed).documents
    return sampled.select("text", "rest.*").select(*columns_except(docs))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids``.

    ``lossless`` indicates whether the ids decode to the original text. Null text produces no ids.
    """
    return encode_documents(docs, tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet before deleting the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    previous_workspace = None
    for name, stage in STAGES:
        workspace = Workspace(spark, name).until_exit()
        docs = workspace.pin(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.discard()
        previous_workspace = workspace
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Run all stages, checkpointing each result under ``output``, and return the results by stage name.

    Rerunning after a failure resumes from the first incomplete stage, so use a different ``output``
    for different input documents.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        checkpoint_dir = f"{output.rstrip('/')}/{stage_number}_{name}"
        docs = results[name] = load_or_compute(
            spark, checkpoint_dir, partial(stage, spark, docs, sf_dir)
        )
    return results


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--inputs", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where the stages' results are kept; a rerun resumes there",
    )
    args = parser.parse_args(argv)
    for name, df in run_with_checkpoints(
        build_session(), args.inputs, args.output
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
