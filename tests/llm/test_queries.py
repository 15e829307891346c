"""Tests for the queries and the pipeline on sample and empty corpora."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pitwall.definitions import list_sql_definitions, load_sql_definition
from pitwall.llm import queries
from pitwall.llm.corpus import read_table
from pitwall.sources.scratch import pinned
from tests.comparison import assert_same_rows, open_database
from tests.llm.brute_force import cluster_similar_texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    conflicting_columns_preserved,
    make_corpus,
    with_conflicting_columns,
)
from tests.rows import count_values

QUERIES = [
    queries.exact_duplicates,
    queries.repeated_substrings,
    queries.toxicity_scores,
    queries.token_counts,
    queries.stratified_shards,
    queries.temperature_mixture,
    queries.sentence_piece_ids,
    queries.document_languages,
    queries.similar_documents,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("name", list_sql_definitions("llm"))
def test_query_matches_sql_definition(spark, sample_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir),
        open_database(sample_dir).sql(load_sql_definition("llm", name)),
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path, query):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.document_languages(spark, sample_dir).filter("held_out")
    outcome_counts = count_values(
        held_out_df.join(read_table(spark, sample_dir, "documents"), "doc_id"),
        "lang = lang_pred",
    )
    assert outcome_counts[True] > 0.97 * outcome_counts.total() > 100


def test_toxicity_recall_and_false_positives_on_held_out_documents(
    spark, large_sample_dir
):
    held_out_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    confusion_matrix = count_values(
        held_out_df.join(read_table(spark, large_sample_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir):
    records = pq.read_table(f"{sample_dir}/documents.parquet").slice(0, 300).to_pylist()
    rows = [
        (
            record["doc_id"],
            record["text"],
            record["lang"],
            "hot" if record["doc_id"] % 5 else None,
        )
        for record in records
    ]
    longest_text = max((record["text"] for record in records), key=len)
    rows += [
        rows[0],
        (1000, longest_text.replace(" ", "\t"), None, "hot"),
        (1001, f"{longest_text} and more", None, "hot"),
    ]
    rows += [
        (2000 + n, text, None, "hot") for n, text in enumerate(EDGE_CASE_TEXTS[:3])
    ]
    df = source_df = with_conflicting_columns(make_corpus(spark, rows))

    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == source_df.columns
        input_df, df = df, pinned(stage(spark, df, sample_dir), name)
        id_counts[name] = count_values(df, "doc_id")
        if name == "near_dedup":
            assert set(id_counts[name]) == {
                component_id
                for _, component_id, _ in cluster_similar_texts(
                    collect_by_id(input_df, "text"), 5, "0.8"
                ).values()
            }

    assert len(id_counts["language_id"]) > 295 and max(id_counts["language_id"]) == 1001
    assert (
        1000 not in id_counts["exact_dedup"]
        and 1001 in id_counts["exact_dedup"].keys() - id_counts["near_dedup"]
    )
    assert (
        set(id_counts["mixing"]) < set(id_counts["near_dedup"])
        and max(id_counts["mixing"].values()) > 1
    )
    assert id_counts["sentence_pieces"] == id_counts["mixing"] and set(
        count_values(df, "lossless")
    ) == {True}
    assert conflicting_columns_preserved(df)


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    make_corpus(spark, {1: "a", 2: "b", 3: None}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    calls = []

    def stable_stage(spark, docs, sf_dir):
        calls.append("steady")
        return docs.filter("text IS NOT NULL")

    def flaky_stage(spark, docs, sf_dir):
        calls.append("shaky")
        return docs.filter(
            "doc_id > 1"
            if calls.count("shaky") > 1
            else "assert_true(doc_id > 1) IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("steady", stable_stage), ("shaky", flaky_stage)]
    )
    argv = ["--inputs", str(tmp_path), "--output", str(tmp_path / "prepared")]
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert calls == ["steady", "shaky", "shaky"]
    assert capsys.readouterr().out == "steady: 2 rows\nshaky: 1 rows\n"
