"""Tests that chunked token counts match the counts from encoding each text in full."""

from __future__ import annotations

import functools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from pitwall.llm.corpus import tokenizer_path
from pitwall.llm.token_counts import TokenCounter, count_tokens
from pitwall.llm.word_boundaries import encodes_words_independently
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    conflicting_columns_preserved,
    make_corpus,
    random_text,
    with_conflicting_columns,
)
from tests.rows import count_values

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Inputs sensitive to chunking: special tokens, contractions, composed characters, and runs with no word boundary.
FRAGMENTS = [
    *"a Z 7 ' 's 're ! <| |> <|endoftext|> <|startoftext|> e\u0301 \u0323 \u0338 = İ 語 🦜 \u1112 \u1161 \u11ab".split(),
    *(" ", "\n", "\u00a0", " word", " " * 40, "x" * 70, "!" * 50, "\u0301" * 30),
]


@functools.cache
def counter(name: str, chunk: int, overlap: int) -> TokenCounter:
    return TokenCounter(library(name), chunk, overlap)


@functools.cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def count_reference_tokens(name: str, text: str | None) -> int:
    return len(library(name).encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=20, max_size=120),
    st.sampled_from([(8, 1), (64, 40), (9999, 9)]),
)
def test_chunked_count_matches_full_text_count(name, fragments, chunk_config):
    text = "".join(fragments)
    assert counter(name, *chunk_config).count(pa.array([text])).tolist() == [
        count_reference_tokens(name, text)
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_are_exact_for_edge_case_and_large_documents(spark, name):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(random.Random(1), 30_000),
                "b" * 40_000 + " end",
                " " * 40_000,
            ]
        )
    )
    counts_df = count_tokens(make_corpus(spark, texts), tokenizer_path(name))
    assert collect_by_id(counts_df, "n_tokens") == {
        doc_id: count_reference_tokens(name, text) for doc_id, text in texts.items()
    }


def test_only_whitespace_dropping_tokenizer_encodes_words_independently():
    assert [encodes_words_independently(library(name)) for name in TOKENIZERS] == [
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("part", "step"),
    [
        ("normalizer", normalizers.Replace("can not", "cannot")),
        (
            "pre_tokenizer",
            pre_tokenizers.Split(Regex(r"can not|[^\s]+"), "removed", invert=True),
        ),
        (
            "pre_tokenizer",
            pre_tokenizers.Split(Regex(r"(?<=can )n|[^\s]+"), "removed", invert=True),
        ),
    ],
)
def test_counts_are_exact_when_tokenizer_rules_span_whitespace(part, step):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZERS[0]))
    text = "we can not go"
    setattr(tokenizer, part, step)
    assert not encodes_words_independently(tokenizer)
    assert TokenCounter(tokenizer).count(pa.array([text])).tolist() == [
        len(tokenizer.encode(text))
    ]


def test_preserves_columns_for_duplicate_and_null_id_rows(spark):
    documents = with_conflicting_columns(
        make_corpus(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    )
    counts_df = count_tokens(
        documents.withColumnRenamed("lang", "N_TOKENS"), tokenizer_path(TOKENIZERS[0])
    )
    assert count_values(counts_df, "doc_id", "n_tokens") == {
        (1, 2): 2,
        (None, 1): 1,
    } and conflicting_columns_preserved(counts_df)
