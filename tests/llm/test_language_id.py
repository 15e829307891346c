"""Tests for language identification, using synthetic languages."""

from __future__ import annotations

import random
from collections import Counter
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm import language_id
from pitwall.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    random_syllable_text,
    collect_by_id,
    conflicting_columns_preserved,
    make_corpus,
    with_conflicting_columns,
)
from tests.rows import count_values

# The first two languages use the same letters and differ only in letter order.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ne su",
    "bb": "ak ol im en us",
    "cc": "да ре ми фо лу",
}


def sample(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES_BY_LANGUAGE), [10, 2, 1], k=count)
    return [
        (
            n,
            random_syllable_text(rng, SYLLABLES_BY_LANGUAGE[lang], rng.randint(8, 60)),
            lang,
        )
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, text, lang)
        for text in (None, "", "123")
        for lang in (None, "aa", "never")
    ]
    return train_language_model(
        with_conflicting_columns(
            make_corpus(spark, [*sample(1, 200), *edge_case_rows, (1, "unlabelled")])
        )
    )


def test_classifies_unseen_texts_regardless_of_case_and_length(spark, model):
    rows = [
        *sample(2, 200),
        (
            200,
            random_syllable_text(
                random.Random(3), SYLLABLES_BY_LANGUAGE["cc"], 200_000
            ).upper(),
            "cc",
        ),
    ]
    assert model.languages == tuple(SYLLABLES_BY_LANGUAGE)
    assert count_values(
        identify_languages(make_corpus(spark, rows), model),
        "lang = lang_pred AND lang_score > 0.3",
    ) == {True: 201}


def test_scores_do_not_depend_on_partitioning(spark, model):
    single_partition_df, multi_partition_df = (
        identify_languages(make_corpus(spark, sample(4, 100), partitions), model)
        for partitions in (1, 4)
    )
    assert collect_by_id(single_partition_df, "lang_score") == collect_by_id(
        multi_partition_df, "lang_score"
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aB語 ,7", max_size=30), min_size=1, max_size=2), st.integers(1, 9)
)
def test_trigram_counts_do_not_depend_on_chunk_size(texts, chunk_size):
    with mock.patch.object(language_id, "_PIECE_CHARS", chunk_size):
        trigrams, counts = language_id._count_trigrams_by_text(pa.array(texts))
    decoded_trigrams = [
        "".join(chr(trigram >> shift & 0x1FFFFF) for shift in (42, 21, 0))
        for trigram in trigrams.tolist()
    ]
    for text, row in zip(texts, counts.tolist(), strict=True):
        words = "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split()
        normalised = " ".join(["", *words, ""])
        assert +Counter(dict(zip(decoded_trigrams, row))) == Counter(
            normalised[n : n + 3] for n in range(len(normalised) - 2)
        )


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "x", "語"]))
    actual = collect_by_id(
        identify_languages(make_corpus(spark, texts), model),
        "lang_pred = 'und'",
        "lang_score BETWEEN 0 AND 1",
    )
    assert actual == {
        n: (not any(map(str.isalpha, text or "")), True) for n, text in texts.items()
    }


def test_filter_keeps_known_language_rows_unchanged(spark, model):
    rows = [
        (1, "kalo mine suka"),
        (1, "kalo mine suka"),
        (None, "даре мифо"),
        (2, None),
        (3, "4 + 4"),
        (4, "ζωή ψυχή"),
    ]
    documents_df = with_conflicting_columns(make_corpus(spark, rows)).withColumnRenamed(
        "source", "lang_pred"
    )
    filtered_df = filter_by_language(documents_df, model)
    assert count_values(filtered_df, "doc_id", "lang_pred") == {
        (1, None): 2,
        (None, None): 1,
    }
    assert (
        filtered_df.columns == documents_df.columns
        and conflicting_columns_preserved(filtered_df)
    )
    assert count_values(filter_by_language(documents_df, model, ["cc"]), "doc_id") == {
        None: 1
    }
    assert count_values(
        filter_by_language(documents_df, train_language_model(documents_df)), "doc_id"
    ) == {1: 2, None: 1, 4: 1}
