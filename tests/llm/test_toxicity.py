"""Tests for toxicity scoring on held-out documents. The "toxic" words are synthetic and harmless."""

from __future__ import annotations

import random

import pytest

from pitwall.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    random_syllable_text,
    collect_by_id,
    conflicting_columns_preserved,
    make_corpus,
    with_conflicting_columns,
)
from tests.rows import count_values

SYLLABLES = "ka lo mi ne su ta ri po an el or"
TOXIC_WORDS = [
    stem + suffix
    for stem in ("grum", "blarg", "snit", "kalo")
    for suffix in "wit zub ox fex dy uk ip az".split()
]


def random_document(rng: random.Random, toxic: bool, num_words: int = 120) -> str:
    words = random_syllable_text(rng, SYLLABLES, num_words).split()
    for _ in range(3 * toxic):
        words.insert(
            rng.randrange(len(words)),
            rng.choice([str.title, str.lower])(rng.choice(TOXIC_WORDS)) + "!",
        )
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = {n: random_document(rng, n % 5 == 0) for n in range(900)}
    label_rows = [(n, int(n % 5 == 0)) for n in texts] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    return train_toxicity(
        with_conflicting_columns(make_corpus(spark, [*texts.items(), (None, None)])),
        labels(spark, label_rows),
    )


def test_flags_only_toxic_held_out_documents(spark, model):
    rng = random.Random(2)
    scores = collect_by_id(
        score_toxicity(
            make_corpus(spark, {n: random_document(rng, n < 100) for n in range(400)}),
            model,
        ),
        "toxicity",
    )
    assert {n for n, score in scores.items() if score >= 0.7} == set(range(100))


def test_detects_toxic_words_at_end_of_long_text(spark, model):
    long_text = random_document(random.Random(3), False, 300_000)
    scores = collect_by_id(
        score_toxicity(
            make_corpus(
                spark, {0: long_text, 1: f"{long_text} {' '.join(TOXIC_WORDS[:8])}"}
            ),
            model,
        ),
        "toxicity",
    )
    assert scores[0] < 0.1 and scores[1] > 0.7


def test_edge_case_rows_score_low_and_preserve_columns(spark, model):
    scored_df = score_toxicity(
        with_conflicting_columns(
            make_corpus(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
        ),
        model,
    )
    assert count_values(scored_df, "toxicity BETWEEN 0 AND 0.5") == {
        True: 2 * len(EDGE_CASE_TEXTS)
    }
    assert count_values(scored_df.filter("nvl(text, '') = ''"), "toxicity") == {0.0: 4}
    assert conflicting_columns_preserved(scored_df)


def test_model_trained_without_toxic_examples_flags_nothing(spark):
    documents = make_corpus(spark, dict(enumerate([*EDGE_CASE_TEXTS, *TOXIC_WORDS])))
    single_class_model = train_toxicity(
        documents, labels(spark, [(n, 0) for n in range(len(EDGE_CASE_TEXTS))])
    )
    assert set(
        count_values(score_toxicity(documents, single_class_model), "toxicity <= 0.5")
    ) == {True}
