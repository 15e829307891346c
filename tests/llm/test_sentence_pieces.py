"""Tests that unigram encoding matches SentencePiece and that decoding restores the original text."""

from __future__ import annotations

import functools
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pitwall.llm import sentence_pieces
from pitwall.llm.batches import code_points
from pitwall.llm.corpus import tokenizer_path
from pitwall.llm.double_array import DoubleArrayTrie
from pitwall.llm.queries import PIECE_MODEL
from pitwall.llm.sentence_pieces import UnigramModel, decode_documents, encode_documents
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    random_syllable_text,
    collect_by_id,
    conflicting_columns_preserved,
    make_corpus,
    with_conflicting_columns,
)
from tests.rows import count_values


@functools.cache
def model() -> UnigramModel:
    return UnigramModel.load(tokenizer_path(PIECE_MODEL))


@given(
    st.sets(st.text("abé🦜", min_size=1, max_size=4)), st.text("abcé🦜", max_size=20)
)
def test_trie_finds_every_key_at_every_position(keys, text):
    ids_by_key = {key: key_id for key_id, key in enumerate(keys)}
    matches = DoubleArrayTrie.of(ids_by_key).matches(code_points(text))
    actual = {
        (start, key_id)
        for starts, key_ids in matches
        for start, key_id in zip(starts, key_ids)
    }
    assert actual == {
        (start, ids_by_key[key])
        for key in keys
        for start in range(len(text))
        if text.startswith(key, start)
    }


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" a▁\n"), max_size=5))
def test_encode_decode_round_trip_is_lossless(texts):
    ids = model().encode(pa.array(texts, pa.string()))
    assert model().decode(ids).to_pylist() == texts
    assert [
        model().normaliser.decode(token_ids) for token_ids in ids.to_pylist()
    ] == texts


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_token_ids_match_sentencepiece(tmp_path, byte_fallback):
    """Compare encodings after relabelling the vocabulary as a unigram model with random scores that rarely tie."""
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    rng = random.Random(1)
    proto.ParseFromString(Path(tokenizer_path(PIECE_MODEL)).read_bytes())
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        proto.trainer_spec.UNIGRAM,
        byte_fallback,
    )
    if not byte_fallback:
        del proto.pieces[3:259]
    for piece in proto.pieces:
        piece.score = -rng.uniform(3, 14) if piece.type == piece.NORMAL else 0
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())

    texts = [
        random_syllable_text(rng, "the ing tion re é ß 語 𝔘 , 7 un der", 12)
        for _ in range(200)
    ] + ["a\n\nb  c", " 𝔘𝔘 "]
    ids = UnigramModel.load(str(tmp_path / "unigram.model")).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    ).encode(texts)


@pytest.mark.parametrize(
    ("lattice_chars", "long_stretch"), [(1, 1), (7, 3), (40, 100), (500, 17)]
)
def test_token_ids_do_not_depend_on_lattice_chunking(
    monkeypatch, lattice_chars, long_stretch
):
    rng = random.Random(3)
    fragments = [
        "=" * 53,
        "a" * 40,
        " " * 35,
        "-" * 17,
        "international",
        "the",
        "語",
        "𝔘",
        " ",
    ]
    texts = pa.array(["".join(rng.choices(fragments, k=8)) for _ in range(12)])
    expected = model().encode(texts)
    monkeypatch.setattr(sentence_pieces, "_LATTICE_CHARS", lattice_chars)
    monkeypatch.setattr(sentence_pieces, "_LONG_STRETCH", long_stretch)
    assert model().encode(texts) == expected


def test_peak_memory_is_bounded_for_large_text_without_spaces():
    text = "".join(random.Random(4).choices("abcdefghij0123+/", k=2_000_000))
    encoder = model()
    tracemalloc.start()
    ids = encoder.encode(pa.array([text]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 60 * len(text) and encoder.decode(ids).to_pylist() == [text]


def test_edge_case_and_long_documents_round_trip(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_syllable_text(random.Random(2), "ka lo mi é", 100_000),
                "a" * 5000,
                "語" * 50_000,
            ]
        )
    )
    encoded_df = encode_documents(
        with_conflicting_columns(make_corpus(spark, texts)), tokenizer_path(PIECE_MODEL)
    )
    decoded_df = decode_documents(encoded_df.drop("text"), tokenizer_path(PIECE_MODEL))
    assert collect_by_id(decoded_df, "text", "lossless") == {
        doc_id: (text or "", True) for doc_id, text in texts.items()
    }
    assert conflicting_columns_preserved(decoded_df)


def test_decoding_handles_null_control_and_invalid_token_ids(spark):
    word_id, lead_byte_id = model().normaliser.piece_to_id(["▁the", "<0xC3>"])
    rows = [
        (None,),
        ([],),
        ([1, word_id, word_id, 2],),
        ([None, 10**6],),
        ([lead_byte_id],),
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "token_ids array<int>"), tokenizer_path(PIECE_MODEL)
    )
    assert count_values(decoded_df, "text") == {
        "": 2,
        "the the": 1,
        " ⁇  ⁇ ": 1,
        "\ufffd": 1,
    }
