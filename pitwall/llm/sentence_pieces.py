"""SentencePiece encoding and decoding with the unigram model.

Text is segmented into the pieces with the highest total log score (Kudo, "Subword Regularization",
2018). A double-array trie finds the candidate pieces at each position and the Viterbi algorithm selects
the best path. Out-of-vocabulary characters fall back to one id per byte. The ``sentencepiece`` library
is used only to read the model file and apply its normalisation rules.

BPE models store merge ranks instead of log scores, so the ranks are converted to log probabilities using
Zipf's law. The resulting ids are valid for that vocabulary and decode normally, but may differ from those
produced by BPE merging.
"""

from __future__ import annotations

import itertools
import operator
import re
from array import array
from collections import deque
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pitwall.llm.batches import (
    as_strings,
    code_points,
    list_array,
    lengths_to_offsets,
    iter_slices,
    with_computed_columns,
)
from pitwall.llm.double_array import NO_KEY, DoubleArrayTrie

SPACE_MARKER = "▁"
# Decoded text of the unknown piece, and its score penalty relative to the lowest-scoring piece.
UNKNOWN_SURFACE = " ⁇ "
UNKNOWN_PENALTY = 10.0

_CODE_POINT_LIMIT = 0x110000
# Maximum characters per lattice. This bounds memory, as a lattice uses about 100 bytes per character.
_LATTICE_CHARS = 128 << 10
# Spans longer than this, such as runs of one character, are too rare to benefit from vectorisation.
_LONG_STRETCH = 1024


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``token_ids`` and a ``lossless`` flag that is true if the ids decode to the original text.

    Null or empty text produces no ids. With byte fallback and no normalisation, encoding is always lossless,
    even for text containing a literal space marker. The model file is read on the driver.
    """
    model = UnigramModel.load(model_file)

    def encode_batch(texts: pa.Array) -> list:
        ids = model.encode(texts)
        return [ids, pc.equal(model.decode(ids), texts)]

    return with_computed_columns(
        documents, "token_ids array<int>, lossless boolean", lambda: encode_batch
    )


def decode_documents(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    A null or empty array decodes to an empty string. Control ids are skipped, null or out-of-range ids are
    treated as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = UnigramModel.load(model_file)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.decode(ids[start : start + 256])
                for start in range(0, len(ids) + 1, 256)
            ]
        )

    return encoded_df.withColumn(
        "text", F.arrow_udf(decode_batch, "string")("token_ids")
    )


@dataclass(frozen=True)
class UnigramModel:
    """Lookup tables for encoding and decoding. Pieces are stored with plain spaces instead of space markers."""

    normaliser: SentencePieceProcessor
    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    unknown_id: int
    byte_ids: np.ndarray | None
    dummy_prefix_ids: np.ndarray
    words_are_separate: bool
    longest_piece: int

    @classmethod
    def load(cls, model_file: str) -> UnigramModel:
        processor = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
        piece_to_id, byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_unknown(piece_id) or processor.is_control(piece_id):
                surfaces.append(
                    UNKNOWN_SURFACE.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.encode())
                if not processor.is_unused(piece_id):
                    piece_to_id[piece] = piece_id

        # Allocate one extra entry so that NO_KEY maps to a score of -inf and is never selected.
        scores = np.full(len(surfaces) + 1, -np.inf)
        log_scores = _to_log_scores(
            np.array(
                [processor.get_score(piece_id) for piece_id in piece_to_id.values()]
            )
        )
        scores[list(piece_to_id.values())] = log_scores
        scores[processor.unk_id()] = log_scores.min() - UNKNOWN_PENALTY
        adds_prefix = processor.normalize("a").startswith(SPACE_MARKER)
        return cls(
            normaliser=processor,
            trie=DoubleArrayTrie.of(piece_to_id),
            scores=scores,
            surfaces=pa.array(surfaces, pa.large_binary()),
            unknown_id=processor.unk_id(),
            byte_ids=(
                np.array([byte_ids[byte] for byte in range(256)], np.int32)
                if byte_ids
                else None
            ),
            dummy_prefix_ids=np.array(
                [
                    i
                    for piece, i in piece_to_id.items()
                    if adds_prefix and piece[0] == " "
                ],
                int,
            ),
            words_are_separate=not any(
                re.search("[^ ] ", piece) for piece in piece_to_id
            ),
            longest_piece=max(map(len, piece_to_id)),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids, segmenting each distinct word once and reusing its ids for every occurrence."""
        words, word_offsets = self._split(
            [self._normalise(text).encode() for text in as_strings(texts)]
        )
        distinct = words.dictionary_encode()
        chunks = [
            self._segment(distinct.dictionary[part])
            for part in iter_slices(distinct.dictionary, _LATTICE_CHARS)
        ]
        ids = (
            pa.chunked_array(chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(distinct.indices)
        )
        return list_array(ids.offsets.to_numpy()[word_offsets], ids.values)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Concatenate the pieces and strip the dummy prefix space added during encoding."""
        ids = token_ids.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        surfaces = self.surfaces.take(ids)
        joined = pc.binary_join(
            list_array(offsets, surfaces), pa.scalar(b"", pa.large_binary())
        )

        non_empty = np.flatnonzero(pc.binary_length(surfaces).to_numpy())
        first_non_empty_ids = np.append(ids[non_empty], NO_KEY)[
            np.searchsorted(non_empty, offsets[:-1])
        ]
        has_prefix = np.isin(first_non_empty_ids, self.dummy_prefix_ids).tolist()
        texts = (
            data[skip:].decode(errors="replace")
            for data, skip in zip(joined.to_pylist(), has_prefix)
        )
        return pa.array(texts, pa.string())

    def _normalise(self, text: str) -> str:
        """Apply the model's normalisation, using plain spaces and preserving literal space markers in the input."""
        if SPACE_MARKER not in text:
            return self.normaliser.normalize(text).replace(SPACE_MARKER, " ")
        private_use_chars = map(chr, itertools.count(0xF0000))
        placeholder = next(char for char in private_use_chars if char not in text)
        return self._normalise(text.replace(SPACE_MARKER, placeholder)).replace(
            placeholder, SPACE_MARKER
        )

    def _split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts, including leading spaces, and the index of each text's first word."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets(
            np.array([len(text) for text in texts], np.int64)
        )
        is_word_start = np.zeros(len(data) + 1, bool)
        if self.words_are_separate:
            is_space = data == ord(" ")
            is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        offsets = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(offsets, text_offsets)

    def _segment(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word."""
        # Terminate each word with a sentinel code point so that matches cannot cross word boundaries.
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        points = code_points(" ".join([*as_strings(words), ""])).copy()
        points[offsets[1:] - 1] = _CODE_POINT_LIMIT

        best_path = self._viterbi(points)
        best_path[offsets[1:] - 1] = NO_KEY
        positions = np.flatnonzero(best_path != NO_KEY)
        ids = best_path[positions]
        is_unk = ids == self.unknown_id
        if self.byte_ids is None:
            repeats = np.ones(len(ids), np.int64)
            repeats[1:] = ~(is_unk[1:] & is_unk[:-1] & (np.diff(positions) == 1))
            ids = np.repeat(ids, repeats)
        else:
            repeats = np.where(
                is_unk,
                np.searchsorted(
                    [0, 0x80, 0x800, 0x10000], points[positions], side="right"
                ),
                1,
            )
            fallback_bytes = (
                points[positions[is_unk]].tobytes().decode("utf-32-le").encode()
            )
            ids = np.repeat(ids, repeats)
            ids[np.repeat(is_unk, repeats)] = self.byte_ids[
                np.frombuffer(fallback_bytes, np.uint8)
            ]
        return list_array(
            lengths_to_offsets(repeats)[np.searchsorted(positions, offsets)], ids
        )

    def _viterbi(self, points: np.ndarray) -> np.ndarray:
        """Return the best segmentation as the id of the piece ending at each character, or ``NO_KEY`` if none does.

        The text is split into independent spans at boundaries that no piece crosses, which bounds the lattice
        size even for text without spaces. Ties are broken in favour of the longer last piece.
        """
        best_path = np.empty(len(points), np.int32)
        offset = 0
        while offset < len(points):
            lattice, splits = self._lattice(points, offset, _LATTICE_CHARS)
            subpath = (
                self._solve(points[offset:], lattice, splits)
                if len(splits)
                else self._walk(points[offset:])
            )
            best_path[offset : offset + len(subpath)] = subpath
            offset += len(subpath)
        return best_path

    def _solve(
        self, points: np.ndarray, lattice: np.ndarray, splits: np.ndarray
    ) -> np.ndarray:
        """Find the best path through the spans that end at ``splits``."""
        lengths = np.diff(splits, prepend=0)
        starts = splits - lengths
        is_short = lengths <= _LONG_STRETCH
        best_path = self._advance_together(
            lattice[: splits[-1] + 1], starts[is_short], lengths[is_short]
        )
        for start, end in zip(starts[~is_short], splits[~is_short]):
            best_path[start:end] = self._walk(points[start:end])
        return best_path

    def _advance_together(
        self, lattice: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run Viterbi vectorised across the spans of one lattice, advancing one character per step."""
        longest_first = np.argsort(-lengths, kind="stable")
        starts = starts[longest_first]
        lengths = lengths[longest_first]
        active_counts = np.searchsorted(
            -lengths, -np.arange(1, lengths.max(initial=0) + 1), side="right"
        )

        best_scores = np.zeros(len(lattice))
        last_length = np.zeros(len(lattice), np.int64)
        for step, (n_active, n_continuing) in enumerate(
            itertools.pairwise([*active_counts.tolist(), 0]), 1
        ):
            ends = starts[:n_active] + step
            sizes = np.arange(min(step, lattice.shape[1]), 0, -1)
            path_scores = (
                best_scores[ends[:, None] - sizes]
                + self.scores[lattice[ends, len(sizes) - 1 :: -1]]
            )
            best_indices = path_scores.argmax(axis=1)
            last_length[ends] = sizes[best_indices]
            # Skip finished spans: each one's end is the next span's start, whose score must remain 0.
            best_scores[ends[:n_continuing]] = path_scores[
                np.arange(n_continuing), best_indices[:n_continuing]
            ]

        best_path = np.full(len(lattice) - 1, NO_KEY, np.int32)
        ends = starts + lengths
        while len(ends):
            best_path[ends - 1] = lattice[ends, last_length[ends] - 1]
            ends = ends - last_length[ends]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return best_path

    def _walk(self, points: np.ndarray) -> np.ndarray:
        """Run Viterbi on the first span of ``points``, of any length, storing only one backpointer per character."""
        scores_newest_first = deque([0.0], self.longest_piece)
        last_piece, last_length = array("i"), array("H")
        splits = []
        while not len(splits):
            lattice, splits = self._lattice(points, len(last_piece), _LONG_STRETCH)
            rows = lattice[1 : splits[0] + 1 if len(splits) else None]
            for pieces, scores in zip(rows.tolist(), self.scores[rows].tolist()):
                score, length = max(
                    zip(
                        map(operator.add, scores_newest_first, scores),
                        itertools.count(1),
                    )
                )
                scores_newest_first.appendleft(score)
                last_piece.append(pieces[length - 1])
                last_length.append(length)

        best_path = np.full(len(last_piece), NO_KEY, np.int32)
        position = len(best_path) - 1
        while position >= 0:
            best_path[position] = last_piece[position]
            position -= last_length[position]
        return best_path

    def _lattice(
        self, points: np.ndarray, start: int, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the lattice for ``size`` characters from ``start``, with boundaries relative to ``start``.

        Returns the piece ids indexed by end boundary and length, and the boundaries after ``start`` that no piece crosses.
        """
        lookback = min(start, self.longest_piece)
        points = points[start - lookback : start + size + self.longest_piece]
        matches_by_length = list(self.trie.matches(points))
        lattice = np.full(
            (len(points) + 1, max(len(matches_by_length), 1)), NO_KEY, np.int32
        )
        lattice[:, 0] = self.unknown_id
        max_ends = np.arange(1, len(points) + 1)
        for length, (starts, ids) in enumerate(matches_by_length, 1):
            lattice[starts + length, length - 1] = ids
            max_ends[starts] = starts + length
        is_split = np.maximum.accumulate(max_ends) == np.arange(1, len(points) + 1)
        return (
            lattice[lookback : lookback + size + 1],
            np.flatnonzero(is_split[lookback : lookback + size]) + 1,
        )


def _to_log_scores(scores: np.ndarray) -> np.ndarray:
    """Convert all-integer scores (merge ranks in id order) to Zipf log probabilities; return log scores unchanged."""
    if (scores != np.rint(scores)).any():
        return scores
    frequencies = 1 / np.arange(1, len(scores) + 1)
    return np.log(frequencies / frequencies.sum()).astype(np.float32)
