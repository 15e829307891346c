"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter maps
to a random vector of +1 and -1. A trigram vector binds its letter vectors by multiplication, each rotated
by its position. A text's profile bundles its trigram vectors by addition, and a language's prototype is
the profile of all its training text. The prototype with the highest cosine similarity gives the prediction.

Trigrams are weighted by the square root of their count, so that frequent words and repeated lines do not
dominate. Case is ignored, and each run of non-letter characters is collapsed to a single space.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import (
    as_strings,
    code_points,
    map_batches,
    lengths_to_segment_ids,
    iter_slices,
    with_computed_columns,
)
from pitwall.llm.corpus import text_or_empty, row_as_struct

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_SPACE_CODE_POINT = ord(" ")
_LETTER_BITS = 21
_TRIGRAM_BATCH_SIZE = 1024
_PIECE_CHARS = 256 << 10


@dataclass(frozen=True)
class LanguageModel:
    """One unit-length prototype vector per language, sorted by language name."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int


def train_language_model(
    documents: DataFrame, dimensions: int = 2048, seed: int = 0
) -> LanguageModel:
    """Train one prototype per language from the full ``text`` of every row with a non-null ``lang``.

    Trigram counts are aggregated map-side before the shuffle. Only the prototypes are collected to the driver.
    """
    if dimensions < 8 or dimensions % 8:
        raise ValueError("The dimensions must be a positive multiple of 8")

    def compute_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector_space = _HypervectorSpace(dimensions, seed)
        for batch in batches:
            for language, rows in _split_by_language(batch):
                profile = vector_space.bundle(
                    rows["trigram"].to_numpy(), rows["count"].to_numpy()[None, :]
                )[0]
                axes = np.arange(dimensions)
                yield pa.record_batch(
                    {"lang": [language] * dimensions, "axis": axes, "value": profile}
                )

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    examples = documents.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string").alias("lang"), text
    )
    partial_counts = map_batches(
        examples, _count_trigrams, "lang string, trigram long, count long"
    )
    total_counts = partial_counts.groupBy("lang", "trigram").agg(
        F.sum("count").alias("count")
    )
    partial_profiles = total_counts.mapInArrow(
        compute_partial_profiles, "lang string, axis long, value double"
    )
    axis_totals = partial_profiles.groupBy("lang", "axis").agg(
        F.sum("value").alias("value")
    )
    vectors = axis_totals.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("axis", "value")))["value"]
    )
    profiles = sorted(vectors.limit(MAX_LANGUAGES + 1).collect())
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    prototypes = np.array([vector for _, vector in profiles]).reshape(
        len(profiles), dimensions
    )
    return LanguageModel(
        tuple(language for language, _ in profiles), _l2_normalize(prototypes), seed
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the nearest language) and ``lang_score`` (its cosine similarity, clipped to [0, 1]).

    Ties are broken by language name. Null texts and texts without letters get ``und`` with a score of 0,
    as does every text if the model has no languages.
    """

    def create_predictor():
        vector_space = _HypervectorSpace(model.prototypes.shape[1], model.seed)
        labels = np.array([*model.languages, UNDETERMINED], object)

        def predict(texts: pa.Array) -> list:
            trigrams, counts = _count_trigrams_by_text(texts)
            if not model.languages or not len(trigrams):
                return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
            similarities = (
                _l2_normalize(vector_space.bundle(trigrams, counts))
                @ model.prototypes.T
            )
            label_indices = np.where(
                counts.any(axis=1), similarities.round(9).argmax(axis=1), -1
            )
            return [labels[label_indices], similarities.max(axis=1).round(9).clip(0, 1)]

        return predict

    schema = "lang_pred string, lang_score double"
    return with_computed_columns(
        documents, schema, create_predictor, slice_bytes=256 << 10, slice_rows=64
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.05,
) -> DataFrame:
    """Return the rows identified as one of ``languages`` (by default, any in the model), unchanged.

    Texts without letters or scoring below ``min_score`` are dropped. The default threshold is roughly the
    chance-level score, in 2048 dimensions, of a text that shares no trigram with any language. If the model
    has no languages and ``languages`` is not set, every text that contains a letter is kept.
    """
    if not model.languages and languages is None:
        return documents.filter(text_or_empty().rlike(r"\p{L}"))
    packed = documents.select(row_as_struct(documents).alias("row"), "text")
    is_target_language = F.col("lang_pred").isin(
        list(model.languages) if languages is None else languages
    )
    is_accepted = (
        is_target_language
        & (F.col("lang_pred") != UNDETERMINED)
        & (F.col("lang_score") >= min_score)
    )
    return identify_languages(packed, model).filter(is_accepted).select("row.*")


class _HypervectorSpace:
    """Bit-packed letter vectors in which a set bit represents -1, so that binding is an XOR."""

    def __init__(self, dimensions: int, seed: int):
        self._dimensions = dimensions
        self._seed = seed
        self._letters: dict[int, np.ndarray] = {}

    def _rotations(self, letter: int) -> np.ndarray:
        """Return a letter's vector for each trigram position. Seeding makes the vectors identical across tasks."""
        if letter not in self._letters:
            bits = np.random.default_rng([self._seed, letter]).integers(
                0, 2, self._dimensions, np.uint8
            )
            self._letters[letter] = np.packbits(
                [np.roll(bits, position) for position in range(3)], axis=1
            )
        return self._letters[letter]

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        trigram_chars = trigrams[:, None] >> (_LETTER_BITS * np.arange(3)) & (
            2**_LETTER_BITS - 1
        )
        letters, inverse = np.unique(trigram_chars, return_inverse=True)
        vectors = np.array([self._rotations(letter) for letter in letters.tolist()])
        first, second, third = (
            vectors[inverse.reshape(-1, 3)[:, position], position]
            for position in range(3)
        )
        return np.unpackbits(first ^ second ^ third, axis=1)

    def bundle(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute a profile for each row of ``counts``, whose columns correspond to ``trigrams``.

        Weights are rounded to integers, so the sums are exact and do not depend on how rows are batched.
        """
        profiles = np.zeros((len(counts), self._dimensions))
        for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
            batch_slice = slice(start, start + _TRIGRAM_BATCH_SIZE)
            weights = np.rint(4 * np.sqrt(counts[:, batch_slice]))
            totals = weights.sum(axis=1, keepdims=True)
            exact_dtype = np.float32 if totals.max() < 2**24 else np.float64
            profiles += totals - 2 * (
                weights.astype(exact_dtype)
                @ self._bind(trigrams[batch_slice]).astype(exact_dtype)
            )
        return profiles


def _count_trigrams_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a slice's distinct trigrams and one row of counts per text. An oversized text gets its own slice."""
    if len(texts) == 1:
        trigrams, counts = _count_trigrams_in_chunks(texts[0].as_py())
        return trigrams, counts[None, :]
    trigrams, text_indices = _extract_trigrams(texts)
    encoded = pa.array(trigrams).dictionary_encode()
    vocab_size = len(encoded.dictionary)
    counts = np.bincount(
        text_indices * vocab_size + encoded.indices.to_numpy(),
        minlength=len(texts) * vocab_size,
    )
    return encoded.dictionary.to_numpy(), counts.reshape(len(texts), vocab_size)


def _count_total_trigrams(texts: pa.Array) -> Sequence:
    """Return the distinct trigrams in a slice of texts and their total counts."""
    return (
        _count_trigrams_in_chunks(texts[0].as_py())
        if len(texts) == 1
        else pc.value_counts(_extract_trigrams(texts)[0]).flatten()
    )


def _count_trigrams_in_chunks(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count one text's trigrams in bounded memory, carrying the last two characters over to the next chunk."""
    trigrams = counts = np.zeros(0, np.int64)
    chars = np.array([_SPACE_CODE_POINT])
    padded = f"{text} "
    for start in range(0, len(padded), _PIECE_CHARS):
        chars = np.append(
            chars[-2:], _normalize_code_points(padded[start : start + _PIECE_CHARS])
        )
        chars = chars[_collapse_spaces_mask(chars)]
        chunk_trigrams, chunk_counts = np.unique(
            _pack_trigrams(chars), return_counts=True
        )
        trigrams, inverse = np.unique(
            np.append(trigrams, chunk_trigrams), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, chunk_counts)).astype(np.int64)
    return trigrams, counts


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return every trigram and the index of its text. Texts without letters yield no trigrams."""
    chars = _normalize_code_points("".join(f" {text} " for text in as_strings(texts)))
    text_indices = lengths_to_segment_ids(pc.utf8_length(texts).to_numpy() + 2)
    keep_mask = _collapse_spaces_mask(chars)
    keep_mask[1:] |= text_indices[1:] != text_indices[:-1]
    chars = chars[keep_mask]
    text_indices = text_indices[keep_mask]
    in_same_text = text_indices[:-2] == text_indices[2:]
    return _pack_trigrams(chars)[in_same_text], text_indices[2:][in_same_text]


def _normalize_code_points(text: str) -> np.ndarray:
    """Return the text's code points with letters lowercased and all other characters replaced by spaces."""
    char_codes = code_points(text)
    lookup_table = np.full(char_codes.max() + 1, _SPACE_CODE_POINT, np.int64)
    for code_point in np.flatnonzero(np.bincount(char_codes)).tolist():
        if chr(code_point).isalpha():
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table[char_codes]


def _collapse_spaces_mask(chars: np.ndarray) -> np.ndarray:
    """Return a mask that keeps all letters and the first space of each run."""
    is_letter = chars != _SPACE_CODE_POINT
    return np.append(True, is_letter[1:] | is_letter[:-1])


def _pack_trigrams(chars: np.ndarray) -> np.ndarray:
    """Pack each sliding window of three code points into one integer."""
    return (chars[:-2] << 2 * _LETTER_BITS) | (chars[1:-1] << _LETTER_BITS) | chars[2:]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, rows in _split_by_language(batch):
            for row_slice in iter_slices(rows["text"], 1 << 20):
                trigrams, counts = _count_total_trigrams(rows["text"][row_slice])
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "trigram": trigrams,
                        "count": counts,
                    }
                )


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["lang"].unique().to_pylist():
        yield language, batch.filter(pc.equal(batch["lang"], language))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
