"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. A window of a document is
a toxic candidate if it compresses better with the toxic dictionary. Its distance is the number of extra
compressed bytes it needs compared with a window that the dictionary contains in full.

A window is a single lowercase word. Abuse is a few words in an otherwise non-toxic document, and in longer
windows the bytes saved are lost in compression noise. For the same reason, the toxic dictionary is
trained only on the windows that distinguish toxic documents, not on their full text.

A document's features are its counts of distinct windows within each distance threshold. A logistic
regression, fitted on documents held out from dictionary training, maps these features to a probability.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import (
    WordCache,
    TokenizedTexts,
    as_strings,
    list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
    with_computed_columns,
)
from pitwall.llm.corpus import Workspace, broadcast_if_small, text_or_empty

MAX_DISTANCE = 5
FOLDS = 3

# Zstandard skips match finding for very short inputs and for the last eight bytes of any input. Padding
# each window works around both limits, and lets a match include the start and end of the word.
_FRAME_HEAD = b"\x01\x02\x03"
_FRAME_TAIL = b" " * 24
_DICTIONARY_WINDOWS = 2000
_DICTIONARY_BYTES = 128 << 10
_COMPRESSION_LEVEL = 6
# A one-byte saving can come merely from a smaller match offset in one dictionary than in the other.
_MIN_SAVING_BYTES = 2
# Thresholds for treating a window as toxic: its frequency ratio between toxic and non-toxic documents,
# the corresponding log-likelihood ratio, and its average share of the evidence in its documents.
_MIN_RATE_RATIO = 16
_MIN_EVIDENCE = 5.0
_MIN_SHARE = 0.02
_RIDGE_PENALTY = 0.3


@dataclass(frozen=True)
class CompressionDictionaries:
    """Toxic and non-toxic dictionaries. ``floor`` is the compressed size of an exact match in the toxic one."""

    toxic: bytes
    ordinary: bytes
    floor: int

    def distances(self, windows: list[str]) -> list[int]:
        """Return each window's distance in bytes, or ``MAX_DISTANCE`` unless it is clearly closer to toxic text."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_non_toxic = _build_compressor(self.ordinary).compress

        def compute_distance(framed: bytes) -> int:
            extra_bytes = max(len(compress_toxic(framed)) - self.floor, 0)
            is_candidate = (
                extra_bytes < MAX_DISTANCE
                and len(compress_non_toxic(framed)) - self.floor
                >= extra_bytes + _MIN_SAVING_BYTES
            )
            return extra_bytes if is_candidate else MAX_DISTANCE

        return [compute_distance(_frame_window(window)) for window in windows]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``prior`` is the label log-odds; ``weights`` covers distances 0 to ``MAX_DISTANCE``."""

    dictionaries: CompressionDictionaries
    prior: float
    weights: np.ndarray


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 5000,
    sample_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Train a model on ``documents`` joined on ``doc_id`` to ``labels``, whose ``toxic`` column is 1 or 0.

    The dictionaries are trained on a sample of complete, distinct texts, capped at ``sample_rows`` and
    ``sample_bytes`` per class. The thresholds are calibrated on all labelled documents using out-of-fold
    dictionaries. Null labels and ids are ignored, and a document with conflicting labels is treated as
    toxic. Without toxic examples, no text scores above 0.5.
    """
    with Workspace(documents.sparkSession, "toxicity") as workspace:
        examples = workspace.pin(_build_labelled_examples(documents, labels))
        sample = pa.concat_tables(
            _sample_class(examples, label, sample_rows, sample_bytes)
            for label in (False, True)
        )
        windows = _extract_windows(sample["text"].combine_chunks())
        is_toxic, folds = (sample[name].to_numpy() for name in ("toxic", "fold"))

        def compute_fold_profiles(fold: int) -> DataFrame:
            dictionaries = _train_dictionaries(
                windows, is_toxic & (folds != fold), ~is_toxic & (folds != fold)
            )
            return _with_distance_profiles(
                examples.filter(F.col("fold") == fold), dictionaries
            )

        # Profiles are coarsely bucketed log counts, so their cardinality is low in any corpus.
        profile_counts = (
            functools.reduce(DataFrame.union, map(compute_fold_profiles, range(FOLDS)))
            .groupBy("profile", "toxic")
            .count()
        )
        prior, weights = _calibrate(sorted(profile_counts.collect()))
    return ToxicityModel(
        _train_dictionaries(windows, is_toxic, ~is_toxic), prior, weights
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` probability computed from all windows of each text. Texts with no windows score 0."""

    def init_worker():
        distance_cache = WordCache(model.dictionaries.distances)

        def score_batch(texts: pa.Array) -> list:
            profiles = _compute_distance_profiles(texts, distance_cache)
            probabilities = _sigmoid(
                model.prior + _profiles_to_features(profiles) @ model.weights
            )
            return [np.where(profiles.any(axis=1), probabilities, 0.0)]

        return score_batch

    return with_computed_columns(documents, "toxicity double", init_worker)


def _build_labelled_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Join texts to their labels and assign folds by text hash, so duplicates cannot leak across folds."""
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("bool_or(boolean(toxic)) AS toxic"))
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast_if_small(doc_labels), "doc_id"
    )
    text_hash = F.xxhash64("text")
    return texts.select(
        "text",
        "toxic",
        text_hash.alias("draw"),
        F.pmod(text_hash, F.lit(FOLDS)).alias("fold"),
    )


def _sample_class(
    examples: DataFrame, label: bool, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample distinct texts of one class in hash order, within the row and byte limits."""
    class_examples = examples.filter(F.col("toxic") == label)
    candidates = (
        class_examples.select("draw", F.octet_length("text"))
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
    )
    sampled_hashes = []
    for text_hash, size in candidates.collect():
        if size <= max_bytes:
            sampled_hashes.append(text_hash)
            max_bytes -= size
    hashes_df = examples.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sampled_hashes, pa.int64())})
    )
    texts = class_examples.join(F.broadcast(hashes_df), "draw").distinct()
    return texts.withColumn("text", F.make_valid_utf8("text")).toArrow().sort_by("draw")


def _extract_windows(texts: pa.Array) -> TokenizedTexts:
    """Extract the distinct lowercase alphanumeric tokens of each text."""
    tokens = TokenizedTexts.of(texts)
    subtokens = TokenizedTexts.of(
        pc.replace_substring_regex(
            pc.utf8_lower(tokens.vocabulary), r"[^\pL\pN\pM]+", " "
        )
    )
    counts = subtokens.counts[tokens.codes]
    codes = subtokens.codes[expand_ranges(subtokens.offsets[tokens.codes], counts)]
    pairs = np.sort(
        np.repeat(lengths_to_segment_ids(tokens.counts), counts) << 32 | codes
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return TokenizedTexts(
        subtokens.vocabulary,
        pairs.astype(np.int32),
        lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(texts))),
    )


def _train_dictionaries(
    windows: TokenizedTexts, toxic_mask: np.ndarray, non_toxic_mask: np.ndarray
) -> CompressionDictionaries:
    """Train the toxic and non-toxic dictionaries on the texts selected by each mask."""
    doc_indices = lengths_to_segment_ids(windows.counts)
    non_toxic_counts = np.bincount(
        windows.codes[non_toxic_mask[doc_indices]], minlength=len(windows.vocabulary)
    )
    attributions = _attribute_toxic_labels(
        windows.codes[toxic_mask[doc_indices]],
        doc_indices[toxic_mask[doc_indices]],
        non_toxic_counts,
    )

    def select_top_windows(weights: np.ndarray) -> list[bytes]:
        """Return the top framed windows with the highest weights last, where matches are cheapest to encode."""
        top_indices = np.argsort(weights, kind="stable")[-_DICTIONARY_WINDOWS:]
        return [
            _frame_window(window)
            for window in as_strings(
                windows.vocabulary.take(top_indices[weights[top_indices] > 0])
            )
        ]

    toxic_windows = select_top_windows(attributions)
    toxic_dictionary = _train_dictionary(toxic_windows)
    compressed_sizes = list(
        map(len, map(_build_compressor(toxic_dictionary).compress, toxic_windows))
    )
    return CompressionDictionaries(
        toxic_dictionary,
        _train_dictionary(select_top_windows(non_toxic_counts)),
        int(np.median(compressed_sizes or [0])),
    )


def _attribute_toxic_labels(
    codes: np.ndarray, doc_indices: np.ndarray, non_toxic_counts: np.ndarray
) -> np.ndarray:
    """Return the fractional number of toxic labels attributed to each window.

    Each label is split among the document's over-represented windows, weighted by squared log-likelihood
    ratio. A rare word that only co-occurs with real abuse gets a negligible share and is filtered out.
    """
    toxic_counts = np.bincount(codes, minlength=len(non_toxic_counts))
    base_rate = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + non_toxic_counts.sum() + 2
    )
    total_counts = np.maximum(toxic_counts + non_toxic_counts, 1)
    log_likelihood_ratio = toxic_counts * np.log(
        np.maximum(toxic_counts, 1) / total_counts / base_rate
    )
    log_likelihood_ratio += non_toxic_counts * np.log(
        np.maximum(non_toxic_counts, 1) / total_counts / (1 - base_rate)
    )
    is_overrepresented = (toxic_counts > 1) & (
        toxic_counts / base_rate >= _MIN_RATE_RATIO * non_toxic_counts / (1 - base_rate)
    )
    weights = np.where(is_overrepresented, log_likelihood_ratio**2, 0)[codes]
    shares = weights / np.maximum(np.bincount(doc_indices, weights), 1e-12)[doc_indices]
    attributions = np.bincount(codes, shares, minlength=len(non_toxic_counts))
    return np.where(
        (log_likelihood_ratio >= _MIN_EVIDENCE)
        & (attributions > _MIN_SHARE * toxic_counts),
        attributions,
        0,
    )


def _train_dictionary(windows: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, repeating the sample because the trainer keeps only recurring content."""
    sample = b"".join(windows) + _FRAME_TAIL
    if len(sample) < 1024:
        return sample  # Too small to train on, so use it as a raw content dictionary.
    # The trainer selects segments of k bytes, and a window on a segment boundary would be split.
    options = {
        "k": min(len(sample), _DICTIONARY_BYTES // 2),
        "d": 8,
        "f": 20,
        "split_point": 1.0,
        "level": _COMPRESSION_LEVEL,
    }
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, [sample] * 8, **options
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # All framed windows share a prefix, so finding the right match requires a deep search.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=64,
        dict_size=_DICTIONARY_BYTES,
        min_match=4,
        search_log=8,
        write_content_size=0,
    )
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        compression_params=parameters,
    )


def _frame_window(window: str) -> bytes:
    return _FRAME_HEAD + window.encode() + _FRAME_TAIL


def _compute_distance_profiles(
    texts: pa.Array, distance_cache: WordCache
) -> np.ndarray:
    """Return each text's cumulative window counts by distance, bucketed in half steps on a log2 scale."""
    windows = _extract_windows(texts)
    bin_indices = (
        lengths_to_segment_ids(windows.counts) * (MAX_DISTANCE + 1)
        + distance_cache(windows.vocabulary)[windows.codes]
    )
    counts = np.bincount(
        bin_indices, minlength=len(texts) * (MAX_DISTANCE + 1)
    ).reshape(-1, MAX_DISTANCE + 1)
    return np.rint(2 * np.log2(1 + counts.cumsum(axis=1))).astype(np.int32)


def _with_distance_profiles(
    examples: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    def init_worker():
        distance_cache = WordCache(dictionaries.distances)
        return lambda texts: [
            list_array(
                np.arange(len(texts) + 1) * (MAX_DISTANCE + 1),
                _compute_distance_profiles(texts, distance_cache).ravel(),
            )
        ]

    return with_computed_columns(examples, "profile array<int>", init_worker)


def _profiles_to_features(profiles: np.ndarray) -> np.ndarray:
    return profiles * np.log(2) / 2


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _calibrate(
    profile_counts: list[tuple[list[int], bool, int]],
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression to (profile, label, document count) rows using Newton's method.

    The intercept is fixed at the prior, so a text too short to be informative scores near the base rate.
    """
    features = _profiles_to_features(
        np.array([profile for profile, _, _ in profile_counts]).reshape(
            -1, MAX_DISTANCE + 1
        )
    )
    labels, counts = (
        np.array([row[column] for row in profile_counts], float) for column in (1, 2)
    )
    prior = float(np.log((counts @ labels + 1) / (counts @ (1 - labels) + 1)))
    weights = np.zeros(MAX_DISTANCE + 1)
    for _ in range(200):
        probabilities = _sigmoid(prior + features @ weights)
        hessian = (
            features.T * counts * probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            features.T @ (counts * (labels - probabilities)) - _RIDGE_PENALTY * weights,
        )
        weights += step / max(1.0, np.abs(step).max())
    return prior, weights
