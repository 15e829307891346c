"""Exact token counts in bounded memory, for tokenizers in the format of the ``tokenizers`` library.

An encoding uses on the order of 100 bytes per character, so long texts are encoded in overlapping chunks.
Tokens near a chunk edge can be wrong, so adjacent chunks are spliced at a boundary inside their overlap
where both have resynchronised. The overlap is doubled until such a boundary is found.

Splicing there is safe because the model never merges across pre-tokens, and the pre-tokenizer scans
from left to right without lookbehind. Once two scans start a pre-token at the same character, away
from both chunk edges, their subsequent output is identical.
"""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from pitwall.llm.batches import (
    WordCache,
    TokenizedTexts,
    as_strings,
    lengths_to_offsets,
    iter_slices,
    with_computed_columns,
)
from pitwall.llm.word_boundaries import encodes_words_independently

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, without adding special tokens.

    The count is independent of the chunk and overlap sizes. Null or empty text has 0 tokens. The tokenizer
    file is read on the driver, and any truncation or padding it configures is disabled.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def init_worker():
        counter = TokenCounter(
            Tokenizer.from_str(tokenizer_json), chunk_chars, overlap_chars
        )
        return lambda texts: [counter.count(texts)]

    return with_computed_columns(documents, "n_tokens long", init_worker)


@dataclass(frozen=True)
class _Chunk:
    start: int
    end: int
    encoding: Encoding

    def pre_tokens(self, token_indices: Iterable[int]) -> dict[tuple, int]:
        """Group consecutive tokens by pre-token, and map each group's text offsets to its first token index.

        The first and last pre-tokens are excluded because they may be incomplete.
        """
        groups = [
            list(group)
            for _, group in itertools.groupby(
                sorted(token_indices), self.encoding.token_to_word
            )
        ]
        return {tuple(map(self.offsets, group)): group[0] for group in groups[1:-1]}

    def offsets(self, token_index: int) -> tuple[int, int]:
        begin, end = self.encoding.token_to_chars(token_index)
        return self.start + begin, self.start + end


class TokenCounter:
    """Counts tokens for batches of texts on a single worker."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # Safety margin around a chunk edge, which can split a special token, a contraction or a composed character.
        self._margin = max([4, *map(len, added_tokens)])
        self._known_words = (
            WordCache(self._lengths) if encodes_words_independently(tokenizer) else None
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        fits_in_chunk = pc.utf8_length(texts).to_numpy() <= self._chunk_chars
        counts[fits_in_chunk] = self._count_single_chunks(texts.filter(fits_in_chunk))
        counts[~fits_in_chunk] = [
            self.count_spliced(text)
            for text in as_strings(texts.filter(~fits_in_chunk))
        ]
        return counts

    def count_spliced(self, text: str) -> int:
        """Count a long text's tokens by summing each chunk's tokens between its two splice points."""
        left = self._encode(text, 0, self._chunk_chars)
        total = first_token = 0
        overlap = self._overlap_chars
        start = left.end - overlap
        while left.end < len(text):
            right = self._encode(
                text, start, left.end + self._chunk_chars - self._overlap_chars
            )
            splice = self._common_boundary(text, left, first_token, right)
            if splice is None:
                overlap *= 2
                left = self._encode(text, left.start, start + overlap)
            else:
                total += splice[0] - first_token
                left = right
                first_token = splice[1]
                overlap = self._overlap_chars
                start = left.end - overlap
        return total + len(left.encoding) - first_token

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        end = min(end, len(text))
        return _Chunk(
            start,
            end,
            self._tokenizer.encode(text[start:end], add_special_tokens=False),
        )

    def _common_boundary(
        self, text: str, left: _Chunk, first_token: int, right: _Chunk
    ) -> tuple[int, int] | None:
        """Return each chunk's token index for a pre-token that both split identically, clear of their edges, or None."""
        left_indices = range(len(left.encoding) - 1, first_token - 1, -1)
        tail = left.pre_tokens(
            itertools.takewhile(
                lambda i: left.offsets(i)[1] > right.start, left_indices
            )
        )
        right_indices = range(len(right.encoding))
        head = right.pre_tokens(
            itertools.takewhile(lambda i: right.offsets(i)[0] < left.end, right_indices)
        )
        for offsets, token_index in head.items():
            begin, end = offsets[0][0], offsets[-1][1]
            outside_margins = (
                right.start + self._margin <= begin and end <= left.end - self._margin
            )
            if (
                outside_margins
                and offsets in tail
                and not unicodedata.combining(text[begin])
            ):
                return tail[offsets], token_index
        return None

    def _count_single_chunks(self, texts: pa.Array) -> np.ndarray | list[int]:
        """Count tokens for single-chunk texts without offsets, caching per-word counts if words encode independently."""
        if self._known_words is None:
            return [
                n
                for part in iter_slices(texts, self._chunk_chars)
                for n in self._lengths(as_strings(texts[part]))
            ]
        words = TokenizedTexts.of(texts)
        return np.diff(
            lengths_to_offsets(self._known_words(words.vocabulary)[words.codes])[
                words.offsets
            ]
        )

    def _lengths(self, texts: list[str]) -> list[int]:
        batches = (texts[start : start + 1024] for start in range(0, len(texts), 1024))
        encode = self._tokenizer.encode_batch_fast
        return [
            len(encoding)
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        ]
