"""Check from a tokenizer's definition whether whitespace is always a stable token boundary.

If it is, a text's encoding is the concatenation of its words' encodings. This holds when no added token
contains whitespace, no normaliser acts across it, the first pre-tokenizer splits on it and removes it, and
all later steps process one pre-token at a time. Any step not known to meet its condition fails the check.
"""

from __future__ import annotations

import json
import re

from tokenizers import Tokenizer

# These map single characters or combining sequences, and ASCII whitespace never composes with other characters.
_LOCAL_NORMALISERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
_WHITE_SPACE_NORMALISER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_SPLITTERS = {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
# These process a pre-token independently of its position in the text.
_LOCAL_SPLITTERS = {*_WORD_SPLITTERS, "ByteLevel", "Digits", "Punctuation", "Split"}

# Matches regex alternatives that cannot match whitespace and do not depend on surrounding context.
_WITHIN_WORD_BRANCH_PATTERN = re.compile(
    r"""
      ['a-z]+                          # a literal, such as a contraction
    | \[ (\\p\{[LMNPS]\})+ \] \+?      # letters, marks, numbers, punctuation or symbols
    | \[\^ \\s (\\p\{\w+\})* \] \+?    # anything but white space and some categories
    """,
    re.VERBOSE,
)


def encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether words separated by ASCII whitespace are guaranteed to be encoded independently."""
    definition = json.loads(tokenizer.to_str())
    normalisers = _flatten_steps(definition["normalizer"], "normalizers")
    pre_tokenizers = _flatten_steps(definition["pre_tokenizer"], "pretokenizers")
    return (
        all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and all(
            step["type"] in _LOCAL_NORMALISERS or step == _WHITE_SPACE_NORMALISER
            for step in normalisers
        )
        and any(map(_drops_white_space, pre_tokenizers[:1]))
        and all(step["type"] in _LOCAL_SPLITTERS for step in pre_tokenizers[1:])
    )


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    if step and step["type"] == "Sequence":
        return [
            leaf
            for child in step[children_key]
            for leaf in _flatten_steps(child, children_key)
        ]
    return [step] if step else []


def _drops_white_space(step: dict) -> bool:
    if step["type"] != "Split":
        return step["type"] in _WORD_SPLITTERS
    keeps_only_matches = step["invert"] and step["behavior"] == "Removed"
    return keeps_only_matches and all(
        map(
            _WITHIN_WORD_BRANCH_PATTERN.fullmatch,
            step["pattern"].get("Regex", "").split("|"),
        )
    )
