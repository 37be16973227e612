"""Tokenize batches of texts into words. Null texts are treated as empty."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fillscope.llm.ragged import lengths_to_offsets

# Exclusive upper bound on the code points of letters and digits.
LETTERS_END = 0x33480

# Kana and Han are written without spaces, so each character is a separate token.
_UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, LETTERS_END),
)

_SEPARATOR, _JOINS, _STANDS_ALONE = range(3)


@dataclass(frozen=True)
class WhitespaceTokens:
    """Dictionary-encoded tokens: ``codes`` into ``vocabulary``, ``lengths[i]`` of them in text ``i``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class AlphanumericTokens:
    """Like ``WhitespaceTokens``, plus each token's start and end code point offsets in its text.

    The vocabulary has one entry for each original capitalisation of a word.
    """

    vocabulary: list[str]
    codes: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def tokenize_whitespace(texts: pa.Array) -> WhitespaceTokens:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = tokens.flatten().dictionary_encode()
    lengths = pc.list_value_length(tokens).fill_null(0).to_numpy().astype(np.int64)
    return WhitespaceTokens(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def tokenize_alphanumeric(texts: pa.Array) -> AlphanumericTokens:
    """Split texts into case-folded tokens of letters, marks and digits in any script."""
    strings = decode_utf8(texts)
    chars = code_points(" ".join(["", *strings, ""]))
    char_classes = _build_char_class_table().take(chars, mode="clip")
    in_token = char_classes != _SEPARATOR
    is_boundary = (char_classes[1:] & char_classes[:-1]) != _JOINS
    starts = np.flatnonzero(is_boundary & in_token[1:])
    ends = np.flatnonzero(is_boundary & in_token[:-1])

    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(4 * (ends - starts))),
        pa.py_buffer(chars[in_token]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    joined = " ".encode("utf-32-le").join(
        encoded.dictionary.to_numpy(zero_copy_only=False)
    )

    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in strings]))
    lengths = np.diff(np.searchsorted(starts, text_starts))
    base_offsets = np.repeat(text_starts[:-1], lengths)
    vocabulary = joined.decode("utf-32-le").casefold().split()
    return AlphanumericTokens(
        vocabulary,
        encoded.indices.to_numpy(),
        lengths,
        starts - base_offsets,
        ends - base_offsets,
    )


def raw_bytes(texts: pa.Array) -> np.ndarray:
    """Return each text as Python bytes."""
    return texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode each text to a Python string, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in raw_bytes(texts)]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def _build_char_class_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(LETTERS_END + 1)))
    char_classes = np.array(
        [_JOINS if name[0] in "LMN" else _SEPARATOR for name in categories], np.uint8
    )
    for first, last in _UNSPACED_SCRIPT_RANGES:
        char_classes[first : last + 1] *= _STANDS_ALONE
    return char_classes
