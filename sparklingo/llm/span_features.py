"""Tokenization of raw text and feature extraction for candidate spans.

A token is a run of letters and digits, a line break, or any other single visible character.
All data is stored in flat arrays, so operations are vectorized across many texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pandas as pd

from sparklingo.llm.words import combine_hashes, lengths_to_offsets

MAX_SPAN_TOKENS = 12
# Number of left-context tokens used in a span's features.
CONTEXT = 3
_BMP_SIZE = 1 << 16
_SPACE, _MARK, _SMALL, _CAPITAL, _DIGIT = range(5)
# Inclusive lower bounds of the token and span length buckets, in characters.
_SIZE_BUCKET_BOUNDS = np.array([2, 3, 4, 5, 6, 8, 10, 13, 16, 20, 28, 48, 96])


@dataclass(frozen=True)
class Tokens:
    """Per-token arrays of code point offsets, lowercase `word` hashes and `shape` codes."""

    starts: np.ndarray
    ends: np.ndarray
    word: np.ndarray
    shape: np.ndarray
    digits_before: np.ndarray
    breaks_before: np.ndarray

    @classmethod
    def of(cls, text: str) -> Tokens:
        """Tokenize `text`, which must begin and end with a line break."""
        code_points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        code_points = np.minimum(code_points, _BMP_SIZE - 1).astype(np.intp)
        class_table, hash_table = _build_character_tables()
        classes = class_table[code_points]
        is_alnum = classes >= _SMALL
        continues_token = is_alnum[1:] & is_alnum[:-1]
        starts = np.flatnonzero((classes > _SPACE) & ~np.append(False, continues_token))
        ends = (
            np.flatnonzero((classes > _SPACE) & ~np.append(continues_token, False)) + 1
        )

        def sum_per_token(values: np.ndarray, dtype: type) -> np.ndarray:
            return np.diff(np.cumsum(values, dtype=dtype)[ends - 1], prepend=dtype(0))

        hashes = hash_table[code_points]
        first_class = classes[starts]
        length = ends - starts
        word = combine_hashes(
            combine_hashes(hashes[starts], hashes[ends - 1]),
            sum_per_token(hashes, np.uint64),
        )
        digits = sum_per_token(classes == _DIGIT, np.int32)
        capitals = sum_per_token(classes == _CAPITAL, np.int32)
        # Tokens with digits are bucketed by length; other tokens are only flagged if very long.
        size = np.where(digits > 0, bucketize_length(length), length >= 28)
        shape = first_class + 5 * (
            _coverage_level(digits, length)
            + 3 * _coverage_level(capitals, length)
            + 9 * size
        )
        shape = np.where(first_class == _MARK, word, shape.astype(np.uint64))
        return cls(
            starts,
            ends,
            word,
            shape,
            lengths_to_offsets(digits),
            lengths_to_offsets(code_points[starts] == 10),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def allows(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Check whether the `length` tokens starting at each `first` contain no line break."""
        stop = np.minimum(first + length, len(self))
        return self.breaks_before[stop] == self.breaks_before[first]

    def digits(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Count the digits in the `length` tokens starting at each `first`."""
        return (
            self.digits_before.take(first + length, mode="clip")
            - self.digits_before[first]
        )

    def whole_span_features(self, first: np.ndarray) -> list[np.ndarray]:
        """Compute span-level features for each `first` token and each span length.

        The features are the token count, the hash of the shape sequence, the digit count, a
        feature cross of the digit and token counts, and the bucketed length in characters.
        """
        lengths = np.arange(1, MAX_SPAN_TOKENS + 1)
        last = np.minimum(first[:, None] + lengths - 1, len(self) - 1)
        shapes = self.shape[last]
        for step in range(1, MAX_SPAN_TOKENS):
            shapes[:, step] = combine_hashes(shapes[:, step - 1], shapes[:, step])
        digits = np.minimum(self.digits(first[:, None], lengths), 24)
        size = bucketize_length(self.ends[last] - self.starts[first, None])
        n_tokens = np.broadcast_to(lengths, last.shape)
        features = n_tokens, shapes, digits, digits * MAX_SPAN_TOKENS + n_tokens, size
        return [feature.astype(np.uint64) for feature in features]


@dataclass(frozen=True)
class Lexicon:
    """A gazetteer of word classes, such as titles. Each class gets distinct shape codes."""

    words: pd.Index
    classes: np.ndarray

    @classmethod
    def of(cls, word_classes: Sequence[Sequence[str]]) -> Lexicon:
        """Build a case-insensitive lexicon from one list of single words per class."""
        word_to_class = {
            Tokens.of(f"\n{word}\n").word[1]: class_id
            for class_id, words in enumerate(word_classes, start=1)
            for word in words
        }
        classes = np.array([*word_to_class.values(), 0], np.uint64)
        return cls(pd.Index(list(word_to_class), np.uint64), classes)

    def mark(self, tokens: Tokens) -> Tokens:
        """Return the tokens with each word's class encoded in its shape."""
        classes = self.classes[self.words.get_indexer(tokens.word)]
        return replace(tokens, shape=tokens.shape + (classes << 16))


def features_without_digits() -> list[np.ndarray | None]:
    """Return each span-level feature of a span without digits, by length; None if it can vary."""
    lengths = np.arange(1, MAX_SPAN_TOKENS + 1, dtype=np.uint64)
    return [lengths, None, np.zeros_like(lengths), lengths, None]


def bucketize_length(length: np.ndarray) -> np.ndarray:
    """Map each length in characters to its bucket index."""
    return np.searchsorted(
        _SIZE_BUCKET_BOUNDS, np.arange(_SIZE_BUCKET_BOUNDS[-1] + 1), "right"
    ).take(length, mode="clip")


def _coverage_level(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Return 0 if `count` covers none of the characters, 1 if some and 2 if all."""
    return (count > 0).astype(np.int8) + (count == length)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and case-insensitive hash tables. Non-BMP characters share one entry."""

    def classify_character(character: str) -> int:
        if character.isdigit():
            return _DIGIT
        if character.isalpha():
            return _CAPITAL if character.isupper() else _SMALL
        return _SPACE if character.isspace() and character != "\n" else _MARK

    characters = [chr(code_point) for code_point in range(_BMP_SIZE)]
    classes = np.array(
        [classify_character(character) for character in characters], np.uint8
    )
    lowercase = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint64
    )
    return classes, combine_hashes(lowercase, 1) * (classes != _SPACE)
