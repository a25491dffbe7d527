"""Row-level text similarity: n-gram overlap and edit distance.

Both texts are in the same row, so they are compared without a shuffle. Exploding them into n-grams
would shuffle about a dozen rows per character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sparklingo.session import prepare_workers

# Start of a contiguous range of about a million code points with no surrogates or byte order mark.
_FIRST_CODE_POINT = 0x10000


def ngram_matches(left: Column, right: Column, max_order: int) -> Column:
    """Return an array of clipped n-gram match counts for n from 1 to `max_order`.

    Each shared n-gram contributes the minimum of its two counts. The inputs are either two strings,
    compared by code point, or two word arrays. Null is treated as empty.
    """
    prepare_workers(SparkSession.active())

    @F.arrow_udf("array<long>")
    def count_matches(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        matches = _count_clipped_matches(
            *_encode_symbols(pa.concat_arrays([lefts, rights])), max_order
        )
        offsets = np.arange(len(lefts) + 1, dtype=np.int32) * max_order
        return pa.ListArray.from_arrays(offsets, matches.ravel())

    return count_matches(left, right)


def edit_distance(left: Column, right: Column) -> Column:
    """Compute the word-level Levenshtein distance between two word array columns.

    Each word is encoded as one character, based on its first position in `right`, so that Spark's
    built-in `levenshtein` can be used.
    """

    def encode_words(words: Column) -> Column:
        def to_code_point(word: Column) -> Column:
            position = F.zeroifnull(F.array_position(right, word))
            return F.lpad(F.hex(position + _FIRST_CODE_POINT), 8, "0")

        return F.decode(
            F.unhex(F.concat_ws("", F.transform(words, to_code_point))), "UTF-32"
        )

    return F.levenshtein(encode_words(left), encode_words(right)).cast("long")


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode all texts as one flat integer array and return it with the length of each text."""
    if pa.types.is_nested(texts.type):
        symbols = texts.flatten().dictionary_encode().indices.to_numpy()
        return symbols, texts.value_lengths().fill_null(0).to_numpy()
    texts = texts.fill_null("")
    symbols = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<i4")
    return symbols, pc.utf8_length(texts).to_numpy()


def _count_clipped_matches(
    symbols: np.ndarray, lengths: np.ndarray, max_order: int
) -> np.ndarray:
    """Count clipped matches per pair and order, pairing text i with text i + len(lengths) / 2."""
    n_pairs = len(lengths) // 2
    vocab_size = int(symbols.max(initial=0)) + 1
    text_ids = np.repeat(np.arange(len(lengths)), lengths)
    text_ends = np.cumsum(lengths)[text_ids]
    is_left = text_ids < n_pairs
    # An n-gram is keyed by the ID of its (n - 1)-gram prefix and its last symbol. The 0-gram ID is
    # the pair index, so n-grams from different pairs never collide.
    starts = np.arange(len(symbols))
    ngrams = text_ids % max(n_pairs, 1)
    pair_ids = np.arange(n_pairs)
    matches = np.zeros((n_pairs, max_order), np.int64)
    for order in range(max_order):
        keys, ngrams = np.unique(
            ngrams * vocab_size + symbols[starts + order], return_inverse=True
        )
        pair_ids = pair_ids[keys // vocab_size]
        left_counts = np.bincount(ngrams[is_left[starts]], minlength=len(keys))
        clipped = np.minimum(
            left_counts, np.bincount(ngrams, minlength=len(keys)) - left_counts
        )
        matches[:, order] = np.bincount(pair_ids, clipped, minlength=n_pairs)
        can_extend = (clipped[ngrams] > 0) & (starts + order + 1 < text_ends[starts])
        starts = starts[can_extend]
        ngrams = ngrams[can_extend]
    return matches
