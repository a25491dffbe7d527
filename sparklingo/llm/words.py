"""Vectorized word tokenization and hashing with flat NumPy arrays, a few megabytes per batch."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sparklingo.llm.frames import WHITE_SPACE, Batches

TEXT_BATCH_BYTES = 4 * 1024 * 1024
# Added to each row's text size so that batches of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 64
# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text i has the `vocabulary` IDs `ids[bounds[i]:bounds[i + 1]]`."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike word IDs, hashes are stable across tasks."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.ids
        ]

    def places(self, starts: np.ndarray) -> np.ndarray:
        """Return each word's index in an array where text i begins at `starts[i]`."""
        return concat_ranges(starts, self.counts)


def rebatch_by_size(batches: Batches, target_bytes: int = TEXT_BATCH_BYTES) -> Batches:
    """Regroup rows into batches of about `target_bytes` of `text`, without splitting any text."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        end_offsets = np.cumsum(sizes + ROW_OVERHEAD_BYTES)
        start = consumed_bytes = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)) + 1,
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def split_words(texts: pa.Array, separators: str = WHITE_SPACE) -> TokenizedTexts:
    """Lowercase ASCII letters and split on the ASCII `separators`. Null texts yield no words."""
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    joined = b" ".join(
        [b"", *binary_texts.to_numpy(zero_copy_only=False), b""]
    ).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = word_boundaries[::2]
    lengths = word_boundaries[1::2] - word_boundaries[::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(joined.translate(None, b" ")),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(
        starts, lengths_to_offsets(pc.binary_length(binary_texts).to_numpy() + 1)
    )
    return TokenizedTexts(words.indices.to_numpy(), bounds, words.dictionary)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise into a hash of the sequence `left` followed by `right`."""
    mixed = left * _GOLDEN + right
    mixed ^= mixed >> 32
    mixed *= _MIXER
    mixed ^= mixed >> 29
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def pack_byte_planes(values: np.ndarray) -> bytes:
    """Pack the low 32 bits of each value into byte planes so that the high bytes compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_byte_planes` into a uint64 array."""
    return (
        np.frombuffer(packed, np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<u4")
        .astype(np.uint64)
    )
