"""Word shingle sets, sorted in a corpus-wide order that puts frequent shingles last."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from sparklingo.llm.frames import Batches, map_batches
from sparklingo.llm.words import (
    combine_hashes,
    lengths_to_offsets,
    pack_byte_planes,
    concat_ranges,
    run_start_mask,
    rebatch_by_size,
    split_words,
    unpack,
)

# Size of the frequency sketch. One byte per counter is broadcast, regardless of corpus size.
N_SKETCH_COUNTERS = 1 << 22
_N_STRIPES = 32
_STRIPE_SCHEMA = pa.schema({"stripe": pa.int32(), "counts": pa.binary()})


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sorted sets of 64-bit keys: a frequency byte followed by the shingle hash.

    Prefix filtering is exact under any fixed order. Frequency order only keeps boilerplate out of
    prefixes, so collisions in the sketch do not affect correctness.
    """

    n_words: int
    commonness: Broadcast

    @classmethod
    def fit(cls, documents: DataFrame, n_words: int) -> Shingler:
        """Estimate shingle frequencies over the `text` column and broadcast them."""

        def count_shingles(batches: Batches) -> Batches:
            sketch = np.zeros(N_SKETCH_COUNTERS, np.uint32)
            for batch in rebatch_by_size(batches):
                np.add.at(
                    sketch,
                    _cells(_hash_shingles(batch["text"], n_words)[0]),
                    np.uint32(1),
                )
            for stripe, counts in enumerate(sketch.reshape(_N_STRIPES, -1)):
                if counts.any():
                    yield _build_stripe_batch(stripe, counts)

        partial_counts = map_batches(
            documents.select("text"), count_shingles, _STRIPE_SCHEMA
        )
        stripes = partial_counts.groupBy("stripe").applyInArrow(
            _merge_stripe_counts, from_arrow_schema(_STRIPE_SCHEMA)
        )
        sketch = np.zeros((_N_STRIPES, N_SKETCH_COUNTERS // _N_STRIPES), np.float32)
        for stripe, counts in stripes.collect():
            sketch[stripe] = unpack(zlib.decompress(counts))
        denoised_counts = np.maximum(sketch.ravel() - np.median(sketch), 0)
        log_frequency = np.minimum(8 * np.log2(1 + denoised_counts), 255).astype(
            np.uint8
        )
        return cls(
            n_words, documents.sparkSession.sparkContext.broadcast(log_frequency)
        )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingle keys of each text, rarest first."""
        hashes, offsets = _hash_shingles(texts, self.n_words)
        keys = (
            self.commonness.value[_cells(hashes)].astype(np.uint64) << 56 | hashes >> 8
        )
        for start, stop in pairwise(offsets.tolist()):
            sorted_keys = np.sort(keys[start:stop])
            yield sorted_keys[run_start_mask(sorted_keys)]


def _hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and per-text offsets. Short texts are padded to one shingle."""
    words = split_words(texts)
    starts = lengths_to_offsets(np.maximum(words.counts, n_words))
    padded = np.zeros(starts[-1], np.uint64)
    padded[words.places(starts[:-1])] = words.hashes()
    hashes = padded
    for step in range(1, n_words):
        hashes = combine_hashes(hashes[:-1], padded[step:])
    counts = np.where(words.counts > 0, np.diff(starts) - n_words + 1, 0)
    return hashes[concat_ranges(starts[:-1], counts)], lengths_to_offsets(counts)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (N_SKETCH_COUNTERS - 1)).view(np.int64)


def _merge_stripe_counts(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(N_SKETCH_COUNTERS // _N_STRIPES, np.uint64)
    for batch in batches:
        for counts in batch["counts"].to_pylist():
            total += unpack(zlib.decompress(counts))
    yield _build_stripe_batch(key[0].as_py(), np.minimum(total, 2**32 - 1))


def _build_stripe_batch(stripe: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [[stripe], [zlib.compress(pack_byte_planes(counts), 1)]], schema=_STRIPE_SCHEMA
    )
