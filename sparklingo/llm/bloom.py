"""A log-frequency Bloom filter (Talbot and Osborne, 2007), built with Spark.

A key that occurs c times is inserted once for each level from 1 to 1 + floor(log2 c), and its
count is estimated by probing successive levels until one misses. The level is never
underestimated, and the probability of overestimating it by d decays geometrically in d.

Keys are hash-partitioned into *segments* of bounded size. Each is an independent filter, built by
one task from exact counts and sized for its contents, so the error rate is the same for any corpus.
A key's *address* is its segment ID followed by a 32-bit fingerprint. An entry sets three bits in
each of a few machine words, so one probe tests three bits with a single memory access.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparklingo.llm.frames import Batches, rows_to_batches, map_batches
from sparklingo.llm.words import (
    combine_hashes,
    lengths_to_offsets,
    pack_byte_planes,
    run_start_mask,
    rebatch_by_size,
    unpack,
)
from sparklingo.session import materialize

# Key occurrences per segment. With at most this many distinct keys, 1 in 2,000 has a
# fingerprint collision.
KEYS_PER_SEGMENT = 1 << 21
_COUNTS_SCHEMA = pa.schema(
    {"segment": pa.int64(), "fingerprints": pa.binary(), "counts": pa.binary()}
)
_SEGMENT_SCHEMA = pa.schema(
    {"segment": pa.int64(), "n_bytes": pa.int64(), "bits": pa.binary()}
)


@dataclass(frozen=True)
class FilterLayout:
    """Parameters that map keys to bit positions. Eight bits per entry give 2.5% false positives."""

    n_segments: int
    bits_per_entry: int

    @property
    def n_probes(self) -> int:
        """The number of words per entry that minimizes the false positive rate."""
        return max(1, round(self.bits_per_entry * math.log(2) / 3))

    def addresses(self, keys: np.ndarray) -> np.ndarray:
        """Return the address of each 64-bit hash."""
        return ((keys >> 32) * self.n_segments >> 32) << 32 | keys & 0xFFFFFFFF


@dataclass(frozen=True)
class SegmentRange:
    """Consecutive in-memory segments starting at `first`; `bounds` holds byte offsets into `bits`."""

    layout: FilterLayout
    bits: np.ndarray
    bounds: np.ndarray
    first: int = 0

    def levels(self, addresses: np.ndarray) -> np.ndarray:
        """Return, for each address, the highest level up to which all membership probes succeed."""
        chunks = np.array_split(addresses, 1 + len(addresses) // 32_768)
        return np.concatenate([self._levels(chunk) for chunk in chunks])

    def _levels(self, addresses: np.ndarray) -> np.ndarray:
        segment = (addresses >> 32).view(np.int64) - self.first
        starts = (self.bounds // 8)[segment]
        sizes = (np.diff(self.bounds) // 8)[segment]
        words = self.bits.view(np.uint64)
        levels = np.zeros(len(addresses), np.uint8)
        active = np.flatnonzero(sizes)
        for level in count(1):
            if not len(active):
                return levels
            for probe in range(self.layout.n_probes):
                word_index, mask = _compute_probe_masks(
                    addresses[active], level, probe, sizes[active]
                )
                active = active[
                    np.flatnonzero(words[starts[active] + word_index] & mask == mask)
                ]
            levels[active] = level


@dataclass(frozen=True, eq=False)
class LogFrequencyFilter:
    """A filter stored as a DataFrame with one row per non-empty `segment`."""

    layout: FilterLayout
    table: DataFrame
    n_bytes: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        extract_keys: Callable[[pa.Array], np.ndarray],
        n_keys: int,
        bits_per_entry: int = 8,
        keys_per_segment: int = KEYS_PER_SEGMENT,
    ) -> LogFrequencyFilter:
        """Build a filter from all hashes that `extract_keys` returns for the `text` column.

        `n_keys` is the approximate total number of hashes.
        """
        layout = FilterLayout(1 + n_keys // keys_per_segment, bits_per_entry)

        def count_keys(batches: Batches) -> Batches:
            for batch in rebatch_by_size(batches):
                all_addresses = layout.addresses(extract_keys(batch["text"]))
                addresses, counts = np.unique(all_addresses, return_counts=True)
                rows = (
                    (
                        segment,
                        fingerprints,
                        zlib.compress(pack_byte_planes(counts[segment_slice]), 1),
                    )
                    for segment, fingerprints, segment_slice in split_by_segment(
                        addresses
                    )
                )
                yield from rows_to_batches(rows, _COUNTS_SCHEMA, batch_rows=16)

        def build_segment(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            segment = key[0].as_py()
            fingerprints, counts = _merge_fingerprint_counts(batches)
            bits = _build_segment_bits(
                segment << 32 | fingerprints, quantize_counts(counts), layout
            )
            yield from rows_to_batches([(segment, len(bits), bits)], _SEGMENT_SCHEMA)

        partial_counts = map_batches(
            documents.select("text"), count_keys, _COUNTS_SCHEMA
        )
        segments = partial_counts.groupBy("segment").applyInArrow(
            build_segment, from_arrow_schema(_SEGMENT_SCHEMA)
        )
        table = materialize(segments, "bloom-filter")
        return cls(layout, table, table.agg(F.zeroifnull(F.sum("n_bytes"))).first()[0])

    def load(self) -> SegmentRange:
        """Collect the whole filter to the driver. The caller must ensure `n_bytes` fits in memory."""
        sizes = np.zeros(self.layout.n_segments, np.int64)
        for segment, n_bytes in self.table.select("segment", "n_bytes").collect():
            sizes[segment] = n_bytes
        bits = np.empty(self.n_bytes, np.uint8)
        offsets = lengths_to_offsets(sizes)
        for segment, _, segment_bits in self.table.toLocalIterator():
            bits[offsets[segment] : offsets[segment + 1]] = np.frombuffer(
                segment_bits, np.uint8
            )
        return SegmentRange(self.layout, bits, offsets)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Return the level of each count, which is its bit length."""
    return np.frexp(counts)[1]


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range that each level represents."""
    return np.concatenate([[0], (3 * 2.0 ** np.arange(255) - 1) / 2])[levels]


def split_by_segment(addresses: np.ndarray) -> Iterator[tuple[int, bytes, slice]]:
    """Yield the ID, packed fingerprints and slice of each segment in the sorted `addresses`."""
    boundaries = [
        *np.flatnonzero(run_start_mask(addresses >> 32)).tolist(),
        len(addresses),
    ]
    for start, stop in pairwise(boundaries):
        yield int(addresses[start] >> 32), pack_byte_planes(
            addresses[start:stop]
        ), slice(start, stop)


def _merge_fingerprint_counts(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    """Return a segment's distinct fingerprints and their total counts.

    Counts are pre-aggregated on the map side, so a hot key is shuffled only once per text batch.
    """
    entries = np.concatenate(
        [
            unpack(row["fingerprints"]) << 32 | unpack(zlib.decompress(row["counts"]))
            for batch in batches
            for row in batch.to_pylist()
        ]
    )
    entries.sort()
    run_starts = np.flatnonzero(run_start_mask(entries >> 32))
    return entries[run_starts] >> 32, np.add.reduceat(entries & 0xFFFFFFFF, run_starts)


def _build_segment_bits(
    addresses: np.ndarray, levels: np.ndarray, layout: FilterLayout
) -> bytes:
    words = np.zeros(8 + int(levels.sum()) * layout.bits_per_entry // 64, np.uint64)
    for level in range(1, int(levels.max()) + 1):
        addresses = addresses[levels >= level]
        levels = levels[levels >= level]
        for probe in range(layout.n_probes):
            np.bitwise_or.at(
                words, *_compute_probe_masks(addresses, level, probe, len(words))
            )
    return words.tobytes()


def _compute_probe_masks(
    addresses: np.ndarray, level: int, probe: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of the given probe for each address."""
    hashes = combine_hashes(addresses, level << 8 | probe)
    mask = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
    return (hashes >> 32).view(np.int64) * n_words >> 32, mask
