"""Sharding by fixed virtual slots.

A record's slot depends only on the record and never changes. A small, versioned slot map assigns
each slot to a shard. Rebalancing by size or changing the number of shards updates that map, so
only the records in reassigned slots have to move.

Records are processed with DataFrame functions only. The map has one entry per slot, regardless of
corpus size, and is updated on the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklingo.sources.versions import VersionedFolder

N_SLOTS = 4096
MAX_SLOTS = 1 << 20
# A record's size is the byte length of its text plus an 8-byte id.
RECORD_OVERHEAD = 8
# Rebalancing stops once the largest and smallest shards differ by at most this fraction of the mean.
TOLERANCE = 0.01
_UNASSIGNED = -1


class SlotStats(NamedTuple):
    """A table's row count and size in bytes for each slot."""

    counts: list[int]
    sizes: list[int]


@dataclass(frozen=True)
class SlotMap:
    """A mapping from virtual slots to shards.

    Records are hashed by text, so duplicates are co-located. The exception is a hot key, a text
    whose copies alone would overfill a shard: its hash is listed in `scattered`, and its records
    are salted with their id.
    """

    n_shards: int
    shards: tuple[int, ...]
    scattered: tuple[int, ...] = ()

    @classmethod
    def empty(cls, n_slots: int = N_SLOTS) -> SlotMap:
        """Create a map with all slots unassigned. Allow at least 100 slots per future shard."""
        if not 1 <= n_slots <= MAX_SLOTS:
            raise ValueError(f"There can be 1 to {MAX_SLOTS} slots.")
        return cls(0, (_UNASSIGNED,) * n_slots)

    def slot(self) -> Column:
        """Return an expression for a row's virtual slot."""
        text_hash = F.xxhash64("text")
        is_hot_key = F.array_contains(_array_literal(self.scattered), text_hash)
        key = F.when(is_hot_key, F.xxhash64("doc_id", text_hash)).otherwise(text_hash)
        return F.pmod(key, F.lit(len(self.shards))).cast("int")

    def shard(self, slot: Column) -> Column:
        """Look up the shard that a virtual slot is assigned to."""
        return F.get(_array_literal(self.shards), slot).cast("int")

    def rebalanced(
        self, documents: DataFrame, n_shards: int
    ) -> tuple[SlotMap, SlotStats]:
        """Return this map rebalanced for `documents` across `n_shards`, and the new slot stats."""
        if not 1 <= n_shards <= len(self.shards):
            raise ValueError("There must be a shard, and no more shards than slots.")
        slot_map, stats = self, self._tally(documents)
        target_size = sum(stats.sizes) / n_shards
        skewed_slots = [
            slot
            for slot, (n, size) in enumerate(zip(*stats))
            if size > target_size and n > 1
        ]
        if skewed_slots:
            by_text = documents.filter(self.slot().isin(skewed_slots)).groupBy(
                F.xxhash64("text")
            )
            hot_keys = (
                by_text.agg(F.sum(_record_size()).alias("size"))
                .filter(F.col("size") > target_size)
                .collect()
            )
            salted_hashes = {*self.scattered, *(text_hash for text_hash, _ in hot_keys)}
            slot_map = replace(self, scattered=tuple(sorted(salted_hashes)))
            stats = slot_map._tally(documents)
        shards = _rebalance_slots(self.shards, stats.sizes, n_shards)
        return replace(slot_map, n_shards=n_shards, shards=shards), stats

    def assign(self, documents: DataFrame, stats: SlotStats | None = None) -> DataFrame:
        """Add `size`, `virtual_slot`, `shard` and `position`, a 0-based index within the shard.

        Rows in a shard are ordered by slot, then by a hash of id and text. They are numbered per
        slot, so no task sorts a whole shard. A null text counts as zero bytes. Null ids and
        duplicate rows are assigned like any other row, and each gets its own position.
        """
        shard_counts = [0] * self.n_shards
        slot_offsets = []
        for shard, count in zip(self.shards, (stats or self._tally(documents)).counts):
            slot_offsets.append(shard_counts[shard])
            shard_counts[shard] += count
        slot = F.col("virtual_slot")
        slot_window = Window.partitionBy(slot).orderBy(
            F.xxhash64("doc_id", "text"), "doc_id"
        )
        return documents.withColumns(
            {"size": _record_size(), "virtual_slot": self.slot()}
        ).withColumns(
            {
                "shard": self.shard(slot),
                "position": F.get(_array_literal(slot_offsets), slot)
                + F.row_number().over(slot_window)
                - 1,
            }
        )

    def moved_slots(self, previous: SlotMap) -> list[int]:
        """Return the slots whose shard assignment differs from `previous`."""
        return [
            slot
            for slot, shard in enumerate(self.shards)
            if shard != previous.shards[slot]
        ]

    def _tally(self, documents: DataFrame) -> SlotStats:
        counts = [0] * len(self.shards)
        sizes = [0] * len(self.shards)
        totals = documents.groupBy(self.slot()).agg(F.count("*"), F.sum(_record_size()))
        for slot, count, size in totals.collect():
            counts[slot], sizes[slot] = count, size
        return SlotStats(counts, sizes)


class SlotMapStore:
    """Stores every version of a slot map in a folder. Versions are committed atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)

    def load(self, number: int | None = None) -> SlotMap | None:
        """Load version `number` (1-based), or by default the latest version if one exists."""
        version = (
            self._versions.latest()
            if number is None
            else self._versions.version(number)
        )
        if version is None:
            return None
        shards = tuple(
            shard for _, shard in sorted(self._versions.read(version).collect())
        )
        return SlotMap(
            version.notes["n_shards"], shards, tuple(version.notes["scattered"])
        )

    def save(self, slot_map: SlotMap) -> int:
        """Store a map as a table of `virtual_slot` and `shard`, and return its version number."""
        slots = self._spark.range(len(slot_map.shards), numPartitions=1).toDF(
            "virtual_slot"
        )
        entries = slots.withColumn(
            "shard", slot_map.shard(F.col("virtual_slot").cast("int"))
        )
        metadata = {"n_shards": slot_map.n_shards, "scattered": slot_map.scattered}
        return self._versions.commit(entries, notes=metadata).number


def shard_documents(
    documents: DataFrame, n_shards: int, map_folder: str, n_slots: int = N_SLOTS
) -> DataFrame:
    """Rebalance the latest slot map in `map_folder` and apply it with `SlotMap.assign`.

    If no map exists, one is created with `n_slots` slots. A new or changed map is saved as the
    next version. Empty input produces an empty result.
    """
    store = SlotMapStore(documents.sparkSession, map_folder)
    current_map = store.load() or SlotMap.empty(n_slots)
    slot_map, stats = current_map.rebalanced(documents, n_shards)
    if slot_map != current_map:
        store.save(slot_map)
    return slot_map.assign(documents, stats)


def _rebalance_slots(
    assignments: Sequence[int], sizes: Sequence[int], n_shards: int
) -> tuple[int, ...]:
    """Put unassigned slots on the least-loaded shard, largest first, then rebalance greedily."""
    shard_slots: list[set[int]] = [set() for _ in range(n_shards)]
    unassigned = []
    for slot, shard in enumerate(assignments):
        (shard_slots[shard].add if 0 <= shard < n_shards else unassigned.append)(slot)
    loads = [sum(sizes[slot] for slot in slots) for slots in shard_slots]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(unassigned, key=lambda slot: -sizes[slot]):
        # Assign empty slots round-robin so that future records are evenly distributed too.
        shard = load_heap[0][1] if sizes[slot] else slot % n_shards
        shard_slots[shard].add(slot)
        loads[shard] += sizes[slot]
        if sizes[slot]:
            heapq.heapreplace(load_heap, (loads[shard], shard))

    while move := _find_best_move(shard_slots, loads, sizes):
        slot, source, target = move
        shard_slots[source].remove(slot)
        shard_slots[target].add(slot)
        loads[source] -= sizes[slot]
        loads[target] += sizes[slot]
    slot_to_shard = {
        slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
    }
    return tuple(slot_to_shard[slot] for slot in range(len(assignments)))


def _find_best_move(
    shard_slots: Sequence[set[int]], loads: Sequence[int], sizes: Sequence[int]
) -> tuple[int, int, int] | None:
    """Find the best slot to move to the smallest shard, from the largest with a movable slot."""
    target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
    for source in reversed(sources):
        gap = loads[source] - loads[target]
        if gap * len(loads) <= TOLERANCE * sum(loads):
            break
        if candidates := sorted(
            slot for slot in shard_slots[source] if 0 < sizes[slot] < gap
        ):
            return (
                min(candidates, key=lambda slot: abs(2 * sizes[slot] - gap)),
                source,
                target,
            )
    return None


def _record_size() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("long") + RECORD_OVERHEAD


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from one JSON string, which avoids a JVM call per value."""
    return F.from_json(F.lit(str(list(values))), "array<long>")
