"""A two-level capture index that looks up a URL among billions with a few range reads.

Index lines use the CDXJ format, `<key> <timestamp> <JSON>`, and are sorted by reversed-host key
and compressed in blocks. A sparse directory stores the first key, last key and location of each
block. A lookup binary-searches the directory, then reads and binary-searches the matching blocks.

The directory is split into pages, one per index file, so no task has to load all of it.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.llm.frames import Batches, map_to_rows
from sparklingo.llm.member_files import MemberFolder
from sparklingo.session import repartition_evenly, task_count

BLOCK_LINES = 3000
# Target lines per sort task. Once `_MAX_TASKS` is reached, partitions grow and sorts spill to disk.
_LINES_PER_TASK = 2_000_000
_MAX_TASKS = 50_000
_FILE_BYTES = 1 << 40
# Directory keys are truncated to this length. A lookup may read an extra block, but never misses one.
_MAX_KEY_CHARS = 200
_PAGE_SCHEMA = pa.schema(
    {
        "first": pa.string(),
        "last": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_ROUTED_RANGE_SCHEMA = pa.schema(
    {"page": pa.int64(), "low": pa.string(), "high": pa.string()}
)
_ENTRY_SCHEMA = pa.schema(
    {"key": pa.string(), "timestamp": pa.string(), "fields": pa.string()}
)


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in `folder`."""

    spark: SparkSession
    folder: str

    def build(self, entries: DataFrame, block_lines: int = BLOCK_LINES) -> None:
        """Index rows of `key`, `timestamp` and JSON `fields`. The first two must not contain spaces."""
        folder = self.folder

        def iter_blocks(batches: Batches) -> Iterator[tuple[tuple[str, str], bytes]]:
            lines = (line for batch in batches for line in batch["line"].to_pylist())
            while block := list(islice(lines, block_lines)):
                key_range = block[0][:_MAX_KEY_CHARS], block[-1][:_MAX_KEY_CHARS]
                yield key_range, "".join(f"{line}\n" for line in block).encode()

        def write_partition(batches: Batches) -> Iterator[tuple]:
            with MemberFolder(folder) as files:
                for written_blocks in files.write(
                    iter_blocks(batches), ".cdx.gz", _FILE_BYTES
                ):
                    directory = [
                        (*key_range, *location)
                        for key_range, location in written_blocks
                    ]
                    page = (directory[0][0], directory[-1][1]), json.dumps(
                        directory
                    ).encode()
                    [[(key_range, location)]] = files.write(
                        [page], ".idx.gz", _FILE_BYTES
                    )
                    yield *key_range, *location

        n_tasks = min(
            max(task_count(self.spark), entries.count() // _LINES_PER_TASK), _MAX_TASKS
        )
        lines = entries.select(
            F.concat_ws(" ", "key", "timestamp", "fields").alias("line")
        )
        sorted_lines = lines.repartitionByRange(n_tasks, "line").sortWithinPartitions(
            "line"
        )
        map_to_rows(sorted_lines, write_partition, _PAGE_SCHEMA).write.parquet(
            f"{folder}/pages"
        )

    def starting_with(self, prefixes: DataFrame) -> DataFrame:
        """Return `key`, `timestamp` and `fields` of the lines that start with each distinct `prefix`.

        Lookups are sorted within each page, so a block is read once however many of them hit it.
        A prefix that matches many lines is distributed across the tasks of all the pages it spans.
        """
        page_rows = self.spark.read.parquet(f"{self.folder}/pages").collect()
        pages = self.spark.sparkContext.broadcast(sorted(map(tuple, page_rows)))
        folder = self.folder

        def route_to_pages(batches: Batches) -> Iterator[tuple]:
            for batch in batches:
                for low in batch["prefix"].to_pylist():
                    high = low[:-1] + chr(ord(low[-1]) + 1)
                    yield from (
                        (page, low, high)
                        for page in _find_overlapping_entries(pages.value, low, high)
                    )

        def scan_ranges(batches: Batches) -> Iterator[list[str]]:
            with MemberFolder(folder) as files:
                read_page = lru_cache(1)(
                    lambda *location: json.loads(files.read(*location))
                )
                read_block = lru_cache(2)(
                    lambda *location: _decode_lines(files.read(*location))
                )
                for batch in batches:
                    for page, low, high in zip(*batch.to_pydict().values()):
                        directory = read_page(*pages.value[page][2:])
                        for block in _find_overlapping_entries(directory, low, high):
                            lines = read_block(*directory[block][2:])
                            matches = lines[
                                bisect_left(lines, low) : bisect_left(lines, high)
                            ]
                            yield from (line.split(" ", 2) for line in matches)

        distinct_prefixes = (
            prefixes.select("prefix").filter(F.length("prefix") > 0).distinct()
        )
        page_ranges = map_to_rows(
            distinct_prefixes, route_to_pages, _ROUTED_RANGE_SCHEMA
        )
        sorted_ranges = repartition_evenly(page_ranges, "page").sortWithinPartitions(
            "page", "low"
        )
        return map_to_rows(sorted_ranges, scan_ranges, _ENTRY_SCHEMA)


def _decode_lines(block: bytes) -> list[str]:
    return block.decode().split("\n")[:-1]


def _find_overlapping_entries(
    directory: Sequence[Sequence], low: str, high: str
) -> range:
    """Return the indices of the directory entries that may contain lines in [`low`, `high`)."""
    start = bisect_left(directory, low[:_MAX_KEY_CHARS], key=itemgetter(1))
    return range(start, bisect_left(directory, high, key=itemgetter(0)))
