"""Atomic writes: each write goes to its own directory and is visible once it has a commit marker.

Nothing is overwritten. An interrupted write leaves a directory without a marker, which readers
ignore.

    <root>/v000001-3fa9c1d2/part-...
    <root>/_committed/000001.json
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparklingo.session import ARROW_BATCH_CONF, default_settings
from sparklingo.sources import filesystem, formats

FOLD_AFTER = 16
_TARGET_FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Version:
    """A committed write, with the writer's metadata in `notes`."""

    number: int
    path: str
    file_format: str
    schema: StructType
    notes: Mapping[str, Any]


class VersionedFolder:
    """A directory of numbered versions that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._last_seen = 0

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there are no commits."""
        number = self._last_number()
        return self.version(number) if number else None

    def version(self, number: int) -> Version:
        """Return the committed version with the given 1-based number."""
        marker = json.loads(filesystem.read_file(self.spark, self._marker_path(number)))
        path = f"{self.root}/{marker['folder']}"
        schema = StructType.fromJson(marker["schema"])
        return Version(number, path, marker["format"], schema, marker["notes"])

    def commit(
        self,
        df: DataFrame,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Write `df` as the next version. A `rows_per_file` of 0 means no limit."""
        number = self._last_number() + 1
        dir_name = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
        version = Version(
            number, f"{self.root}/{dir_name}", file_format, df.schema, notes or {}
        )
        writer = formats.make_writer(df, file_format).option(
            "maxRecordsPerFile", rows_per_file
        )
        with default_settings(df.sparkSession, ARROW_BATCH_CONF):
            writer.partitionBy(*partition_by).save(version.path)
        marker = {
            "folder": dir_name,
            "format": file_format,
            "schema": version.schema.jsonValue(),
            "notes": version.notes,
        }
        filesystem.write_file(
            self.spark, self._marker_path(number), json.dumps(marker).encode()
        )
        return version

    def read(self, *versions: Version, skip_corrupt: bool = False) -> DataFrame:
        """Read any number of versions with the same schema in a single scan."""
        reader = formats.make_reader(self.spark, versions[0].file_format).schema(
            versions[0].schema
        )
        reader = reader.option("ignoreCorruptFiles", skip_corrupt)
        return reader.load([version.path for version in versions])

    def _last_number(self) -> int:
        """Find the latest version by exponential search, as listing cost grows with each commit."""
        step, doubling = 1, True
        while step:
            if filesystem.exists(self.spark, self._marker_path(self._last_seen + step)):
                self._last_seen += step
            else:
                doubling = False
            step = step * 2 if doubling else step // 2
        return self._last_seen

    def _marker_path(self, number: int) -> str:
        return f"{self.root}/_committed/{number:06d}.json"


class CompactingLog:
    """An append-only log that compacts many small writes into a few large files.

    Compaction is tiered: every `FOLD_AFTER` parts at one level are merged into one part at the
    next. The latest commit marker lists all active `parts`, so opening the log reads a single
    marker, and the number of parts after n writes is O(log n).
    """

    def __init__(self, spark: SparkSession, root: str, *, skip_corrupt: bool = False):
        self._folder = VersionedFolder(spark, root)
        self._skip_corrupt = skip_corrupt
        self._made_here: set[str] = set()
        self.parts: list[Version] = []
        if latest := self._folder.latest():
            for dir_name, notes in latest.notes["earlier"]:
                self.parts.append(
                    replace(latest, path=f"{root}/{dir_name}", notes=notes)
                )
            self.parts.append(replace(latest, notes=latest.notes["own"]))

    def append(self, rows: DataFrame, **notes: Any) -> Version:
        """Append rows atomically."""
        return self._commit(rows, self.parts, {**notes, "level": 0})

    def fold(self) -> None:
        """Compact full levels. Replaced parts are deleted only if this instance wrote them."""
        spark = self._folder.spark
        while len(tail := self.parts[-FOLD_AFTER:]) == FOLD_AFTER:
            notes = tail[-1].notes
            if tail[0].notes["level"] > notes["level"]:
                return
            n_bytes = sum(
                filesystem.get_disk_usage(spark, part.path).n_bytes for part in tail
            )
            merged = self.read(*tail).coalesce(1 + n_bytes // _TARGET_FILE_BYTES)
            self._commit(
                merged, self.parts[:-FOLD_AFTER], {**notes, "level": notes["level"] + 1}
            )
            for path in self._made_here & {part.path for part in tail}:
                filesystem.remove_temp_dir(spark, path)

    def read(self, *parts: Version) -> DataFrame:
        """Read the given parts, or all active parts by default."""
        return self._folder.read(
            *(parts or self.parts), skip_corrupt=self._skip_corrupt
        )

    def _commit(
        self, rows: DataFrame, earlier: list[Version], notes: dict[str, Any]
    ) -> Version:
        manifest = [(part.path.rpartition("/")[2], part.notes) for part in earlier]
        version = self._folder.commit(rows, notes={"own": notes, "earlier": manifest})
        self.parts = [*earlier, replace(version, notes=notes)]
        self._made_here.add(version.path)
        return self.parts[-1]
