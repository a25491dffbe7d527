"""Merge-on-read upserts on plain Parquet, with cost driven by batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.operators.reshape import get_latest_rows
from sparklingo.sources.versions import FOLD_AFTER, Version, VersionedFolder

BATCH_COL = "_batch"


class KeyedTable:
    """A table with one row per key, updated by upserting numbered batches.

    Each batch writes only its own rows. Reads deduplicate by key, keeping the row with the highest
    `precedence` and breaking ties by latest batch. Compaction is tiered: every `fold_after`
    versions in one tier are merged into one version in the next. After n batches, both the number
    of directories per read and the number of rewrites per row are O(log n).

    Data is partitioned by the `folder_by` columns, which must be part of the key, so filters on
    them benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        precedence: Sequence[str | Column] = (),
        fold_after: int = FOLD_AFTER,
        folder_by: Sequence[str] = (),
    ):
        if fold_after < 2:
            raise ValueError("It takes at least two writes to fold.")
        self._folder = VersionedFolder(spark, root)
        self._key = key
        self._precedence = [*precedence, BATCH_COL]
        self._fold_after = fold_after
        self._folder_by = folder_by

    def last_batch(self) -> int | None:
        """Return the last applied batch number, or None if the table does not exist yet."""
        latest = self._folder.latest()
        return None if latest is None else latest.notes["batch"]

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert `df`, which must have at most one row per key. Replayed batches are ignored."""
        live_versions = self._live_versions()
        if live_versions and batch <= live_versions[0].notes["batch"]:
            return
        df = df.withColumn(BATCH_COL, F.lit(batch).cast("long"))
        next_version, span = live_versions[0].number + 1 if live_versions else 1, 1
        while next_version % (span * self._fold_after) == 0:
            span *= self._fold_after
        to_compact = [
            version for version in live_versions if version.number > next_version - span
        ]
        if to_compact:
            df = self._winners(self._read(to_compact).unionByName(df))
        if self._folder_by:
            df = df.hint("rebalance", *self._folder_by)
        metadata = {"batch": batch, "follows": next_version - span}
        self._folder.commit(df, partition_by=self._folder_by, notes=metadata)

    def read(self, *, with_batch: bool = False) -> DataFrame:
        """Return the current rows, optionally including the `_batch` that wrote each one."""
        live_versions = self._live_versions()
        if not live_versions:
            raise FileNotFoundError(f"No table at {self._folder.root}.")
        df = self._read(live_versions)
        if len(live_versions) > 1:
            df = self._winners(df)
        return df if with_batch else df.drop(BATCH_COL)

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        """Read versions, one at a time if partitioned, as partition discovery needs one root."""
        if self._folder_by:
            return reduce(DataFrame.unionByName, map(self._folder.read, versions))
        return self._folder.read(*versions)

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self._key, self._precedence)

    def _live_versions(self) -> list[Version]:
        """Return the versions that have not been compacted into a later one, newest first."""
        latest = self._folder.latest()
        versions = [latest] if latest else []
        while versions and versions[-1].notes["follows"]:
            versions.append(self._folder.version(versions[-1].notes["follows"]))
        return versions
