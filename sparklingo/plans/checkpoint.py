"""Checkpoint storage for a job's translated chunks.

One directory per chunk would mean fifty million directories for a billion rows. Instead, each
write saves a whole wave (a batch of chunks), and every row records its chunk, run, errors and a
digest of its source row. Progress is derived from these metadata columns rather than from a log,
so a missing chunk can never be reported as saved. Waves are compacted as they accumulate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.errors import BACKEND_ERROR
from sparklingo.functions.names import column
from sparklingo.sources.formats import TIMESTAMP_OPTIONS
from sparklingo.sources.versions import CompactingLog, Version, VersionedFolder

POSITION_COL = "_position"
CHUNK_NO_COL = "_chunk_no"
DIGEST_COL = "_digest"
ERRORS_COL = "_errors"
RUN_COL = "_run"
# Number of the row's cells sent to the model by the run that saved it.
SENT_COUNT_COL = "_n_sent"
# Row offset of the chunk within the whole source, at the time the rows were numbered.
CHUNK_START_COL = "_chunk_start"
# Hashes of the row's cell texts, used as cache keys when the same text appears again.
CELL_KEYS_COL = "_cell_keys"
INTERNAL_COLUMNS = (DIGEST_COL, CHUNK_START_COL, CELL_KEYS_COL)
METADATA_COLUMNS = (
    POSITION_COL,
    CHUNK_NO_COL,
    ERRORS_COL,
    RUN_COL,
    SENT_COUNT_COL,
    *INTERNAL_COLUMNS,
)
ERRORS_TYPE = "map<string,struct<error:string,detail:string>>"


class Checkpoint:
    """The waves and logs saved by all runs of one job.

    By default, an unreadable file fails the job. With `on_corrupt="skip"`, its rows are treated as
    unsaved instead, and the next run translates their chunks again.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        within: Sequence[str] = (),
        on_corrupt: str = "fail",
    ):
        if on_corrupt not in ("fail", "skip"):
            raise ValueError('on_corrupt is "fail" or "skip".')
        self.spark, self.root = spark, root
        self.chunk_key = [*within, CHUNK_NO_COL]
        self._skip_corrupt = on_corrupt == "skip"
        self._waves = CompactingLog(
            spark, f"{root}/chunks", skip_corrupt=self._skip_corrupt
        )
        self._logs = VersionedFolder(spark, f"{root}/logs")

    def waves(self) -> list[Version]:
        """Return the committed versions that hold all saved rows, excluding partial writes."""
        return self._waves.parts

    def next_run(self) -> int:
        """Return the next run number, starting at 1."""
        latest_versions = (*self.waves()[-1:], self._logs.latest())
        return 1 + max(
            (version.notes["run"] for version in latest_versions if version), default=0
        )

    def write_chunks(self, df: DataFrame, run: int) -> Version:
        """Append complete chunks, with all their columns, as one wave."""
        return self._waves.append(df.withColumn(RUN_COL, F.lit(run)), run=run)

    def compact(self) -> None:
        """Compact waves into fewer files once enough have accumulated."""
        self._waves.fold()

    def read_chunks(self, *waves: Version) -> DataFrame:
        """Read the given waves (all by default) in a single scan."""
        return self._waves.read(*waves)

    def attempts(self, *waves: Version) -> DataFrame:
        """Return one row per chunk and run, with its fingerprint, error counts and first error.

        `n_faults` counts backend errors, caused by the model or its host rather than by the cell.
        """
        backend_errors = F.filter(
            F.map_values(ERRORS_COL), lambda info: info["error"] == BACKEND_ERROR
        )
        entry = F.get(F.map_entries(ERRORS_COL), 0)
        message = F.concat_ws(
            ": ", entry["key"], entry["value"]["error"], entry["value"]["detail"]
        )
        df = self.read_chunks(*waves)
        if self._skip_corrupt:
            # Force a read of every column: corruption in any of them would otherwise go undetected
            # here and drop these rows from the later merge.
            df = df.filter(row_digest(df) != 0)
        return df.groupBy(*map(column, self.chunk_key), RUN_COL).agg(
            *chunk_fingerprint_aggs(),
            F.max(CHUNK_START_COL).alias(CHUNK_START_COL),
            F.sum(F.size(ERRORS_COL)).alias("n_errors"),
            F.sum(F.size(backend_errors)).alias("n_faults"),
            F.min_by(
                message, F.when(F.size(ERRORS_COL) > 0, F.col(POSITION_COL))
            ).alias("error"),
        )

    def write_log(self, log_df: DataFrame, run: int, source_version: str) -> None:
        """Persist the state of each chunk at the start of a run."""
        self._logs.commit(log_df, notes={"run": run, "source": source_version})

    def last_log(self, source_version: str) -> DataFrame | None:
        """Return the latest chunk state log if it matches `source_version`, otherwise None."""
        log = self._logs.latest()
        return (
            self._logs.read(log)
            if log and log.notes["source"] == source_version
            else None
        )


def chunk_fingerprint_aggs() -> list[Column]:
    """Return row count and digest aggregates that detect changes to a chunk's source rows."""
    return [
        F.count("*").alias("n_rows"),
        F.bit_xor(F.xxhash64(POSITION_COL, DIGEST_COL)).alias(DIGEST_COL),
    ]


def row_digest(df: DataFrame) -> Column:
    """Hash all columns of `df` for row-level change detection."""

    def to_hashable(name: str, dtype: str) -> Column:
        is_nested = "<" in dtype or dtype == "variant"
        return F.to_json(column(name), TIMESTAMP_OPTIONS) if is_nested else column(name)

    values = [to_hashable(name, dtype) for name, dtype in df.dtypes]
    # xxhash64 skips nulls, so add null flags to detect a value moving to an adjacent column.
    return F.xxhash64(*values, *(F.isnull(column(name)) for name in df.columns))
