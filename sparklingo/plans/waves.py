"""Split a job's source into numbered chunks and batch the pending chunks into waves.

Each wave is checkpointed in a single write, which bounds the inference time lost to a crash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.functions.names import div
from sparklingo.models import Model
from sparklingo.operators.chunks import slice_rows
from sparklingo.operators.joins import broadcast_if_small, skew_join
from sparklingo.operators.numbering import Numbering, add_row_numbers
from sparklingo.plans.checkpoint import (
    CHUNK_NO_COL,
    CHUNK_START_COL,
    DIGEST_COL,
    POSITION_COL,
    row_digest,
)
from sparklingo.plans.ledger import Ledger
from sparklingo.session import ARROW_BATCH_CONF, default_settings, task_count
from sparklingo.sources import filesystem
from sparklingo.sources.formats import FILE_ORDER_COLUMNS
from sparklingo.sources.versions import Version, VersionedFolder

# Target duration of a wave when no explicit wave size is given.
WAVE_SECONDS = 20 * 60
STAGING_PARTITION_COL = "_stretch"

# Returns the source rows between two chunk start offsets.
RowRangeReader = Callable[[int, int], DataFrame]


def cells_per_wave(spark: SparkSession, model: Model) -> int:
    """Estimate how many cells can be translated across all tasks in `WAVE_SECONDS`."""
    return math.ceil(model.cells_per_second * WAVE_SECONDS * task_count(spark))


class ChunkedSource:
    """Source rows with `_digest`, `_position`, `_chunk_no` and `_chunk_start` columns.

    Evaluation is lazy, and results are cached so that no pass over the source is repeated.
    """

    def __init__(
        self,
        source: DataFrame,
        within: Sequence[str],
        order_by: Sequence[str],
        tie_break: Sequence[str],
        chunk_size: int,
    ):
        self._order = (order_by, within, POSITION_COL)
        self._ties = [*tie_break, DIGEST_COL]
        self._chunk_size = chunk_size
        # Exclude file location columns from the digest, since files may be moved between runs.
        self._helpers = [name for name in FILE_ORDER_COLUMNS if name in source.columns]
        self._digested = source.withColumn(
            DIGEST_COL, row_digest(source.drop(*self._helpers))
        )

    @cached_property
    def n_rows(self) -> int:
        """The number of source rows."""
        with default_settings(self._digested.sparkSession, ARROW_BATCH_CONF):
            return self._digested.count()

    @cached_property
    def version(self) -> str:
        """A fingerprint of the rows' content and order. Requires a scan but no sort."""
        row_hash = F.xxhash64(DIGEST_COL, *self._helpers).cast("decimal(38,0)")
        with default_settings(self._digested.sparkSession, ARROW_BATCH_CONF):
            self.n_rows, checksum = self._digested.agg(
                F.count("*"), F.sum(row_hash)
            ).first()
        return f"{self.n_rows}:{checksum}"

    def rows(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Return the rows between two chunk start offsets, or all rows by default."""
        rows = self._numbering.span(
            CHUNK_START_COL, start, self.n_rows if stop is None else stop
        )
        position = F.col(POSITION_COL)
        size = self._chunk_size
        chunk_columns = {
            CHUNK_NO_COL: div(position, size),
            CHUNK_START_COL: F.col(CHUNK_START_COL) - position % size,
        }
        return rows.withColumns(chunk_columns).drop(*self._helpers)

    @cached_property
    def _numbering(self) -> Numbering:
        with default_settings(self._digested.sparkSession, ARROW_BATCH_CONF):
            return Numbering(
                self._digested, *self._order, tie_break=self._ties, n_rows=self.n_rows
            )


@dataclass(frozen=True)
class StagedSource:
    """A staged copy of the numbered rows, partitioned by row range to limit what each wave scans.

    The copy stays in the checkpoint until the job completes. A restart on an unchanged source
    reuses it instead of numbering and staging the rows again.
    """

    spark: SparkSession
    copy: Version

    @classmethod
    def write(
        cls, root: str, rows: DataFrame, source: ChunkedSource, width: int
    ) -> StagedSource:
        """Stage `rows`, the full contents of `source`, partitioned into ranges of `width` rows."""
        partitioned = rows.withColumn(
            STAGING_PARTITION_COL, div(F.col(CHUNK_START_COL), width)
        )
        metadata = {"source": source.version, "n_rows": source.n_rows, "width": width}
        folder = VersionedFolder(rows.sparkSession, root)
        return cls(
            rows.sparkSession,
            folder.commit(
                partitioned, partition_by=[STAGING_PARTITION_COL], notes=metadata
            ),
        )

    @classmethod
    def find(
        cls, spark: SparkSession, root: str, source: ChunkedSource
    ) -> StagedSource | None:
        """Return an earlier run's staged copy of this source version, if it still exists."""
        latest = VersionedFolder(spark, root).latest()
        if (
            latest
            and filesystem.exists(spark, latest.path)
            and latest.notes["source"] == source.version
        ):
            return cls(spark, latest)
        return None

    def rows(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Return the rows of chunks that start in `[start, stop)`, or all rows by default."""
        width = self.copy.notes["width"]
        stop = self.copy.notes["n_rows"] if stop is None else stop
        partitions = range(start // width, math.ceil(stop / width))
        paths = [
            f"{self.copy.path}/{STAGING_PARTITION_COL}={partition}"
            for partition in partitions
        ]
        # A partition may not exist if its range is smaller than a chunk and no chunk starts in it.
        paths = [path for path in paths if filesystem.exists(self.spark, path)]
        rows = (
            self.spark.read.schema(self.copy.schema)
            .parquet(*paths)
            .drop(STAGING_PARTITION_COL)
        )
        return slice_rows(rows, start, stop, by=CHUNK_START_COL)


def iter_pending_waves(
    read_range: RowRangeReader, n_rows: int, ledger: Ledger | None, wave_rows: int
) -> Iterator[DataFrame]:
    """Yield the pending chunks in order, in waves of about `wave_rows` rows.

    If `ledger` is None, all `n_rows` rows are treated as pending.
    """
    start, stop, n_pending = 0, n_rows, n_rows
    if ledger is not None:
        totals = ledger.totals
        start = totals.pending_start
        stop = totals.pending_stop
        n_pending = totals.pending_rows
    if not n_pending:
        return
    if n_pending == stop - start:
        # A contiguous pending range, as left by an interrupted run, needs no join.
        for wave_start in range(start, stop, wave_rows):
            yield read_range(wave_start, min(wave_start + wave_rows, stop))
        return
    chunks = ledger.pending().select(CHUNK_START_COL, "n_rows")
    single_wave = [(start, stop, ledger.totals.pending_chunks)]
    for wave_start, wave_stop, n_chunks in (
        _compute_wave_spans(chunks, wave_rows) if n_pending > wave_rows else single_wave
    ):
        wave_chunks = slice_rows(
            chunks, wave_start, wave_stop, by=CHUNK_START_COL
        ).select(CHUNK_START_COL)
        wave_chunks = broadcast_if_small(wave_chunks, n_chunks)
        yield skew_join(
            read_range(wave_start, wave_stop),
            wave_chunks,
            [CHUNK_START_COL],
            "left_semi",
        )


def _compute_wave_spans(
    chunks: DataFrame, wave_rows: int
) -> list[tuple[int, int, int]]:
    """Group non-contiguous chunks into waves and return `(start, stop, n_chunks)` for each."""
    start = F.col(CHUNK_START_COL)
    with_offsets = add_row_numbers(
        chunks, [CHUNK_START_COL], totals={"before": "n_rows"}
    )
    waves = with_offsets.groupBy(div(F.col("before"), wave_rows).alias("wave"))
    spans = waves.agg(F.min(start), F.max(start + F.col("n_rows")), F.count("*"))
    return sorted(spans.drop("wave").collect())
