"""The result of a run: status report, missing chunks and merged output."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklingo.errors import IncompleteResultError
from sparklingo.functions.names import column
from sparklingo.operators.chunks import restore_source_order
from sparklingo.operators.joins import broadcast_if_small, skew_join
from sparklingo.plans.checkpoint import (
    METADATA_COLUMNS,
    CHUNK_NO_COL,
    CHUNK_START_COL,
    ERRORS_COL,
    INTERNAL_COLUMNS,
    POSITION_COL,
    RUN_COL,
)
from sparklingo.plans.events import ChunkEventLog
from sparklingo.plans.ledger import INCOMPLETE_STATUSES, Ledger
from sparklingo.sources.publish import publish_dataset, read_published

logger = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class RunResult:
    """The state of a checkpoint after run `number`. No method calls the model.

    `freshly_numbered` is true if this run wrote all the rows, so their stored rank is up to date.
    """

    number: int
    saved_rows: DataFrame
    ledger: Ledger
    events: ChunkEventLog
    source_rows: int
    freshly_numbered: bool

    @property
    def within(self) -> Sequence[str]:
        """The grouping columns within which rows are numbered."""
        return self.events.within

    @property
    def missing_rows(self) -> int:
        """The number of source rows that are not in any saved chunk."""
        return self.source_rows - self.ledger.totals.done_rows

    def log(self) -> DataFrame:
        """Return one row per chunk with its `status`, `n_rows`, `n_errors` and first `error`."""
        return self.ledger.chunks.drop("discarded", "reached", *INTERNAL_COLUMNS)

    def report(self) -> DataFrame:
        """Count chunks, rows and untranslated cells by status."""
        return (
            self.log()
            .groupBy("status")
            .agg(
                F.count("*").alias("n_chunks"),
                F.sum("n_rows").alias("n_rows"),
                F.sum("n_errors").alias("n_errors"),
            )
        )

    def gaps(self) -> DataFrame:
        """Return the chunks missing from the result, with their status and any error."""
        return self.log().filter(F.col("status").isin(*INCOMPLETE_STATUSES))

    def merged(self, *, allow_partial: bool = False) -> DataFrame:
        """Return the rows of all saved chunks, with one version of each chunk.

        Includes `_position`, `_chunk_no`, `_errors`, `_run` and `_n_sent`. Missing chunks raise
        `IncompleteResultError` unless `allow_partial` is set. This is a plain scan unless
        discarded attempts have to be filtered out.
        """
        return self._current_rows(allow_partial).drop(*INTERNAL_COLUMNS)

    def table(
        self, *, allow_partial: bool = False, bookkeeping: bool = False
    ) -> DataFrame:
        """Return the merged rows in source order, with metadata columns if `bookkeeping` is set."""
        rows = restore_source_order(
            self.merged(allow_partial=allow_partial), self.within, POSITION_COL
        )
        return rows if bookkeeping else rows.drop(*METADATA_COLUMNS)

    def untranslated(self) -> DataFrame:
        """Return each saved untranslated cell with its row, `column_name`, `error` and `detail`."""
        rows = self.merged(allow_partial=True)
        cells = rows.select("*", F.explode(ERRORS_COL).alias("column_name", "_why"))
        return cells.select("*", "_why.*").drop("_why", ERRORS_COL)

    def publish(
        self,
        destination: str,
        *,
        allow_partial: bool = False,
        bookkeeping: bool = False,
        file_format: str = "parquet",
        folder_by: Sequence[str] = (),
    ) -> DataFrame:
        """Publish the merged table in source order and read it back from `destination`."""
        publish_dataset(
            self._current_rows(allow_partial),
            destination,
            [*self.within, POSITION_COL],
            drop=INTERNAL_COLUMNS if bookkeeping else METADATA_COLUMNS,
            folder_by=folder_by,
            file_format=file_format,
            n_rows=self.source_rows,
            rank=CHUNK_START_COL if self.freshly_numbered else None,
        )
        return read_published(self.saved_rows.sparkSession, destination)

    def _current_rows(self, allow_partial: bool) -> DataFrame:
        totals = self.ledger.totals
        if self.missing_rows:
            message = f"{self.missing_rows} of {self.source_rows} rows are missing"
            if not allow_partial:
                n_gaps, first_chunk_no = (
                    self.gaps().agg(F.count("*"), F.min(CHUNK_NO_COL)).first()
                )
                raise IncompleteResultError(
                    f"{message}, in {n_gaps} chunks from chunk {first_chunk_no} on."
                )
            logger.warning("%s.", message)
        if totals.done_errors:
            logger.warning("%d saved cells have no translation.", totals.done_errors)
        if not totals.discarded:
            return self.saved_rows
        chunk_key = [*self.within, CHUNK_NO_COL]
        discarded = self.ledger.chunks.select(
            *map(column, chunk_key), F.explode("discarded").alias(RUN_COL)
        )
        discarded = broadcast_if_small(discarded, totals.discarded)
        return skew_join(
            self.saved_rows,
            discarded,
            [*chunk_key, RUN_COL],
            "left_anti",
            nulls_match=True,
        )
