"""Execution of a single run of a translation job."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import islice
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.names import column
from sparklingo.operators.joins import broadcast_if_small, skew_join
from sparklingo.operators.translate import PROMPTS_COL, translate_prompted_rows
from sparklingo.plans import ledger, recall
from sparklingo.plans.checkpoint import (
    CELL_KEYS_COL,
    CHUNK_START_COL,
    DIGEST_COL,
    ERRORS_COL,
    ERRORS_TYPE,
    POSITION_COL,
    RUN_COL,
    SENT_COUNT_COL,
    Checkpoint,
)
from sparklingo.plans.events import ChunkEventLog
from sparklingo.plans.ledger import FAILURE_PREDICATES, Ledger, ChunkScope
from sparklingo.plans.result import RunResult
from sparklingo.plans.waves import (
    ChunkedSource,
    RowRangeReader,
    StagedSource,
    iter_pending_waves,
)
from sparklingo.session import repartition_evenly, scratch_folder
from sparklingo.sources import filesystem

if TYPE_CHECKING:
    from sparklingo.plans.job import TranslationJob

logger = logging.getLogger(__name__)

# Run number assigned to chunks imported from existing translations.
ADOPTED_RUN_NO = 0
# If at least this fraction of rows is pending, the range partitions are balanced enough. A smaller
# fraction is often skewed toward a few partitions, such as the table's tail, and is repartitioned.
_NEAR_TOTAL_FRACTION = 0.8


class Run:
    """A single job run. Call `adopt` and `reconcile` if needed, then `save_waves` and `finish`."""

    def __init__(
        self,
        job: TranslationJob,
        source: ChunkedSource,
        checkpoint: Checkpoint,
        wave_rows: int,
    ):
        self._job = job
        self._source = source
        self._checkpoint = checkpoint
        self._number = checkpoint.next_run()
        self._wave_rows = wave_rows
        self._resumed = bool(checkpoint.waves())
        spark, root = checkpoint.spark, checkpoint.root
        self._events = ChunkEventLog(spark, f"{root}/events", job.within, self._number)
        self._staged = self._found_staged = StagedSource.find(
            spark, f"{root}/staged", source
        )
        self._ledger: Ledger | None = None

    @property
    def starts_afresh(self) -> bool:
        """Whether the checkpoint is empty and the source has rows."""
        return not self._checkpoint.waves() and self._source.n_rows > 0

    def adopt(self, imported_rows: DataFrame) -> None:
        """Seed an empty checkpoint. A row with no source match invalidates its chunk's digest."""
        if self._resumed:
            return
        rows = self._stage().rows()
        outputs = self._job.outputs
        join_key = [name for name in imported_rows.columns if name not in outputs]
        joined = skew_join(imported_rows, rows, join_key, "left", nulls_match=True)
        adopted = self._as_saved(joined.select(*map(column, [*rows.columns, *outputs])))
        self._checkpoint.write_chunks(adopted, ADOPTED_RUN_NO)

    def reconcile(self, scope: ChunkScope, *, retry_errors: bool) -> None:
        """Reconcile the source with the checkpoint, without renumbering an unchanged source."""
        checkpoint = self._checkpoint
        version = self._source.version
        key = checkpoint.chunk_key
        log = checkpoint.last_log(version)
        source = self._staged or self._source
        plan = (
            ledger.build_plan_from_log(log, key)
            if log
            else ledger.build_plan_from_rows(source.rows(), key)
        )

        def should_discard(n_errors: Column, n_faults: Column) -> Column:
            should_retry = (
                F.lit(retry_errors)
                & (F.col("unsaved") == ledger.PENDING)
                & (n_errors > 0)
            )
            return should_retry | FAILURE_PREDICATES[self._job.on_error](
                n_errors, n_faults
            )

        attempts = checkpoint.attempts() if checkpoint.waves() else None
        state = ledger.reconcile(
            scope.mark(plan, self._job.within), attempts, key, should_discard
        )
        totals = ledger.write_with_totals(
            state, lambda df: checkpoint.write_log(df, self._number, version)
        )
        self._ledger = Ledger(checkpoint.last_log(version), totals)
        if totals.done_rows or not totals.pending_rows:
            self._events.append(self._ledger.skipped())

    def save_waves(self, max_waves: int | None) -> None:
        """Translate and checkpoint pending chunks, logging each from the rows read back."""
        checkpoint, wave_totals = self._checkpoint, []
        with scratch_folder(checkpoint.spark, "answers") as scratch_dir:
            for rows in islice(self._waves(scratch_dir), max_waves):
                wave_totals.append(self._save(rows))
                logger.info(
                    "Run %d of %s saved wave %d.",
                    self._number,
                    self._job.name,
                    len(wave_totals),
                )
        if wave_totals:
            outcomes = self._events.outcomes()
            self._ledger = ledger.update_ledger(
                self._ledger, outcomes, wave_totals, checkpoint.chunk_key
            )

    def finish(self) -> RunResult:
        """Return the result. If it is complete, delete any staged copy that this run created."""
        rows = (
            self._checkpoint.read_chunks()
            if self._checkpoint.waves()
            else self._no_rows()
        )
        result = RunResult(
            self._number,
            rows,
            self._ledger,
            self._events,
            self._source.n_rows,
            not self._resumed,
        )
        if self._staged is not self._found_staged and not result.missing_rows:
            filesystem.remove_temp_dir(rows.sparkSession, self._staged.copy.path)
        return result

    def _save(self, rows: DataFrame) -> ledger.LedgerTotals:
        wave = self._checkpoint.write_chunks(self._translate(rows), self._number)
        outcomes = ledger.evaluate_chunk_attempts(
            self._checkpoint.attempts(wave), FAILURE_PREDICATES[self._job.on_error]
        )
        totals = ledger.write_with_totals(outcomes, self._events.append)
        self._checkpoint.compact()
        return totals

    def _waves(self, scratch_dir: str) -> Iterator[DataFrame]:
        n_rows = self._source.n_rows
        state = self._ledger
        wave_rows = self._wave_rows
        n_pending = n_rows if state is None else state.totals.pending_rows
        if self._staged or n_pending > wave_rows:
            waves = iter_pending_waves(
                self._staged_rows(scratch_dir), n_rows, state, wave_rows
            )
            return (
                repartition_evenly(rows, POSITION_COL, DIGEST_COL)
                for rows in waves
                if rows.inputFiles()
            )
        waves = map(
            self._with_known,
            iter_pending_waves(self._source.rows, n_rows, state, wave_rows),
        )
        if not self._resumed and n_pending >= _NEAR_TOTAL_FRACTION * n_rows:
            return waves
        return (repartition_evenly(rows, POSITION_COL, DIGEST_COL) for rows in waves)

    def _staged_rows(self, scratch_dir: str) -> RowRangeReader:
        """Return a reader for the staged source, with cached translations for retried chunks.

        A copy staged by an earlier run lacks the successful cells of chunks that failed later.
        Only those cells are restaged, also partitioned by row range, so each wave reads its own.
        """
        staged, job = self._stage(), self._job
        if not (
            self._found_staged and self._ledger and self._ledger.totals.retried_chunks
        ):
            return staged.rows
        chunk_key = [*job.within, CHUNK_START_COL]
        retried = self._ledger.retried().select(CHUNK_START_COL)
        retried = broadcast_if_small(retried, self._ledger.totals.retried_chunks)
        saved_rows = skew_join(
            self._checkpoint.read_chunks(), retried, [CHUNK_START_COL], "left_semi"
        )
        cache = recall.build_translation_cache(
            saved_rows, chunk_key, job.columns, job.outputs
        )
        staged_cache = StagedSource.write(
            scratch_dir,
            cache.repartitionByRange(CHUNK_START_COL),
            self._source,
            self._wave_rows,
        )
        return lambda start, stop: recall.with_cached_translations(
            staged.rows(start, stop),
            staged_cache.rows(start, stop),
            chunk_key,
            self._cell_keys(),
        )

    def _stage(self) -> StagedSource:
        if not self._staged:
            staging_dir = f"{self._checkpoint.root}/staged"
            rows = self._with_known(self._source.rows())
            self._staged = StagedSource.write(
                staging_dir, rows, self._source, self._wave_rows
            )
        return self._staged

    def _cell_keys(self) -> list[Column]:
        """Return a cache key per cell, hashed from its text.

        A custom prompt function may change between runs, so in that case the prompt is hashed.
        """
        texts = [column(name) for name in self._job.columns]
        if self._job.translator.prompts_need_python:
            texts = [F.get(PROMPTS_COL, index) for index in range(len(texts))]
        return [F.unhex(F.md5(text)) for text in texts]

    def _with_known(self, rows: DataFrame) -> DataFrame:
        if not self._resumed:
            return rows
        job = self._job
        saved_rows = self._checkpoint.read_chunks()
        cache = recall.build_translation_cache(
            saved_rows, job.within, job.columns, job.outputs
        )
        return recall.with_cached_translations(
            rows, cache, job.within, self._cell_keys()
        )

    def _translate(self, wave: DataFrame) -> DataFrame:
        job = self._job
        prompted = (
            wave if job.translator.prompts_need_python else job.with_prompts(wave)
        )
        rows = prompted.withColumn(CELL_KEYS_COL, F.array(*self._cell_keys()))
        cached = F.col(recall.CACHED_COL) if recall.CACHED_COL in wave.columns else None
        if cached is not None:
            uncached_prompts = F.zip_with(
                PROMPTS_COL, cached, lambda prompt, text: F.when(text.isNull(), prompt)
            )
            rows = rows.withColumn(PROMPTS_COL, uncached_prompts)
        rows = rows.withColumn(SENT_COUNT_COL, F.size(F.array_compact(PROMPTS_COL)))
        rows = translate_prompted_rows(
            rows, job.columns, job.translator, ERRORS_COL, cached
        )
        if job.on_error == "fail":
            rows = rows.withColumn(ERRORS_COL, _raise_on_errors(F.col(ERRORS_COL)))
        return rows.drop(recall.CACHED_COL)

    def _as_saved(self, rows: DataFrame) -> DataFrame:
        metadata = {
            CELL_KEYS_COL: F.array(*self._cell_keys()),
            ERRORS_COL: F.create_map().cast(ERRORS_TYPE),
        }
        return rows.withColumns(metadata | {SENT_COUNT_COL: F.lit(0)}).drop(PROMPTS_COL)

    def _no_rows(self) -> DataFrame:
        outputs = dict.fromkeys(self._job.outputs, F.lit(None).cast("string"))
        return self._as_saved(
            self._source.rows().limit(0).withColumns(outputs | {RUN_COL: F.lit(0)})
        )


def _raise_on_errors(errors: Column) -> Column:
    message = F.concat(F.lit("A cell could not be translated: "), F.to_json(errors))
    return F.when(F.size(errors) > 0, F.raise_error(message)).otherwise(errors)
