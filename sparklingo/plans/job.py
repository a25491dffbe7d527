"""The main job: number the rows, translate unsaved chunks, merge, and publish."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from sparklingo.errors import ColumnChoiceError
from sparklingo.functions.names import column
from sparklingo.operators.chunks import CHUNK_SIZE, validate_chunk_size
from sparklingo.operators.translate import (
    PROMPTS_COL,
    Translator,
    validate_columns,
    with_prompts,
)
from sparklingo.plans import recall
from sparklingo.plans.checkpoint import METADATA_COLUMNS, Checkpoint
from sparklingo.plans.ledger import FAILURE_PREDICATES, ChunkScope
from sparklingo.plans.result import RunResult
from sparklingo.plans.run import Run
from sparklingo.plans.waves import STAGING_PARTITION_COL, ChunkedSource, cells_per_wave
from sparklingo.sources import filesystem
from sparklingo.sources.formats import FILE_ORDER_COLUMNS

ERROR_POLICIES = tuple(FAILURE_PREDICATES)
# Increment whenever the checkpoint file format changes, so that older checkpoints are not misread.
_LAYOUT_VERSION = 2


@dataclass(frozen=True, eq=False)
class TranslationJob:
    """A resumable job that translates selected columns of a table.

    Rows are numbered by `order_by`, which defaults to the file order that `read_split` provides.
    Each group of the `within` columns is numbered independently, so one job can process many
    datasets at once. `name` identifies the source. Together with the other settings it determines
    the job's directory under `checkpoint_dir`, so different jobs never share chunks.

    `on_error` controls how untranslated cells are handled. With "row", an oversized or truncated
    cell affects only that cell, but a model failure leaves its chunk pending. With "keep", even
    that chunk counts as saved. With "chunk", any error leaves the chunk pending, and with "fail",
    any error aborts the run.
    """

    columns: Sequence[str]
    translator: Translator
    checkpoint_dir: str
    order_by: Sequence[str] = FILE_ORDER_COLUMNS
    within: Sequence[str] = ()
    name: str = "table"
    chunk_size: int = CHUNK_SIZE
    on_error: str = "row"
    on_corrupt: str = "fail"

    def __post_init__(self) -> None:
        validate_chunk_size(self.chunk_size)
        if self.on_error not in ERROR_POLICIES:
            raise ValueError(f"on_error must be one of {', '.join(ERROR_POLICIES)}.")

    def run(
        self,
        source: DataFrame,
        *,
        start_chunk: int = 0,
        stop_chunk: int | None = None,
        stop_share: float = 1.0,
        retry_errors: bool = False,
        wave_rows: int | None = None,
        max_waves: int | None = None,
        adopt: DataFrame | None = None,
        chunked: ChunkedSource | None = None,
    ) -> RunResult:
        """Translate and save the chunks that are missing from the checkpoint or are stale.

        Only chunks from `start_chunk` (inclusive) to `stop_chunk` (exclusive), and within the first
        `stop_share` fraction of each group's chunks, are processed. Other saved chunks are still
        included in the result. With `retry_errors`, chunks saved with untranslated cells are
        reprocessed. Progress is checkpointed and logged in source order, about `wave_rows` rows at
        a time, so a crash loses at most one wave; `max_waves` stops the run early. Text that an
        earlier run translated for the same group is read from the cache instead of being resent.

        `adopt` seeds an empty checkpoint with externally translated rows. These must have the
        translated columns, the `within` columns, `_chunk_no`, and either `_position` or source
        columns to match on. A chunk is imported, as run 0, if its rows match the source exactly.
        `chunked` is a precomputed result of `chunk`, for sharing between jobs.
        """
        scope = ChunkScope(start_chunk, stop_chunk, stop_share)
        wave_rows = (
            self.default_wave_rows(source.sparkSession)
            if wave_rows is None
            else wave_rows
        )
        if wave_rows < 1:
            raise ValueError("A wave needs a row.")
        self.check(source)
        run = Run(
            self, chunked or self.chunk(source), self.checkpoint(source), wave_rows
        )
        if adopt is not None:
            run.adopt(adopt)
        # Skip reconciliation on a first run over the full source: there is nothing to compare with.
        if (scope, max_waves) != (ChunkScope(), None) or not run.starts_afresh:
            run.reconcile(scope, retry_errors=retry_errors)
        run.save_waves(max_waves)
        return run.finish()

    def check(self, source: DataFrame) -> None:
        """Validate the selected columns and reject a source that uses reserved column names."""
        validate_columns(source.schema, self.columns, self.translator)
        reserved = {
            *METADATA_COLUMNS,
            *recall.HELPER_COLUMNS,
            PROMPTS_COL,
            STAGING_PARTITION_COL,
        }
        if conflicts := reserved & {name.lower() for name in source.columns}:
            raise ColumnChoiceError(
                f"The job needs these column names: {sorted(conflicts)}."
            )

    def chunk(self, source: DataFrame) -> ChunkedSource:
        """Assign each row a position and a chunk."""
        if self.translator.prompts_need_python:
            # Build prompts before the shuffle so the inference stage needs only one Python worker
            # per task. This also includes them in the row digest, which distinguishes template
            # functions that differ on only a few cells.
            source = self.with_prompts(source)
        # Text columns used only as tie-breakers need not be read by the counting passes.
        sort_keys = list(
            takewhile(lambda name: name not in self.columns, self.order_by)
        )
        n_keys = len(sort_keys or self.order_by)
        order_by = self.order_by[:n_keys]
        tie_break = self.order_by[n_keys:]
        return ChunkedSource(source, self.within, order_by, tie_break, self.chunk_size)

    def with_prompts(self, df: DataFrame) -> DataFrame:
        """Add the prompts for the selected columns."""
        return with_prompts(
            df, [column(name) for name in self.columns], self.translator
        )

    def checkpoint(self, source: DataFrame) -> Checkpoint:
        """Return this job's checkpoint, stored in its own subdirectory of `checkpoint_dir`."""
        settings = [
            [self.name, source.dtypes, list(self.within), list(self.order_by)],
            [
                list(self.columns),
                self.translator.fingerprint,
                self.chunk_size,
                _LAYOUT_VERSION,
            ],
        ]
        dir_name = filesystem.make_folder_name(
            f"{self.name} {self.translator.trg}", settings
        )
        root = f"{self.checkpoint_dir}/{dir_name}"
        return Checkpoint(source.sparkSession, root, self.within, self.on_corrupt)

    @property
    def outputs(self) -> list[str]:
        """The names of the translated columns."""
        return [self.translator.output_name(name) for name in self.columns]

    def default_wave_rows(self, spark: SparkSession) -> int:
        """Return the default number of rows per wave, derived from the cells per wave."""
        return math.ceil(
            cells_per_wave(spark, self.translator.model) / max(len(self.columns), 1)
        )


def translate_dataset(
    source: DataFrame,
    job: TranslationJob,
    destination: str | None = None,
    *,
    start_chunk: int = 0,
    allow_partial: bool = False,
) -> DataFrame:
    """Run `job`, publish to `destination` if given, and return the result in source order."""
    result = job.run(source, start_chunk=start_chunk)
    if destination is not None:
        result.publish(destination, allow_partial=allow_partial)
    return result.table(allow_partial=allow_partial)
