"""Track chunk state before and after a run, in a table with one row per chunk.

Each row has the chunk's `status`, `n_rows`, `n_errors` and first `error`. `discarded` lists the
runs whose output for the chunk must be ignored because it failed, was superseded or is stale.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sparklingo.functions.names import column
from sparklingo.operators.joins import skew_join
from sparklingo.plans.checkpoint import (
    CHUNK_NO_COL,
    CHUNK_START_COL,
    DIGEST_COL,
    RUN_COL,
    chunk_fingerprint_aggs,
)

SAVED = "saved"
SKIPPED = "skipped"
FAILED = "failed"
BEFORE_START = "before_start"
AFTER_STOP = "after_stop"
PENDING = "pending"
# Previously saved, but the source has since shrunk and no longer contains this chunk.
OBSOLETE = "obsolete"

DONE_STATUSES = (SAVED, SKIPPED)
INCOMPLETE_STATUSES = (FAILED, BEFORE_START, AFTER_STOP, PENDING)

# Non-key columns recorded for each chunk.
OUTCOME_COLUMNS = (
    "status",
    "n_rows",
    "n_errors",
    "error",
    "discarded",
    DIGEST_COL,
    CHUNK_START_COL,
)

# Takes a chunk's total and backend error counts and returns whether it must be retried.
FailurePredicate = Callable[[Column, Column], Column]
FAILURE_PREDICATES: dict[str, FailurePredicate] = {
    "row": lambda n_errors, n_faults: n_faults > 0,
    "keep": lambda n_errors, n_faults: F.lit(False),
    "chunk": lambda n_errors, n_faults: n_errors > 0,
    "fail": lambda n_errors, n_faults: n_errors > 0,
}


class LedgerTotals(NamedTuple):
    """Summary metrics for a ledger. Pending rows fall within [`pending_start`, `pending_stop`)."""

    done_rows: int = 0
    done_errors: int = 0
    discarded: int = 0
    pending_chunks: int = 0
    pending_rows: int = 0
    pending_start: int | None = None
    pending_stop: int | None = None
    retried_chunks: int = 0


@dataclass(frozen=True, eq=False)
class Ledger:
    """A table of chunk states and its totals."""

    chunks: DataFrame
    totals: LedgerTotals

    def pending(self) -> DataFrame:
        """Return the chunks this run needs to translate."""
        return self.chunks.filter(F.col("status") == PENDING)

    def retried(self) -> DataFrame:
        """Return the pending chunks that have discarded output from an earlier run."""
        return self.pending().filter(F.size("discarded") > 0)

    def skipped(self) -> DataFrame:
        """Return the in-scope chunks that are already saved."""
        return self.chunks.filter(F.col("reached") & (F.col("status") == SKIPPED))


@dataclass(frozen=True)
class ChunkScope:
    """The range of chunks that a run processes in each group."""

    start_chunk: int = 0
    stop_chunk: int | None = None
    stop_share: float = 1.0

    def __post_init__(self) -> None:
        if self.start_chunk < 0 or not 0 <= self.stop_share <= 1:
            raise ValueError(
                "The first chunk cannot be negative, and a share lies from 0 to 1."
            )

    def mark(self, plan_df: DataFrame, within: Sequence[str]) -> DataFrame:
        """Add `unsaved`, the status to use if a chunk is not saved (pending only if in scope)."""
        stop = F.lit(self.stop_chunk)
        if self.stop_share < 1:
            plan_df = plan_df.withColumn(
                "_group", F.struct(F.lit(0), *map(column, within))
            )
            chunk_limit = F.floor(F.count("*") * self.stop_share)
            limits_df = plan_df.groupBy("_group").agg(chunk_limit.alias("_stop"))
            plan_df = skew_join(plan_df, limits_df, ["_group"])
            stop = F.least(stop, "_stop")
        before_start = F.col(CHUNK_NO_COL) < self.start_chunk
        after_stop = F.col(CHUNK_NO_COL) >= stop
        status = (
            F.when(before_start, BEFORE_START)
            .when(after_stop, AFTER_STOP)
            .otherwise(PENDING)
        )
        return plan_df.withColumn("unsaved", status).drop("_group", "_stop")


def write_with_totals(
    chunks_df: DataFrame, write: Callable[[DataFrame], object]
) -> LedgerTotals:
    """Persist chunk states with `write`, collecting their totals in the same pass."""
    status = F.col("status")
    n_rows = F.col("n_rows")
    start = F.col(CHUNK_START_COL)
    is_done = status.isin(*DONE_STATUSES)
    is_pending = status == PENDING
    observation = Observation()
    observed_df = chunks_df.observe(
        observation,
        F.zeroifnull(F.sum(F.when(is_done, n_rows))).alias("done_rows"),
        F.zeroifnull(F.sum(F.when(is_done, F.col("n_errors")))).alias("done_errors"),
        F.zeroifnull(F.sum(F.size("discarded"))).alias("discarded"),
        F.count_if(is_pending).alias("pending_chunks"),
        F.zeroifnull(F.sum(F.when(is_pending, n_rows))).alias("pending_rows"),
        F.min(F.when(is_pending, start)).alias("pending_start"),
        F.max(F.when(is_pending, start + n_rows)).alias("pending_stop"),
        F.count_if(is_pending & (F.size("discarded") > 0)).alias("retried_chunks"),
    )
    write(observed_df)
    return LedgerTotals(**observation.get)


def build_plan_from_rows(df: DataFrame, chunk_key: Sequence[str]) -> DataFrame:
    """Build the chunk plan (offset, row count and digest per chunk) from numbered source rows."""
    return df.groupBy(*map(column, chunk_key), CHUNK_START_COL).agg(
        *chunk_fingerprint_aggs()
    )


def build_plan_from_log(log_df: DataFrame, chunk_key: Sequence[str]) -> DataFrame:
    """Build the chunk plan from the ledger of an earlier run on the same source."""
    planned_df = log_df.filter(F.col("status") != OBSOLETE)
    return planned_df.select(
        *map(column, chunk_key), CHUNK_START_COL, "n_rows", DIGEST_COL
    )


def reconcile(
    plan_df: DataFrame,
    attempts_df: DataFrame | None,
    chunk_key: Sequence[str],
    is_failed: FailurePredicate,
) -> DataFrame:
    """Compute pre-run chunk states by comparing a plan from `ChunkScope.mark` with saved attempts.

    A chunk is skipped if an earlier attempt saved exactly its rows and `is_failed` is false for
    that attempt. If several attempts qualify, the latest is kept. `reached` indicates whether the
    chunk is in scope for this run.
    """
    key_cols = [column(name) for name in chunk_key]
    attempt_types = {
        RUN_COL: "int",
        "n_errors": "long",
        "n_faults": "long",
        "error": "string",
    }
    entries_df = plan_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in attempt_types.items()}
    )
    if attempts_df is not None:
        entries_df = entries_df.unionByName(
            attempts_df.drop(CHUNK_START_COL), allowMissingColumns=True
        )

    # A chunk has at most one attempt per run, so the collected arrays stay small.
    fingerprint = F.struct("n_rows", DIGEST_COL)
    is_plan_row = F.col(RUN_COL).isNull()
    attempt = F.struct(
        RUN_COL, fingerprint.alias("contents"), "n_errors", "n_faults", "error"
    )
    chunks_df = entries_df.groupBy(*key_cols).agg(
        F.max(CHUNK_START_COL).alias(CHUNK_START_COL),
        F.max("unsaved").alias("unsaved"),
        F.max(F.when(is_plan_row, fingerprint)).alias("planned"),
        F.collect_list(F.when(~is_plan_row, attempt)).alias("attempts"),
    )

    def is_valid(candidate: Column) -> Column:
        is_current = candidate["contents"] == F.col("planned")
        return is_current & ~is_failed(candidate["n_errors"], candidate["n_faults"])

    latest_valid = F.col("kept")
    unsaved_status = F.col("unsaved")
    status = (
        F.when(F.isnull("planned"), OBSOLETE)
        .when(latest_valid.isNull(), unsaved_status)
        .otherwise(SKIPPED)
    )
    return chunks_df.withColumn(
        "kept", F.array_max(F.filter("attempts", is_valid))
    ).select(
        *key_cols,
        status.alias("status"),
        F.zeroifnull("planned.n_rows").alias("n_rows"),
        F.zeroifnull(latest_valid["n_errors"]).alias("n_errors"),
        latest_valid["error"].alias("error"),
        F.col("planned")[DIGEST_COL].alias(DIGEST_COL),
        CHUNK_START_COL,
        F.array_except(
            F.col("attempts")[RUN_COL], F.array(latest_valid[RUN_COL])
        ).alias("discarded"),
        unsaved_status.eqNullSafe(PENDING).alias("reached"),
    )


def evaluate_chunk_attempts(
    attempts_df: DataFrame, is_failed: FailurePredicate
) -> DataFrame:
    """Mark newly written chunks as saved or failed, flagging failed attempts as discarded."""
    failed = is_failed(F.col("n_errors"), F.col("n_faults"))
    discarded = F.when(failed, F.array(RUN_COL)).otherwise(F.array())
    status = F.when(failed, FAILED).otherwise(SAVED)
    return attempts_df.withColumns({"status": status, "discarded": discarded})


def update_ledger(
    previous: Ledger | None,
    outcomes_df: DataFrame,
    wave_totals: Sequence[LedgerTotals],
    chunk_key: Sequence[str],
) -> Ledger:
    """Merge a run's outcomes into the ledger. `previous` is None if the run wrote every chunk."""
    subtotals = [*wave_totals, previous.totals] if previous else wave_totals
    totals = LedgerTotals(
        *map(sum, zip(*((t.done_rows, t.done_errors, t.discarded) for t in subtotals)))
    )
    if previous is None:
        return Ledger(outcomes_df, totals)

    new_state = F.col("_new")
    written_df = outcomes_df.filter(F.col("status") != SKIPPED)
    written_df = written_df.select(
        *map(column, chunk_key), F.struct(*OUTCOME_COLUMNS).alias("_new")
    )
    updates = {name: new_state[name] for name in OUTCOME_COLUMNS}
    updates["discarded"] = F.concat("discarded", new_state["discarded"])
    chunks_df = skew_join(
        previous.chunks, written_df, chunk_key, "left", nulls_match=True
    ).withColumns(
        {name: F.nvl2(new_state, value, F.col(name)) for name, value in updates.items()}
    )
    return Ledger(chunks_df.drop("_new"), totals)
