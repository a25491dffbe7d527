"""A job's event log: one row per chunk that a run visits, appended after every wave.

The log is a plain Parquet table with the chunk_events schema, so `build_run_report`,
`find_stuck_chunks` and `RunProgress` can monitor a running job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.functions.names import column
from sparklingo.plans.checkpoint import CHUNK_NO_COL, CHUNK_START_COL
from sparklingo.plans.ledger import FAILED, OUTCOME_COLUMNS

# Number of low bits of an event ID that hold the chunk's row offset. The rest hold the run number.
_ROW_BITS = 44


class ChunkEventLog:
    """The event table at `path`, where each `run` writes to its own partition."""

    def __init__(self, spark: SparkSession, path: str, within: Sequence[str], run: int):
        self.path, self.within = path, within
        self._spark = spark
        self._run = run
        self._folder = f"{path}/run_no={run}"
        self._schema = None

    def append(self, chunks_df: DataFrame) -> None:
        """Log each chunk with its `status`. Each group within a run gets its own `run_id`."""
        group_cols = [column(name) for name in self.within]
        run_id = F.xxhash64(
            F.lit(self._folder), *group_cols, *map(F.isnull, group_cols)
        )
        events_df = chunks_df.select(
            (F.col(CHUNK_START_COL) + (self._run << _ROW_BITS)).alias("event_id"),
            F.shiftrightunsigned(run_id, 1).alias("run_id"),
            F.col(CHUNK_NO_COL).alias("chunk_no"),
            F.when(F.col("status") == FAILED, F.col("error")).alias("detail"),
            F.current_timestamp().alias("logged_at"),
            *group_cols,
            *OUTCOME_COLUMNS,
        )
        events_df.write.parquet(self._folder, mode="append")
        self._schema = events_df.schema

    def read(self) -> DataFrame:
        """Read the events of all runs so far, including the `run_no` partition column."""
        return self._spark.read.parquet(self.path)

    def outcomes(self) -> DataFrame:
        """Return the chunks logged by this run, with the column names passed to `append`."""
        events_df = self._spark.read.load(self._folder, "parquet", self._schema)
        return events_df.select(
            *map(column, self.within),
            F.col("chunk_no").alias(CHUNK_NO_COL),
            *OUTCOME_COLUMNS,
        )
