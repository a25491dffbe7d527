"""Streaming jobs that monitor chunk completion and per-run progress."""

from __future__ import annotations

import json
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparklingo.functions.names import div, planned_chunk_size
from sparklingo.operators.calls import CELL_KEY, CHUNK_KEY, call_failed
from sparklingo.operators.joins import skew_join
from sparklingo.operators.numbering import Numbering
from sparklingo.operators.runs import (
    RUN_SPLIT_KEY,
    normalized_column_names,
    select_requestable_rows,
    with_split_row_count,
)
from sparklingo.session import materialize, new_scratch_dir
from sparklingo.sources import filesystem
from sparklingo.sources.keyed import KeyedTable
from sparklingo.streaming.inbox import start

_RUN_KEY = ("run_id", *RUN_SPLIT_KEY)
_RANGE_COL = "range_no"
ROWS_PER_RANGE = 250_000
_MAX_RANGES = 50_000


class ChunkCompletion:
    """Tracks expected cells, finished cells and completion time for each run and chunk.

    State is a table with one row per finished cell, so no task has to hold an entire chunk,
    regardless of the run's chunk size. Both the state and the source row positions are partitioned
    by range: `rows_per_range` consecutive rows of a split, or several small splits. Each
    micro-batch reads only the partitions of the chunks it affects.
    """

    def __init__(
        self, spark: SparkSession, root: str, rows_per_range: int = ROWS_PER_RANGE
    ):
        self._spark = spark
        self._root = root
        self._rows_per_range = rows_per_range
        key = [_RANGE_COL, *CELL_KEY]
        earliest_first = [-F.unix_micros("done_at")]
        self._cells = KeyedTable(
            spark, f"{root}/cells", key, earliest_first, folder_by=[_RANGE_COL]
        )
        self.table = KeyedTable(spark, f"{root}/status", CHUNK_KEY)

    def follow(
        self,
        calls: DataFrame,
        runs: DataFrame,
        rows: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start consuming a stream of model calls. `runs` and `rows` are read once, at startup."""
        plans = with_split_row_count(runs, rows).select(
            *_RUN_KEY,
            "split_rows",
            "writer_batch_size",
            normalized_column_names().alias("chosen"),
        )
        keys = select_requestable_rows(rows).select(*RUN_SPLIT_KEY, "row_id")
        numbering = Numbering(keys, ["row_id"], RUN_SPLIT_KEY)
        ranges = self._ranges(numbering.n_rows)
        positions_dir = new_scratch_dir(self._spark, "positions")
        bucketed = numbering.rows().withColumn(
            _RANGE_COL, ranges.holding(F.col("position"))
        )
        bucketed.hint("rebalance", _RANGE_COL).write.partitionBy(_RANGE_COL).parquet(
            positions_dir
        )
        positions = self._spark.read.schema(bucketed.schema).parquet(positions_dir)
        process_batch = partial(
            self._apply, materialize(plans, "run-plans"), positions, ranges
        )
        writer = calls.writeStream.foreachBatch(process_batch)
        return start(self._spark, writer, f"{self._root}/checkpoint", interval)

    def _ranges(self, n_rows: int) -> _RangeBucketing:
        """Load or create the range layout, which must not change for the lifetime of the state."""
        path = f"{self._root}/ranges.json"
        width = self._rows_per_range
        if not filesystem.exists(self._spark, path):
            layout = [width, min(1 + n_rows // width, _MAX_RANGES)]
            filesystem.write_file(self._spark, path, json.dumps(layout).encode())
        return _RangeBucketing(*json.loads(filesystem.read_file(self._spark, path)))

    def _apply(
        self,
        plans: DataFrame,
        positions: DataFrame,
        ranges: _RangeBucketing,
        calls: DataFrame,
        batch_id: int,
    ) -> None:
        chunks = calls.select(*CHUNK_KEY).distinct()
        chunk_ranges = skew_join(chunks, plans, ["run_id"]).select(
            F.explode(ranges.of_chunk())
        )
        range_filter = F.col(_RANGE_COL).isin(
            [range_no for (range_no,) in chunk_ranges.distinct().collect()]
        )
        finished = _get_finished_cells(
            calls, plans, positions.filter(range_filter).drop(_RANGE_COL)
        )
        first_range = ranges.of_chunk()[0].alias(_RANGE_COL)
        self._cells.upsert(finished.select(first_range, *CELL_KEY, "done_at"), batch_id)
        cells = self._cells.read().filter(range_filter).drop(_RANGE_COL)
        self.table.upsert(_compute_chunk_status(chunks, cells, plans), batch_id)


class _RangeBucketing(NamedTuple):
    """Assigns blocks of `width` rows round-robin to `n_ranges` buckets, offset by split hash."""

    width: int
    n_ranges: int

    def holding(self, position: Column) -> Column:
        offset = F.pmod(F.xxhash64(*RUN_SPLIT_KEY), F.lit(self.n_ranges))
        return ((offset + div(position, self.width)) % self.n_ranges).cast("int")

    def of_chunk(self) -> Column:
        """Return the ranges that a chunk spans, in row order, or null for an unplanned chunk."""
        chunk_size = F.col("writer_batch_size")
        n_rows = planned_chunk_size(F.col("chunk_no"), F.col("split_rows"), chunk_size)
        first_row = F.try_multiply(F.col("chunk_no"), chunk_size)
        starts = F.sequence(
            first_row - first_row % self.width,
            first_row + n_rows - 1,
            F.lit(self.width),
        )
        return F.when(
            n_rows > 0, F.transform(starts, lambda start: self.holding(start))
        )


def _get_finished_cells(
    calls: DataFrame, plans: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return expected cells that have a successful call, with the earliest finish as `done_at`."""
    cells = (
        calls.filter(~call_failed())
        .groupBy(*CELL_KEY)
        .agg(F.min("finished_at").alias("done_at"))
    )
    # Join positions first, so a batch under the broadcast threshold avoids shuffling them.
    joined = skew_join(skew_join(cells, positions, ["row_id"]), plans, _RUN_KEY)
    chunk_size = F.col("writer_batch_size")
    in_chunk = F.when(chunk_size >= 1, div(F.col("position"), chunk_size)) == F.col(
        "chunk_no"
    )
    is_expected = in_chunk & F.array_contains("chosen", F.col("column_name"))
    return joined.filter(is_expected)


def _compute_chunk_status(
    chunks: DataFrame, cells: DataFrame, plans: DataFrame
) -> DataFrame:
    """Compare each chunk's finished `cells` with its plan, omitting chunks that expect no cells."""
    counts = (
        skew_join(cells, chunks, CHUNK_KEY, "left_semi")
        .unionByName(chunks, allowMissingColumns=True)
        .groupBy(*CHUNK_KEY)
        .agg(F.count("done_at").alias("n_done"), F.max("done_at").alias("done_at"))
    )
    n_rows = planned_chunk_size(
        F.col("chunk_no"), F.col("split_rows"), F.col("writer_batch_size")
    )
    completed_at = F.when(F.col("n_done") == F.col("n_expected"), F.col("done_at"))
    return (
        skew_join(counts, plans, ["run_id"])
        .withColumn("n_expected", n_rows * F.size("chosen"))
        .filter(F.col("n_expected") > 0)
        .select(*CHUNK_KEY, "n_expected", "n_done", completed_at.alias("completed_at"))
    )


class RunProgress:
    """Tracks chunk event counts by status and the highest chunk number per run and UTC hour."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self.table = KeyedTable(spark, f"{root}/progress", ["run_id", "hour_start"])

    def follow(
        self,
        events: DataFrame,
        interval: str | None = None,
        lateness: str | None = None,
    ) -> StreamingQuery:
        """Start consuming a stream of chunk events, counting each `event_id` once.

        By default there is no watermark, so late events are never dropped, but every ID is kept in
        state (off-heap, in RocksDB). Setting `lateness`, e.g. "7 days", bounds the state and drops
        events older than that. Like any Spark watermark, it also drops events from before 1970.
        """
        if lateness:
            events = events.withWatermark("logged_at", lateness)
        status_counts = (
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in ("saved", "skipped", "failed")
        )
        progress = (
            events.dropDuplicates(["event_id", "logged_at"])
            .groupBy("run_id", F.window("logged_at", "1 hour").alias("hour_start"))
            .agg(
                F.count("*").alias("n_events"),
                *status_counts,
                F.max("chunk_no").alias("last_chunk"),
            )
            .withColumn("hour_start", F.col("hour_start.start"))
        )
        writer = progress.writeStream.outputMode("update").foreachBatch(self._apply)
        return start(events.sparkSession, writer, f"{self._root}/checkpoint", interval)

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        if self.table.last_batch() == batch_id:
            # The batch is already in the table, but Spark only commits its state if it is executed.
            updates.write.format("noop").mode("append").save()
        else:
            self.table.upsert(updates, batch_id)
