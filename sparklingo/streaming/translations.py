"""Streaming jobs that produce translations from new rows or from a log of raw model calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparklingo.operators.calls import RECENCY_ORDER, call_error, call_translation
from sparklingo.operators.reshape import get_latest_rows
from sparklingo.operators.translate import Translator, translate_columns
from sparklingo.plans.checkpoint import ERRORS_COL
from sparklingo.session import task_count
from sparklingo.sources.keyed import KeyedTable
from sparklingo.streaming.inbox import start

_CELL_KEY = ("run_id", "row_id", "column_name")


def translate_stream(
    rows: DataFrame,
    columns: Sequence[str],
    translator: Translator,
    destination: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append incoming rows, with their translations and `_errors`, to a Parquet table.

    The job is stateless, and Spark's file sink writes each batch exactly once. Rows are
    repartitioned first, since a single-partition file would otherwise use only one model instance.
    """
    repartitioned = rows.repartition(task_count(rows.sparkSession))
    translated = translate_columns(repartitioned, columns, translator, ERRORS_COL)
    writer = translated.writeStream.format("parquet").option("path", destination)
    return start(rows.sparkSession, writer, checkpoint_dir, interval)


class LatestTranslations:
    """Maintains each cell's latest valid translation under `root` and quarantines invalid calls.

    The latest call is chosen by event time rather than arrival time, so the job needs neither
    state nor a watermark and never drops late data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self.table = KeyedTable(spark, f"{root}/translations", _CELL_KEY, RECENCY_ORDER)
        self.quarantine = KeyedTable(spark, f"{root}/quarantine", ["output_id"])

    def follow(self, calls: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start upserting from a stream with the model_outputs schema."""
        writer = calls.writeStream.foreachBatch(self.apply)
        return start(calls.sparkSession, writer, f"{self._root}/checkpoint", interval)

    def apply(self, calls: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch idempotently."""
        checked_calls = calls.withColumn("reason", call_error())
        valid_calls = checked_calls.filter(F.isnull("reason")).select(
            *_CELL_KEY,
            "output_id",
            "finished_at",
            call_translation().alias("translation"),
        )
        self.table.upsert(
            get_latest_rows(valid_calls, _CELL_KEY, RECENCY_ORDER), batch_id
        )
        self.quarantine.upsert(
            checked_calls.filter(F.col("reason").isNotNull()).distinct(), batch_id
        )
