"""Helpers for streaming Parquet files from an inbox directory and starting streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sparklingo.session import (
    SHUFFLE_PARTITIONS_KEY,
    ARROW_BATCH_CONF,
    default_settings,
    task_count,
)
from sparklingo.sources import filesystem

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession, inbox: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream `inbox` with an explicit schema. By default, each batch reads one file per task."""
    max_files = files_per_batch or task_count(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(inbox)
    )


def backfill(
    spark: SparkSession, path: str, schema: str, inbox: str, n_batches: int = 3
) -> DataFrame:
    """Read the table at `path` as a stream of roughly `n_batches` micro-batches.

    A table with more than `n_batches` files is streamed in place. A file cannot be split across
    micro-batches, so any other table is first repartitioned into the new directory `inbox`.
    """
    if filesystem.get_disk_usage(spark, path).n_files <= n_batches:
        df = spark.read.schema(schema).parquet(path)
        df.repartition(n_batches * spark.sparkContext.defaultParallelism).write.parquet(
            inbox
        )
        path = inbox
    return read_inbox(
        spark,
        path,
        schema,
        max(1, filesystem.get_disk_usage(spark, path).n_files // n_batches),
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every `interval` or, if None, processes available data and stops.

    Unless overridden in the session, state is stored off-heap in RocksDB with one store per core.
    Adaptive execution cannot repartition state, so the default of 200 would otherwise be permanent.
    """
    settings = (
        ARROW_BATCH_CONF
        | _ROCKSDB_STATE_CONF
        | {SHUFFLE_PARTITIONS_KEY: str(task_count(spark))}
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
