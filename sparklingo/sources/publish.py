"""Publish a table as sorted shards at a stable path, readable by any tool that supports the format.

    <destination>/data/          the current release
    <destination>/_releases/     staged and previous releases

A release is written to a staging directory and then renamed into place; unrelated files are
preserved. On stores without atomic directory renames, readers should wait for publishing to finish.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparklingo.functions.names import column, div
from sparklingo.operators.joins import skew_join
from sparklingo.operators.numbering import add_row_numbers
from sparklingo.session import (
    ARROW_BATCH_CONF,
    default_settings,
    materialize,
    task_count,
)
from sparklingo.sources import filesystem, formats

ROWS_PER_SHARD = 100_000
# Spark zero-pads task numbers in file names to five digits; more would break lexicographic order.
_MAX_TASKS = 99_999
_PARTITION_COL = "shard_group"
_MANIFEST_NAME = "_RELEASE"
# Name prefixes of the files and directories that belong to a release.
_RELEASE_PREFIXES = ("part-", f"{_PARTITION_COL}=", "_SUCCESS", _MANIFEST_NAME)


def release_path(destination: str) -> str:
    """Return the directory containing the current release's shards."""
    return f"{destination}/data"


def is_published(spark: SparkSession, destination: str) -> bool:
    """Return whether `destination` has a complete release."""
    return filesystem.exists(spark, f"{release_path(destination)}/{_MANIFEST_NAME}")


def validate_destination(spark: SparkSession, destination: str) -> None:
    """Raise FileExistsError if the release path exists but does not contain a release."""
    if filesystem.exists(spark, release_path(destination)) and not is_published(
        spark, destination
    ):
        raise FileExistsError(
            f"{release_path(destination)} is not a release, and is left alone."
        )


def publish_dataset(
    df: DataFrame,
    destination: str,
    order_by: Sequence[str],
    *,
    drop: Sequence[str] = (),
    folder_by: Sequence[str] = (),
    file_format: str = "parquet",
    n_rows: int | None = None,
    rank: str | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> str:
    """Write `df` as shards that follow `order_by` in file name order, and return their directory.

    Readers see the previous release until this one is complete, and never a mix of both.
    `drop` lists columns that are only needed for sorting. The output is partitioned by the
    `folder_by` columns, so they should have low cardinality; sorting lets Parquet statistics
    prune on the leading `order_by` columns. With `n_rows`, the number of tasks scales with the
    table size instead of using the session's shuffle partition count.

    Range partitioning samples `df` first and so evaluates it twice: persist the results of model
    calls to a table beforehand. To skip sampling, pass `rank`, the name of a column that
    increases with the sort order and lies in [0, `n_rows`).
    """
    sort_keys = [column(name) for name in (*folder_by, *order_by)]
    n_tasks = max(
        task_count(df.sparkSession), math.ceil((n_rows or 0) / rows_per_shard), 2
    )
    n_tasks = min(n_tasks, _MAX_TASKS)
    if n_rows and rank and not folder_by:
        partitioned_df = df.repartitionById(
            n_tasks, div(column(rank) * n_tasks, n_rows).cast("int")
        )
    else:
        partitioned_df = df.repartitionByRange(
            *([] if n_rows is None else [n_tasks]), *sort_keys
        )
    if folder_by:
        partitioned_df = partitioned_df.withColumn(
            _PARTITION_COL, _partition_folder_name(sort_keys[: len(folder_by)])
        )
        sort_keys.insert(0, F.col(_PARTITION_COL))
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).drop(*drop)
    _write_release(sorted_df, destination, file_format, folder_by, rows_per_shard)
    return release_path(destination)


def save_table(
    df: DataFrame, destination: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish `df` with its existing partitioning, without a shuffle, and read it back."""
    _write_release(df, destination, file_format)
    return read_published(df.sparkSession, destination)


def read_published(
    spark: SparkSession, destination: str, **filters: object
) -> DataFrame:
    """Read the current release with its stored schema, applying any column equality `filters`."""
    if not is_published(spark, destination):
        raise FileNotFoundError(f"Nothing is published at {destination}.")
    path = release_path(destination)
    manifest = json.loads(filesystem.read_file(spark, f"{path}/{_MANIFEST_NAME}"))
    schema = StructType.fromJson(manifest["schema"])
    folder_by = manifest["folder_by"]
    df = formats.make_reader(spark, manifest["format"]).load(path, schema=schema)
    if folder_by and all(name in filters for name in folder_by):
        partition_value = _partition_folder_name(
            [F.lit(filters[name]) for name in folder_by]
        )
        df = df.filter(F.col(_PARTITION_COL) == partition_value)
    for name, value in filters.items():
        df = df.filter(column(name) == value)
    return df.drop(_PARTITION_COL)


def with_shard_positions(df: DataFrame) -> DataFrame:
    """Add `shard_no` and `position` columns to a DataFrame read directly from Parquet shards."""
    rows = df.withColumns(
        {"_shard": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    )
    shards = materialize(
        rows.groupBy("_shard").agg(F.count("*").alias("_size")), "shards"
    )
    shards = add_row_numbers(
        shards, ["_shard"], name="shard_no", totals={"_first": "_size"}
    )
    return (
        skew_join(rows, shards, ["_shard"])
        .withColumn("position", F.col("_first") + F.col("_row"))
        .drop("_shard", "_row", "_size", "_first")
    )


def _write_release(
    df: DataFrame,
    destination: str,
    file_format: str,
    folder_by: Sequence[str] = (),
    rows_per_file: int = 0,
) -> None:
    """Write `df` to a staging directory, then swap it in as the current release."""
    spark = df.sparkSession
    current_path = release_path(destination)
    validate_destination(spark, destination)
    release_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path, backup_path = (
        f"{destination}/_releases/{prefix}-{release_id}"
        for prefix in ("draft", "replaced")
    )
    writer = formats.make_writer(df, file_format).option(
        "maxRecordsPerFile", rows_per_file
    )
    try:
        with default_settings(spark, ARROW_BATCH_CONF):
            writer.partitionBy([_PARTITION_COL] if folder_by else []).save(staging_path)
    except Exception:
        filesystem.remove_temp_dir(spark, staging_path)
        raise
    manifest = {
        "format": file_format,
        "schema": df.schema.jsonValue(),
        "folder_by": list(folder_by),
    }
    filesystem.write_file(
        spark, f"{staging_path}/{_MANIFEST_NAME}", json.dumps(manifest).encode()
    )

    if is_published(spark, destination):
        filesystem.rename(spark, current_path, backup_path)
    try:
        filesystem.rename(spark, staging_path, current_path)
    except Exception:
        if filesystem.exists(spark, backup_path):
            filesystem.rename(spark, backup_path, current_path)
        raise
    for name, _ in filesystem.list_entries(spark, backup_path):
        if not name.startswith(_RELEASE_PREFIXES) and not filesystem.exists(
            spark, f"{current_path}/{name}"
        ):
            filesystem.rename(spark, f"{backup_path}/{name}", f"{current_path}/{name}")


def _partition_folder_name(values: Sequence[Column]) -> Column:
    """Build a readable, filesystem-safe partition name with a hash suffix to avoid collisions."""
    string_values = [value.cast("string") for value in values]
    label = F.regexp_replace(F.concat_ws("_", *string_values), r"\W+", "_")
    return F.concat_ws(
        "-", F.left(label, F.lit(60)), F.lower(F.hex(F.xxhash64(*string_values)))
    )
