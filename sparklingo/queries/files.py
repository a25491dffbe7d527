"""Ingestion and export queries: uploaded files, snapshots and published shards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.operators.numbering import add_row_numbers
from sparklingo.session import materialize, new_scratch_dir
from sparklingo.sources import publish, splits, uploads
from sparklingo.sources.tables import TEXT_COLUMNS, read_table
from sparklingo.sources.upload_snapshot import UploadSnapshot


def read_split_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train split from uploaded JSON Lines in source order, quarantining invalid lines."""
    lines_df = uploads.parse_jsonl(
        _read_train_files(spark, data_dir, ".jsonl"), uploads.UPLOAD_FIELDS
    )
    return _select_validated_records(lines_df, "line_no")


def read_split_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train split from uploaded CSV in source order, quarantining invalid records."""
    records_df = uploads.parse_csv(
        _read_train_files(spark, data_dir, ".csv"), uploads.UPLOAD_FIELDS
    )
    return _select_validated_records(records_df, "record_no")


def read_split_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train split from uploaded plain text, as one row per line in source order."""
    lines_df = materialize(
        uploads.parse_text(_read_train_files(spark, data_dir, ".txt")), "lines"
    )
    numbered_df = add_row_numbers(
        lines_df, ["file_name", "line_no", "file_id"], ["dataset"]
    )
    return numbered_df.select("file_id", "line_no", "dataset", "position", "text")


TEXT_LINES_SQL = r"""
WITH files AS (
    SELECT *, regexp_replace(content, '^\x{feff}', '') AS body FROM dataset_files
    WHERE config = 'default' AND split = 'train' AND ends_with(file_name, '.txt')),
split_files AS (
    SELECT *,
        regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
    FROM files WHERE body <> ''),
lines AS (SELECT *, unnest(parts) AS text, generate_subscripts(parts, 1) AS n FROM split_files)
SELECT file_id, n::BIGINT AS line_no, dataset,
    row_number() OVER (PARTITION BY dataset ORDER BY file_name, n, file_id) - 1 AS position, text
FROM lines
"""


def snapshot_dataset(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Snapshot every split to a working directory and return the snapshot's control totals."""
    work = work or new_scratch_dir(spark, "snapshot")
    snapshot_df = splits.snapshot_dataset(
        read_table(spark, data_dir, "dataset_rows"), f"{work}/copy"
    )
    return splits.describe_splits(snapshot_df, TEXT_COLUMNS)


SPLIT_TOTALS_SQL = """
SELECT dataset, config, split, count(*) AS n_rows,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    2 * count(*) - count(problem) - count(solution) AS null_cells,
    sum(length(concat(problem, solution)))::BIGINT AS text_chars,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    coalesce(sum(len(messages)), 0)::BIGINT AS n_turns,
    coalesce(sum(cardinality(meta)), 0)::BIGINT AS n_meta
FROM dataset_rows GROUP BY ALL
"""


def snapshot_uploaded_splits(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Snapshot all uploaded JSON Lines and CSV splits and list the columns found in each."""
    work = work or new_scratch_dir(spark, "snapshot-uploads")
    files_df = read_table(spark, data_dir, "dataset_files")
    return UploadSnapshot.take(files_df, f"{work}/copy").columns()


def publish_ordered_shards(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Publish all rows as sorted, size-bounded shards and return each row's shard and position."""
    work = work or new_scratch_dir(spark, "shards")
    source_df = read_table(spark, data_dir, "dataset_rows")
    destination = f"{work}/published"
    sort_columns = [*splits.SPLIT_KEY, "row_id"]
    shards_path = publish.publish_dataset(
        source_df, destination, sort_columns, n_rows=source_df.count()
    )
    positions_df = publish.with_shard_positions(spark.read.parquet(shards_path))
    return positions_df.select("row_id", *splits.SPLIT_KEY, "shard_no", "position")


def publish_text_formats(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Round-trip the text columns through JSON Lines and CSV and union the results."""
    work = work or new_scratch_dir(spark, "text-formats")
    source_df = read_table(spark, data_dir, "dataset_rows", spread=True)
    export_df = source_df.select("row_id", *TEXT_COLUMNS, "verified")
    round_trip_dfs = (
        publish.save_table(export_df, f"{work}/{fmt}", fmt).select(
            F.lit(fmt).alias("format"), "*"
        )
        for fmt in ("jsonl", "csv")
    )
    return reduce(DataFrame.unionByName, round_trip_dfs)


ROWS_IN_BOTH_FORMATS_SQL = """
SELECT unnest(['jsonl', 'csv']) AS format, row_id, problem, solution, verified FROM dataset_rows
"""


def _read_train_files(spark: SparkSession, data_dir: str, extension: str) -> DataFrame:
    files_df = splits.require_split(read_table(spark, data_dir, "dataset_files"))
    return uploads.filter_by_extension(files_df, extension)


def _select_validated_records(
    records_df: DataFrame, record_no_column: str
) -> DataFrame:
    parsed_df = materialize(records_df, "records")
    uploads.quarantine(
        parsed_df,
        record_no_column,
        new_scratch_dir(records_df.sparkSession, "quarantine"),
    )
    return uploads.with_positions(parsed_df, record_no_column).select(
        "file_id",
        record_no_column,
        "dataset",
        "valid",
        "position",
        *uploads.UPLOAD_FIELDS,
    )
