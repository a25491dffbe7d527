"""Legacy checkpoint layout: one folder per chunk, shared by all runs on a dataset.

`folders` and `saved_rows` have the schemas of the chunk_folders and chunk_rows tables. These
checkpoints may contain duplicate, unrelated or unreadable folders, as well as chunks written
with different settings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.names import (
    CHUNK_PREFIX,
    column,
    extract_first_number,
    parse_canonical_chunk_no,
)
from sparklingo.operators.chunks import CHUNK_SIZE, assign_chunks
from sparklingo.operators.joins import skew_join
from sparklingo.operators.numbering import add_row_numbers
from sparklingo.operators.reshape import unpivot_to_cells


def translated_column_name(source_column: str) -> str:
    """Return the name of the saved column that holds the translation of `source_column`."""
    return f"{source_column}_translated"


def unpivot_saved_translations(
    saved_rows: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per translated cell, with `column_name`, `text` and `translation`."""
    cells = unpivot_to_cells(
        saved_rows,
        id_columns,
        columns,
        translation=lambda name: column(translated_column_name(name)),
    )
    return cells.filter(F.col("translation").isNotNull())


def is_chunk_folder() -> Column:
    """Return whether a merge includes the folder. Copies such as `bak_chunk_00003` also match."""
    return F.col("name").contains(CHUNK_PREFIX)


def filter_canonical_folders(folders: DataFrame) -> DataFrame:
    """Keep folders with a canonical chunk name (at most one per chunk) and add `chunk_no`."""
    parsed_folders = folders.withColumn(
        "chunk_no", parse_canonical_chunk_no(F.col("name"))
    )
    return parsed_folders.filter(F.col("chunk_no").isNotNull())


def read_chunks(folders: DataFrame, saved_rows: DataFrame) -> DataFrame:
    """Report each chunk folder's load status and row counts; unreadable folders are skipped."""
    row_counts = saved_rows.groupBy("folder_id").agg(F.count("*").alias("_size"))
    is_readable = F.col("readable")
    row_count = F.coalesce("_size", F.lit(0))
    return (
        folders.filter(is_chunk_folder())
        .join(row_counts, "folder_id", "left")
        .select(
            "folder_id",
            "dataset",
            "name",
            F.when(is_readable, "loaded").otherwise("skipped").alias("status"),
            F.when(is_readable, row_count).otherwise(0).alias("rows_loaded"),
            F.when(is_readable, 0).otherwise(row_count).alias("rows_lost"),
        )
    )


def merge_chunks(folders: DataFrame, saved_rows: DataFrame) -> DataFrame:
    """Return the rows of all readable chunk folders, with their `position` in the merged dataset.

    Chunks are sorted numerically rather than by name, so chunk 100000 follows chunk 99999; folders
    without a number come last. Rows are not deduplicated and gaps are allowed.
    """
    readable_folders = folders.filter(F.col("readable") & is_chunk_folder()).select(
        "folder_id",
        "dataset",
        "name",
        extract_first_number(F.col("name")).alias("chunk_no"),
    )
    order_by = [F.isnull("chunk_no"), "chunk_no", "name", "row_no", "folder_id"]
    return add_row_numbers(
        skew_join(saved_rows, readable_folders, ["folder_id"]), order_by, ["dataset"]
    )


def find_unfinished_chunks(
    rows: DataFrame, folders: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return chunks with no readable folder and the `reason`. Expects one split per dataset."""
    chunk_key = ["dataset", "chunk_no"]
    expected_chunks = (
        assign_chunks(rows, ["row_id"], ["dataset"], chunk_size)
        .groupBy(*chunk_key)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    existing_chunks = (
        filter_canonical_folders(folders)
        .groupBy(*chunk_key)
        .agg(F.bool_or("readable").alias("_done"))
    )
    reason = F.when(F.isnull("_done"), "missing").when(~F.col("_done"), "unreadable")
    return (
        expected_chunks.join(existing_chunks, chunk_key, "left")
        .filter(reason.isNotNull())
        .select(
            *chunk_key, reason.alias("reason"), "n_rows", "first_row_id", "last_row_id"
        )
    )
