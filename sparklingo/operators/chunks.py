"""Chunks: groups of consecutive rows that are saved, skipped or dropped as a unit.

A chunk is a logical grouping identified by a column value, independent of Spark partitions or files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.names import chunk_count, chunk_name, column, div
from sparklingo.operators.joins import skew_join
from sparklingo.operators.numbering import add_row_numbers
from sparklingo.operators.reshape import explode_range
from sparklingo.session import materialize

CHUNK_SIZE = 20


def validate_chunk_size(chunk_size: int) -> None:
    """Raise `ValueError` if `chunk_size` is less than 1."""
    if chunk_size < 1:
        raise ValueError(f"The chunk size must be at least 1, not {chunk_size}.")


def assign_chunks(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add each row's `position` in its split, its `chunk_no`, and its `row_no` in that chunk."""
    validate_chunk_size(chunk_size)
    position = F.col("position")
    return add_row_numbers(df, order_by, within).withColumns(
        {
            "chunk_no": div(position, chunk_size),
            "row_no": (position % chunk_size).cast("int"),
        }
    )


def count_split_rows(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return the row count of each split as `split_rows`."""
    return df.groupBy(*map(column, within)).agg(F.count("*").alias("split_rows"))


def plan_chunks(
    df: DataFrame, within: Sequence[str] = (), chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return one row per chunk with its bounds, size and name, computed from row counts only."""
    validate_chunk_size(chunk_size)
    n_chunks = chunk_count(F.col("split_rows"), chunk_size)
    start = F.col("chunk_no") * chunk_size
    end = F.least(start + chunk_size, F.col("split_rows"))
    return explode_range(
        count_split_rows(df, within), F.lit(0), n_chunks, "chunk_no"
    ).select(
        *map(column, within),
        "chunk_no",
        start.alias("start_idx"),
        end.alias("end_idx"),
        (end - start).alias("n_rows"),
        chunk_name(F.col("chunk_no")).alias("name"),
    )


def slice_rows(df: DataFrame, start: int, end: int, by: str = "position") -> DataFrame:
    """Return the rows whose `by` column is in the range `[start, end)`."""
    return df.filter((column(by) >= start) & (column(by) < end))


def join_slices(df: DataFrame, slices: DataFrame, within: Sequence[str]) -> DataFrame:
    """Join each row of `slices` to the rows of `df` with a position in `[start_idx, end_idx)`.

    Slices are exploded into positions for an equi-join, so the cost scales with the result size.
    A range join would compare every slice with every row of its split.
    """
    slice_positions = explode_range(
        slices, F.col("start_idx"), F.col("end_idx"), "position"
    )
    return skew_join(slice_positions, df, [*within, "position"])


def restore_source_order(
    df: DataFrame, within: Sequence[str] = (), by: str = "position"
) -> DataFrame:
    """Sort saved rows back into source order, regardless of which run or task wrote them."""
    return df.orderBy(*map(column, within), column(by))


def find_chunk_gaps(
    split_sizes: DataFrame,
    completed: DataFrame,
    within: Sequence[str],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return the maximal ranges of planned chunks missing from `completed`, and where to resume.

    Uses a sweep line: each split opens a gap (+1) at chunk 0 and closes it (-1) at its end, and
    each completed chunk closes one gap and opens the next. Opposite events at the same position
    cancel out, so only the two boundaries of each gap need sorting. `completed` must not contain
    duplicate chunks.
    """

    def build_gap_events(
        df: DataFrame, gap_start: Column, gap_end: Column
    ) -> DataFrame:
        deltas = [(gap_start, 1), (gap_end, -1)]
        events = [
            F.struct(pos.cast("long").alias("at"), F.lit(delta).alias("step"))
            for pos, delta in deltas
        ]
        return df.select(*within, "split_rows", F.inline(F.array(*events)))

    chunk_no = F.col("chunk_no")
    n_chunks = chunk_count(F.col("split_rows"), chunk_size)
    completed_in_plan = skew_join(completed, split_sizes, within).filter(
        (chunk_no >= 0) & (chunk_no < n_chunks)
    )
    boundaries = (
        build_gap_events(split_sizes, F.lit(0), n_chunks)
        .unionByName(build_gap_events(completed_in_plan, chunk_no + 1, chunk_no))
        .groupBy(*within, "split_rows", "at")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
    )
    boundaries = materialize(boundaries, "gap-edges")
    gaps = (
        add_row_numbers(boundaries, ["at"], within)
        .groupBy(*within, "split_rows", div(F.col("position"), 2))
        .agg(F.min("at").alias("first_chunk"), F.max("at").alias("end"))
    )
    resume_points = boundaries.groupBy(*within).agg(F.min("at").alias("resume_at"))
    end_row = F.least(F.col("end") * chunk_size, F.col("split_rows"))
    return skew_join(gaps, resume_points, within).select(
        *within,
        "first_chunk",
        (F.col("end") - 1).alias("last_chunk"),
        (end_row - F.col("first_chunk") * chunk_size).alias("missing_rows"),
        "resume_at",
    )
