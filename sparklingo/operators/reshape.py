"""Reshaping helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.names import column
from sparklingo.session import task_count

_VALUES_PER_BLOCK = 10_000


def unpivot_to_cells(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    **extra_columns: Callable[[str], Column],
) -> DataFrame:
    """Unpivot `columns` to one row per cell, with its `column_name` and `text`.

    `extra_columns` defines additional output columns, each as a function of the source column name.
    """

    def build_cell_struct(name: str) -> Column:
        extra_fields = (
            column_fn(name).alias(alias) for alias, column_fn in extra_columns.items()
        )
        return F.struct(
            F.lit(name).alias("column_name"), column(name).alias("text"), *extra_fields
        )

    return df.select(
        *map(column, id_columns), F.inline(F.array(*map(build_cell_struct, columns)))
    )


def get_latest_rows(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest `order_by` per key, plus any per-key `aggregates`.

    Unlike a window, this aggregates before the shuffle, so a hot key shuffles one row per task.
    """
    value_struct = F.struct(*(column(name) for name in df.columns if name not in key))
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    key_columns = [column(name) for name in key]
    latest_rows = df.groupBy(*key_columns).agg(
        F.max_by(value_struct, F.struct(*order_by)).alias("_row"), *extra_aggs
    )
    return latest_rows.select(*key_columns, "_row.*", *aggregates)


def explode_range(df: DataFrame, start: Column, stop: Column, name: str) -> DataFrame:
    """Explode each row into one row per integer in [start, stop).

    Ranges are first split into blocks and repartitioned, so a long range is neither built as a
    single array nor processed by a single task.
    """
    ranges = df.withColumns({"_start": start.cast("long"), "_stop": stop.cast("long")})
    block_starts = F.sequence("_start", F.col("_stop") - 1, F.lit(_VALUES_PER_BLOCK))
    blocks = ranges.withColumn(
        "_start", F.explode(F.when(F.col("_start") < F.col("_stop"), block_starts))
    )
    block_end = F.least(F.col("_start") + _VALUES_PER_BLOCK, F.col("_stop")) - 1
    return (
        blocks.repartition(task_count(df.sparkSession))
        .withColumn(name, F.explode(F.sequence("_start", block_end)))
        .drop("_start", "_stop")
    )
