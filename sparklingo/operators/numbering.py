"""Exact row numbers and running totals within groups of any size.

A window partitioned by group sends each whole group to one task. This module instead partitions the
table into roughly equal key ranges, so a large group spans many tasks and small groups share one:

1. count the rows, and sample the keys to choose the range bounds;
2. for each range, count the rows of the one group that continues into the next range;
3. shuffle once by range, number rows locally, and add the group's offset from earlier ranges.

The first two steps read only the key columns and collect one small row per range. Bounds and
offsets are embedded in the plan as literals, so a retried task produces the same numbers.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from sparklingo.functions.names import column, div
from sparklingo.session import materialize, task_count
from sparklingo.sources.formats import TIMESTAMP_OPTIONS

ROWS_PER_RANGE = 250_000
_MIN_ROWS_PER_RANGE = 4
# At these sample sizes, range sizes vary by about 3% and 22% respectively.
_SAMPLES_PER_RANGE = 1_000
_MIN_SAMPLES_PER_RANGE = 20
# A single task sorts the sample, so its size is capped. This also caps the number of ranges.
MAX_SAMPLES = 1_000_000
MAX_SAMPLE_BYTES = 200_000_000
_RANGE_COL = "_range_no"
_SALT_COL = "_copy_no"


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
    name: str = "position",
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add `name`, a zero-based row number per group, by `order_by` (ascending, nulls first).

    `totals` maps new column names to integer columns; each new column holds the running total of
    the preceding rows in the group. `df` is evaluated more than once and must be deterministic.
    """
    return Numbering(df, order_by, within, name, totals).rows()


class Numbering:
    """Two-phase `add_row_numbers`: the constructor runs the counting passes and `rows` uses them.

    `tie_break` orders rows with equal `order_by` values and is not read in those passes.
    Pass `n_rows` to skip the initial count if it is already known.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[str | Column],
        within: Sequence[str] = (),
        name: str = "position",
        totals: Mapping[str, str] | None = None,
        tie_break: Sequence[str] = (),
        n_rows: int | None = None,
    ):
        if not order_by:
            raise ValueError("Numbering rows needs at least one column to order by.")
        self.n_rows = df.count() if n_rows is None else n_rows
        self._name = name
        self._totals = dict(totals or {})
        self._group = _to_columns(within)
        self._order = _to_columns([*order_by, *tie_break])
        partitioner = _RangePartitioner(
            df, self._group, _to_columns(order_by), self.n_rows, MAX_SAMPLES
        )
        if partitioner.one_key_fills_a_range:
            # Duplicates are interchangeable, so any materialized salt can split them across ranges.
            df = materialize(
                df.withColumn(_SALT_COL, F.monotonically_increasing_id()), "copies"
            )
            self._order.append(F.col(_SALT_COL))
            max_samples = _max_sample_size(df, [*self._group, *self._order])
            partitioner = _RangePartitioner(
                df, self._group, self._order, self.n_rows, max_samples
            )
        self._df, self._ranges = df, partitioner
        weights = [F.lit(1), *map(column, self._totals.values())]
        self._starts, self._carries = partitioner.tally(df, weights)

    def rows(self) -> DataFrame:
        """Return all numbered rows, globally sorted by the group and order columns."""
        return self._numbered(self._df).drop(_RANGE_COL, _SALT_COL)

    def span(self, rank_column: str, start: int, stop: int) -> DataFrame:
        """Return the rows whose rank across groups, added as `rank_column`, is in [start, stop).

        Key ranges outside this interval are filtered out before the shuffle.
        """
        covers_all_rows = start <= 0 and stop >= self.n_rows
        first, last = (
            bisect_right(self._starts, rank) - 1 for rank in (start, stop - 1)
        )
        rows = self._numbered(
            self._df
            if covers_all_rows
            else self._df.filter(self._ranges.hold(first, last))
        )
        range_window = Window.partitionBy(_RANGE_COL).orderBy(
            *self._group, *self._order
        )
        rank = F.row_number().over(range_window) - 1 + _lookup_by_range(self._starts)
        rows = rows.withColumn(rank_column, rank).drop(_RANGE_COL, _SALT_COL)
        return (
            rows
            if covers_all_rows
            else rows.filter(column(rank_column).between(start, stop - 1))
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(_RANGE_COL, *self._group).orderBy(
            *self._order
        )
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        local_values = {self._name: F.row_number().over(group_window) - 1}
        for total_column, weight_column in self._totals.items():
            local_values[total_column] = F.coalesce(
                F.sum(column(weight_column)).over(preceding_window), F.lit(0)
            )
        output_columns = {
            name: local_values[name] + offset
            for name, offset in zip(local_values, self._carries)
        }
        ranged_df = self._ranges.place(df)
        return ranged_df.repartitionById(self._ranges.count, _RANGE_COL).withColumns(
            output_columns
        )


class _RangePartitioner:
    """Partition on sampled bounds of the (group, order) key; range i is [bound i - 1, bound i)."""

    def __init__(
        self,
        df: DataFrame,
        group_columns: list[Column],
        order_columns: list[Column],
        n_rows: int,
        max_samples: int,
    ):
        group_columns = group_columns or [F.lit(0)]
        # Spark compares flat structs several times faster than nested structs.
        self._group = _as_struct(group_columns)
        self._key = _as_struct([*group_columns, *order_columns])
        keys = df.select(self._key.alias("key"))
        self._key_type = keys.schema["key"].dataType
        self._group_type = self._key_type[: len(group_columns)]
        target_ranges = max(
            task_count(df.sparkSession), math.ceil(n_rows / ROWS_PER_RANGE)
        )
        n_ranges = min(
            target_ranges,
            n_rows // _MIN_ROWS_PER_RANGE,
            max_samples // _MIN_SAMPLES_PER_RANGE,
        )
        fraction = min(n_ranges * _SAMPLES_PER_RANGE, max_samples, n_rows) / max(
            n_rows, 1
        )
        bounds = _compute_range_bounds(
            keys.sample(fraction, seed=0), self._group_type.names, n_ranges
        )
        self._bounds = [row.key for row in bounds]
        self._groups = [row.group for row in bounds]
        self.count = len(bounds) + 1
        self.one_key_fills_a_range = any(
            low == high for low, high in pairwise(self._bounds)
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add each row's range index (the number of bounds <= its key) using binary search."""
        range_index = F.col(_RANGE_COL)
        key = F.col("_range_key")
        ranged_df = df.withColumns({"_range_key": self._key, _RANGE_COL: F.lit(0)})
        # Each step determines one bit of the index. Separate projections get code generation,
        # whereas a loop inside a single expression would not.
        for bit in reversed(range(len(self._bounds).bit_length())):
            midpoints = _array_literal(
                self._bounds[2**bit - 1 :: 2 ** (bit + 1)], self._key_type
            )
            in_upper_half = F.when(F.get(midpoints, range_index) <= key, 1).otherwise(0)
            ranged_df = ranged_df.withColumn(
                _RANGE_COL, range_index * 2 + in_upper_half
            )
        return ranged_df.drop("_range_key")

    def hold(self, first: int, last: int) -> Column:
        """Return a predicate matching rows in ranges `first` to `last`, inclusive."""
        padded_bounds = ["null", *self._bounds, "null"]
        endpoints = _array_literal(
            [padded_bounds[first], padded_bounds[last + 1]], self._key_type
        )
        return ~((self._key < endpoints[0]) | (self._key >= endpoints[1])).eqNullSafe(
            True
        )

    def tally(
        self, df: DataFrame, weights: list[Column]
    ) -> tuple[list[int], list[Column]]:
        """Return each range's starting row offset, and one group offset column per weight.

        A group offset is the sum of that weight over the row's group in all earlier ranges.
        """
        if self.count == 1:
            return [0], [F.lit(0).cast("long")] * len(weights)
        boundary_groups = _array_literal(self._groups, self._group_type)
        in_trailing_group = F.get(boundary_groups, F.col(_RANGE_COL)) == self._group
        trailing_aggs = [F.sum(F.when(in_trailing_group, weight)) for weight in weights]
        range_stats = (
            self.place(df).groupBy(_RANGE_COL).agg(F.count("*"), *trailing_aggs)
        )
        stats_by_range = {row[0]: row[1:] for row in range_stats.collect()}
        empty_stats = (0,) * (1 + len(weights))
        row_counts, *trailing_sums = zip(
            *(stats_by_range.get(index, empty_stats) for index in range(self.count - 1))
        )

        in_leading_group = F.get(boundary_groups, F.col(_RANGE_COL) - 1) == self._group
        group_offsets = [
            _lookup_by_range(self._carried(sums)) for sums in trailing_sums
        ]
        range_starts = list(accumulate(row_counts, initial=0))
        return range_starts, [
            F.when(in_leading_group, offset).otherwise(0) for offset in group_offsets
        ]

    def _carried(self, trailing_sums: Sequence[int | None]) -> list[int]:
        """Accumulate each range's trailing-group sum, resetting whenever the group changes."""
        offsets = [0]
        for value, (lower_group, upper_group) in zip(
            trailing_sums, pairwise([None, *self._groups])
        ):
            offsets.append(
                (value or 0) + (offsets[-1] if lower_group == upper_group else 0)
            )
        return offsets


def _max_sample_size(df: DataFrame, key: list[Column]) -> int:
    """Return the sample size limit, capped by bytes because keys can contain entire texts."""
    avg_key_bytes = df.agg(F.avg(F.octet_length(F.to_json(_as_struct(key))))).first()[0]
    return min(MAX_SAMPLES, int(MAX_SAMPLE_BYTES / avg_key_bytes))


def _compute_range_bounds(
    sample: DataFrame, group_fields: list[str], n_ranges: int
) -> list[Row]:
    """Return the keys that split a sample into equal ranges, and their groups, both as JSON."""
    if n_ranges <= 1:
        return []
    bounds = F.transform(
        F.sequence(F.lit(1), F.lit(n_ranges - 1)),
        lambda i: F.get(
            "keys", div(i.cast("long") * F.size("keys"), n_ranges).cast("int")
        ),
    )
    return (
        sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .select(F.inline(bounds))
        .select(
            F.to_json(F.struct("*"), TIMESTAMP_OPTIONS).alias("key"),
            F.to_json(F.struct(*group_fields), TIMESTAMP_OPTIONS).alias("group"),
        )
        .collect()
    )


def _array_literal(values: Sequence[str | int], element_type: DataType) -> Column:
    """Build an array literal from JSON values, passed as one string to avoid a JVM call each."""
    return F.from_json(
        F.lit(f"[{','.join(map(str, values))}]"), ArrayType(element_type)
    )


def _lookup_by_range(values: list[int]) -> Column:
    return F.get(_array_literal(values, LongType()), F.col(_RANGE_COL))


def _to_columns(keys: Sequence[str | Column]) -> list[Column]:
    return [column(key) if isinstance(key, str) else key for key in keys]


def _as_struct(columns: list[Column]) -> Column:
    return F.struct(*(value.alias(f"k{index}") for index, value in enumerate(columns)))
