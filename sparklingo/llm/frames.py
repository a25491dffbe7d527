"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import islice
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparklingo.session import prepare_workers

# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"

Batches = Iterator[pa.RecordBatch]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def join_on_expressions(
    left: DataFrame, right: DataFrame, on: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join `right` to `left` on key expressions, avoiding column name collisions.

    `on` maps each join key of `right` to an expression over `left`; comparisons are null-safe. The
    other columns of `right` are added, overwriting any with the same name. As in `skew_join`, each
    side gets its own shuffle, so adaptive query execution can split a hot key.
    """
    prefix = "_fact_"
    while any(name.lower().startswith(prefix) for name in left.columns):
        prefix += "_"
    prefixed = right.toDF(*(prefix + name for name in right.columns))
    condition = reduce(
        and_, (value.eqNullSafe(F.col(prefix + name)) for name, value in on.items())
    )
    new_columns = {
        name: F.col(prefix + name) for name in right.columns if name not in on
    }
    return (
        left.join(prefixed, condition, how)
        .withColumns(new_columns)
        .drop(*prefixed.columns)
    )


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply `mapInArrow` after making this package available on the workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(function, from_arrow_schema(schema))


def map_to_rows(
    df: DataFrame, function: Callable[[Batches], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply `map_batches` with a function that yields row tuples instead of batches."""
    return map_batches(
        df, lambda batches: rows_to_batches(function(batches), schema), schema
    )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_rows: int = 128
) -> Batches:
    """Convert an iterable of row tuples to Arrow record batches."""
    rows = iter(rows)
    while batch := list(islice(rows, batch_rows)):
        yield pa.record_batch([list(values) for values in zip(*batch)], schema=schema)
