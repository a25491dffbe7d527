"""Infer a column's type from all of its values, using JSON literal rules.

Unlike Spark's CSV schema inference, this never parses `007` as a number or a string as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIGINT = "bigint"
DOUBLE = "double"
BOOLEAN = "boolean"
NESTED = "nested"
STRING = "string"
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]*+)"
NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def infer_literal_type(text: Column) -> Column:
    """Return the narrowest type of `text` as an untrimmed JSON literal, or null for null input."""
    return (
        F.when(
            text.rlike(rf"\A{_INTEGER_PATTERN}\z") & text.try_cast(BIGINT).isNotNull(),
            BIGINT,
        )
        .when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), DOUBLE)
        .when(text.isin("true", "false"), BOOLEAN)
        .when(text.isNotNull(), STRING)
    )


def common_type(value_type: Column) -> Column:
    """Aggregate per-value types into their common type, falling back to string."""
    min_type = F.min(value_type)
    max_type = F.max(value_type)
    all_numeric = F.bool_and(value_type.isin(BIGINT, DOUBLE))
    return (
        F.when(min_type == max_type, min_type)
        .when(all_numeric, DOUBLE)
        .otherwise(STRING)
    )
