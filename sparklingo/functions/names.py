"""Helpers for column name quoting, chunk naming and chunk number arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chunk directory names are this prefix plus the chunk number, zero-padded to at least five digits.
CHUNK_PREFIX = "chunk_"
CHUNK_DIGITS = 5


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without the precision loss of casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def chunk_count(n_rows: Column, chunk_size: Column | int) -> Column:
    """Return the number of chunks needed for `n_rows` rows, or 0 if `chunk_size` is below 1."""
    size = F.lit(chunk_size)
    return F.when(size >= 1, div(n_rows + size - 1, size)).otherwise(0)


def planned_chunk_size(
    chunk_no: Column, n_rows: Column, chunk_size: Column | int
) -> Column:
    """Return a chunk's expected row count, or 0 if out of range. The last chunk may be smaller."""
    in_range = (chunk_no >= 0) & (chunk_no < chunk_count(n_rows, chunk_size))
    remaining = F.try_subtract(n_rows, F.try_multiply(chunk_no, F.lit(chunk_size)))
    return F.when(in_range, F.least(remaining, F.lit(chunk_size))).otherwise(0)


def chunk_name(chunk_no: Column) -> Column:
    """Return the canonical directory name of a chunk, such as `chunk_00042`."""
    digits = chunk_no.cast("string")
    width = F.greatest(F.length(digits), F.lit(CHUNK_DIGITS))
    return F.concat(F.lit(CHUNK_PREFIX), F.lpad(digits, width, "0"))


def extract_first_number(name: Column) -> Column:
    """Parse the first digit sequence in `name`; null if there is none or it overflows a long."""
    return F.regexp_substr(name, F.lit("[0-9]+")).try_cast("long")


def parse_canonical_chunk_no(name: Column) -> Column:
    """Parse the chunk number from a canonical name; null for copies and unrelated names."""
    number = extract_first_number(name)
    return F.when(chunk_name(number) == name, number)
