"""Reference-free quality checks that compare saved translations with their source text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.cleanup import strip_response_marker
from sparklingo.functions.text import has_content, numbers, strip

FAULT_TYPES = ("empty", "copied", "short", "long")


def flag_translation_faults(cells: DataFrame) -> DataFrame:
    """Add a nullable `fault` column and the source and translation lengths to each cell.

    A `translation` is flagged if it is empty, identical to `text`, or under half or over twice its
    length. A leading response marker and surrounding whitespace are ignored. Cells with a blank
    source or a null translation are dropped.
    """
    source = F.col("_source")
    result = F.col("_result")
    source_chars = F.col("source_chars")
    result_chars = F.col("result_chars")
    fault = (
        F.when(result_chars == 0, "empty")
        .when(result == source, "copied")
        .when(result_chars < source_chars / 2, "short")
        .when(result_chars / 2 > source_chars, "long")
    )
    text = F.col("text")
    translation = F.col("translation")
    return (
        cells.filter(has_content(text) & translation.isNotNull())
        .withColumns(
            {
                "_source": strip(text),
                "_result": strip(strip_response_marker(translation)),
            }
        )
        .withColumns(
            {"source_chars": F.length(source), "result_chars": F.length(result)}
        )
        .withColumn("fault", fault)
        .drop("_source", "_result")
    )


def score_translations(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the evaluated cell count, counts by fault type and length ratio per group."""
    flagged_df = flag_translation_faults(cells)
    return flagged_df.groupBy(*by).agg(
        F.count("*").alias("n_cells"),
        *(
            F.count_if(F.col("fault") == fault).alias(f"n_{fault}")
            for fault in FAULT_TYPES
        ),
        (F.sum("result_chars") / F.sum("source_chars")).alias("length_ratio"),
    )


def find_number_mismatches(cells: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the cells whose `translation` drops or adds a number relative to `text`.

    Numbers are compared as multisets of strings. Most cells match and are filtered out map-side,
    so only the numbers of mismatched cells are shuffled.
    """

    def tag_origin(col_name: str, in_source: int) -> Column:
        return F.transform(
            col_name, lambda n: F.struct(n.alias("_n"), F.lit(in_source).alias("_own"))
        )

    numbers_df = cells.select(
        *key,
        F.sort_array(numbers(F.col("text"))).alias("_source"),
        F.sort_array(numbers(F.col("translation"))).alias("_result"),
    )
    tagged = F.concat(tag_origin("_source", 1), tag_origin("_result", 0))
    count_diff = F.col("_surplus")
    return (
        numbers_df.select(
            *key, F.inline(F.when(F.col("_source") != F.col("_result"), tagged))
        )
        .groupBy(*key, "_n")
        .agg(
            F.sum("_own").alias("_own"), F.sum(2 * F.col("_own") - 1).alias("_surplus")
        )
        .groupBy(*key)
        .agg(
            F.sum("_own").alias("n_source"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("n_lost"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("n_added"),
        )
    )
