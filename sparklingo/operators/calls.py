"""Transformations on logged model calls, which follow the model_outputs table schema.

A cell may have multiple calls, and any record may be duplicated by redelivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.errors import BACKEND_ERROR, ECHO_NOT_FOUND
from sparklingo.functions.cleanup import clean_output, contains_echo, strip_echo
from sparklingo.operators.joins import skew_join
from sparklingo.operators.numbering import add_row_numbers
from sparklingo.operators.reshape import get_latest_rows
from sparklingo.operators.runs import with_defaults
from sparklingo.session import materialize

CHUNK_KEY = ("run_id", "chunk_no")
ROW_KEY = (*CHUNK_KEY, "row_id")
CELL_KEY = (*ROW_KEY, "column_name")
RECENCY_ORDER = ("finished_at", "output_id")
_SYSTEM_COLUMNS = ("model_id", "quantization")


def deduplicate_calls(calls: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `output_id` and the given columns, and drop duplicate records."""
    return calls.select("output_id", *columns).distinct()


def call_failed() -> Column:
    """Return whether the model reported an error or its output is null."""
    return F.col("error").isNotNull() | F.col("raw_output").isNull()


def call_error() -> Column:
    """Return the call's error code, or null if it produced a translation."""
    has_echo = contains_echo(F.col("raw_output"), F.col("prompt"))
    return F.when(call_failed(), BACKEND_ERROR).when(~has_echo, ECHO_NOT_FOUND)


def call_translation() -> Column:
    """Return the cleaned text after the echoed prompt, or null if the call has an error."""
    completion = strip_echo(F.col("raw_output"), F.col("prompt"))
    return F.when(call_error().isNull(), clean_output(completion))


def get_latest_calls(calls: DataFrame, *columns: Column) -> DataFrame:
    """Return the latest call for each cell, projecting to `columns` before the shuffle."""
    return get_latest_rows(
        calls.select(*CELL_KEY, *RECENCY_ORDER, *columns), CELL_KEY, RECENCY_ORDER
    )


def flag_failed_chunks(calls: DataFrame) -> DataFrame:
    """Apply the all-or-nothing rule: flag a row as `kept` only if no cell in its chunk failed."""
    cells = get_latest_calls(calls, call_failed().alias("_failed"))
    row_stats = cells.groupBy(*ROW_KEY).agg(
        F.count("*").alias("n_cells"), F.count_if("_failed").alias("failed_cells")
    )
    chunk_stats = cells.groupBy(*CHUNK_KEY).agg(
        F.count_if("_failed").alias("chunk_failed_cells")
    )
    return skew_join(row_stats, chunk_stats, CHUNK_KEY).withColumn(
        "kept", F.col("chunk_failed_cells") == 0
    )


def assemble_rows(calls: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot calls into rows with `<column>_translated` and `<column>_error` for each column.

    A failure affects only its own cell. A cell with no calls gets the error "missing".
    """
    result = F.struct(call_translation().alias("text"), call_error().alias("error"))
    cells = get_latest_calls(
        calls.filter(F.col("column_name").isin(*columns)), result.alias("_cell")
    )
    cell_by_column = {
        name: F.first(
            F.when(F.col("column_name") == name, F.col("_cell")), ignorenulls=True
        )
        for name in columns
    }
    return cells.groupBy(*ROW_KEY).agg(
        *(
            cell["text"].alias(f"{name}_translated")
            for name, cell in cell_by_column.items()
        ),
        *(
            F.nvl2(cell, cell["error"], F.lit("missing")).alias(f"{name}_error")
            for name, cell in cell_by_column.items()
        ),
    )


def build_latency_report(
    calls: DataFrame, runs: DataFrame, percentiles: Sequence[int] = (50, 95)
) -> DataFrame:
    """Report calls, failures, exact latency percentiles and throughput per model and quantization.

    Percentiles are computed from the cumulative counts of a latency histogram, so no single task
    has to process all calls for a heavily used model.
    """
    histogram = materialize(_count_calls_by_latency(calls, runs), "latencies")
    latency = F.col("_latency")
    n_calls = F.col("_calls")
    totals = histogram.groupBy(*_SYSTEM_COLUMNS).agg(
        F.sum(n_calls).alias("n_calls"),
        F.sum("_failed").alias("n_failed"),
        F.sum("_timed").alias("n_timed"),
        (F.sum("_chars") * 1000.0 / F.sum(latency * n_calls)).alias("chars_per_second"),
    )
    cumulative = add_row_numbers(
        histogram, [latency], _SYSTEM_COLUMNS, totals={"_faster": "_timed"}
    )

    def compute_percentile(percent: int) -> Column:
        reaches_rank = (F.col("_faster") + F.col("_timed")) * 100 >= F.col(
            "n_timed"
        ) * percent
        return F.min(F.when(reaches_rank, latency))

    percentile_columns = [f"p{percent}_ms" for percent in percentiles]
    return (
        skew_join(cumulative, totals, _SYSTEM_COLUMNS)
        .groupBy(*totals.columns)
        .agg(
            *(
                compute_percentile(percent).alias(name)
                for percent, name in zip(percentiles, percentile_columns)
            )
        )
        .select(
            *_SYSTEM_COLUMNS,
            "n_calls",
            "n_failed",
            "n_timed",
            *percentile_columns,
            "chars_per_second",
        )
    )


def _count_calls_by_latency(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Count calls per model, quantization and latency. Failed or untimed calls have null latency."""
    has_valid_latency = ~call_failed() & (F.col("latency_ms") > 0)
    call_metrics = deduplicate_calls(
        calls,
        "run_id",
        call_failed().alias("_failed"),
        F.when(has_valid_latency, F.col("latency_ms")).alias("_latency"),
        F.when(has_valid_latency, F.zeroifnull(F.length("source_text"))).alias(
            "_chars"
        ),
    )
    return (
        skew_join(call_metrics, with_defaults(runs), ["run_id"])
        .groupBy(*_SYSTEM_COLUMNS, "_latency")
        .agg(
            F.count("*").alias("_calls"),
            F.count_if("_failed").alias("_failed"),
            F.count("_latency").alias("_timed"),
            F.sum("_chars").alias("_chars"),
        )
    )
