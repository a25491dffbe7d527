"""Length-bucketed batching, to reduce the cost of padding prompts to the longest in a batch."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklingo.functions.names import column, div
from sparklingo.functions.text import has_content
from sparklingo.operators.translate import (
    RESULTS_COL,
    Translator,
    validate_columns,
    translate_list,
)
from sparklingo.session import task_count

# Each task leaves one partial batch per length bucket; at this many cells the overhead is small.
_MIN_CELLS_PER_TASK = 2_000
_MAX_CELLS_PER_TASK = 250_000


@dataclass(frozen=True)
class BatchLimits:
    """Per-batch limits on cell count, longest-to-shortest prompt ratio and padded token count."""

    max_cells: int = 32
    max_ratio: float = 1.25
    max_padded_tokens: int = 8000

    def __post_init__(self) -> None:
        if self.max_cells < 1 or self.max_padded_tokens < 1 or self.max_ratio < 1.01:
            raise ValueError(
                "Batch limits need a cell, a token and a ratio of 1.01 or more."
            )

    def band(self, token_count: Column) -> Column:
        """Return the length bucket. Lengths in a bucket differ by at most a factor of `max_ratio`."""
        return F.floor(F.log(token_count) / math.log(self.max_ratio)).cast("int")

    def capacity(self, bucket: Column) -> Column:
        """Return the batch size for a bucket, based on its maximum prompt length and at least 1."""
        max_length = F.ceil(F.pow(F.lit(self.max_ratio), bucket + 1))
        max_prompts = div(F.lit(self.max_padded_tokens), max_length)
        return F.greatest(F.least(max_prompts, F.lit(self.max_cells)), F.lit(1))


def translate_in_length_batches(
    df: DataFrame,
    key_columns: Sequence[str],
    text_column: str,
    translator: Translator,
    limits: BatchLimits = BatchLimits(),
) -> DataFrame:
    """Translate one column with one model call per batch of similar-length prompts.

    Returns `key_columns` (a unique key), `prompt_tokens`, `batch_id`, the translation and `error`.
    Cells are shuffled once, by key rather than by length, so common lengths cause no skew and every
    task gets the same length distribution. Each task then buckets its cells by length and splits
    the buckets into batches.
    """
    validate_columns(df.schema, [text_column], translator)
    text = column(text_column)
    keys = [column(name) for name in key_columns]
    token_count = F.col("prompt_tokens")
    bucket = F.col("_band")
    row_index = (
        F.row_number().over(
            Window.partitionBy("_task", bucket).orderBy(token_count, *keys)
        )
        - 1
    )
    batches = (
        _repartition_by_task(df.select(*keys, text.alias("_text")), keys)
        .withColumn("prompt_tokens", translator.prompt_tokens(F.col("_text")))
        .withColumn("_band", limits.band(token_count))
        .withColumn("_slot", div(row_index, limits.capacity(bucket)))
        .groupBy("_task", "_band", "_slot")
        .agg(F.collect_list(F.struct(*keys, token_count, "_text")).alias("_batch"))
        .select(F.concat_ws("-", "_task", "_band", "_slot").alias("_id"), "_batch")
    )
    translated = translate_list(
        batches, F.col("_batch._text"), translator, as_one_batch=True
    )
    cell, result = F.col("_batch"), F.col(RESULTS_COL)
    return translated.select(
        "_id", F.inline(F.arrays_zip("_batch", RESULTS_COL))
    ).select(
        *(cell[name].alias(name) for name in (*key_columns, "prompt_tokens")),
        F.when(cell["prompt_tokens"].isNotNull(), F.col("_id")).alias("batch_id"),
        result["translation"].alias(translator.output_name(text_column)),
        result["error"].alias("error"),
    )


def _repartition_by_task(cells: DataFrame, keys: list[Column]) -> DataFrame:
    """Add `_task` and repartition by it. Model calls use only as many tasks as they can fill."""
    needs_call = has_content(F.col("_text"))
    n_rows, n_calls = cells.agg(F.count("*"), F.count_if(needs_call)).first()
    n_tasks = max(
        task_count(cells.sparkSession), math.ceil(n_rows / _MAX_CELLS_PER_TASK)
    )
    n_inference_tasks = max(1, min(n_tasks, n_calls // _MIN_CELLS_PER_TASK))
    task_id = F.pmod(
        F.hash(*keys), F.when(needs_call, n_inference_tasks).otherwise(n_tasks)
    )
    return cells.withColumn("_task", task_id).repartitionById(n_tasks, "_task")
