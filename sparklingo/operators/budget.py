"""Inference cost estimation: token budgets, preflight checks and approximate statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.names import column
from sparklingo.functions.prompts import DEFAULT_TEMPLATE, Template
from sparklingo.functions.text import has_content
from sparklingo.functions.tokens import DEFAULT_MAX_TOKENS, Tokenizer, WordTokenizer
from sparklingo.operators.chunks import CHUNK_SIZE, assign_chunks
from sparklingo.operators.reshape import unpivot_to_cells
from sparklingo.operators.translate import Translator
from sparklingo.session import materialize

PERMILLES = (500, 900, 990, 999)
# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_SKETCH_BITS = 14


def token_budget(
    df: DataFrame,
    text: Column,
    src: str | Column,
    trg: str | Column,
    template: Template = DEFAULT_TEMPLATE,
    tokenizer: Tokenizer = WordTokenizer(),
    max_tokens: int = DEFAULT_MAX_TOKENS,
) -> DataFrame:
    """Add `prompt_tokens`, the remaining `max_new_tokens` under `max_tokens`, and a `fits` flag.

    The prompt is `template` rendered with `text`. All three columns are null if `text` is null.
    """
    token_count = F.col("prompt_tokens")
    max_new_tokens = F.when(token_count >= max_tokens, 0).otherwise(
        max_tokens - token_count
    )
    with_counts = df.withColumn(
        "prompt_tokens", tokenizer.count_prompt(text, src, trg, template)
    )
    return with_counts.withColumns(
        {"max_new_tokens": max_new_tokens, "fits": token_count < max_tokens}
    )


def build_preflight_report(
    df: DataFrame,
    columns: Sequence[str],
    translator: Translator,
    order_by: Sequence[str],
    within: Sequence[str],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Count null, blank and over-budget cells, model calls and prompt tokens per split.

    `rows_at_risk` counts the rows that the compatibility rules would drop because their chunk
    contains a null or empty cell. Texts are reduced to counts before any shuffle.
    """
    cells = {f"_tokens_{index}": column(name) for index, name in enumerate(columns)}
    with_counts = df.withColumns(
        {name: translator.prompt_tokens(cell) for name, cell in cells.items()}
    )
    costs = [
        _cell_costs(cell, F.col(name), translator.max_tokens)
        for name, cell in cells.items()
    ]
    row_metrics = {"n_rows": F.lit(1)} | {
        name: sum(cost[name] for cost in costs) for name in costs[0]
    }
    at_risk = reduce(or_, (cell.isNull() | (cell == "") for cell in cells.values()))
    row_costs = with_counts.select(
        *map(column, [*within, *order_by]),
        at_risk.alias("_at_risk"),
        *(value.alias(name) for name, value in row_metrics.items()),
    )
    sums = [F.sum(name).alias(name) for name in row_metrics]
    chunk_costs = (
        assign_chunks(materialize(row_costs, "row-costs"), order_by, within, chunk_size)
        .groupBy(*within, "chunk_no")
        .agg(F.bool_or("_at_risk").alias("_at_risk"), *sums)
    )
    rows_at_risk = F.sum(F.when(F.col("_at_risk"), F.col("n_rows")).otherwise(0))
    return chunk_costs.groupBy(*within).agg(*sums, rows_at_risk.alias("rows_at_risk"))


def _cell_costs(
    cell: Column, token_count: Column, max_tokens: int | None
) -> dict[str, Column]:
    """Return a cell's contribution to each metric. `token_count` is null if no call is needed."""
    over_budget = F.coalesce(token_count >= F.lit(max_tokens), F.lit(False))
    needs_call = token_count.isNotNull() & ~over_budget
    return {
        "null_cells": cell.isNull().cast("int"),
        "blank_cells": (cell.isNotNull() & token_count.isNull()).cast("int"),
        "over_budget_cells": over_budget.cast("int"),
        "model_calls": needs_call.cast("int"),
        "prompt_tokens": F.when(needs_call, token_count).otherwise(0),
    }


def approx_prompt_lengths(
    df: DataFrame,
    columns: Sequence[str],
    translator: Translator,
    group_by: Sequence[str],
    permilles: Sequence[int] = PERMILLES,
) -> DataFrame:
    """Estimate prompt length quantiles per group and column in one pass with mergeable sketches."""
    text = F.col("text")
    quantiles = [permille / 1000 for permille in permilles]
    return (
        unpivot_to_cells(df, group_by, columns)
        .filter(has_content(text))
        .withColumn("_tokens", translator.prompt_tokens(text))
        .groupBy(*group_by, "column_name")
        .agg(
            F.count("*").alias("n_cells"),
            F.percentile_approx("_tokens", quantiles, _QUANTILE_ACCURACY).alias(
                "prompt_tokens"
            ),
        )
        .withColumn("permille", F.lit(list(permilles)))
        .select(
            *group_by,
            "column_name",
            "n_cells",
            F.inline(F.arrays_zip("permille", "prompt_tokens")),
        )
        .select(*group_by, "column_name", "permille", "n_cells", "prompt_tokens")
    )


def approx_model_calls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-blank cells and estimate the number of distinct texts, per `dataset` and overall.

    The overall row merges the per-dataset HyperLogLog sketches, so no text is shuffled.
    """
    text = F.col("text")
    sketches = (
        unpivot_to_cells(df, ["dataset"], columns)
        .select("dataset", F.when(has_content(text), F.xxhash64(text)).alias("_hash"))
        .groupBy("dataset")
        .agg(
            F.count("_hash").alias("n_cells"),
            F.hll_sketch_agg("_hash", _SKETCH_BITS).alias("_sketch"),
        )
    )
    overall = sketches.agg(
        F.lit("").alias("dataset"),
        F.coalesce(F.sum("n_cells"), F.lit(0)).alias("n_cells"),
        F.hll_union_agg("_sketch", allowDifferentLgConfigK=True).alias("_sketch"),
    )
    estimate = F.least(F.hll_sketch_estimate("_sketch"), F.col("n_cells"))
    return (
        sketches.withColumn("scope", F.lit("dataset"))
        .unionByName(overall.withColumn("scope", F.lit("all")))
        .select("scope", "dataset", "n_cells", estimate.alias("distinct_cells"))
    )
