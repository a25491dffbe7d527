"""Retry translation with increasing token limits, using large limits only where needed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.errors import OVER_BUDGET, TRUNCATED
from sparklingo.functions.names import column
from sparklingo.functions.text import has_content
from sparklingo.operators.translate import Translator, validate_columns
from sparklingo.plans.saved_cells import translate_with_checkpoints

TOKEN_LIMITS = (200, 800, 3200, 12800)


def retry_truncated_cells(
    df: DataFrame,
    text_column: str,
    translator: Translator,
    work_dir: str,
    limits: Sequence[int] = TOKEN_LIMITS,
) -> DataFrame:
    """Translate a column with each of `limits` in turn, retrying only cells that hit the limit.

    Adds the translation, its `error`, the number of `attempts`, and a `gave_up` flag for cells that
    still exceed the last limit. Each attempt is checkpointed in waves under `work_dir`, so a rerun
    never resends a row with a limit it has already tried. Truncated text is never returned.
    """
    validate_columns(df.schema, [text_column], translator)
    if not limits or list(limits) != sorted(set(limits)):
        raise ValueError("The token limits must rise.")
    if translator.compatibility:
        raise ValueError(
            "The compatibility rules keep cut-off text, so nothing would be retried."
        )
    needs_call = has_content(column(text_column)).cast("int")

    finished_dfs = []
    pending_df = df
    n_pending = df.count()
    for attempt, limit in enumerate(limits, start=1):
        attempt_translator = replace(translator, max_tokens=limit)
        attempt_dir = f"{work_dir}/limit-{limit}"
        attempt_df = translate_with_checkpoints(
            pending_df,
            df.columns,
            text_column,
            attempt_translator,
            attempt_dir,
            at_most=n_pending,
        ).withColumn("attempts", attempt * needs_call)
        pending_df = attempt_df.filter(_is_truncated()).select(*map(column, df.columns))
        if attempt == len(limits) or not (n_pending := pending_df.count()):
            finished_dfs.append(attempt_df)
            break
        finished_dfs.append(attempt_df.filter(~_is_truncated()))

    return (
        reduce(DataFrame.unionByName, finished_dfs)
        .withColumn("gave_up", _is_truncated())
        .withColumnRenamed("translation", translator.output_name(text_column))
    )


def _is_truncated() -> Column:
    return F.col("error").isNotNull() & F.col("error").isin(TRUNCATED, OVER_BUDGET)
