"""Look up checkpointed translations for the cells of pending chunks, keyed by a hash of the text.

Inserting one row shifts every later chunk of its dataset. Those chunks are rewritten, but only
text that has not yet been translated for that dataset is sent to the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.names import column
from sparklingo.operators.joins import skew_join
from sparklingo.plans.checkpoint import CELL_KEYS_COL, ERRORS_COL, RUN_COL

CACHED_COL = "_known"
_KEY, _ANSWER = "_known_key", "_known_answer"
HELPER_COLUMNS = (CACHED_COL, _KEY, _ANSWER)


def build_translation_cache(
    saved_df: DataFrame,
    within: Sequence[str],
    columns: Sequence[str],
    output_columns: Sequence[str],
) -> DataFrame:
    """Return the latest successful translation per group and text, across all source columns."""
    cells = [
        F.struct(
            F.col(CELL_KEYS_COL)[index].alias(_KEY),
            F.when(~F.map_contains_key(ERRORS_COL, name), column(output_name)).alias(
                _ANSWER
            ),
        )
        for index, (name, output_name) in enumerate(zip(columns, output_columns))
    ]
    return (
        saved_df.select(*map(column, within), RUN_COL, F.inline(F.array(*cells)))
        .filter(F.isnotnull(_KEY) & F.isnotnull(_ANSWER))
        .groupBy(*map(column, within), _KEY)
        .agg(F.max(F.struct(RUN_COL, _ANSWER))[_ANSWER].alias(_ANSWER))
    )


def with_cached_translations(
    df: DataFrame,
    cache_df: DataFrame,
    within: Sequence[str],
    cache_keys: Sequence[Column],
) -> DataFrame:
    """Add `_known`, an array with the cached translation for each of `cache_keys`, or null.

    `cache_df` comes from `build_translation_cache`. On a cache miss, any entry that the row
    already has is preserved.
    """
    if CACHED_COL not in df.columns:
        df = df.withColumn(CACHED_COL, F.lit(None).cast("array<string>"))
    for index, key in enumerate(cache_keys):
        keyed_df = df.withColumn(_KEY, key)
        joined_df = skew_join(
            keyed_df, cache_df, [*within, _KEY], "left", nulls_match=True
        )
        entries = [F.get(CACHED_COL, i) for i in range(len(cache_keys))]
        entries[index] = F.coalesce(_ANSWER, entries[index])
        df = joined_df.withColumn(CACHED_COL, F.array(*entries)).drop(_KEY, _ANSWER)
    return df
