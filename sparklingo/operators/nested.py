"""Translate cells that need multiple prompts: chat messages and texts too long for one prompt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.names import column
from sparklingo.functions.text import has_content, pieces
from sparklingo.operators.translate import (
    RESULTS_COL,
    Translator,
    validate_columns,
    translate_list,
)

WORDS_PER_SEGMENT = 500


def translate_messages(
    df: DataFrame, messages_column: str, translator: Translator, field: str = "content"
) -> DataFrame:
    """Translate `field` in an array of structs, adding the new array, `n_translated` and `errors`.

    Turns are translated within their row, without a shuffle, which preserves their order, other
    fields, null turns and null arrays. `n_translated` counts the turns the model translated.
    If a turn fails, its `field` is null and `errors` maps its index to the reason.
    """
    turns = column(messages_column)
    results = F.col(RESULTS_COL)
    translations = results["translation"]
    translated_turns = F.zip_with(
        turns, translations, lambda turn, text: turn.withField(field, text)
    )
    successful_turns = F.filter(
        turns, lambda turn, i: has_content(turn[field]) & results[i]["error"].isNull()
    )
    error_entries = F.transform(results, lambda result, i: F.struct(i, result["error"]))
    errors = F.map_filter(
        F.map_from_entries(error_entries), lambda _, error: error.isNotNull()
    )
    return (
        translate_list(df, turns[field], translator)
        .withColumn(translator.output_name(messages_column), translated_turns)
        .withColumn(
            "n_translated", F.zeroifnull(F.array_size(successful_turns)).cast("long")
        )
        .withColumn("errors", F.coalesce(errors, F.create_map()))
        .drop(RESULTS_COL)
    )


def translate_long_cells(
    df: DataFrame,
    text_column: str,
    translator: Translator,
    max_words: int = WORDS_PER_SEGMENT,
) -> DataFrame:
    """Translate texts in segments of up to `max_words` words, joined in order with single spaces.

    Adds `n_pieces`, the translation and `error`. Segments stay within their row, so there is no
    shuffle. If any segment fails, the row gets that error and a null translation rather than a
    partial one.
    """
    validate_columns(df.schema, [text_column], translator)
    results = F.col(RESULTS_COL)
    error = F.array_min(results["error"])
    translation = F.array_join(results["translation"], " ")
    output_columns = {
        "n_pieces": F.zeroifnull(F.array_size(results)).cast("long"),
        translator.output_name(text_column): F.when(error.isNull(), translation),
        "error": error,
    }
    segments = pieces(column(text_column), max_words)
    return (
        translate_list(df, segments, translator)
        .withColumns(output_columns)
        .drop(RESULTS_COL)
    )
