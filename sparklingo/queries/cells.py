"""Cell translation queries: basic, deduplicated, incremental, segmented, nested and batched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.models import StandInModel
from sparklingo.operators import batching, nested, translate
from sparklingo.plans import distinct, escalation
from sparklingo.plans.refresh import TranslationStore
from sparklingo.plans.takeover import get_latest_translations
from sparklingo.queries import sql
from sparklingo.queries.presets import chunk_folders, make_dry_run_translator
from sparklingo.session import new_scratch_dir
from sparklingo.sources.tables import TEXT_COLUMNS, read_table


def translate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append translations of `solution` and `problem`, leaving existing columns unchanged."""
    source_df = read_table(spark, data_dir, "dataset_rows", spread=True)
    return translate.translate_columns(
        source_df, ["solution", "problem"], make_dry_run_translator()
    )


ROWS_WITH_TRANSLATIONS_SQL = f"""
SELECT *, {sql.translated("solution")} AS solution_Vietnamese,
    {sql.translated("problem")} AS problem_Vietnamese
FROM dataset_rows
"""


def translate_distinct_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate deduplicated texts and map each result back to all matching cells."""
    source_df = read_table(spark, data_dir, "dataset_rows")
    return distinct.translate_deduplicated(
        source_df, ["row_id"], TEXT_COLUMNS, make_dry_run_translator()
    ).drop("error")


SHARED_TRANSLATIONS_SQL = f"""
SELECT row_id, column_name, {sql.translated("cell")} AS translation,
    if(NOT {sql.is_blank("cell")}, count(*) OVER (PARTITION BY cell), 0) AS n_sharing
FROM {sql.CELLS}
"""


def refresh_changed_cells(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Seed the translation store from previous runs, then incrementally apply source changes."""
    work = work or new_scratch_dir(spark, "refresh")
    translator = make_dry_run_translator()
    store = TranslationStore(spark, f"{work}/store", translator, ["row_id"])
    store.seed(
        get_latest_translations(
            chunk_folders(spark, data_dir), TEXT_COLUMNS, translator.trg
        )
    )
    cells_df = store.refresh(read_table(spark, data_dir, "dataset_rows"), TEXT_COLUMNS)
    return cells_df.select("row_id", "column_name", "action", "translation")


REFRESHED_CELLS_SQL = f"""
WITH store AS (
    SELECT row_id, column_name, cell AS old_cell, translation AS old_translation
    FROM {sql.SAVED_CELLS} JOIN chunk_folders USING (folder_id) JOIN translation_runs USING (run_id)
    WHERE readable AND trg_language = 'Vietnamese' AND translation IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY row_id, column_name ORDER BY saved_at DESC, folder_id DESC, row_no DESC) = 1)
SELECT row_id, column_name,
    CASE WHEN dataset IS NULL THEN 'deleted' WHEN old_translation IS NULL THEN 'inserted'
        WHEN cell IS NOT DISTINCT FROM old_cell THEN 'kept' ELSE 'updated' END AS action,
    if(action = 'kept', old_translation, {sql.translated("cell")}) AS translation
FROM store FULL JOIN {sql.CELLS} USING (row_id, column_name)
"""


def translate_long_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate documents of any length in 500-word segments and reassemble them in order."""
    documents_df = read_table(spark, data_dir, "documents", spread=True)
    translated_df = nested.translate_long_cells(
        documents_df, "text", make_dry_run_translator()
    )
    return translated_df.select("doc_id", "n_pieces", "text_Vietnamese")


SEGMENTED_DOCUMENTS_SQL = f"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[{sql.WHITESPACE_CHARS}]*[^{sql.WHITESPACE_CHARS}]+[{sql.WHITESPACE_CHARS}]*') AS w
    FROM documents),
pieces AS (
    SELECT doc_id, (n - 1) // 500 AS piece_no, string_agg(word, '' ORDER BY n) AS piece
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS n FROM worded)
    GROUP BY ALL),
joined AS (
    SELECT doc_id, count(*) AS n,
        string_agg({sql.translated("piece")}, ' ' ORDER BY piece_no) AS whole
    FROM pieces GROUP BY doc_id)
SELECT doc_id, coalesce(n, 0) AS n_pieces,
    CASE WHEN text IS NOT NULL THEN coalesce(whole, '') END AS text_Vietnamese
FROM documents LEFT JOIN joined USING (doc_id)
"""


def translate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each turn in the nested `messages` column, preserving its structure.

    The output schema has no error column, so a turn that cannot be translated fails the job.
    """
    messages_df = read_table(spark, data_dir, "dataset_rows", spread=True).select(
        "row_id", "messages"
    )
    error_message = F.format_string(
        "Row %s has untranslated turns: %s", "row_id", F.to_json("errors")
    )
    count_or_raise = F.when(
        F.size("errors") > 0, F.raise_error(error_message)
    ).otherwise(F.col("n_translated"))
    translated_df = nested.translate_messages(
        messages_df, "messages", make_dry_run_translator()
    )
    return translated_df.withColumn("n_translated", count_or_raise).drop(
        "messages", "errors"
    )


TRANSLATED_MESSAGES_SQL = f"""
SELECT row_id,
    [CASE WHEN turn IS NOT NULL
        THEN struct_pack(role := turn.role, content := {sql.translated("turn.content")}) END
        FOR turn IN messages] AS messages_Vietnamese,
    coalesce(len([1 FOR turn IN messages IF NOT {sql.is_blank("turn.content")}]), 0) AS n_translated
FROM dataset_rows
"""


def translate_in_length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate `solution` in length-bucketed batches to reduce padding overhead."""
    source_df = read_table(spark, data_dir, "dataset_rows")
    translated_df = batching.translate_in_length_batches(
        source_df, ["row_id"], "solution", make_dry_run_translator()
    )
    return translated_df.drop("error")


def retry_truncated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate `solution` with a low token limit, retrying truncated cells with higher limits."""
    solutions_df = read_table(spark, data_dir, "dataset_rows", spread=True).select(
        "row_id", "solution"
    )
    translator = make_dry_run_translator(model=StandInModel(truncates=True))
    work = new_scratch_dir(spark, "retry")
    return escalation.retry_truncated_cells(
        solutions_df, "solution", translator, work
    ).select(
        "row_id", F.col("attempts").alias("rounds"), "gave_up", "solution_Vietnamese"
    )


RETRIED_SOLUTIONS_SQL = f"""
WITH needs AS (
    SELECT *, CASE WHEN NOT {sql.is_blank("solution")}
        THEN {sql.prompt_tokens("solution")} + 1 + len({sql.words("solution")}) ELSE 0 END AS tokens
    FROM dataset_rows)
SELECT row_id, len([1 FOR tried IN [0, 200, 800, 3200] IF tokens > tried])::INTEGER AS rounds,
    tokens > 12800 AS gave_up,
    CASE WHEN NOT gave_up THEN {sql.translated("solution")} END AS solution_Vietnamese
FROM needs
"""
