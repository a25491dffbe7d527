"""The quality of translations: repairs, checks against the source, and scores against humans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.evaluation import checks, metrics
from sparklingo.operators.folders import (
    unpivot_saved_translations,
    translated_column_name,
)
from sparklingo.operators.joins import skew_join
from sparklingo.operators.reshape import unpivot_to_cells
from sparklingo.plans.takeover import repair_saved_rows, retranslate_faulty_cells
from sparklingo.queries import sql
from sparklingo.queries.presets import chunk_folders, make_dry_run_translator
from sparklingo.session import new_scratch_dir
from sparklingo.sources.tables import TEXT_COLUMNS, read_table, read_tables

_SAVED_ROW_KEY = ("folder_id", "row_no", "row_id")
_SAVED_CELL_KEY = ("folder_id", "row_no", "column_name", "row_id")
_EVAL_TABLES = ("eval_segments", "eval_candidates")


def repair_saved_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write saved rows anew without response markers and leaked prompts, and list each fix."""
    saved = read_table(spark, data_dir, "chunk_rows", spread=True)
    rows = repair_saved_rows(saved, TEXT_COLUMNS, new_scratch_dir(spark, "repaired"))
    cells = unpivot_to_cells(
        rows,
        _SAVED_ROW_KEY,
        TEXT_COLUMNS,
        fix=lambda name: F.col(f"{name}_fix"),
        repaired=lambda name: F.col(translated_column_name(name)),
    )
    return cells.filter(F.col("fix").isNotNull()).select(
        *_SAVED_CELL_KEY, "fix", "repaired"
    )


REPAIRED_TRANSLATIONS_SQL = f"""
SELECT folder_id, row_no, column_name, row_id,
    CASE WHEN starts_with(translation, marker) THEN 'marker'
        WHEN contains(translation, chr(10) || marker) THEN 'prompt' ELSE 'none' END AS fix,
    if(fix = 'none', translation,
        {sql.strip(sql.substring_after("chr(10) || translation", "chr(10) || marker"))}) AS repaired
FROM (SELECT *, '### Response:' AS marker FROM {sql.SAVED_CELLS}) WHERE translation IS NOT NULL
"""


def score_saved_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's saved translations that are empty, copies, or of a suspect length."""
    saved, folders = read_tables(spark, data_dir, "chunk_rows", "chunk_folders")
    rows = skew_join(saved, folders.filter("readable"), ["folder_id"])
    cells = unpivot_saved_translations(rows, ["dataset"], TEXT_COLUMNS)
    return checks.score_translations(cells, ["dataset", "column_name"])


_CLASSIFIED_CELLS = f"""(
    SELECT *, {sql.strip("cell")} AS s,
        {sql.strip("regexp_replace(translation, '^### Response:', '')")} AS t,
        CASE WHEN t = '' THEN 'empty' WHEN t = s THEN 'copied'
            WHEN 2 * length(t) < length(s) THEN 'short'
            WHEN length(t) > 2 * length(s) THEN 'long' END AS fault
    FROM {sql.SAVED_CELLS} JOIN chunk_folders USING (folder_id)
    WHERE readable AND s <> '' AND t IS NOT NULL)"""

SAVED_TRANSLATION_SCORES_SQL = f"""
SELECT dataset, column_name, count(*) AS n_cells,
    count(*) FILTER (fault = 'empty') AS n_empty, count(*) FILTER (fault = 'copied') AS n_copied,
    count(*) FILTER (fault = 'short') AS n_short, count(*) FILTER (fault = 'long') AS n_long,
    sum(length(t)) / sum(length(s)) AS length_ratio
FROM {_CLASSIFIED_CELLS} GROUP BY ALL
"""


def retranslate_suspect_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate anew the saved cells that are empty, copies, or of a suspect length."""
    old = chunk_folders(spark, data_dir)
    destination = new_scratch_dir(spark, "retranslated")
    return retranslate_faulty_cells(
        old, TEXT_COLUMNS, make_dry_run_translator(), destination
    ).drop("error")


RETRANSLATED_FAULTY_CELLS_SQL = f"""
SELECT folder_id, row_no, column_name, row_id, trg_language, fault,
    {sql.translated("cell", "trg_language")} AS translation
FROM {_CLASSIFIED_CELLS} JOIN translation_runs USING (run_id) WHERE fault IS NOT NULL
"""


def check_numbers_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saved translations in which the model lost, changed or added a number."""
    saved = read_table(spark, data_dir, "chunk_rows", spread=True)
    return checks.find_number_mismatches(
        unpivot_saved_translations(saved, _SAVED_ROW_KEY, TEXT_COLUMNS), _SAVED_CELL_KEY
    )


def _overlap_count_sql(left: str, right: str) -> str:
    """The number of items that two lists have in common, repeats counted."""
    times = [
        f"len([1 FOR other IN {items} IF other = item])" for items in (left, right)
    ]
    return f"coalesce(list_sum([least({', '.join(times)}) FOR item IN list_distinct({left})]), 0)"


CHANGED_NUMBERS_SQL = f"""
WITH cells AS (
    SELECT *, regexp_extract_all(cell, '[0-9]+') AS s,
        regexp_extract_all(translation, '[0-9]+') AS t
    FROM {sql.SAVED_CELLS} WHERE cell IS NOT NULL AND translation IS NOT NULL)
SELECT folder_id, row_no, column_name, row_id, len(s) AS n_source,
    len(s) - kept AS n_lost, len(t) - kept AS n_added
FROM (SELECT *, {_overlap_count_sql("s", "t")}::BIGINT AS kept FROM cells)
WHERE n_lost + n_added > 0
"""


def corpus_bleu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model and precision against human translations with corpus BLEU."""
    return metrics.corpus_bleu(*read_tables(spark, data_dir, *_EVAL_TABLES))


def _ngrams_sql(items: str) -> str:
    return f"[{items}[i:i + n - 1] FOR i IN range(1, length({items}) - n + 2)]"


CORPUS_BLEU_SQL = f"""
WITH pairs AS (
    SELECT model_id, quantization, src_language, trg_language,
        {sql.words("coalesce(candidate_text, '')")} AS c, {sql.words("reference_text")} AS r
    FROM eval_candidates JOIN eval_segments USING (segment_id) WHERE reference_text IS NOT NULL
    QUALIFY candidate_id = max(candidate_id) OVER (
        PARTITION BY segment_id, model_id, quantization)),
grams AS (
    SELECT *, {_ngrams_sql("c")} AS cg, {_ngrams_sql("r")} AS rg
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS n FROM pairs)),
orders AS (
    SELECT model_id, quantization, src_language, trg_language, n, count(*) AS n_segments,
        sum(len(c))::BIGINT AS candidate_words, sum(len(r))::BIGINT AS reference_words,
        sum({_overlap_count_sql("cg", "rg")}) / greatest(sum(len(cg)), 1) AS share
    FROM grams GROUP BY ALL)
SELECT model_id, quantization, src_language, trg_language, n_segments,
    candidate_words, reference_words,
    100 * pow(product(share), 0.25)
        * exp(least(0, 1 - reference_words / greatest(candidate_words, 1))) AS bleu
FROM orders GROUP BY 1, 2, 3, 4, 5, 6, 7
"""


def segment_chrf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate translation by its character n-gram overlap with the human one."""
    return metrics.segment_chrf(*read_tables(spark, data_dir, *_EVAL_TABLES))


SEGMENT_CHRF_SQL = f"""
WITH pairs AS (
    SELECT candidate_id, segment_id,
        regexp_replace(coalesce(candidate_text, ''), '[{sql.WHITESPACE_CHARS}]', '', 'g') AS c,
        regexp_replace(reference_text, '[{sql.WHITESPACE_CHARS}]', '', 'g') AS r
    FROM eval_candidates LEFT JOIN eval_segments USING (segment_id)),
grams AS (
    SELECT candidate_id, {_ngrams_sql("c")} AS cg, {_ngrams_sql("r")} AS rg
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS n FROM pairs)
    WHERE length(c) >= n AND length(r) >= n),
means AS (
    SELECT candidate_id, avg(shared / len(cg)) AS p, avg(shared / len(rg)) AS q
    FROM (SELECT *, {_overlap_count_sql("cg", "rg")} AS shared FROM grams) GROUP BY candidate_id)
SELECT candidate_id, segment_id,
    CASE WHEN r IS NOT NULL THEN if(p > 0, 500 * p * q / (4 * p + q), 0) END AS chrf
FROM pairs LEFT JOIN means USING (candidate_id)
"""


def compare_quantizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what 8-bit and 4-bit loading cost in word errors, against the same model in full."""
    return metrics.compare_quantizations(*read_tables(spark, data_dir, *_EVAL_TABLES))
