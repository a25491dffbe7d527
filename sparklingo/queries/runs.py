"""Reports on translation runs: option validation, progress and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparklingo.operators import runs
from sparklingo.queries import sql
from sparklingo.sources.tables import read_tables


def validate_run_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to each run and list its validation errors, before any inference runs."""
    tables = read_tables(
        spark, data_dir, "translation_runs", "dataset_rows", "prompt_templates"
    )
    return runs.validate_runs(*tables)


VALIDATED_RUNS_SQL = f"""
WITH r AS (
    SELECT * REPLACE (
            coalesce(subset, 'train') AS subset,
            coalesce(max_length_token, 8000) AS max_length_token,
            coalesce(start_inter, 0) AS start_inter,
            coalesce(writer_batch_size, 20) AS writer_batch_size,
            coalesce(batch_size, 1) AS batch_size)
    FROM translation_runs),
chosen AS (
    SELECT run_id, translate(unnest(column_names),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS column_name
    FROM r),
choices AS (
    SELECT run_id, bool_or(column_type <> 'VARCHAR') AS not_text,
        count(column_name) > count(DISTINCT column_name) AS repeated,
        bool_or(column_type IS NULL) AS not_known
    FROM chosen LEFT JOIN (DESCRIBE dataset_rows) USING (column_name) GROUP BY run_id)
SELECT run_id, subset, max_length_token, start_inter, writer_batch_size, batch_size,
    {sql.QUANTIZATION} AS quantization,
    concat_ws(',',
        CASE WHEN start_inter < 0 OR least(max_length_token, writer_batch_size, batch_size) < 1
            THEN 'bad_number' END,
        CASE WHEN template_id IS NOT NULL AND template_id NOT IN (
            SELECT template_id FROM prompt_templates WHERE contains(body, '{{text}}'))
            THEN 'bad_template' END,
        CASE WHEN {sql.is_blank("src_language")} OR {sql.is_blank("trg_language")}
            THEN 'blank_language' END,
        CASE WHEN NOT EXISTS (FROM dataset_rows d WHERE {sql.RUN_ROW_JOIN_CONDITION}) THEN 'missing_split' END,
        CASE WHEN coalesce(len(column_names), 0) = 0 THEN 'no_columns' END,
        CASE WHEN not_text THEN 'non_string_column' END,
        CASE WHEN repeated THEN 'repeated_column' END,
        CASE WHEN not_known THEN 'unknown_column' END) AS errors
FROM r LEFT JOIN choices USING (run_id)
"""


def slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the rows of each run's start chunk by position."""
    slices = runs.get_first_chunk_rows(
        *read_tables(spark, data_dir, "translation_runs", "dataset_rows")
    )
    return slices.select("run_id", "position", "row_id", "problem")


FIRST_CHUNK_ROWS_SQL = f"""
SELECT run_id, position, row_id, problem
FROM translation_runs r JOIN {sql.NUMBERED_ROWS} d ON {sql.RUN_ROW_JOIN_CONDITION}
WHERE coalesce(writer_batch_size, 20) >= 1
    AND position // greatest(coalesce(writer_batch_size, 20), 1) = coalesce(start_inter, 0)
"""


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's chunks by status: saved, failed, skipped, before start or pending."""
    tables = read_tables(
        spark, data_dir, "translation_runs", "dataset_rows", "chunk_events"
    )
    return runs.build_run_report(*tables)


RUN_PROGRESS_SQL = f"""
WITH planned AS (
    SELECT run_id, position // greatest(coalesce(writer_batch_size, 20), 1) AS chunk_no,
        coalesce(start_inter, 0) AS first_chunk, count(*) AS n_rows
    FROM translation_runs r JOIN {sql.NUMBERED_ROWS} d ON {sql.RUN_ROW_JOIN_CONDITION}
    WHERE coalesce(writer_batch_size, 20) >= 1 GROUP BY ALL),
logged AS (SELECT run_id, chunk_no, list(status) AS seen FROM chunk_events GROUP BY ALL),
judged AS (
    SELECT run_id, n_rows, CASE
        WHEN list_contains(seen, 'saved') THEN 'saved'
        WHEN list_contains(seen, 'failed') THEN 'failed'
        WHEN list_contains(seen, 'skipped') THEN 'skipped'
        WHEN chunk_no < first_chunk THEN 'before_start' ELSE 'pending' END AS status
    FROM planned LEFT JOIN logged USING (run_id, chunk_no))
SELECT run_id, count(status) AS total_chunks, count(*) FILTER (status = 'saved') AS saved,
    count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'before_start') AS before_start,
    count(*) FILTER (status = 'pending') AS pending,
    coalesce(sum(n_rows) FILTER (status = 'saved'), 0)::BIGINT AS rows_saved
FROM translation_runs LEFT JOIN judged USING (run_id) GROUP BY run_id
"""


def stale_checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chunks that a run skipped although they were written with different settings."""
    tables = read_tables(
        spark, data_dir, "translation_runs", "chunk_events", "chunk_folders"
    )
    return runs.find_stale_skips(*tables)


STALE_SKIPS_SQL = f"""
SELECT DISTINCT e.run_id, e.chunk_no, r.dataset, w.run_id AS writer_run_id,
    concat_ws(',',
        CASE WHEN list_sort(list_distinct(coalesce(r.column_names, [])))
            <> list_sort(list_distinct(coalesce(w.column_names, []))) THEN 'column_names' END,
        CASE WHEN coalesce(r.max_length_token, 8000) <> coalesce(w.max_length_token, 8000)
            THEN 'max_length_token' END,
        CASE WHEN r.model_id <> w.model_id THEN 'model_id' END,
        CASE WHEN r.src_language <> w.src_language THEN 'src_language' END,
        CASE WHEN coalesce(r.subset, 'train') <> coalesce(w.subset, 'train') THEN 'subset' END,
        CASE WHEN r.template_id IS DISTINCT FROM w.template_id THEN 'template_id' END,
        CASE WHEN r.trg_language <> w.trg_language THEN 'trg_language' END,
        CASE WHEN coalesce(r.writer_batch_size, 20) <> coalesce(w.writer_batch_size, 20)
            THEN 'writer_batch_size' END) AS differences
FROM chunk_events e
JOIN translation_runs r ON r.run_id = e.run_id
JOIN chunk_folders f ON f.dataset = r.dataset AND f.name = {sql.chunk_name("e.chunk_no")}
JOIN translation_runs w ON w.run_id = f.run_id
WHERE e.status = 'skipped' AND differences <> ''
"""


def stuck_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chunks that failed in multiple runs and were never saved, with their latest error."""
    return runs.find_stuck_chunks(
        *read_tables(spark, data_dir, "translation_runs", "chunk_events")
    )


STUCK_CHUNKS_SQL = """
SELECT dataset, coalesce(subset, 'train') AS subset,
    coalesce(writer_batch_size, 20) AS writer_batch_size, chunk_no,
    count(DISTINCT run_id) AS failed_runs,
    min(logged_at) AS first_failed_at, max(logged_at) AS last_failed_at,
    last(detail ORDER BY logged_at, event_id) AS last_detail
FROM chunk_events JOIN translation_runs USING (run_id)
WHERE status IN ('saved', 'failed')
GROUP BY 1, 2, 3, 4 HAVING bool_and(status = 'failed') AND failed_runs >= 2
"""
