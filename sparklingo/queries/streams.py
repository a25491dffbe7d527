"""Streaming jobs, backfilled from a stored table in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparklingo.functions.tokens import DEFAULT_MAX_TOKENS
from sparklingo.queries import sql
from sparklingo.queries.presets import TRANSLATED_COLUMNS, make_dry_run_translator
from sparklingo.session import new_scratch_dir
from sparklingo.sources.splits import SPLIT_KEY
from sparklingo.sources.tables import SCHEMAS, TEXT_COLUMNS, read_tables, table_path
from sparklingo.streaming.inbox import backfill
from sparklingo.streaming.progress import ChunkCompletion, RunProgress
from sparklingo.streaming.translations import LatestTranslations, translate_stream


def stream_translate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate rows as their files arrive, and append them to the output table."""
    work_dir = new_scratch_dir(spark, "stream-rows")
    translator = make_dry_run_translator(max_tokens=DEFAULT_MAX_TOKENS)
    rows = _read_table_as_stream(spark, data_dir, "dataset_rows", work_dir)
    output_path = f"{work_dir}/translated"
    translate_stream(
        rows, TEXT_COLUMNS, translator, output_path, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(output_path).select(
        "row_id", *SPLIT_KEY, *TRANSLATED_COLUMNS
    )


ALL_ROWS_TRANSLATED_SQL = f"""
SELECT row_id, dataset, config, split, {sql.translated_text_columns(8000)} FROM dataset_rows
"""


def stream_upsert_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each cell's latest successful translation from the stream of model outputs."""
    work_dir = new_scratch_dir(spark, "stream-translations")
    model_outputs = _read_table_as_stream(spark, data_dir, "model_outputs", work_dir)
    latest = LatestTranslations(spark, work_dir)
    latest.follow(model_outputs).awaitTermination()
    return latest.table.read()


LATEST_GOOD_TRANSLATIONS_SQL = f"""
SELECT run_id, row_id, column_name, output_id, finished_at,
    {sql.clean(sql.substring_after("raw_output", "prompt"))} AS translation
FROM model_outputs WHERE error IS NULL AND prompt <> '' AND contains(raw_output, prompt)
QUALIFY row_number() OVER (
    PARTITION BY run_id, row_id, column_name ORDER BY finished_at DESC, output_id DESC) = 1
"""


def stream_complete_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume model outputs and record when each chunk is complete and ready to save."""
    work_dir = new_scratch_dir(spark, "stream-chunks")
    model_outputs = _read_table_as_stream(spark, data_dir, "model_outputs", work_dir)
    runs, rows = read_tables(spark, data_dir, "translation_runs", "dataset_rows")
    completion = ChunkCompletion(spark, work_dir)
    completion.follow(model_outputs, runs, rows).awaitTermination()
    return completion.table.read()


CHUNK_COMPLETION_SQL = f"""
WITH expected AS (
    SELECT run_id, position // greatest(coalesce(writer_batch_size, 20), 1) AS chunk_no, row_id,
        unnest(list_distinct(column_names)) AS column_name
    FROM translation_runs r JOIN {sql.NUMBERED_ROWS} d ON {sql.RUN_ROW_JOIN_CONDITION}
    WHERE coalesce(writer_batch_size, 20) >= 1),
done AS (
    SELECT run_id, chunk_no, row_id, column_name, min(finished_at) AS done_at
    FROM model_outputs WHERE error IS NULL AND raw_output IS NOT NULL GROUP BY ALL)
SELECT run_id, chunk_no, count(*) AS n_expected, count(done_at) AS n_done,
    CASE WHEN n_done = n_expected THEN max(done_at) END AS completed_at
FROM expected SEMI JOIN model_outputs USING (run_id, chunk_no)
LEFT JOIN done USING (run_id, chunk_no, row_id, column_name)
GROUP BY run_id, chunk_no
"""


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count saved, skipped and failed chunks per run and hour from the event stream."""
    work_dir = new_scratch_dir(spark, "stream-progress")
    events = _read_table_as_stream(spark, data_dir, "chunk_events", work_dir)
    progress = RunProgress(spark, work_dir)
    progress.follow(events).awaitTermination()
    return progress.table.read()


HOURLY_PROGRESS_SQL = """
SELECT run_id, to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_events, count(*) FILTER (status = 'saved') AS n_saved,
    count(*) FILTER (status = 'skipped') AS n_skipped,
    count(*) FILTER (status = 'failed') AS n_failed, max(chunk_no) AS last_chunk
FROM (SELECT DISTINCT * FROM chunk_events) GROUP BY ALL
"""


def _read_table_as_stream(
    spark: SparkSession, data_dir: str, table: str, work_dir: str
) -> DataFrame:
    return backfill(
        spark, table_path(data_dir, table), SCHEMAS[table], f"{work_dir}/inbox"
    )
