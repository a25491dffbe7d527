"""Queries over raw model calls: prompt replay, output cleanup and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.functions import cleanup
from sparklingo.models import ParrotModel
from sparklingo.operators import calls
from sparklingo.operators.generate import generate
from sparklingo.queries import sql
from sparklingo.session import repartition_evenly
from sparklingo.sources.tables import TEXT_COLUMNS, read_table, read_tables

_LATEST_CALLS = """(
    SELECT *, error IS NOT NULL OR raw_output IS NULL AS failed FROM model_outputs
    QUALIFY row_number() OVER (
        PARTITION BY run_id, chunk_no, row_id, column_name
        ORDER BY finished_at DESC, output_id DESC) = 1)"""


def generate_raw_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded prompts in batches through a stub model that fails on long prompts."""
    prompts = calls.deduplicate_calls(
        read_table(spark, data_dir, "model_outputs"), "prompt"
    )
    model = ParrotModel(max_prompt_chars=600)
    return generate(
        repartition_evenly(prompts, "output_id"), "prompt", model, batch_size=8
    ).drop("prompt")


REPLAYED_PROMPTS_SQL = f"""
SELECT DISTINCT output_id,
    CASE WHEN length(prompt) <= 600
        THEN prompt || ' ' || {sql.shift_vowels("prompt")} || chr(10) END AS generated,
    CASE WHEN length(prompt) > 600 THEN 'backend_error' END AS error
FROM model_outputs
"""


def strip_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip echoed input from each raw output, matching on the prompt and on the source text."""
    raw_output = F.col("raw_output")
    prompt = F.col("prompt")
    source_text = F.col("source_text")
    return calls.deduplicate_calls(
        read_table(spark, data_dir, "model_outputs"),
        cleanup.contains_echo(raw_output, prompt).alias("prompt_found"),
        cleanup.strip_echo(raw_output, prompt).alias("after_prompt"),
        cleanup.contains_echo(raw_output, source_text).alias("source_found"),
        cleanup.strip_echo(raw_output, source_text).alias("after_source"),
    )


OUTPUTS_WITHOUT_ECHO_SQL = f"""
SELECT DISTINCT output_id,
    coalesce(prompt <> '' AND contains(raw_output, prompt), false) AS prompt_found,
    if(prompt_found, {sql.substring_after("raw_output", "prompt")}, raw_output) AS after_prompt,
    coalesce(source_text <> '' AND contains(raw_output, source_text), false) AS source_found,
    if(source_found, {sql.substring_after("raw_output", "source_text")}, raw_output) AS after_source
FROM model_outputs
"""


def clean_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove triple quotes and leading and trailing whitespace from each raw output."""
    cleaned = cleanup.clean_output(F.col("raw_output")).alias("cleaned")
    return calls.deduplicate_calls(
        read_table(spark, data_dir, "model_outputs"), cleaned
    )


CLEANED_OUTPUTS_SQL = f"""
SELECT DISTINCT output_id, {sql.clean("raw_output")} AS cleaned FROM model_outputs
"""


def assemble_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the recorded calls into translated rows, isolating failures per cell."""
    return calls.assemble_rows(
        read_table(spark, data_dir, "model_outputs"), TEXT_COLUMNS
    )


ASSEMBLED_ROWS_SQL = f"""
WITH cells AS (
    SELECT run_id, chunk_no, row_id, column_name,
        CASE WHEN failed THEN 'backend_error'
            WHEN (prompt <> '' AND contains(raw_output, prompt)) IS NOT TRUE THEN 'echo_not_found'
        END AS fault,
        CASE WHEN fault IS NULL THEN {sql.clean(sql.substring_after("raw_output", "prompt"))} END AS text
    FROM {_LATEST_CALLS})
SELECT run_id, chunk_no, row_id, p.text AS problem_translated, s.text AS solution_translated,
    if(p.column_name IS NULL, 'missing', p.fault) AS problem_error,
    if(s.column_name IS NULL, 'missing', s.fault) AS solution_error
FROM (FROM cells WHERE column_name = 'problem') p
FULL JOIN (FROM cells WHERE column_name = 'solution') s USING (run_id, chunk_no, row_id)
"""


def isolate_failed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which successful rows would be lost if one failed cell discarded its entire chunk."""
    return calls.flag_failed_chunks(read_table(spark, data_dir, "model_outputs"))


ROWS_OF_FAILED_CHUNKS_SQL = f"""
SELECT run_id, chunk_no, row_id, count(*) AS n_cells, count(*) FILTER (failed) AS failed_cells,
    (sum(count(*) FILTER (failed)) OVER (PARTITION BY run_id, chunk_no))::BIGINT
        AS chunk_failed_cells,
    chunk_failed_cells = 0 AS kept
FROM {_LATEST_CALLS} GROUP BY run_id, chunk_no, row_id
"""


def model_speed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, latency and throughput of the recorded calls by model and quantization."""
    return calls.build_latency_report(
        *read_tables(spark, data_dir, "model_outputs", "translation_runs")
    )


MODEL_SPEEDS_SQL = f"""
WITH calls AS (
    SELECT *, error IS NOT NULL OR raw_output IS NULL AS failed,
        NOT failed AND latency_ms > 0 AS timed
    FROM (SELECT DISTINCT * FROM model_outputs) JOIN translation_runs USING (run_id)),
systems AS (
    SELECT model_id, {sql.QUANTIZATION} AS quantization, count(*) AS n_calls,
        count(*) FILTER (failed) AS n_failed, count(*) FILTER (timed) AS n_timed,
        list(latency_ms ORDER BY latency_ms) FILTER (timed) AS times,
        1000 * sum(coalesce(length(source_text), 0)) FILTER (timed)
            / sum(latency_ms) FILTER (timed) AS chars_per_second
    FROM calls GROUP BY ALL)
SELECT model_id, quantization, n_calls, n_failed, n_timed, times[(n_timed + 1) // 2] AS p50_ms,
    times[(95 * n_timed + 99) // 100] AS p95_ms, chars_per_second
FROM systems
"""
