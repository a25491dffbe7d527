"""Schemas and readers for translation workspace tables, stored as `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparklingo.sources import filesystem

SCHEMAS = {
    # Rows of the datasets to translate; row_id defines the order within a split.
    "dataset_rows": """
        row_id bigint, dataset string, config string, split string, problem string,
        solution string, lang string, verified boolean, score decimal(10,2), created timestamp,
        payload binary, messages array<struct<role:string,content:string>>,
        meta map<string,string>""",
    # Uploaded files, one per row, with the full text in `content`.
    "dataset_files": """
        file_id bigint, dataset string, config string, split string, file_name string,
        content string, uploaded_at timestamp""",
    # Sources with their own schemas: long-form documents and conversation turns.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    # Prompt templates with the placeholders {text}, {src} and {trg}.
    "prompt_templates": "template_id bigint, name string, body string",
    # Options for each requested run; null means unspecified.
    "translation_runs": """
        run_id bigint, started_at timestamp, dataset string, subset string,
        column_names array<string>, src_language string, trg_language string, model_id string,
        repo_id string, template_id bigint, max_length_token int, start_inter bigint,
        writer_batch_size int, batch_size int, use_4bit boolean, use_8bit boolean,
        push boolean""",
    # Artifacts of previous runs: event logs, per-chunk folders and model calls.
    "chunk_events": """
        event_id bigint, run_id bigint, chunk_no bigint, status string, detail string,
        logged_at timestamp""",
    "chunk_folders": """
        folder_id bigint, dataset string, name string, readable boolean, run_id bigint,
        saved_at timestamp""",
    "chunk_rows": """
        folder_id bigint, row_no int, row_id bigint, problem string, solution string,
        problem_translated string, solution_translated string""",
    "model_outputs": """
        output_id bigint, run_id bigint, chunk_no bigint, row_id bigint, column_name string,
        source_text string, prompt string, raw_output string, error string, latency_ms int,
        finished_at timestamp""",
    # Evaluation set with human reference translations, and each model's candidate translations.
    "eval_segments": """
        segment_id bigint, src_language string, trg_language string, source_text string,
        reference_text string""",
    "eval_candidates": """
        candidate_id bigint, segment_id bigint, model_id string, quantization string,
        candidate_text string, rating int""",
}
# Change records (inserts, updates and deletes) for a later version of dataset_rows.
SCHEMAS["row_edits"] = f"{SCHEMAS['dataset_rows']}, removed boolean"

# The text columns of dataset_rows to translate.
TEXT_COLUMNS = ("problem", "solution")
# Composite primary keys. All other tables are keyed by their first column.
_COMPOSITE_IDS = {
    "chunk_rows": ("folder_id", "row_no"),
    "conversations": ("conv_id", "turn"),
}
# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    spread: bool = False,
    schema: str = "",
) -> DataFrame:
    """Read a table with its declared schema. Pass `schema` for tables not listed in `SCHEMAS`.

    Set `spread` when downstream work is far more expensive than the scan. Tables too small to
    scan on all cores are then repartitioned by primary key; larger tables are not shuffled.
    """
    path = table_path(data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.schema(schema or SCHEMAS[name]).parquet(path)
    if not spread:
        return df
    n_files, n_bytes = filesystem.get_disk_usage(spark, path)
    has_enough_partitions = max(n_files, n_bytes / _ROW_GROUP_BYTES) >= parallelism
    key_cols = _COMPOSITE_IDS.get(name, df.columns[:1])
    return df if has_enough_partitions else df.repartition(parallelism, *key_cols)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
