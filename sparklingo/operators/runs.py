"""Defaults, validation, progress reports and audits for translation runs and their event logs.

`runs` and `events` have the schemas of the translation_runs and chunk_events tables. Events may
be delivered more than once, so all operators here tolerate duplicate events.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sparklingo.functions.names import (
    chunk_count,
    parse_canonical_chunk_no,
    planned_chunk_size,
)
from sparklingo.functions.prompts import join_prompt_parts, build_prompt_parts
from sparklingo.functions.text import ascii_lower, has_content
from sparklingo.functions.tokens import DEFAULT_MAX_TOKENS
from sparklingo.operators.chunks import CHUNK_SIZE, join_slices, count_split_rows
from sparklingo.operators.joins import skew_join
from sparklingo.operators.numbering import add_row_numbers
from sparklingo.sources.splits import DEFAULT_CONFIG, DEFAULT_SPLIT

# Default values for unset run options.
RUN_DEFAULTS = {
    "subset": DEFAULT_SPLIT,
    "max_length_token": DEFAULT_MAX_TOKENS,
    "start_inter": 0,
    "writer_batch_size": CHUNK_SIZE,
    "batch_size": 1,
}
# Columns that identify a run's dataset split.
RUN_SPLIT_KEY = ("dataset", "subset")
# Options that must match for one run to reuse another run's chunks.
CHUNK_SETTINGS = (
    "column_names",
    "max_length_token",
    "model_id",
    "src_language",
    "subset",
    "template_id",
    "trg_language",
    "writer_batch_size",
)


def with_defaults(runs: DataFrame) -> DataFrame:
    """Fill unset options with defaults and add `quantization`; 8-bit overrides 4-bit."""
    quantization = F.when(F.col("use_8bit"), "8bit").when(F.col("use_4bit"), "4bit")
    filled_options = {
        name: F.coalesce(name, F.lit(value)) for name, value in RUN_DEFAULTS.items()
    }
    return runs.withColumns(
        {**filled_options, "quantization": quantization.otherwise("none")}
    )


def normalized_column_names() -> Column:
    """Return a run's `column_names` as a sorted, deduplicated array without nulls."""
    column_names = F.coalesce("column_names", F.array().cast("array<string>"))
    return F.sort_array(F.array_distinct(F.array_compact(column_names)))


def select_requestable_rows(rows: DataFrame) -> DataFrame:
    """Keep the rows that runs can request (the default config), renaming `split` to `subset`."""
    return rows.filter(F.col("config") == DEFAULT_CONFIG).withColumnRenamed(
        "split", "subset"
    )


def with_split_row_count(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Apply run defaults and add `split_rows`, which is 0 if the split does not exist."""
    row_counts = count_split_rows(select_requestable_rows(rows), RUN_SPLIT_KEY)
    return skew_join(with_defaults(runs), row_counts, RUN_SPLIT_KEY, "left").fillna(
        {"split_rows": 0}
    )


def filter_valid_templates(templates: DataFrame) -> DataFrame:
    """Keep templates that contain the `{text}` placeholder."""
    return templates.filter(F.col("body").contains("{text}")).select(
        "template_id", "body"
    )


def validate_runs(runs: DataFrame, rows: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each run's effective options, with all failed validation checks in `errors`."""

    def lowercase_field_names(fields) -> Column:
        return F.array(*(ascii_lower(F.lit(field.name)) for field in fields)).cast(
            "array<string>"
        )

    schema_columns = lowercase_field_names(rows.schema)
    non_string_columns = lowercase_field_names(
        field for field in rows.schema if not isinstance(field.dataType, StringType)
    )
    requested_columns = F.transform("column_names", lambda name: ascii_lower(name))
    non_null_names = F.array_compact(requested_columns)
    min_size_option = F.least("max_length_token", "writer_batch_size", "batch_size")
    error_conditions = {
        "bad_number": (F.col("start_inter") < 0) | (min_size_option < 1),
        "bad_template": F.col("template_id").isNotNull() & F.col("_usable").isNull(),
        "blank_language": ~has_languages(),
        "missing_split": F.col("split_rows") == 0,
        "no_columns": requested_columns.isNull() | (F.size(requested_columns) == 0),
        "non_string_column": F.arrays_overlap(non_null_names, non_string_columns),
        "repeated_column": non_null_names != F.array_distinct(non_null_names),
        "unknown_column": F.size(F.array_except(requested_columns, schema_columns)) > 0,
    }
    valid_templates = filter_valid_templates(templates).select(
        "template_id", F.lit(True).alias("_usable")
    )
    return skew_join(
        with_split_row_count(runs, rows), valid_templates, ["template_id"], "left"
    ).select(
        "run_id",
        *RUN_DEFAULTS,
        "quantization",
        _concat_matching_names(error_conditions).alias("errors"),
    )


def has_languages() -> Column:
    """Return whether a run's source and target languages are both non-blank."""
    return has_content(F.col("src_language")) & has_content(F.col("trg_language"))


def get_first_chunk_rows(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each run to the rows of its first requested chunk."""
    start_chunk = F.col("start_inter")
    chunk_size = F.col("writer_batch_size")
    n_rows = planned_chunk_size(start_chunk, F.col("split_rows"), chunk_size)
    start_idx = F.when(n_rows > 0, F.try_multiply(start_chunk, chunk_size))
    slices = with_split_row_count(runs, rows).select(
        "run_id",
        *RUN_SPLIT_KEY,
        start_idx.alias("start_idx"),
        (start_idx + n_rows).alias("end_idx"),
    )
    # Compute positions from the key columns alone, so the data columns are shuffled at most once.
    row_key = [*RUN_SPLIT_KEY, "row_id"]
    rows = select_requestable_rows(rows)
    selected_keys = join_slices(
        add_row_numbers(rows.select(*row_key), ["row_id"], RUN_SPLIT_KEY),
        slices,
        RUN_SPLIT_KEY,
    )
    return skew_join(selected_keys, rows, row_key)


def build_requested_prompts(
    runs: DataFrame, templates: DataFrame, rows: DataFrame, text: Column
) -> DataFrame:
    """Build a `prompt` for each row and each template and language pair requested by a run.

    Requests are deduplicated and their languages substituted before the join with the rows.
    """
    request_key = ["template_id", "src_language", "trg_language"]
    requests = (
        with_defaults(runs).select(*RUN_SPLIT_KEY, *request_key).dropna().distinct()
    )
    prompt_parts = build_prompt_parts(
        F.col("body"), F.col("src_language"), F.col("trg_language")
    )
    request_templates = skew_join(
        requests, filter_valid_templates(templates), ["template_id"]
    ).select(*RUN_SPLIT_KEY, *request_key, prompt_parts.alias("_frame"))
    return skew_join(
        select_requestable_rows(rows), request_templates, RUN_SPLIT_KEY
    ).select(
        "row_id", *request_key, join_prompt_parts(F.col("_frame"), text).alias("prompt")
    )


def build_run_report(runs: DataFrame, rows: DataFrame, events: DataFrame) -> DataFrame:
    """Count each run's chunks by status: saved, failed, skipped, before_start and pending.

    Each chunk is counted once, under the first status that applies. Counts for chunks without an
    event are derived arithmetically, so cost scales with the log rather than the planned chunks.
    """
    statuses = ("saved", "failed", "skipped")
    chunk_size = F.col("writer_batch_size")
    chunk_no = F.col("chunk_no")
    start_chunk = F.col("start_inter")
    run_plans = with_split_row_count(runs, rows).select(
        "run_id", "split_rows", chunk_size, start_chunk
    )
    status_rank = F.array_position(F.lit(list(statuses)), F.col("status"))
    events_by_chunk = events.filter(F.col("status").isin(*statuses)).groupBy(
        "run_id", "chunk_no"
    )
    chunk_statuses = events_by_chunk.agg(F.min(status_rank).alias("_rank"))

    n_rows = planned_chunk_size(chunk_no, F.col("split_rows"), chunk_size)
    counts = (
        skew_join(chunk_statuses, run_plans, ["run_id"])
        .filter(n_rows > 0)
        .unionByName(run_plans, allowMissingColumns=True)
        .groupBy(*run_plans.columns)
        .agg(
            *(
                F.count_if(F.col("_rank") == rank).alias(status)
                for rank, status in enumerate(statuses, 1)
            ),
            F.count_if(chunk_no < start_chunk).alias("_logged_early"),
            F.count_if(chunk_no >= start_chunk).alias("_logged_late"),
            F.sum(F.when(F.col("_rank") == 1, n_rows).otherwise(0)).alias("rows_saved"),
        )
    )
    total_chunks = chunk_count(F.col("split_rows"), chunk_size)
    chunks_before_start = F.least(F.greatest(start_chunk, F.lit(0)), total_chunks)
    return counts.select(
        "run_id",
        total_chunks.alias("total_chunks"),
        *statuses,
        (chunks_before_start - F.col("_logged_early")).alias("before_start"),
        (total_chunks - chunks_before_start - F.col("_logged_late")).alias("pending"),
        "rows_saved",
    )


def find_stale_skips(
    runs: DataFrame, events: DataFrame, folders: DataFrame
) -> DataFrame:
    """Return chunks skipped as already complete that were saved by a run with other settings."""
    settings = (
        with_defaults(runs)
        .withColumn("column_names", normalized_column_names())
        .select("run_id", "dataset", F.struct(*CHUNK_SETTINGS).alias("_settings"))
    )
    skipped_chunks = (
        events.filter(F.col("status") == "skipped")
        .select("run_id", "chunk_no")
        .distinct()
    )
    chunk_writers = skew_join(folders, settings.drop("dataset"), ["run_id"]).select(
        "dataset",
        parse_canonical_chunk_no(F.col("name")).alias("chunk_no"),
        F.col("run_id").alias("writer_run_id"),
        F.col("_settings").alias("_writer"),
    )
    run_settings = F.col("_settings")
    writer_settings = F.col("_writer")
    differences = _concat_matching_names(
        {
            name: ~run_settings[name].eqNullSafe(writer_settings[name])
            for name in CHUNK_SETTINGS
        }
    )
    return (
        skew_join(
            skew_join(skipped_chunks, settings, ["run_id"]),
            chunk_writers,
            ["dataset", "chunk_no"],
        )
        .filter(run_settings != writer_settings)
        .select(
            "run_id",
            "chunk_no",
            "dataset",
            "writer_run_id",
            differences.alias("differences"),
        )
    )


def find_stuck_chunks(
    runs: DataFrame, events: DataFrame, min_runs: int = 2
) -> DataFrame:
    """Return never-saved chunks that failed in at least `min_runs` runs, with their latest error.

    Chunks are matched across runs by dataset, split, chunk size and chunk number.
    """
    chunk_key = [*RUN_SPLIT_KEY, "writer_batch_size", "chunk_no"]
    is_failed = F.col("status") == "failed"
    run_chunk_stats = (
        events.filter(F.col("status").isin("saved", "failed"))
        .groupBy("run_id", "chunk_no")
        .agg(
            F.bool_or(~is_failed).alias("_saved"),
            F.min("logged_at").alias("_first"),
            F.max(F.struct("logged_at", "event_id", "detail")).alias("_last"),
        )
    )
    return (
        skew_join(run_chunk_stats, with_defaults(runs), ["run_id"])
        .groupBy(*chunk_key)
        .agg(
            F.bool_or("_saved").alias("_saved"),
            F.count("*").alias("failed_runs"),
            F.min("_first").alias("first_failed_at"),
            F.max("_last").alias("_last"),
        )
        .filter(~F.col("_saved") & (F.col("failed_runs") >= min_runs))
        .select(
            *chunk_key,
            "failed_runs",
            "first_failed_at",
            F.col("_last.logged_at").alias("last_failed_at"),
            F.col("_last.detail").alias("last_detail"),
        )
    )


def _concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
