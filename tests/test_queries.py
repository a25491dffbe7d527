"""Compare each built-in query that has a SQL equivalent against that SQL run in DuckDB."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from sparklingo.queries import (
    calls,
    cells,
    chunks,
    files,
    jobs,
    prompts,
    quality,
    recovery,
    runs,
    streams,
)
from tests.compare import assert_matches_sql, run_sql
from tests.frames import get_query_plan

# Cross joins, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"

SQL_BY_QUERY = {
    jobs.translate_train_splits: jobs.TRANSLATED_TRAIN_SPLITS_SQL,
    jobs.write_chunks: jobs.CHUNK_LOG_SQL,
    jobs.translate_from_snapshot: jobs.TRANSLATED_SNAPSHOT_SQL,
    jobs.translate_with_custom_prompt: jobs.TRANSLATED_BY_SHORT_PROMPT_SQL,
    jobs.translate_documents: jobs.TRANSLATED_DOCUMENTS_SQL,
    jobs.translate_conversations: jobs.TRANSLATED_CONVERSATIONS_SQL,
    jobs.translate_splits_and_languages: jobs.TRANSLATED_INTO_TWO_LANGUAGES_SQL,
    jobs.translate_requested_jobs: jobs.TRANSLATED_REQUESTS_SQL,
    recovery.resume_from_saved_chunks: recovery.RESUMED_FROM_FOLDERS_SQL,
    recovery.resume_from_start_chunk: recovery.RESUMED_AT_CHUNK_SQL,
    recovery.rerun_failed_chunks: recovery.RERUN_AFTER_FAILURES_SQL,
    recovery.resume_after_source_edit: recovery.RESUMED_AFTER_EDITS_SQL,
    recovery.translate_compatibility_mode: recovery.TRANSLATED_BY_LEGACY_RULES_SQL,
    recovery.merge_and_publish: recovery.COMPLETE_DATASETS_SQL,
    files.read_split_text: files.TEXT_LINES_SQL,
    files.snapshot_dataset: files.SPLIT_TOTALS_SQL,
    files.publish_text_formats: files.ROWS_IN_BOTH_FORMATS_SQL,
    chunks.assign_chunks: chunks.ROW_POSITIONS_SQL,
    chunks.plan_chunks: chunks.CHUNK_PLAN_SQL,
    chunks.pending_chunks: chunks.PENDING_CHUNKS_SQL,
    chunks.checkpoint_gaps: chunks.CHECKPOINT_GAPS_SQL,
    chunks.read_chunks: chunks.FOLDER_LOADS_SQL,
    chunks.merge_chunks: chunks.MERGED_FOLDERS_SQL,
    chunks.compact_checkpoints: chunks.LATEST_SAVED_ROWS_SQL,
    runs.validate_run_options: runs.VALIDATED_RUNS_SQL,
    runs.slice_rows: runs.FIRST_CHUNK_ROWS_SQL,
    runs.run_report: runs.RUN_PROGRESS_SQL,
    runs.stale_checkpoint_audit: runs.STALE_SKIPS_SQL,
    runs.stuck_chunks: runs.STUCK_CHUNKS_SQL,
    prompts.render_prompt: prompts.BUILT_IN_PROMPTS_SQL,
    prompts.custom_prompt: prompts.REQUESTED_PROMPTS_SQL,
    prompts.token_budget_words: prompts.WORD_BUDGETS_SQL,
    prompts.preflight_report: prompts.PREFLIGHT_SQL,
    calls.generate_raw_outputs: calls.REPLAYED_PROMPTS_SQL,
    calls.strip_echo: calls.OUTPUTS_WITHOUT_ECHO_SQL,
    calls.clean_output: calls.CLEANED_OUTPUTS_SQL,
    calls.assemble_model_outputs: calls.ASSEMBLED_ROWS_SQL,
    calls.isolate_failed_chunks: calls.ROWS_OF_FAILED_CHUNKS_SQL,
    calls.model_speed_report: calls.MODEL_SPEEDS_SQL,
    cells.translate_columns: cells.ROWS_WITH_TRANSLATIONS_SQL,
    cells.translate_distinct_once: cells.SHARED_TRANSLATIONS_SQL,
    cells.refresh_changed_cells: cells.REFRESHED_CELLS_SQL,
    cells.translate_long_cells: cells.SEGMENTED_DOCUMENTS_SQL,
    cells.translate_messages: cells.TRANSLATED_MESSAGES_SQL,
    cells.retry_truncated_cells: cells.RETRIED_SOLUTIONS_SQL,
    quality.repair_saved_translations: quality.REPAIRED_TRANSLATIONS_SQL,
    quality.score_saved_translations: quality.SAVED_TRANSLATION_SCORES_SQL,
    quality.retranslate_suspect_cells: quality.RETRANSLATED_FAULTY_CELLS_SQL,
    quality.check_numbers_kept: quality.CHANGED_NUMBERS_SQL,
    quality.corpus_bleu: quality.CORPUS_BLEU_SQL,
    quality.segment_chrf: quality.SEGMENT_CHRF_SQL,
    streams.stream_translate_rows: streams.ALL_ROWS_TRANSLATED_SQL,
    streams.stream_upsert_translations: streams.LATEST_GOOD_TRANSLATIONS_SQL,
    streams.stream_complete_chunks: streams.CHUNK_COMPLETION_SQL,
    streams.stream_run_progress: streams.HOURLY_PROGRESS_SQL,
}


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every DataFrame write, since jobs do their work in writes."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_query_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, odd_dir, query, written_plans):
    result_df = query(spark, data_dir)
    plan = "".join([*written_plans, get_query_plan(result_df)])
    assert not re.search(UNSCALABLE_OPERATORS_PATTERN, plan)
    # With the edge-case data, a step's row count can be low enough to justify a single partition.
    assert "SinglePartition" not in plan or data_dir == odd_dir
    assert_matches_sql(result_df, SQL_BY_QUERY[query], data_dir)


def test_event_log_records_every_chunk_reached_by_each_run(spark, data_dir):
    log_df = recovery.translate_with_live_log(spark, data_dir)
    assert_matches_sql(
        log_df.drop("detail", "logged_at"), recovery.CHUNK_EVENTS_SQL, data_dir
    )
    events = sorted(log_df.collect(), key=lambda event: event.logged_at)
    assert [event.run_no for event in events] == sorted(
        event.run_no for event in events
    )
    assert all(
        (event.detail is not None) == (event.status == "failed") for event in events
    )


def test_every_reference_query_returns_rows_on_edge_case_data(odd_dir):
    assert [
        query.__name__
        for query, sql in SQL_BY_QUERY.items()
        if not run_sql(sql, odd_dir)
    ] == []


def test_job_resumes_from_given_work_dir(spark, sample_dir, tmp_path):
    jobs.translate_train_splits(spark, sample_dir, str(tmp_path))
    log_df = jobs.write_chunks(spark, sample_dir, str(tmp_path))
    assert {row.status for row in log_df.collect()} == {"skipped"}
