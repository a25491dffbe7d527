"""Jobs that resume after partial runs, failures, explicit start chunks and legacy checkpoints."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.errors import IncompleteResultError
from sparklingo.models import StandInModel
from sparklingo.plans import takeover
from sparklingo.plans.checkpoint import RUN_COL, SENT_COUNT_COL
from sparklingo.plans.run import ADOPTED_RUN_NO
from sparklingo.queries import sql
from sparklingo.queries.presets import (
    TRANSLATED_COLUMNS,
    chunk_folders,
    make_dry_run_translator,
    read_edited_rows,
    make_train_job,
    read_train_rows,
    rename_metadata_columns,
)
from sparklingo.session import new_scratch_dir
from sparklingo.sources.splits import select_split

logger = logging.getLogger(__name__)


def resume_from_saved_chunks(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Reuse valid chunks from earlier runs, translate only the missing ones, and merge the two."""
    work = work or new_scratch_dir(spark, "resume")
    source = read_train_rows(spark, data_dir)
    saved_chunks = chunk_folders(spark, data_dir)
    result = takeover.resume_from_folders(
        make_train_job(work, make_dry_run_translator()), source, saved_chunks
    )
    reused = F.col("saved_by") == ADOPTED_RUN_NO
    return rename_metadata_columns(result.table(bookkeeping=True)).select(
        "row_id", "dataset", "chunk_no", reused.alias("reused"), *TRANSLATED_COLUMNS
    )


RESUMED_FROM_FOLDERS_SQL = f"""
WITH train AS {sql.TRAIN_ROWS},
planned AS (
    SELECT dataset, chunk_no, list([row_id::VARCHAR, problem, solution] ORDER BY row_id) AS held
    FROM train GROUP BY ALL),
saved AS (
    SELECT folder_id, list([row_id::VARCHAR, problem, solution] ORDER BY row_id) AS held
    FROM chunk_rows GROUP BY ALL),
sound AS (
    SELECT p.dataset, p.chunk_no, f.folder_id
    FROM planned p
    JOIN chunk_folders f ON f.dataset = p.dataset AND f.name = {sql.chunk_name("p.chunk_no")}
    JOIN translation_runs r ON r.run_id = f.run_id
    JOIN saved s ON s.folder_id = f.folder_id
    WHERE f.readable AND src_language = 'English' AND trg_language = 'Vietnamese'
        AND list_has_all(column_names, ['problem', 'solution'])
        AND s.held IS NOT DISTINCT FROM p.held)
SELECT t.row_id, t.dataset, t.chunk_no, s.folder_id IS NOT NULL AS reused,
    if(reused, c.problem_translated, {sql.translated("t.problem")}) AS problem_Vietnamese,
    if(reused, c.solution_translated, {sql.translated("t.solution")}) AS solution_Vietnamese
FROM train t
LEFT JOIN sound s USING (dataset, chunk_no)
LEFT JOIN chunk_rows c ON c.folder_id = s.folder_id AND c.row_id = t.row_id
"""


def resume_from_start_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save chunk 0, resume at chunk 2, and return both runs' output with chunk 1 missing."""
    job = make_train_job(new_scratch_dir(spark, "resume-at"), make_dry_run_translator())
    source = read_train_rows(spark, data_dir)
    job.run(source, stop_chunk=1)
    result = job.run(source, start_chunk=2)
    merged = rename_metadata_columns(result.table(allow_partial=True, bookkeeping=True))
    return merged.select(
        "row_id", "dataset", "position", "chunk_no", "saved_by", *TRANSLATED_COLUMNS
    )


RESUMED_AT_CHUNK_SQL = f"""
SELECT row_id, dataset, position, chunk_no, if(chunk_no = 0, 1, 2) AS saved_by,
    {sql.translated_text_columns()}
FROM {sql.TRAIN_ROWS} WHERE chunk_no <> 1
"""


def rerun_failed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue past model failures on long cells, then retry the failed chunks and publish."""
    work = new_scratch_dir(spark, "rerun")
    source = read_train_rows(spark, data_dir)
    job = make_train_job(work, make_dry_run_translator(), on_error="chunk")
    oom_translator = make_dry_run_translator(model=StandInModel(max_cell_chars=1000))
    result = replace(job, translator=oom_translator).run(source)
    if result.missing_rows:
        result = job.run(source)
    merged = rename_metadata_columns(
        result.publish(f"{work}/published", bookkeeping=True)
    )
    return merged.select(
        "row_id", "dataset", "chunk_no", "saved_by", *TRANSLATED_COLUMNS
    )


RERUN_AFTER_FAILURES_SQL = f"""
SELECT row_id, dataset, chunk_no,
    if(bool_or(length(problem) > 1000 AND NOT {sql.is_blank("problem")}
            OR length(solution) > 1000 AND NOT {sql.is_blank("solution")})
        OVER (PARTITION BY dataset, chunk_no), 2, 1) AS saved_by,
    {sql.translated_text_columns()}
FROM {sql.TRAIN_ROWS}
"""


def resume_after_source_edit(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Run the job, then rerun it on the edited source.

    `new_cells` counts the cells that the rerun sent to the model.
    """
    work = work or new_scratch_dir(spark, "resume-edited")
    job = make_train_job(work, make_dry_run_translator())
    job.run(read_train_rows(spark, data_dir))
    result = job.run(select_split(read_edited_rows(spark, data_dir)))
    new_cells = F.when(
        F.col(RUN_COL) == result.number, F.col(SENT_COUNT_COL)
    ).otherwise(0)
    published = result.publish(f"{work}/published", bookkeeping=True)
    return rename_metadata_columns(published.withColumn("new_cells", new_cells)).select(
        "row_id",
        "dataset",
        "position",
        "chunk_no",
        "score",
        "new_cells",
        *TRANSLATED_COLUMNS,
    )


def _is_new_sql(cell: str) -> str:
    match_subquery = (
        f"SELECT 1 FROM known k WHERE k.dataset = e.dataset AND k.cell = e.{cell}"
    )
    return f"coalesce(NOT {sql.is_blank(cell)} AND NOT EXISTS ({match_subquery}), false)::INTEGER"


RESUMED_AFTER_EDITS_SQL = f"""
WITH known AS (SELECT dataset, cell FROM {sql.CELLS} WHERE config = 'default' AND split = 'train'),
edited AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY row_id) - 1 AS position
    FROM {sql.EDITED_ROWS} WHERE config = 'default' AND split = 'train')
SELECT row_id, dataset, position, position // 20 AS chunk_no, score,
    {_is_new_sql("problem")} + {_is_new_sql("solution")} AS new_cells, {sql.translated_text_columns()}
FROM edited e
"""


def translate_with_live_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outage, a run stopped halfway and a successful run; return the event log."""
    work = new_scratch_dir(spark, "live-log")
    source = read_train_rows(spark, data_dir)
    for max_cell_chars, stop_share in ((0, 1.0), (1000, 0.5), (None, 1.0)):
        job = make_train_job(
            work, make_dry_run_translator(model=StandInModel(max_cell_chars))
        )
        result = job.run(source, stop_share=stop_share)
        try:
            result.publish(f"{work}/published")
        except IncompleteResultError as error:
            logger.info("Run %d published nothing. %s", result.number, error)
    columns = [
        "run_no",
        "dataset",
        "chunk_no",
        "status",
        "n_rows",
        "detail",
        "logged_at",
    ]
    return result.events.read().select(*columns)


CHUNK_EVENTS_SQL = f"""
WITH chunks AS (
    SELECT dataset, chunk_no, count(*) AS n_rows,
        chunk_no < count(*) OVER (PARTITION BY dataset) // 2 AS early,
        max(greatest(0, if({sql.is_blank("problem")}, 0, length(problem)),
            if({sql.is_blank("solution")}, 0, length(solution)))) AS longest
    FROM {sql.TRAIN_ROWS} GROUP BY dataset, chunk_no),
visits AS (
    SELECT *, CASE WHEN longest = 0 THEN 1 WHEN early AND longest <= 1000 THEN 2 ELSE 3 END AS saver
    FROM chunks, (SELECT unnest([1, 2, 3]) AS run_no) WHERE early OR run_no <> 2)
SELECT run_no, dataset, chunk_no,
    ['failed', 'saved', 'skipped'][sign(run_no - saver) + 2] AS status, n_rows
FROM visits
"""


def translate_compatibility_mode(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Translate using the legacy rules.

    The echoed prompt is stripped only up to the end of the source cell, and chunks that contain
    a null or empty cell are dropped.
    """
    work = work or new_scratch_dir(spark, "translate-compatible")
    job = make_train_job(
        work, make_dry_run_translator(compatibility=True), on_error="chunk"
    )
    merged = job.run(read_train_rows(spark, data_dir)).table(
        allow_partial=True, bookkeeping=True
    )
    return rename_metadata_columns(merged).select(
        "row_id", "dataset", "chunk_no", *TRANSLATED_COLUMNS
    )


def _legacy_translation_sql(cell: str) -> str:
    completion = f"{sql.TRIPLE_QUOTES} || '[Vietnamese] ' || {sql.shift_vowels(cell)} || {sql.TRIPLE_QUOTES}"
    return sql.clean(
        sql.substring_after(f"({sql.prompt(cell)} || ' ' || {completion})", cell)
    )


TRANSLATED_BY_LEGACY_RULES_SQL = f"""
SELECT row_id, dataset, chunk_no, {_legacy_translation_sql("problem")} AS problem_Vietnamese,
    {_legacy_translation_sql("solution")} AS solution_Vietnamese
FROM {sql.TRAIN_ROWS}
QUALIFY bool_and(coalesce(problem <> '' AND solution <> '', false))
    OVER (PARTITION BY dataset, chunk_no)
"""


def merge_and_publish(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Merge saved chunks without translating: publish complete datasets and report the rest."""
    work = work or new_scratch_dir(spark, "merge")
    source = read_train_rows(spark, data_dir)
    saved_chunks = chunk_folders(spark, data_dir)
    return takeover.merge_and_publish(
        source, saved_chunks, f"{work}/published", f"{work}/refused"
    )


COMPLETE_DATASETS_SQL = f"""
WITH train AS {sql.TRAIN_ROWS},
planned AS (
    SELECT p.dataset, p.chunk_no, f.folder_id, r.trg_language
    FROM (SELECT DISTINCT dataset, chunk_no FROM train) p
    LEFT JOIN chunk_folders f
        ON f.dataset = p.dataset AND f.name = {sql.chunk_name("p.chunk_no")} AND f.readable
    LEFT JOIN translation_runs r ON r.run_id = f.run_id),
saved AS (SELECT * FROM planned JOIN chunk_rows USING (folder_id)),
consistent AS (
    SELECT dataset FROM planned GROUP BY dataset
    HAVING count(trg_language) = count(*) AND count(DISTINCT trg_language) = 1),
whole AS (
    SELECT dataset, list(row_id ORDER BY row_id) FROM train GROUP BY dataset
    INTERSECT SELECT dataset, list(row_id ORDER BY row_id) FROM saved GROUP BY dataset)
SELECT dataset,
    row_number() OVER (PARTITION BY dataset ORDER BY chunk_no, row_no) - 1 AS position,
    row_id, trg_language, problem, solution, problem_translated, solution_translated
FROM saved SEMI JOIN consistent USING (dataset) SEMI JOIN whole USING (dataset)
"""
