"""End-to-end translation jobs, from a source table to a merged or published result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.functions.tokens import DEFAULT_MAX_TOKENS
from sparklingo.models import ParrotModel
from sparklingo.plans.checkpoint import ERRORS_COL, POSITION_COL
from sparklingo.plans.job import TranslationJob
from sparklingo.plans.requests import translate_into_languages, translate_requests
from sparklingo.plans.uploaded import translate_uploads
from sparklingo.queries import sql
from sparklingo.queries.presets import (
    TRANSLATED_COLUMNS,
    make_dry_run_translator,
    make_train_job,
    read_train_rows,
    rename_metadata_columns,
)
from sparklingo.session import new_scratch_dir
from sparklingo.sources.publish import publish_dataset, read_published
from sparklingo.sources.splits import (
    DEFAULT_CONFIG,
    SPLIT_KEY,
    read_saved_split,
    read_split,
    require_split,
    snapshot_dataset,
)
from sparklingo.sources.tables import TEXT_COLUMNS, read_table, read_tables
from sparklingo.sources.uploads import UPLOAD_FIELDS


def translate_train_splits(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Run the main job: translate each dataset's train split with checkpointing and publish it."""
    work = work or new_scratch_dir(spark, "translate")
    source_df = require_split(read_table(spark, data_dir, "dataset_rows"))
    result = make_train_job(
        work, make_dry_run_translator(max_tokens=DEFAULT_MAX_TOKENS)
    ).run(source_df)
    published_df = rename_metadata_columns(
        result.publish(f"{work}/published", bookkeeping=True)
    )
    return published_df.select(
        "row_id", "dataset", "position", "chunk_no", *TEXT_COLUMNS, *TRANSLATED_COLUMNS
    )


TRANSLATED_TRAIN_SPLITS_SQL = f"""
SELECT row_id, dataset, position, chunk_no, problem, solution, {sql.translated_text_columns(8000)}
FROM {sql.TRAIN_ROWS}
"""


def write_chunks(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Run the main job's first phase: checkpoint the translated chunks and return the run log."""
    work = work or new_scratch_dir(spark, "write-chunks")
    job = make_train_job(work, make_dry_run_translator(max_tokens=DEFAULT_MAX_TOKENS))
    return rename_metadata_columns(job.run(read_train_rows(spark, data_dir)).log())


CHUNK_LOG_SQL = f"""
WITH refused AS (
    SELECT row_id, count(*) AS n, min(column_name) AS column_name FROM {sql.CELLS}
    WHERE {sql.prompt_tokens("cell")} >= 8000 GROUP BY row_id)
SELECT dataset, chunk_no, 'saved' AS status, count(*) AS n_rows,
    coalesce(sum(n), 0)::BIGINT AS n_errors,
    arg_min(column_name, position) || ': over_budget' AS error
FROM {sql.TRAIN_ROWS} LEFT JOIN refused USING (row_id) GROUP BY dataset, chunk_no
"""


def translate_from_snapshot(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Snapshot the default config and translate its train split with a 12800-token limit."""
    work = work or new_scratch_dir(spark, "translate-snapshot")
    source_df = read_table(spark, data_dir, "dataset_rows")
    snapshot_dataset(
        source_df.filter(F.col("config") == DEFAULT_CONFIG), f"{work}/snapshot"
    )
    train_df = read_saved_split(spark, f"{work}/snapshot")
    result = make_train_job(work, make_dry_run_translator(max_tokens=12800)).run(
        train_df
    )
    return rename_metadata_columns(
        result.publish(f"{work}/published", bookkeeping=True)
    ).select(
        "row_id",
        "dataset",
        "position",
        "verified",
        "score",
        "created",
        *TRANSLATED_COLUMNS,
    )


TRANSLATED_SNAPSHOT_SQL = f"""
SELECT row_id, dataset, position, verified, score, created, {sql.translated_text_columns(12800)}
FROM {sql.TRAIN_ROWS}
"""


def short_prompt(text: str, src: str, trg: str) -> str:
    """Build a minimal prompt, as an example of a user-defined prompt function."""
    return f'From {src} into {trg}: """{text}"""'


def translate_with_custom_prompt(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Run the job with a user-defined prompt function and merge the chunks without publishing."""
    work = work or new_scratch_dir(spark, "translate-custom")
    translator = make_dry_run_translator(
        model=ParrotModel(), trg="French", template=short_prompt
    )
    job = make_train_job(work, translator, columns=["problem"])
    merged_df = rename_metadata_columns(
        job.run(read_train_rows(spark, data_dir)).table(bookkeeping=True)
    )
    return merged_df.select("row_id", "dataset", "position", "problem_French")


_SHORT_PROMPT = f"'From English into French: ' || {sql.TRIPLE_QUOTES} || problem || {sql.TRIPLE_QUOTES}"
TRANSLATED_BY_SHORT_PROMPT_SQL = f"""
SELECT row_id, dataset, position,
    if({sql.is_blank("problem")}, '', {sql.clean(sql.shift_vowels(_SHORT_PROMPT))}) AS problem_French
FROM {sql.TRAIN_ROWS}
"""


def translate_folder(
    spark: SparkSession, root: str, file_format: str, columns: Sequence[str], work: str
) -> DataFrame:
    """Translate the train split of a file-based dataset, preserving column order and types."""
    job = TranslationJob(
        columns, make_dry_run_translator(), f"{work}/checkpoint", name=f"{root}/train"
    )
    return job.run(read_split(spark, root, file_format=file_format)).publish(
        f"{work}/published"
    )


def translate_documents(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Translate all documents as one split, setting `error` for texts over the token limit."""
    work = work or new_scratch_dir(spark, "translate-documents")
    translator = make_dry_run_translator(max_tokens=DEFAULT_MAX_TOKENS)
    job = TranslationJob(
        ["text"], translator, f"{work}/checkpoint", ["doc_id"], name="documents"
    )
    result = job.run(read_table(spark, data_dir, "documents"))
    published_df = rename_metadata_columns(
        result.publish(f"{work}/published", bookkeeping=True)
    )
    return published_df.withColumn("error", F.col(ERRORS_COL)["text"]["error"]).select(
        "doc_id",
        "position",
        "chunk_no",
        "lang",
        "source",
        "n_chars",
        "text_Vietnamese",
        "error",
    )


TRANSLATED_DOCUMENTS_SQL = f"""
SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS position,
    (row_number() OVER (ORDER BY doc_id) - 1) // 20 AS chunk_no, lang, source, n_chars,
    {sql.translated("text", limit=8000)} AS text_Vietnamese,
    CASE WHEN NOT {sql.is_blank("text")} AND {sql.prompt_tokens("text")} >= 8000
        THEN 'over_budget' END AS error
FROM documents
"""


def translate_conversations(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Translate conversation turns, sorting by all columns because they have no unique key."""
    work = work or new_scratch_dir(spark, "translate-conversations")
    sort_columns = ["conv_id", "turn", "role", "text"]
    job = TranslationJob(
        ["text"],
        make_dry_run_translator(),
        f"{work}/checkpoint",
        sort_columns,
        name="conversations",
    )
    result = job.run(read_table(spark, data_dir, "conversations"))
    merged_df = rename_metadata_columns(result.table(bookkeeping=True))
    return merged_df.select(
        "position", "chunk_no", "conv_id", "turn", "role", "text_Vietnamese"
    )


TRANSLATED_CONVERSATIONS_SQL = f"""
SELECT position, position // 20 AS chunk_no, conv_id, turn, role,
    {sql.translated("text")} AS text_Vietnamese
FROM (
    SELECT *, row_number() OVER (
        ORDER BY conv_id, turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) - 1 AS position
    FROM conversations)
"""


def translate_uploaded_files(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Translate uploaded JSON Lines and publish in the same format, quarantining invalid lines."""
    work = work or new_scratch_dir(spark, "translate-uploads")
    published_df = translate_uploads(
        read_table(spark, data_dir, "dataset_files"),
        UPLOAD_FIELDS,
        TEXT_COLUMNS,
        make_dry_run_translator(),
        checkpoint_dir=f"{work}/checkpoint",
        quarantine=f"{work}/quarantine",
        destination=f"{work}/published",
    )
    return published_df.select("file_id", "line_no", "id", *TRANSLATED_COLUMNS)


def translate_splits_and_languages(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Translate all splits into two languages with one checkpoint directory; publish by split."""
    work = work or new_scratch_dir(spark, "translate-languages")
    source_df = read_table(spark, data_dir, "dataset_rows")
    job = make_train_job(
        work,
        make_dry_run_translator(),
        columns=["problem"],
        within=SPLIT_KEY,
        name="all splits",
    )
    translated_df = translate_into_languages(source_df, job, ["Vietnamese", "French"])
    destination = f"{work}/published"
    publish_dataset(
        translated_df,
        destination,
        [*SPLIT_KEY, POSITION_COL],
        folder_by=["config", "split"],
    )
    return rename_metadata_columns(read_published(spark, destination)).select(
        "row_id", *SPLIT_KEY, "position", "problem_Vietnamese", "problem_French"
    )


TRANSLATED_INTO_TWO_LANGUAGES_SQL = f"""
SELECT row_id, dataset, config, split, position,
    {sql.translated("problem")} AS problem_Vietnamese,
    {sql.translated("problem", "'French'")} AS problem_French
FROM {sql.NUMBERED_ROWS}
"""


def translate_requested_jobs(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Process all requested runs together, deduplicating cells requested by multiple runs."""
    work = work or new_scratch_dir(spark, "translate-requests")
    runs_df, source_df = read_tables(
        spark, data_dir, "translation_runs", "dataset_rows"
    )
    output_dirs = (f"{work}/{name}" for name in ("published", "unserved", "checkpoint"))
    cells_df = translate_requests(
        runs_df, source_df, TEXT_COLUMNS, make_dry_run_translator(), *output_dirs
    )
    return cells_df.select(
        "row_id", "column_name", "src_language", "trg_language", "n_runs", "translation"
    )


TRANSLATED_REQUESTS_SQL = f"""
SELECT row_id, column_name, src_language, trg_language, count(DISTINCT run_id) AS n_runs,
    {sql.translated("cell", "trg_language")} AS translation
FROM translation_runs r JOIN {sql.CELLS} d ON {sql.RUN_ROW_JOIN_CONDITION}
WHERE list_contains(column_names, column_name)
    AND NOT {sql.is_blank("src_language")} AND NOT {sql.is_blank("trg_language")}
GROUP BY row_id, column_name, src_language, trg_language, cell
"""
