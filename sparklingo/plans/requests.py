"""Batch translation of a table of requested runs, or of one table into multiple languages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklingo.errors import BACKEND_ERROR, IncompleteResultError
from sparklingo.functions.names import column
from sparklingo.operators.joins import skew_join
from sparklingo.operators.runs import (
    RUN_SPLIT_KEY,
    normalized_column_names,
    has_languages,
    select_requestable_rows,
    with_split_row_count,
)
from sparklingo.operators.translate import Translator
from sparklingo.plans.checkpoint import (
    CHUNK_NO_COL,
    ERRORS_COL,
    POSITION_COL,
    RUN_COL,
    SENT_COUNT_COL,
)
from sparklingo.plans.job import TranslationJob
from sparklingo.plans.saved_cells import translate_with_checkpoints
from sparklingo.session import materialize
from sparklingo.sources.publish import publish_dataset, read_published, save_table

_LANGUAGE_COLUMNS = ("src_language", "trg_language")


def translate_requests(
    runs: DataFrame,
    rows: DataFrame,
    columns: Sequence[str],
    translator: Translator,
    destination: str,
    rejected_path: str,
    checkpoint_dir: str,
    *,
    allow_partial: bool = False,
) -> DataFrame:
    """Translate each requested cell once per language pair and publish the result.

    A run specifies a dataset, a split, a subset of `columns` and a language pair; all other
    settings come from `translator`. Requests are deduplicated, and counted in `n_runs`, before
    being joined to the rows. The output is partitioned by target language and sorted by dataset.
    Runs that produce no rows are written to `rejected_path` with the reason.

    Progress is checkpointed in waves under `checkpoint_dir`, so reruns are incremental. If any
    cell has a backend error, nothing is published unless `allow_partial` is set.
    """
    requested_columns = F.array_intersect(
        normalized_column_names(), F.lit(list(columns))
    )
    reason = (
        F.when(~has_languages(), "blank_language")
        .when(F.size(requested_columns) == 0, "no_text_column")
        .when(F.col("split_rows") == 0, "missing_split")
    )
    validated_runs = materialize(
        with_split_row_count(runs, rows).withColumn("reason", reason), "requests"
    )
    save_table(
        validated_runs.filter(F.isnotnull("reason")).select(
            "run_id", *RUN_SPLIT_KEY, "reason"
        ),
        rejected_path,
    )

    requests = (
        validated_runs.filter(F.isnull("reason"))
        .withColumn("column_name", F.explode(requested_columns))
        .groupBy(*RUN_SPLIT_KEY, "column_name", *_LANGUAGE_COLUMNS, "split_rows")
        .agg(F.count("*").alias("n_runs"))
    )
    text = F.coalesce(
        *(F.when(F.col("column_name") == name, column(name)) for name in columns)
    )
    cells = skew_join(select_requestable_rows(rows), requests, RUN_SPLIT_KEY)
    request_translator = replace(
        translator, src=F.col("src_language"), trg=F.col("trg_language")
    )
    n_cells = requests.agg(F.zeroifnull(F.sum("split_rows"))).first()[0]
    translated = translate_with_checkpoints(
        cells.select("row_id", *requests.columns, text.alias("_text")).drop(
            "split_rows"
        ),
        ["row_id", "column_name", *_LANGUAGE_COLUMNS],
        "_text",
        request_translator,
        checkpoint_dir,
        at_most=n_cells,
    ).drop("_text")
    if (
        not allow_partial
        and not translated.filter(F.col("error") == BACKEND_ERROR).isEmpty()
    ):
        raise IncompleteResultError("The model failed on some cells.")
    sort_columns = [*RUN_SPLIT_KEY, "row_id", "column_name", "src_language"]
    publish_dataset(
        translated,
        destination,
        sort_columns,
        folder_by=["trg_language"],
        n_rows=n_cells,
    )
    return read_published(rows.sparkSession, destination)


def translate_into_languages(
    source: DataFrame, job: TranslationJob, languages: Sequence[str]
) -> DataFrame:
    """Run `job` once per target language and join the results on `_position`.

    Each language has its own chunks in the job's checkpoint directory, so languages can be run in
    any order or added later. `_errors` maps each untranslated output column to its error.
    """
    if not languages:
        raise ValueError("Name at least one target language.")
    first_job, *other_jobs = (
        replace(job, translator=replace(job.translator, trg=language))
        for language in languages
    )
    # Prompts built in Python are included in the digests, making the numbering language-specific.
    chunked = None if job.translator.prompts_need_python else first_job.chunk(source)

    def run_job(language_job: TranslationJob) -> DataFrame:
        suffix = F.lit(language_job.translator.output_name(""))
        errors = F.transform_keys(ERRORS_COL, lambda name, _: F.concat(name, suffix))
        return (
            language_job.run(source, chunked=chunked)
            .merged()
            .withColumn(ERRORS_COL, errors)
        )

    join_key = [*job.within, POSITION_COL]
    result = run_job(first_job).drop(CHUNK_NO_COL, RUN_COL, SENT_COUNT_COL)
    for other_job in other_jobs:
        translated = run_job(other_job).select(
            *map(column, [*join_key, *other_job.outputs, ERRORS_COL])
        )
        translated = translated.withColumnRenamed(ERRORS_COL, "_more")
        joined = skew_join(result, translated, join_key, nulls_match=True)
        result = joined.withColumn(ERRORS_COL, F.map_concat(ERRORS_COL, "_more")).drop(
            "_more"
        )
    return result
