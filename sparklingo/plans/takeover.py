"""Migration jobs for checkpoints in the legacy folder-per-chunk layout.

The legacy folders are treated as read-only. All output is written to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sparklingo.evaluation.checks import flag_translation_faults
from sparklingo.functions.cleanup import repair_translation
from sparklingo.functions.names import (
    CHUNK_PREFIX,
    chunk_count,
    column,
    parse_canonical_chunk_no,
)
from sparklingo.operators.chunks import CHUNK_SIZE, count_split_rows
from sparklingo.operators.folders import (
    is_chunk_folder,
    filter_canonical_folders,
    unpivot_saved_translations,
    translated_column_name,
)
from sparklingo.operators.joins import skew_join
from sparklingo.operators.numbering import add_row_numbers
from sparklingo.operators.reshape import get_latest_rows
from sparklingo.operators.translate import Translator, translate_text
from sparklingo.plans.checkpoint import CHUNK_NO_COL, POSITION_COL
from sparklingo.plans.job import TranslationJob
from sparklingo.plans.result import RunResult
from sparklingo.session import repartition_evenly, materialize
from sparklingo.sources.arrow_files import read_arrow
from sparklingo.sources.formats import FILE_ORDER_COLUMNS
from sparklingo.sources.publish import save_table

# Sort key that orders the saved versions of a row from oldest to newest.
SAVE_ORDER = ("saved_at", "folder_id", "row_no")


@dataclass(frozen=True, eq=False)
class ChunkFolders:
    """The chunk_folders and chunk_rows tables, and the translation_runs that wrote them."""

    folders: DataFrame
    saved: DataFrame
    runs: DataFrame

    def with_writer(self, *run_columns: str) -> DataFrame:
        """Join each folder to `run_columns` of the run that wrote it; null for unknown runs."""
        return skew_join(
            self.folders, self.runs.select("run_id", *run_columns), ["run_id"], "left"
        )


def resume_from_folders(
    job: TranslationJob, source: DataFrame, legacy: ChunkFolders
) -> RunResult:
    """Resume partially translated datasets: import valid chunks as run 0 and translate the rest.

    A chunk is imported only if it was saved by a run with the job's languages and columns and
    exactly matches the current source rows. The job must number its rows by `row_id` within each
    `dataset`.
    """
    missing_columns = F.array_except(F.lit(list(job.columns)), "column_names")
    compatible = filter_canonical_folders(
        legacy.with_writer("src_language", "trg_language", "column_names")
    ).filter(
        F.col("readable")
        & (F.col("src_language") == job.translator.src)
        & (F.col("trg_language") == job.translator.trg)
        & (F.array_size(missing_columns) == 0)
    )
    imported_rows = skew_join(legacy.saved, compatible, ["folder_id"]).select(
        "row_id",
        "dataset",
        F.col("chunk_no").alias(CHUNK_NO_COL),
        *map(column, job.columns),
        *(
            column(translated_column_name(name)).alias(output)
            for name, output in zip(job.columns, job.outputs)
        ),
    )
    return job.run(source, adopt=imported_rows)


def read_arrow_chunks(spark: SparkSession, root: str, job: TranslationJob) -> DataFrame:
    """Read the Arrow files in `<root>/chunk_<number>/` into a schema that `job` can import.

    Folder copies, corrupt folders and folders without the job's translated columns are skipped.
    """
    if job.within:
        raise ValueError(
            "Chunk folders belong to one dataset, so the job cannot have groups."
        )
    schema = StructType(
        [StructField(name, StringType()) for name in (*job.columns, *job.outputs)]
    )
    rows = read_arrow(spark, f"{root}/{CHUNK_PREFIX}*", schema, skip_unreadable=True)
    path, _, row_no = map(F.col, FILE_ORDER_COLUMNS)
    chunk_no = parse_canonical_chunk_no(F.split_part(path, F.lit("/"), F.lit(-2)))
    position = F.try_add(F.try_multiply(chunk_no, F.lit(job.chunk_size)), row_no)
    return rows.filter(position.isNotNull()).select(
        position.alias(POSITION_COL),
        chunk_no.alias(CHUNK_NO_COL),
        *map(column, schema.names),
    )


def merge_and_publish(
    source: DataFrame,
    legacy: ChunkFolders,
    destination: str,
    rejected_path: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Publish datasets whose saved chunks are complete and consistent, without calling the model.

    `source` contains one split per dataset. Datasets that fail validation are written to
    `rejected_path` with the reason.
    """
    row_counts = count_split_rows(source, ["dataset"])
    chunks = skew_join(
        filter_canonical_folders(legacy.with_writer("trg_language")),
        row_counts,
        ["dataset"],
    )
    planned = chunks.filter(
        F.col("readable")
        & (F.col("chunk_no") < chunk_count(F.col("split_rows"), chunk_size))
    )
    planned = planned.select("folder_id", "dataset", "chunk_no", "trg_language")
    planned = materialize(planned, "planned-folders")
    rejected = save_table(
        _find_rejected_datasets(source, planned, legacy.saved, chunk_size),
        rejected_path,
    )

    accepted = skew_join(planned, rejected, ["dataset"], "left_anti")
    rows = skew_join(legacy.saved, accepted, ["folder_id"])
    merged = add_row_numbers(rows, ["chunk_no", "row_no", "folder_id"], ["dataset"])
    # Numbering already orders the rows across partitions, so the shards need no global sort.
    ordered = merged.sortWithinPartitions("dataset", "position")
    data_columns = [
        name
        for name in legacy.saved.columns
        if name not in ("folder_id", "row_no", "row_id")
    ]
    return save_table(
        ordered.select("dataset", "position", "row_id", "trg_language", *data_columns),
        destination,
    )


def _find_rejected_datasets(
    source: DataFrame, planned: DataFrame, saved_rows: DataFrame, chunk_size: int
) -> DataFrame:
    def tag_origin(df: DataFrame, in_source: int) -> DataFrame:
        counts = F.lit(in_source).alias("_wanted"), F.lit(1 - in_source).alias("_found")
        return df.select("dataset", "row_id", *counts)

    expected = F.col("_wanted")
    actual = F.col("_found")
    row_stats = (
        tag_origin(source, 1)
        .unionByName(tag_origin(skew_join(saved_rows, planned, ["folder_id"]), 0))
        .groupBy("dataset", "row_id")
        .agg(F.sum(expected).alias("_wanted"), F.sum(actual).alias("_found"))
        .groupBy("dataset")
        .agg(
            chunk_count(F.sum(expected), chunk_size).alias("planned_chunks"),
            F.count_if(actual < expected).alias("missing_rows"),
            F.sum(F.greatest(actual - expected, F.lit(0))).alias("surplus_rows"),
        )
    )
    folder_stats = planned.groupBy("dataset").agg(
        F.count_distinct("chunk_no").alias("saved_chunks"),
        F.bool_or(F.isnull("trg_language")).alias("_unknown_run"),
        (F.min("trg_language") != F.max("trg_language")).alias("_mixed"),
    )
    reason = (
        F.when(F.col("saved_chunks") < F.col("planned_chunks"), "missing_chunks")
        .when(F.col("_unknown_run"), "unknown_run")
        .when(F.col("_mixed"), "mixed_languages")
        .when(F.col("missing_rows") + F.col("surplus_rows") > 0, "rows_differ")
    )
    return (
        row_stats.join(folder_stats, "dataset", "left")
        .fillna({"saved_chunks": 0})
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .drop("_unknown_run", "_mixed")
    )


def compact_checkpoints(
    legacy: ChunkFolders, destination: str, skipped_path: str
) -> DataFrame:
    """Write a single table with the latest saved version of each row per target language.

    Skipped folders are written to `skipped_path` with the reason.
    """
    reason = (
        F.when(~is_chunk_folder(), "not_a_chunk")
        .when(~F.col("readable"), "unreadable")
        .when(F.isnull("trg_language"), "unknown_run")
    )
    folders = legacy.with_writer("trg_language").withColumn("reason", reason)
    skipped_folders = folders.filter(F.col("reason").isNotNull())
    save_table(
        skipped_folders.select("folder_id", "dataset", "name", "reason"), skipped_path
    )

    key = ["dataset", "trg_language", "row_id"]
    valid_folders = folders.filter(F.isnull("reason")).select(
        "folder_id", *key[:2], "saved_at"
    )
    versions = skew_join(legacy.saved, valid_folders, ["folder_id"])
    latest = get_latest_rows(versions, key, SAVE_ORDER, n_versions=F.count("*"))
    return save_table(latest.drop("row_no").sortWithinPartitions(*key), destination)


def repair_saved_rows(
    saved_rows: DataFrame, columns: Sequence[str], destination: str
) -> DataFrame:
    """Copy the saved rows, stripping response markers and leaked prompts from the translations.

    `<column>_fix` records the fix applied to each translation, and is null if the translation is.
    """
    updates = {}
    for name in columns:
        translation = column(translated_column_name(name))
        repair_result = repair_translation(translation)
        updates[translated_column_name(name)] = repair_result["repaired"]
        updates[f"{name}_fix"] = F.when(translation.isNotNull(), repair_result["fix"])
    return save_table(saved_rows.withColumns(updates), destination)


def retranslate_faulty_cells(
    legacy: ChunkFolders,
    columns: Sequence[str],
    translator: Translator,
    destination: str,
) -> DataFrame:
    """Retranslate only the saved cells flagged with a `fault`, using their run's language pair."""
    language_columns = ("src_language", "trg_language")
    valid_folders = legacy.with_writer(*language_columns).filter(
        F.col("readable") & F.isnotnull("trg_language")
    )
    flagged = flag_translation_faults(
        unpivot_saved_translations(
            legacy.saved, ["folder_id", "row_no", "row_id"], columns
        )
    )
    faulty_cells = skew_join(
        flagged.filter(F.isnotnull("fault")), valid_folders, ["folder_id"]
    )

    cell_key = ("folder_id", "row_no", "column_name")
    run_translator = replace(
        translator, src=F.col("src_language"), trg=F.col("trg_language")
    )
    retranslated = translate_text(
        repartition_evenly(faulty_cells, *cell_key), F.col("text"), run_translator
    )
    result_columns = ("trg_language", "fault", "translation", "error")
    return save_table(
        retranslated.select(*cell_key, "row_id", *result_columns), destination
    )


def get_latest_translations(
    legacy: ChunkFolders, columns: Sequence[str], language: str
) -> DataFrame:
    """Return each cell's latest saved translation into `language`, with its source `text`."""
    runs = legacy.runs.filter(F.col("trg_language") == language).select("run_id")
    valid_folders = skew_join(
        legacy.folders.filter("readable"), runs, ["run_id"], "left_semi"
    )
    rows = skew_join(
        legacy.saved, valid_folders.select("folder_id", "saved_at"), ["folder_id"]
    )
    cells = unpivot_saved_translations(rows, ["row_id", *SAVE_ORDER], columns)
    return get_latest_rows(cells, ["row_id", "column_name"], SAVE_ORDER).drop(
        *SAVE_ORDER
    )
