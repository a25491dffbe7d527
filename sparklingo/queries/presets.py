"""Default settings and helpers shared by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparklingo.models import StandInModel
from sparklingo.operators.translate import Translator
from sparklingo.plans.checkpoint import CHUNK_NO_COL, POSITION_COL, RUN_COL
from sparklingo.plans.job import TranslationJob
from sparklingo.plans.takeover import ChunkFolders
from sparklingo.sources.splits import select_split
from sparklingo.sources.tables import TEXT_COLUMNS, read_table, read_tables

TRANSLATED_COLUMNS = ("problem_Vietnamese", "solution_Vietnamese")


def make_dry_run_translator(**overrides) -> Translator:
    """Create a translator, by default English to Vietnamese with a stub model and no token limit."""
    defaults = {
        "model": StandInModel(),
        "src": "English",
        "trg": "Vietnamese",
        "max_tokens": None,
    }
    return Translator(**{**defaults, "batch_size": 32, **overrides})


def make_train_job(
    work_dir: str, translator: Translator, **overrides
) -> TranslationJob:
    """Create a job that by default translates both text columns of each dataset's train split."""
    defaults = {"columns": TEXT_COLUMNS, "within": ["dataset"], "name": "default/train"}
    return TranslationJob(
        translator=translator,
        checkpoint_dir=f"{work_dir}/checkpoint",
        order_by=["row_id"],
        **{**defaults, **overrides},
    )


def read_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train split of every dataset's default configuration."""
    return select_split(read_table(spark, data_dir, "dataset_rows"))


def read_edited_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `dataset_rows` with the upserts and deletes from `row_edits` applied."""
    source_df, edits_df = read_tables(spark, data_dir, "dataset_rows", "row_edits")
    unchanged_df = source_df.join(edits_df.select("row_id"), "row_id", "left_anti")
    return unchanged_df.unionByName(edits_df.filter("NOT removed").drop("removed"))


def chunk_folders(spark: SparkSession, data_dir: str) -> ChunkFolders:
    """Read the checkpoints that previous runs saved in the workspace."""
    return ChunkFolders(
        *read_tables(spark, data_dir, "chunk_folders", "chunk_rows", "translation_runs")
    )


def rename_metadata_columns(df: DataFrame) -> DataFrame:
    """Rename a job's metadata columns to `position`, `chunk_no` and `saved_by`."""
    return df.withColumnsRenamed(
        {POSITION_COL: "position", CHUNK_NO_COL: "chunk_no", RUN_COL: "saved_by"}
    )
