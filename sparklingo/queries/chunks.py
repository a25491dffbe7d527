"""Chunks of the source, and the chunk folders that earlier runs saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparklingo.operators import chunks, folders
from sparklingo.plans import takeover
from sparklingo.queries import sql
from sparklingo.queries.presets import chunk_folders, read_train_rows
from sparklingo.session import new_scratch_dir
from sparklingo.sources.splits import SPLIT_KEY
from sparklingo.sources.tables import read_table, read_tables

_SAVED_TRANSLATION_COLUMNS = ("problem_translated", "solution_translated")


def assign_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every row its position in its split, its chunk, and its place in that chunk."""
    rows = chunks.assign_chunks(
        read_table(spark, data_dir, "dataset_rows"), ["row_id"], SPLIT_KEY
    )
    return rows.select("row_id", *SPLIT_KEY, "position", "chunk_no", "row_no")


ROW_POSITIONS_SQL = f"""
SELECT row_id, dataset, config, split, position, chunk_no, (position % 20)::INTEGER AS row_no
FROM {sql.NUMBERED_ROWS}
"""


def plan_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks of every split, with their bounds and folder names."""
    return chunks.plan_chunks(read_table(spark, data_dir, "dataset_rows"), SPLIT_KEY)


CHUNK_PLAN_SQL = f"""
SELECT dataset, config, split, chunk_no, min(position) AS start_idx, max(position) + 1 AS end_idx,
    count(*) AS n_rows, {sql.chunk_name("chunk_no")} AS name
FROM {sql.NUMBERED_ROWS} GROUP BY ALL
"""


def pending_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the train chunks that a rerun still has to translate, and why."""
    present = read_table(spark, data_dir, "chunk_folders")
    return folders.find_unfinished_chunks(read_train_rows(spark, data_dir), present)


PENDING_CHUNKS_SQL = f"""
SELECT t.dataset, chunk_no, if(f.name IS NULL, 'missing', 'unreadable') AS reason,
    count(*) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM {sql.TRAIN_ROWS} t
LEFT JOIN (SELECT dataset, name, bool_or(readable) AS readable FROM chunk_folders GROUP BY ALL) f
    ON f.dataset = t.dataset AND f.name = {sql.chunk_name("chunk_no")}
WHERE f.readable IS NOT TRUE GROUP BY ALL
"""


def checkpoint_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stretches missing from each dataset's checkpoint, and the chunk to resume at."""
    sizes = chunks.count_split_rows(read_train_rows(spark, data_dir), ["dataset"])
    done = folders.filter_canonical_folders(
        read_table(spark, data_dir, "chunk_folders")
    ).filter("readable")
    return chunks.find_chunk_gaps(
        sizes, done.select("dataset", "chunk_no").distinct(), ["dataset"]
    )


CHECKPOINT_GAPS_SQL = f"""
SELECT dataset, min(chunk_no) AS first_chunk, max(chunk_no) AS last_chunk,
    sum(n_rows)::BIGINT AS missing_rows, min(min(chunk_no)) OVER (PARTITION BY dataset) AS resume_at
FROM (
    SELECT *, chunk_no - row_number() OVER (PARTITION BY dataset ORDER BY chunk_no) AS stretch
    FROM ({PENDING_CHUNKS_SQL}))
GROUP BY dataset, stretch
"""


def read_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say what each chunk folder gives when it is loaded, or loses when it cannot be."""
    return folders.read_chunks(
        *read_tables(spark, data_dir, "chunk_folders", "chunk_rows")
    )


FOLDER_LOADS_SQL = """
SELECT folder_id, dataset, name, if(readable, 'loaded', 'skipped') AS status,
    count(row_no) FILTER (readable) AS rows_loaded, count(row_no) FILTER (NOT readable) AS rows_lost
FROM chunk_folders LEFT JOIN chunk_rows USING (folder_id)
WHERE contains(name, 'chunk_') GROUP BY ALL
"""


def merge_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each dataset's loadable chunk folders in order, whichever run wrote them."""
    merged = folders.merge_chunks(
        *read_tables(spark, data_dir, "chunk_folders", "chunk_rows")
    )
    return merged.select(
        "dataset",
        "position",
        "chunk_no",
        "folder_id",
        "row_id",
        *_SAVED_TRANSLATION_COLUMNS,
    )


MERGED_FOLDERS_SQL = """
SELECT dataset,
    row_number() OVER (
        PARTITION BY dataset ORDER BY chunk_no NULLS LAST, name, row_no, folder_id) - 1 AS position,
    chunk_no, folder_id, row_id, problem_translated, solution_translated
FROM (SELECT *, try_cast(regexp_extract(name, '[0-9]+') AS BIGINT) AS chunk_no FROM chunk_folders)
JOIN chunk_rows USING (folder_id)
WHERE readable AND contains(name, 'chunk_')
"""


def compact_checkpoints(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Gather the many chunk folders into one table of each row's latest version per language."""
    work = work or new_scratch_dir(spark, "compact")
    old = chunk_folders(spark, data_dir)
    table = takeover.compact_checkpoints(old, f"{work}/table", f"{work}/left-out")
    version = ("folder_id", "saved_at", "n_versions")
    return table.select(
        "dataset", "trg_language", "row_id", *version, *_SAVED_TRANSLATION_COLUMNS
    )


LATEST_SAVED_ROWS_SQL = """
SELECT f.dataset, trg_language, row_id, folder_id, saved_at, count(*) OVER versions AS n_versions,
    problem_translated, solution_translated
FROM chunk_rows JOIN chunk_folders f USING (folder_id) JOIN translation_runs USING (run_id)
WHERE readable AND contains(name, 'chunk_')
WINDOW versions AS (PARTITION BY f.dataset, trg_language, row_id)
QUALIFY row_number() OVER (versions ORDER BY saved_at DESC, folder_id DESC, row_no DESC) = 1
"""
