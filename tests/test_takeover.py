"""Tests for migrating legacy checkpoints stored as one folder per chunk."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pyarrow.parquet as pq
import pytest

from sparklingo import TranslationJob, read_published
from sparklingo.plans import takeover
from sparklingo.queries import recovery
from sparklingo.queries.presets import make_dry_run_translator, make_train_job
from sparklingo.sources.tables import SCHEMAS
from tests import plain
from tests.frames import make_df, make_text_df, values, write_arrow

NOW = datetime(2026, 1, 1, tzinfo=UTC)
# Each dataset has rows 0, 1 and 2 and a chunk size of two. Each entry lists the dataset's two
# chunk folders as (run_id, readable, row_ids).
CHECKPOINTS = {
    "whole": [(1, True, [0, 1]), (1, True, [2])],
    "torn": [(1, True, [0, 1]), (1, False, [2])],
    "mixed": [(1, True, [0, 1]), (2, True, [2])],
    "orphan": [(None, True, [0, 1]), (1, True, [2])],
    "doubled": [(1, True, [0, 0]), (1, True, [2, 9])],
}


@pytest.fixture
def source(spark):
    rows = [
        (row_id, name, f"{name} {row_id}")
        for name in CHECKPOINTS
        for row_id in range(3)
    ]
    return make_df(spark, "row_id long, dataset string, problem string", rows)


@pytest.fixture
def old(spark):
    folders = [(0, "whole", "logs", True, 1, NOW)]
    chunk_rows = []
    for name, chunks in CHECKPOINTS.items():
        for chunk_no, (run_id, readable, row_ids) in enumerate(chunks):
            for row_no, row_id in enumerate(row_ids):
                chunk_rows.append(
                    (len(folders), row_no, row_id, f"{name} {row_id}", None, "old")
                )
            folders.append(
                (len(folders), name, f"chunk_{chunk_no:05d}", readable, run_id, NOW)
            )
    runs = [
        (run_id, NOW, "any", None, ["problem"], "English", language)
        for run_id, language in [(1, "Vietnamese"), (2, "French")]
    ]
    tables = {
        "chunk_folders": folders,
        "chunk_rows": chunk_rows,
        "translation_runs": runs,
    }
    return takeover.ChunkFolders(
        *(make_df(spark, SCHEMAS[name], tables[name]) for name in tables)
    )


def test_resume_reuses_only_valid_chunks_and_is_idempotent(
    source, old, model, tmp_path
):
    job = make_train_job(
        str(tmp_path),
        make_dry_run_translator(model=model),
        columns=["problem"],
        chunk_size=2,
    )
    retranslated = [
        "torn 2",
        "mixed 2",
        "orphan 0",
        "orphan 1",
        "doubled 0",
        "doubled 1",
        "doubled 2",
    ]
    expected = [
        (*row, plain.translation(row.problem) if row.problem in retranslated else "old")
        for row in source.orderBy("dataset", "row_id").collect()
    ]
    for expected_inputs in (retranslated, []):
        assert (
            takeover.resume_from_folders(job, source, old).table().collect() == expected
        )
        assert sorted(model.take_prompts()) == sorted(
            map(plain.prompt, expected_inputs)
        )


def test_arrow_chunks_are_imported_by_row_position(spark, model, tmp_path):
    def write_chunk(folder, texts, language="Vietnamese"):
        path = tmp_path / "old" / folder / "data-00000-of-00001.arrow"
        write_arrow(
            path, text=list(texts), **{f"text_{language}": ["old"] * len(texts)}
        )
        return path

    write_chunk("chunk_00000", "ab")
    write_chunk("chunk_00000_copy", "ab")
    write_chunk("chunk_00001", "dc")
    write_chunk("chunk_00002", "ef", "French")
    # Deliberately truncate the file to simulate a partial write.
    truncated_path = write_chunk("chunk_00003", "gh")
    truncated_path.write_bytes(truncated_path.read_bytes()[:-20])
    write_chunk("chunk_00004", "i")

    job = TranslationJob(
        ["text"],
        make_dry_run_translator(model=model),
        str(tmp_path),
        ["id"],
        chunk_size=2,
    )
    legacy_chunks = takeover.read_arrow_chunks(spark, str(tmp_path / "old"), job)
    result_df = job.run(make_text_df(spark, "abcdefghi"), adopt=legacy_chunks).table()
    retranslated = map(plain.translation, "cdefgh")
    assert values(result_df, "text_Vietnamese") == ["old", "old", *retranslated, "old"]
    assert len(model.take_prompts()) == 6


def test_merge_rejects_incomplete_datasets_with_reason(spark, source, old, tmp_path):
    destination = str(tmp_path / "out")
    rejected_path = str(tmp_path / "refused")
    published_df = takeover.merge_and_publish(
        source, old, destination, rejected_path, chunk_size=2
    )
    assert values(published_df, "problem", by="position") == [
        "whole 0",
        "whole 1",
        "whole 2",
    ]
    assert dict(
        read_published(spark, rejected_path).select("dataset", "reason").collect()
    ) == {
        "torn": "missing_chunks",
        "mixed": "mixed_languages",
        "orphan": "unknown_run",
        "doubled": "rows_differ",
    }
    assert len(pq.read_table(destination)) == 3
    subset_df = source.filter("row_id < 2 AND dataset = 'torn'")
    republished_df = takeover.merge_and_publish(
        subset_df, old, destination, rejected_path, chunk_size=2
    )
    assert values(republished_df, "problem", by="position") == ["torn 0", "torn 1"]
    assert (
        len(pq.read_table(destination))
        == spark.read.parquet(f"{destination}/data").count()
        == 2
    )


def test_merged_datasets_are_published_in_order(spark, sample_dir):
    shards = sorted(recovery.merge_and_publish(spark, sample_dir).inputFiles())
    rows = [row for shard in shards for row in pq.read_table(shard).to_pylist()]
    sort_keys = [(row["dataset"], row["position"]) for row in rows]
    assert len(shards) > 1
    assert sort_keys == sorted(sort_keys)


def test_compaction_writes_single_file_and_reports_skipped_folders(
    spark, old, tmp_path
):
    paths = str(tmp_path / "table"), str(tmp_path / "left-out")
    compacted_df = takeover.compact_checkpoints(old, *paths)
    assert len(compacted_df.inputFiles()) == 1
    assert "problem" in compacted_df.columns
    assert dict(
        read_published(spark, paths[1]).select("dataset", "reason").collect()
    ) == {
        "whole": "not_a_chunk",
        "torn": "unreadable",
        "orphan": "unknown_run",
    }
    assert compacted_df.collect() == takeover.compact_checkpoints(old, *paths).collect()
