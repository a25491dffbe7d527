"""Tests for streaming queries: restarts, late data, duplicates and replayed micro-batches."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sparklingo.queries import streams
from sparklingo.queries.presets import make_dry_run_translator
from sparklingo.session import SHUFFLE_PARTITIONS_KEY
from sparklingo.sources.tables import SCHEMAS, read_table, read_tables
from sparklingo.streaming.inbox import backfill, read_inbox
from sparklingo.streaming.progress import ChunkCompletion, RunProgress
from sparklingo.streaming.translations import LatestTranslations, translate_stream
from tests import plain
from tests.compare import assert_matches_sql
from tests.frames import make_df, read_stored_rows, make_text_df, values

TEXTS_SCHEMA = "id long, text string"


def delete_last_commit(checkpoint_dir):
    """Delete the last commit log entry to simulate a crash between a batch's write and commit."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def run_stream_with_restart(spark, data_dir, table_name, tmp_path, start_query):
    """Stream the later half of a table, simulate a crash, then restart with the full table."""
    df = read_table(spark, data_dir, table_name)
    inbox = str(tmp_path / "inbox")
    later_half_df = df.orderBy(F.desc(df.columns[-1])).limit(df.count() // 2)
    later_half_df.write.parquet(inbox)
    start_query(read_inbox(spark, inbox, SCHEMAS[table_name])).awaitTermination()
    delete_last_commit(tmp_path / "checkpoint")
    df.write.mode("append").parquet(inbox)
    start_query(read_inbox(spark, inbox, SCHEMAS[table_name])).awaitTermination()


def test_stream_translates_rows_exactly_once(spark, model, tmp_path):
    inbox, output_path, checkpoint = (
        tmp_path / name for name in ("inbox", "table", "checkpoint")
    )
    for texts in (["a", "a", None], ["b"]):
        make_text_df(spark, texts).write.mode("append").parquet(str(inbox))
        stream_df = read_inbox(spark, str(inbox), TEXTS_SCHEMA)
        translator = make_dry_run_translator(model=model)
        translate_stream(
            stream_df, ["text"], translator, str(output_path), str(checkpoint)
        ).awaitTermination()
        assert model.take_prompts() == [plain.prompt(text) for text in texts if text]
        delete_last_commit(checkpoint)
    result_df = spark.read.parquet(str(output_path)).orderBy("text", "id")
    assert result_df.columns == ["id", "text", "text_Vietnamese", "_errors"]
    assert [row[2] for row in result_df.collect()] == list(
        map(plain.translation, [None, *"aab"])
    )


def test_backfill_streams_multi_file_table_in_place(spark, tmp_path):
    make_text_df(spark, "abcdef").coalesce(1).repartition(6).write.parquet(
        str(tmp_path / "table")
    )
    stream_df = backfill(
        spark, str(tmp_path / "table"), TEXTS_SCHEMA, str(tmp_path / "inbox")
    )
    paths = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    query = translate_stream(stream_df, ["text"], make_dry_run_translator(), *paths)
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [2, 2, 2]
    assert not (tmp_path / "inbox").exists()


def test_keeps_latest_valid_output_and_quarantines_invalid_outputs_once(
    spark, odd_dir, tmp_path
):
    latest = LatestTranslations(spark, str(tmp_path))
    run_stream_with_restart(spark, odd_dir, "model_outputs", tmp_path, latest.follow)
    assert_matches_sql(
        latest.table.read(), streams.LATEST_GOOD_TRANSLATIONS_SQL, odd_dir
    )
    invalid_ids = {
        output["output_id"]
        for output in read_stored_rows(odd_dir, "model_outputs")
        if output["error"] is not None
        or not output["prompt"]
        or output["prompt"] not in (output["raw_output"] or "")
    }
    assert values(latest.quarantine.read(), "output_id", by="output_id") == sorted(
        invalid_ids
    )


def test_chunk_completion_is_tracked_across_batches(spark, odd_dir, tmp_path):
    completion = ChunkCompletion(spark, str(tmp_path), rows_per_range=13)
    static_dfs = read_tables(spark, odd_dir, "translation_runs", "dataset_rows")
    run_stream_with_restart(
        spark,
        odd_dir,
        "model_outputs",
        tmp_path,
        lambda stream_df: completion.follow(stream_df, *static_dfs),
    )
    assert_matches_sql(completion.table.read(), streams.CHUNK_COMPLETION_SQL, odd_dir)
    assert not completion.table.read().filter("completed_at IS NOT NULL").isEmpty()


def test_progress_counts_late_and_duplicate_events_once(spark, odd_dir, tmp_path):
    progress = RunProgress(spark, str(tmp_path))
    run_stream_with_restart(spark, odd_dir, "chunk_events", tmp_path, progress.follow)
    assert_matches_sql(progress.table.read(), streams.HOURLY_PROGRESS_SQL, odd_dir)


def test_progress_drops_only_events_older_than_watermark(spark, tmp_path):
    progress = RunProgress(spark, str(tmp_path))
    inbox = str(tmp_path / "inbox")
    for days in ([20], [20, 15, 10]):
        events = [
            (day, 1, day, "saved", None, datetime(2026, 1, day, tzinfo=UTC))
            for day in days
        ]
        make_df(spark, SCHEMAS["chunk_events"], events).write.mode("append").parquet(
            inbox
        )
        stream_df = read_inbox(spark, inbox, SCHEMAS["chunk_events"])
        progress.follow(stream_df, lateness="7 days").awaitTermination()
    assert dict(progress.table.read().select("last_chunk", "n_events").collect()) == {
        15: 1,
        20: 1,
    }


def test_state_store_uses_rocksdb_and_default_parallelism(
    spark, odd_dir, tmp_path, configure
):
    configure({SHUFFLE_PARTITIONS_KEY: None})
    read_table(spark, odd_dir, "chunk_events").write.parquet(str(tmp_path / "inbox"))
    events_df = read_inbox(spark, str(tmp_path / "inbox"), SCHEMAS["chunk_events"])
    query = RunProgress(spark, str(tmp_path)).follow(events_df)
    query.awaitTermination()
    partition_counts = {
        operator.numShufflePartitions for operator in query.lastProgress.stateOperators
    }
    assert partition_counts == {spark.sparkContext.defaultParallelism}
    for operator in query.lastProgress.stateOperators:
        assert "rocksdbGetCount" in operator.customMetrics
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None


def test_single_large_file_is_translated_in_parallel(spark, tmp_path):
    inbox, output_path, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "table", "checkpoint")
    )
    make_text_df(spark, ["same"] * 400).coalesce(1).write.parquet(inbox)
    stream_df = read_inbox(spark, inbox, TEXTS_SCHEMA)
    translate_stream(
        stream_df, ["text"], make_dry_run_translator(), output_path, checkpoint
    ).awaitTermination()
    task_counts_df = (
        spark.read.parquet(output_path).groupBy("_metadata.file_name").count()
    )
    assert [row[1] for row in task_counts_df.collect()] == [100] * 4


def test_small_batch_prunes_unaffected_history_partitions(spark, tmp_path):
    source_df = make_df(
        spark,
        SCHEMAS["dataset_rows"],
        [(n, "d", "default", "train") for n in range(60)],
    )
    runs_df = make_df(
        spark, SCHEMAS["translation_runs"], [(1, None, "d", None, ["problem"])]
    )
    completion = ChunkCompletion(spark, str(tmp_path), 20)
    inbox = str(tmp_path / "inbox")

    def run_batch(row_ids):
        common_fields = None, None, "answer", None, 1, datetime(2026, 1, 1, tzinfo=UTC)
        outputs = [
            (row_id, 1, row_id // 20, row_id, "problem", *common_fields)
            for row_id in row_ids
        ]
        batch_df = make_df(spark, SCHEMAS["model_outputs"], outputs).coalesce(1)
        batch_df.write.mode("append").parquet(inbox)
        stream_df = read_inbox(spark, inbox, SCHEMAS["model_outputs"])
        completion.follow(stream_df, runs_df, source_df).awaitTermination()

    run_batch(range(50))
    # Deliberately corrupt the other chunks' files so that reading them would fail the test.
    history_files = tmp_path.glob("cells/v*/*/*.parquet")
    other_chunk_files = [
        path for path in history_files if len(pq.read_table(path)) == 20
    ]
    for path in other_chunk_files:
        path.write_bytes(b"no longer Parquet")
    run_batch(range(50, 60))
    assert len(other_chunk_files) == 2
    assert values(completion.table.read(), "n_done", by="chunk_no") == [20] * 3
