"""Tests for the resumable translation job. Most use 45 rows and a chunk size of 20."""

from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparklingo import (
    CausalLanguageModel,
    ColumnChoiceError,
    IncompleteResultError,
    StandInModel,
    TranslationJob,
    read_published,
    translate_dataset,
)
from sparklingo.models import ParrotModel
from sparklingo.operators import joins
from sparklingo.operators.runs import build_run_report
from sparklingo.plans import waves
from sparklingo.plans.requests import translate_into_languages
from sparklingo.queries.presets import make_dry_run_translator
from sparklingo.sources import filesystem, versions
from sparklingo.sources.tables import SCHEMAS, read_table
from tests import plain
from tests.doubles import CrashingModel
from tests.frames import make_df, collect_rows, make_text_df, values

# The cell at index 25 (chunk 1) is long enough to trigger the simulated out-of-memory error.
CELLS = [
    f"cell {index}" if index != 25 else "a much longer cell" for index in range(45)
]
EXPECTED_ROWS = [
    (index, cell, plain.translation(cell)) for index, cell in enumerate(CELLS)
]


@pytest.fixture
def source(spark):
    return make_df(spark, "id long, text string", reversed(list(enumerate(CELLS))))


@pytest.fixture
def job(model, tmp_path):
    return TranslationJob(
        ["text"],
        make_dry_run_translator(model=model),
        str(tmp_path / "checkpoint"),
        ["id"],
    )


def with_translator_settings(job, **settings):
    return replace(job, translator=replace(job.translator, **settings))


def with_oom_model(job):
    oom_model = replace(job.translator.model, inner=StandInModel(max_cell_chars=10))
    return with_translator_settings(job, model=oom_model)


def pop_sent_indices(model):
    """Return the sorted indices of the cells sent to the model since the last call."""
    prompts = [plain.prompt(cell) for cell in CELLS]
    return sorted(map(prompts.index, model.take_prompts()))


def get_chunk_statuses(result):
    return values(result.log(), "status", by="_chunk_no")


def test_translates_each_cell_once_and_rerun_skips_all_chunks(
    spark, source, job, model, tmp_path
):
    result_df = translate_dataset(source, job, str(tmp_path / "out"))
    assert result_df.columns == ["id", "text", "text_Vietnamese"]
    assert result_df.collect() == EXPECTED_ROWS
    assert (
        sorted(read_published(spark, str(tmp_path / "out")).collect()) == EXPECTED_ROWS
    )
    assert pop_sent_indices(model) == list(range(45))

    rerun = with_translator_settings(job, batch_size=3).run(source.repartition(3))
    assert (rerun.number, get_chunk_statuses(rerun)) == (2, ["skipped"] * 3)
    assert rerun.table().collect() == EXPECTED_ROWS
    assert pop_sent_indices(model) == []


def test_on_error_keep_saves_failed_cell_and_retries_on_request(source, job, model):
    job = replace(job, on_error="keep")
    result = with_oom_model(job).run(source)
    assert result.table().collect() == [
        *EXPECTED_ROWS[:25],
        (25, CELLS[25], None),
        *EXPECTED_ROWS[26:],
    ]
    [failure] = result.untranslated().collect()
    assert (failure.id, failure.column_name, failure.error) == (
        25,
        "text",
        "backend_error",
    )
    assert "MemoryError" in failure.detail
    pop_sent_indices(model)

    assert job.run(source).report().collect() == [("skipped", 3, 45, 1)]
    assert job.run(source, retry_errors=True).table().collect() == EXPECTED_ROWS
    assert pop_sent_indices(model) == [25]


@pytest.mark.parametrize("settings", [{}, {"on_error": "chunk"}])
def test_failed_chunk_is_reported_as_gap_until_rerun(
    source, job, model, tmp_path, settings
):
    job = replace(job, **settings)
    result = with_oom_model(job).run(source)
    [gap] = result.gaps().collect()
    assert (gap["_chunk_no"], gap.status) == (1, "failed")
    assert gap.error.startswith("text: backend_error: MemoryError")
    assert (
        result.table(allow_partial=True).collect()
        == EXPECTED_ROWS[:20] + EXPECTED_ROWS[40:]
    )
    with pytest.raises(IncompleteResultError, match="20 of 45 rows"):
        result.publish(str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    pop_sent_indices(model)

    result = job.run(source)
    assert get_chunk_statuses(result) == ["skipped", "saved", "skipped"]
    assert result.table().collect() == EXPECTED_ROWS
    assert pop_sent_indices(model) == [25]


def test_on_error_fail_aborts_run_and_preserves_earlier_waves(source, job, model):
    job = replace(job, on_error="fail")
    with pytest.raises(PySparkException, match="could not be translated"):
        with_oom_model(job).run(source, wave_rows=20)
    assert get_chunk_statuses(job.run(source)) == ["skipped", "saved", "saved"]


def test_default_wave_size_scales_with_model_throughput(spark, job):
    slow_job = with_translator_settings(
        job, model=CausalLanguageModel("any", cells_per_second=0.1)
    )
    assert slow_job.default_wave_rows(spark) == 4 * 120
    assert replace(slow_job, columns=["a", "b"]).default_wave_rows(spark) == 4 * 60
    assert (
        with_translator_settings(job, model=StandInModel()).default_wave_rows(spark)
        > 10**6
    )


def test_worker_crash_does_not_drop_or_duplicate_rows(source, job, tmp_path):
    crashing_model = CrashingModel(plain.prompt(CELLS[25]), str(tmp_path / "crashed"))
    assert (
        with_translator_settings(job, model=crashing_model)
        .run(source)
        .table()
        .collect()
        == EXPECTED_ROWS
    )
    assert (tmp_path / "crashed").exists()


def test_chunks_before_start_chunk_are_merged_but_not_processed(source, job, model):
    assert get_chunk_statuses(job.run(source, stop_chunk=1)) == [
        "saved",
        "after_stop",
        "after_stop",
    ]
    result = job.run(source, start_chunk=2)
    assert get_chunk_statuses(result) == ["skipped", "before_start", "saved"]
    with pytest.raises(IncompleteResultError, match="from chunk 1 on"):
        result.table()
    out_of_range_result = job.run(source, start_chunk=99)
    assert (
        out_of_range_result.table(allow_partial=True).collect()
        == EXPECTED_ROWS[:20] + EXPECTED_ROWS[40:]
    )
    assert pop_sent_indices(model) == [*range(20), *range(40, 45)]


def test_uncommitted_wave_is_reprocessed(source, job, model, monkeypatch):
    write_file = filesystem.write_file

    def interrupt_second_commit(spark, path, content):
        if path.endswith("chunks/_committed/000002.json"):
            raise KeyboardInterrupt
        return write_file(spark, path, content)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "write_file", interrupt_second_commit)
        job.run(source, wave_rows=20)
    assert pop_sent_indices(model) == list(range(40))
    # Deliberately corrupt the uncommitted wave so that any attempt to read it fails.
    for part_file in Path(job.checkpoint(source).root).glob(
        "chunks/v000002-*/*.parquet"
    ):
        part_file.write_bytes(b"torn")

    assert job.run(source, wave_rows=20).table().collect() == EXPECTED_ROWS
    assert pop_sent_indices(model) == list(range(20, 45))


def find_chunk_1_file(job, source):
    job.run(source, wave_rows=20)
    pop_sent_indices(job.translator.model)
    part_files = Path(job.checkpoint(source).root).glob("chunks/v000002-*/*.parquet")
    return max(part_files, key=lambda part_file: part_file.stat().st_size)


def corrupt_part_file(part_file, content):
    """Overwrite a part file with `content` and return the sorted IDs of the rows it held."""
    lost_ids = sorted(pq.read_table(part_file)["id"].to_pylist())
    part_file.write_bytes(content)
    return lost_ids


def test_empty_part_file_is_detected_and_reprocessed(source, job, model):
    lost_ids = corrupt_part_file(find_chunk_1_file(job, source), b"")
    assert job.run(source).table().collect() == EXPECTED_ROWS
    assert pop_sent_indices(model) == lost_ids != []


def test_corrupt_file_fails_job_unless_on_corrupt_is_skip(source, job, model):
    # Deliberately corrupted for the test.
    lost_ids = corrupt_part_file(find_chunk_1_file(job, source), b"no longer Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        job.run(source)
    assert (
        replace(job, on_corrupt="skip").run(source).table().collect() == EXPECTED_ROWS
    )
    assert pop_sent_indices(model) == lost_ids != []


def test_detects_corruption_limited_to_text_columns(spark, job):
    cells = [Random(seed).randbytes(100_000).hex() for seed in range(3)]
    source = make_text_df(spark, cells)
    job = replace(job, on_corrupt="skip")
    job.run(source)
    # Deliberately corrupt bytes far from the Parquet footer and the job's metadata columns.
    [part_file] = Path(job.checkpoint(source).root).glob("chunks/v*/*.parquet")
    with part_file.open("r+b") as file:
        file.seek(100_000)
        file.write(bytes(1000))
    assert values(job.run(source).table(), "text") == cells


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_non_contiguous_chunks_are_packed_into_full_waves(
    source, job, model, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_broadcast)
    job = replace(job, chunk_size=5)
    job.run(source.replace({CELLS[position]: None for position in (0, 12, 30, 44)}))
    pop_sent_indices(model)
    first_wave = job.run(source, wave_rows=10, max_waves=1)
    assert (pop_sent_indices(model), first_wave.missing_rows) == ([0, 12], 10)
    assert job.run(source, wave_rows=10).table().collect() == EXPECTED_ROWS


def test_source_edit_reprocesses_only_affected_chunks(source, job, model):
    job.run(source.filter("id < 30"))
    pop_sent_indices(model)
    assert job.run(source).table().collect() == EXPECTED_ROWS
    assert pop_sent_indices(model) == list(range(30, 45))

    subset_result = job.run(source.filter("id < 30"))
    assert get_chunk_statuses(subset_result) == ["skipped", "skipped", "obsolete"]
    assert subset_result.table().collect() == EXPECTED_ROWS[:30]


def test_prepending_row_translates_only_new_cell(source, job, model):
    job.run(source.filter("id > 0"))
    pop_sent_indices(model)
    result = job.run(source)
    assert (get_chunk_statuses(result), pop_sent_indices(model)) == (["saved"] * 3, [0])
    assert result.table().collect() == EXPECTED_ROWS


def test_different_job_configs_use_separate_checkpoints(spark, job):
    source = make_df(spark, "id long, text string, title string", [])
    jobs = [
        job,
        replace(job, name="test split"),
        replace(job, chunk_size=10),
        replace(job, columns=["title"]),
        replace(job, within=["title"]),
        with_translator_settings(job, trg="French"),
        with_translator_settings(job, model=ParrotModel()),
        with_translator_settings(job, template=lambda text, src, trg: text),
    ]
    assert len({variant.checkpoint(source).root for variant in jobs}) == len(jobs)


def test_template_change_reprocesses_only_affected_chunk(source, job, model):
    job = with_translator_settings(job, model=replace(model, inner=ParrotModel()))
    with_translator_settings(job, template=lambda text, src, trg: text).run(source)
    updated_job = with_translator_settings(
        job, template=lambda text, src, trg: text.replace("much ", "")
    )
    result = updated_job.run(source)
    assert get_chunk_statuses(result) == ["skipped", "saved", "skipped"]
    assert result.table().collect()[25] == (25, CELLS[25], "e lungir cill")


def test_adding_language_reuses_existing_translations(source, job, model):
    job.run(source)
    pop_sent_indices(model)
    result_df = translate_into_languages(source, job, ["French", "Vietnamese"])
    assert values(result_df, F.struct("text_French", "text_Vietnamese")) == [
        (plain.translation(cell, "French"), plain.translation(cell)) for cell in CELLS
    ]
    french_prompts = [plain.prompt(cell, trg="French") for cell in CELLS]
    assert sorted(model.take_prompts()) == sorted(french_prompts)


def test_returns_errors_for_every_language(source, job):
    result_df = translate_into_languages(
        source, with_translator_settings(job, max_tokens=41), ["X", "Y"]
    )
    [errors] = filter(None, values(result_df, "_errors"))
    assert errors == dict.fromkeys(["text_X", "text_Y"], ("over_budget", None))


def test_row_order_is_deterministic_with_duplicate_keys(spark, job):
    df = make_df(
        spark, "id long, text string", [(7, cell) for cell in CELLS + CELLS[:1] * 40]
    )
    first_run_rows = job.run(df).table().collect()
    rerun = job.run(df.repartition(3))
    assert set(get_chunk_statuses(rerun)) == {"skipped"}
    assert rerun.table().collect() == first_run_rows
    assert len(first_run_rows) == 85


def test_numbers_rows_per_group_including_null_group(source, job):
    grouped_df = source.withColumn("part", F.when(F.col("id") < 22, "a"))
    job = replace(job, within=["part"])
    job.run(grouped_df, start_chunk=1)
    assert values(job.run(grouped_df).merged(), "_position") == [*range(22), *range(23)]


def test_preserves_all_input_columns(spark, odd_dir, job):
    df = read_table(spark, odd_dir, "dataset_rows")
    result_df = translate_dataset(
        df, replace(job, columns=["problem"], order_by=["row_id"])
    )
    assert collect_rows(result_df.drop("problem_Vietnamese")) == collect_rows(
        df.orderBy("row_id")
    )


def test_common_column_names_do_not_collide_with_internal_columns(source, job):
    column_names = [
        "_key",
        "_id",
        "position",
        "chunk_no",
        "status",
        "error",
        "n_rows",
        "a.b",
    ]
    df = source.withColumns({name: F.lit(name) for name in column_names})
    job.run(df, start_chunk=1, stop_chunk=2)
    result_df = job.run(df, wave_rows=20).table()
    assert collect_rows(result_df.drop("text_Vietnamese")) == collect_rows(
        df.orderBy("id")
    )


def test_empty_source_returns_empty_table(spark, job, tmp_path):
    result_df = translate_dataset(make_text_df(spark, []), job, str(tmp_path / "out"))
    assert result_df.dtypes == [
        ("id", "bigint"),
        ("text", "string"),
        ("text_Vietnamese", "string"),
    ]
    assert (
        result_df.collect()
        == read_published(spark, str(tmp_path / "out")).collect()
        == []
    )


def test_completed_run_cleans_up_its_staged_source(source, job):
    job.run(source, wave_rows=20)
    assert not list(Path(job.checkpoint(source).root).glob("staged/**/*.parquet"))


def test_restart_skips_numbering_and_staging_for_unchanged_source(
    source, job, monkeypatch
):
    job.run(source, wave_rows=20, max_waves=1)
    monkeypatch.delattr(waves, "Numbering")
    monkeypatch.delattr(waves.StagedSource, "write")
    assert job.run(source, wave_rows=20).table().collect() == EXPECTED_ROWS
    assert get_chunk_statuses(job.run(source)) == ["skipped"] * 3


def test_restart_from_staged_source_translates_only_failed_and_pending_cells(
    source, job, model
):
    with_oom_model(job).run(source, wave_rows=20, max_waves=2)
    pop_sent_indices(model)
    assert job.run(source, wave_rows=15).table().collect() == EXPECTED_ROWS
    assert pop_sent_indices(model) == [25, *range(40, 45)]


def test_restart_reuses_translations_staged_after_source_edit(source, job, model):
    job.run(source.filter("id BETWEEN 1 AND 9 OR id >= 40"))
    with_oom_model(job).run(source, wave_rows=20, max_waves=2)
    pop_sent_indices(model)
    assert job.run(source, wave_rows=20).table().collect() == EXPECTED_ROWS
    assert pop_sent_indices(model) == [25]


def test_restart_retranslates_everything_after_all_cells_fail(source, job, model):
    failing_model = replace(model, inner=StandInModel(max_cell_chars=0))
    with_translator_settings(job, model=failing_model).run(source, wave_rows=20)
    pop_sent_indices(model)
    assert job.run(source).table().collect() == EXPECTED_ROWS
    assert pop_sent_indices(model) == list(range(45))


def test_compaction_leaves_one_data_file_and_commit_marker_to_read(
    source, job, monkeypatch
):
    monkeypatch.setattr(versions, "FOLD_AFTER", 3)
    job = replace(job, chunk_size=5)
    job.run(source, wave_rows=5, max_waves=4)
    assert job.run(source, wave_rows=5).table().collect() == EXPECTED_ROWS

    read_calls, read_file = [], filesystem.read_file
    monkeypatch.setattr(
        filesystem,
        "read_file",
        lambda *args: read_calls.append(args) or read_file(*args),
    )
    assert (
        len(job.checkpoint(source).read_chunks().inputFiles()) == len(read_calls) == 1
    )


def test_event_log_matches_run_reports(spark, source, job):
    results = [
        with_oom_model(job).run(source, wave_rows=20, max_waves=2),
        job.run(source),
    ]
    events_df = spark.read.schema(SCHEMAS["chunk_events"]).parquet(
        results[0].events.path
    )
    assert events_df.select("event_id").distinct().count() == events_df.count() == 5
    assert [row.status for row in events_df.filter("detail IS NOT NULL").collect()] == [
        "failed"
    ]

    run_ids = dict(events_df.select("run_no", "run_id").collect())
    runs_df = make_df(
        spark,
        SCHEMAS["translation_runs"],
        [(run_id, None, "d") for run_id in run_ids.values()],
    )
    rows_df = source.selectExpr(
        "id AS row_id", "'d' dataset", "'default' config", "'train' split"
    )
    reports = {
        row["run_id"]: row
        for row in collect_rows(build_run_report(runs_df, rows_df, events_df))
    }
    for result in results:
        reported = {row.status: row.n_chunks for row in result.report().collect()}
        logged = reports[run_ids[result.number]]
        assert all(
            logged[s] == reported.get(s, 0)
            for s in ("saved", "failed", "skipped", "pending")
        )


def test_rejects_invalid_arguments_before_loading_model(source, job, model):
    with pytest.raises(ColumnChoiceError):
        replace(job, columns=["id"]).run(source)
    with pytest.raises(ColumnChoiceError, match="_position"):
        job.run(source.withColumn("_Position", F.lit(1)))
    for settings in (
        {"chunk_size": 0},
        {"on_error": "ignore"},
        {"on_corrupt": "ignore"},
    ):
        with pytest.raises(ValueError):
            replace(job, **settings).run(source)
    with pytest.raises(ValueError):
        job.run(source, start_chunk=-1)
    assert model.loads() == []
