"""Tests for jobs that cut inference time.

Covers incremental refresh, token limit escalation and request deduplication.
"""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sparklingo import IncompleteResultError, StandInModel, read_published
from sparklingo.plans import saved_cells
from sparklingo.plans.escalation import retry_truncated_cells
from sparklingo.plans.refresh import TranslationStore
from sparklingo.plans.requests import translate_requests
from sparklingo.plans.saved_cells import translate_with_checkpoints
from sparklingo.queries.presets import make_dry_run_translator
from sparklingo.sources.tables import SCHEMAS, TEXT_COLUMNS
from sparklingo.sources.versions import CompactingLog
from tests import plain
from tests.frames import make_df, make_text_df, values


def test_refresh_translates_only_new_and_changed_cells(spark, model, tmp_path):
    store = TranslationStore(
        spark, str(tmp_path / "store"), make_dry_run_translator(model=model), ["id"]
    )

    def refresh(cells):
        source = make_df(spark, "id long, text string", cells.items())
        return values(store.refresh(source, ["text"]), "action")

    assert refresh({0: "same", 1: None, 2: "before", 3: "gone"}) == ["inserted"] * 4
    model.take_prompts()
    edited_cells = {0: "same", 1: None, 2: "after", 4: "new"}
    assert refresh(edited_cells) == ["kept", "kept", "updated", "deleted", "inserted"]
    assert refresh(edited_cells) == ["kept"] * 4
    assert sorted(model.take_prompts()) == [plain.prompt("after"), plain.prompt("new")]
    assert values(store.read(), "translation") == list(
        map(plain.translation, edited_cells.values())
    )


def test_refresh_retries_failed_cells_and_isolates_languages(spark, tmp_path):
    def refresh(translator):
        store = TranslationStore(spark, str(tmp_path), translator, ["id"])
        return store.refresh(make_text_df(spark, ["a", "long"]), ["text"])

    oom_translator = make_dry_run_translator(model=StandInModel(max_cell_chars=1))
    assert values(refresh(oom_translator), "error") == [None, "backend_error"]
    assert values(refresh(make_dry_run_translator()), "action") == ["kept", "updated"]
    assert (
        values(refresh(make_dry_run_translator(trg="French")), "action")
        == ["inserted"] * 2
    )


def test_retries_only_truncated_cells_with_higher_token_limit(spark, model, tmp_path):
    # A cell of n words needs 39 + 2n tokens.
    cells = [None, " ", "w " * 4 + "w", "w " * 5 + "w", "w " * 30 + "w"]
    translator = make_dry_run_translator(
        model=replace(model, inner=StandInModel(truncates=True))
    )
    source = make_text_df(spark, cells)
    for n_calls in (4, 0):
        result_df = retry_truncated_cells(
            source, "text", translator, str(tmp_path), (49, 99)
        )
        assert values(
            result_df, F.struct("attempts", "gave_up", "text_Vietnamese")
        ) == [
            (0, False, None),
            (0, False, ""),
            (1, False, plain.translation(cells[2])),
            (2, False, plain.translation(cells[3])),
            (2, True, None),
        ]
        assert len(model.take_prompts()) == n_calls


def test_escalation_stops_early_and_requires_increasing_limits(spark, tmp_path):
    retry_truncated_cells(
        make_text_df(spark, ["short"]), "text", make_dry_run_translator(), str(tmp_path)
    )
    assert len(list(tmp_path.rglob("limit-*"))) == 1
    with pytest.raises(ValueError, match="rise"):
        retry_truncated_cells(
            make_text_df(spark, []),
            "text",
            make_dry_run_translator(),
            str(tmp_path),
            (800, 200),
        )


def test_saved_attempts_are_not_reused_after_source_edit(spark, tmp_path):
    for cell in ("before", "after"):
        result_df = retry_truncated_cells(
            make_text_df(spark, [cell]),
            "text",
            make_dry_run_translator(),
            str(tmp_path),
        )
        assert values(result_df, "text_Vietnamese") == [plain.translation(cell)]


def test_deduplicates_requests_and_reports_unserved_ones(spark, model, tmp_path):
    rows_df = make_df(
        spark, SCHEMAS["dataset_rows"], [(1, "d", "default", "train", "cat", "dog")]
    )
    requests = [
        ("d", None, ["problem", "problem"], "English", "French"),
        ("d", "train", ["problem"], "English", "French"),
        ("d", None, ["solution"], "English", "french"),
        ("d", "test", ["problem"], "English", "French"),
        ("d", None, ["score"], "English", "French"),
        ("d", None, ["problem"], " ", "French"),
    ]
    runs = [(run_id, None, *request) for run_id, request in enumerate(requests)]
    runs = make_df(spark, SCHEMAS["translation_runs"], runs)
    output_path = str(tmp_path / "out")
    unserved_path = str(tmp_path / "unserved")
    paths = output_path, unserved_path, str(tmp_path / "checkpoint")
    failing_translator = make_dry_run_translator(model=StandInModel(max_cell_chars=0))
    with pytest.raises(IncompleteResultError):
        translate_requests(runs, rows_df, TEXT_COLUMNS, failing_translator, *paths)
    for n_calls in (2, 0):
        translate_requests(
            runs, rows_df, TEXT_COLUMNS, make_dry_run_translator(model=model), *paths
        )
        assert len(model.take_prompts()) == n_calls
    french_df = read_published(spark, output_path, trg_language="French", dataset="d")
    assert french_df.select("n_runs", "translation").collect() == [(2, "[French] cet")]
    reasons = values(read_published(spark, unserved_path), "reason", by="run_id")
    assert reasons == ["missing_split", "no_text_column", "blank_language"]


def test_checkpointed_cells_are_not_resent_after_interrupt(
    spark, model, tmp_path, monkeypatch
):
    def raise_interrupt(log):
        raise KeyboardInterrupt

    cells = [f"cell {index}" for index in range(40)]
    job_args = (
        make_text_df(spark, cells),
        ["id"],
        "text",
        make_dry_run_translator(model=model),
        str(tmp_path / "cells"),
    )
    monkeypatch.setattr(saved_cells, "cells_per_wave", lambda *_: 15)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CompactingLog, "fold", raise_interrupt)
        translate_with_checkpoints(*job_args)
    first_wave_prompts = model.take_prompts()
    assert 0 < len(first_wave_prompts) < 25
    assert values(translate_with_checkpoints(*job_args), "translation") == list(
        map(plain.translation, cells)
    )
    assert sorted(first_wave_prompts + model.take_prompts()) == sorted(
        map(plain.prompt, cells)
    )
