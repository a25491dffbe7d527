"""Check random sequences of edits, failures and partial runs against a pure-Python reference."""

import string
from collections import defaultdict
from dataclasses import replace
from itertools import groupby
from random import Random

import pytest

from sparklingo import StandInModel, TranslationJob
from sparklingo.queries.presets import make_dry_run_translator
from tests import plain
from tests.frames import make_df

TOO_LONG = "too long"


def split_into_chunks(rows, chunk_size):
    """Split (part, id, text) rows into (chunk number, rows) pairs per part, in source order."""
    chunks = defaultdict(tuple)
    for part, group in groupby(sorted(rows), key=lambda row: row[0]):
        for position, row in enumerate(group):
            chunks[part, position // chunk_size] += (row,)
    return [(chunk_no, chunk_rows) for (_, chunk_no), chunk_rows in chunks.items()]


@pytest.mark.parametrize("seed", [0])
def test_each_run_translates_exactly_the_unsaved_cells(spark, model, tmp_path, seed):
    rng = Random(seed)

    def make_random_row():
        text = rng.choice([*string.ascii_letters, *[TOO_LONG] * 4])
        return rng.choice("aab"), rng.randrange(30), text

    job = TranslationJob(
        ["text"],
        make_dry_run_translator(),
        str(tmp_path / "job"),
        ["id", "text"],
        ["part"],
    )
    job = replace(job, chunk_size=3, on_error="chunk")
    rows, saved_chunks = [make_random_row() for _ in range(40)] + [
        make_random_row()
    ] * rng.choice([2, 60]), set()
    translated_cells = set()
    for _ in range(6):
        rows = [*rng.sample(rows, len(rows) - rng.randrange(2)), make_random_row()]
        start, stop = rng.choice([0, 0, 2]), rng.choice([5, 99, 99])
        inject_oom = rng.random() < 0.5
        inner_model = StandInModel(max_cell_chars=1 if inject_oom else None)
        translator = make_dry_run_translator(
            model=replace(model, inner=inner_model), batch_size=1
        )
        result = replace(job, translator=translator).run(
            make_df(spark, "part string, id long, text string", rows),
            start_chunk=start,
            stop_chunk=stop,
            wave_rows=rng.choice([10, 1000]),
        )

        chunks = split_into_chunks(rows, job.chunk_size)
        pending_chunks = [
            chunk
            for chunk in chunks
            if chunk not in saved_chunks and start <= chunk[0] < stop
        ]
        pending_cells = {
            c: [row[::2] for row in c[1] if row[::2] not in translated_cells]
            for c in pending_chunks
        }
        saved_chunks |= {
            c
            for c in pending_chunks
            if not (inject_oom and TOO_LONG in [text for _, text in pending_cells[c]])
        }
        sent_cells = [cell for chunk in pending_chunks for cell in pending_cells[chunk]]
        assert sorted(model.take_prompts()) == sorted(
            plain.prompt(cell) for _, cell in sent_cells
        )
        translated_cells |= {
            (part, cell)
            for part, cell in sent_cells
            if not (inject_oom and cell == TOO_LONG)
        }
        saved_rows = [
            row for chunk in chunks if chunk in saved_chunks for row in chunk[1]
        ]
        actual_rows = result.table(allow_partial=True).collect()
        assert actual_rows == [(*row, plain.translation(row[2])) for row in saved_rows]
        assert result.missing_rows == len(rows) - len(saved_rows)
