"""End-to-end CLI tests, from option parsing to the published files."""

import json
import shlex

import pytest

from sparklingo import StandInModel, cli, read_published
from sparklingo.sources.tables import table_path
from tests import plain
from tests.frames import read_stored_rows, write_arrow

CELLS = ["one", None, "three", "four", "five"]


@pytest.fixture
def command(spark, tmp_path):
    """Yield a function that runs the CLI on a small dataset; extra args override the defaults."""
    write_arrow(
        tmp_path / "data" / "train" / "data-00000-of-00001.arrow", problem=CELLS
    )
    default_args = f"""
        --dataset {tmp_path}/data --format arrow --column_names problem --writer_batch_size 2
        --model_id stand-in --src_language English --trg_language French
        --checkpoint_dir {tmp_path}/work --repo_id {tmp_path}/out --output_format jsonl"""
    yield lambda extra_args="": cli.main(shlex.split(f"{default_args} {extra_args}"))
    spark.sparkContext.setLogLevel("OFF")


def read_published_translations(tmp_path):
    shards = sorted(tmp_path.glob("out/data/*.json"))
    lines = [line for shard in shards for line in shard.read_text().splitlines()]
    return [json.loads(line).get("problem_French") for line in lines]


def test_translates_folder_with_snapshot_in_checkpoint_dir(command, tmp_path):
    assert command(f"--snapshot_dir {tmp_path}/work") == 0
    assert read_published_translations(tmp_path) == [
        plain.translation(cell, "French") for cell in CELLS
    ]


def test_translates_csv_file_without_snapshot(command, tmp_path):
    (tmp_path / "data" / "test.csv").write_text(
        'id,problem\n9,"two\nlines"\n1,\n5,one\n'
    )
    assert command("--subset test --format csv") == 0
    assert read_published_translations(tmp_path) == [
        "[French] twu\nlonis",
        None,
        "[French] uni",
    ]


def test_publishing_incomplete_result_requires_allow_partial(command, tmp_path, capsys):
    assert command("--start_inter 2") == cli.EXIT_INCOMPLETE
    assert "4 of 5 rows are missing" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
    assert command("--start_inter 2 --allow_partial") == 0
    assert read_published_translations(tmp_path) == ["[French] fovi"]


def test_adopt_imports_legacy_chunk_folders(command, tmp_path):
    path = tmp_path / "old" / "chunk_00001" / "data-00000-of-00001.arrow"
    write_arrow(path, problem=CELLS[2:4], problem_French=["trois", "quatre"])
    assert command(f"--adopt {tmp_path}/old") == 0
    assert read_published_translations(tmp_path) == [
        "[French] uni",
        None,
        "trois",
        "quatre",
        "[French] fovi",
    ]


def test_model_failure_exits_incomplete_and_rerun_recovers(
    command, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(cli, "model_for", lambda *_: StandInModel(max_cell_chars=0))
        assert command() == cli.EXIT_INCOMPLETE
    assert not (tmp_path / "out").exists()
    assert command() == 0
    assert read_published_translations(tmp_path) == [
        plain.translation(cell, "French") for cell in CELLS
    ]


def test_explicit_schema_overrides_inferred_schema(spark, command, tmp_path):
    (tmp_path / "data" / "test.csv").write_text("id,problem\n9,12\n")
    assert command("--subset test --format csv --schema 'id int, problem string'") == 0
    assert read_published(spark, str(tmp_path / "out")).collect() == [
        (9, "12", "[French] 12")
    ]


def test_push_false_publishes_nothing(command, tmp_path):
    assert command("--push False") == 0
    assert not (tmp_path / "out").exists()


def test_translates_single_dataset_from_table(spark, command, tmp_path, odd_dir):
    table = table_path(odd_dir, "dataset_rows")
    assert command(f"--table {table} --dataset Hot/sums --output_format parquet") == 0
    published_df = read_published(spark, str(tmp_path / "out")).select(
        "row_id", "problem_French"
    )
    assert dict(published_df.collect()) == {
        row["row_id"]: plain.translation(row["problem"], "French")
        for row in read_stored_rows(odd_dir, "dataset_rows")
        if (row["dataset"], row["config"], row["split"])
        == ("Hot/sums", "default", "train")
    }


@pytest.mark.parametrize(
    "mistake",
    [
        "--subset test",
        "--table {templates}/nowhere",
        "--table {rows} --dataset Hot/sums --output_format csv",
        "--column_names nope",
        "--column_names problem problem",
        "--writer_batch_size 0",
        "--start_inter -1",
        "--template_id 1 --templates {templates}",
    ],
)
def test_rejects_invalid_options_before_writing(command, tmp_path, odd_dir, mistake):
    templates_path = table_path(odd_dir, "prompt_templates")
    rows_path = table_path(odd_dir, "dataset_rows")
    assert (
        command(mistake.format(templates=templates_path, rows=rows_path))
        == cli.EXIT_REJECTED
    )
    assert not (tmp_path / "work").exists()


def test_option_defaults_and_aliases():
    options = cli.parse_options(
        """--model_id m --repo_id out --src_language a --trg_language b --dataset_name d
        --column_name x y --translated_dataset_dir work --download_dataset_dir copy""".split()
    )
    assert (options.dataset, options.column_names) == ("d", ["x", "y"])
    assert (options.checkpoint_dir, options.snapshot_dir) == ("work", "copy")
    assert (options.subset, options.max_length_token, options.push) == (
        "train",
        8000,
        True,
    )
    assert (options.start_inter, options.writer_batch_size, options.batch_size) == (
        0,
        20,
        1,
    )
