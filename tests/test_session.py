"""Tests for scratch table location and cleanup, and for Spark session config handling."""

from types import SimpleNamespace

import pytest

from sparklingo.session import (
    default_settings,
    materialize,
    prepare_workers,
    scratch_tables,
    new_scratch_dir,
)
from sparklingo.sources import filesystem

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def session(spark, tmp_path):
    """Return a stub of the test session with `tmp_path` as its shared checkpoint directory."""
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": f"file://{tmp_path}/"},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )


def input_files_exist(df):
    return all(filesystem.exists(df.sparkSession, file) for file in df.inputFiles())


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(session, tmp_path):
    first_dir = new_scratch_dir(session, "step")
    second_dir = new_scratch_dir(session, "step")
    (scratch_root,) = tmp_path.iterdir()
    assert first_dir.startswith(f"file:{scratch_root}/step-")
    assert first_dir != second_dir


def test_cluster_mode_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "step")


def test_scratch_tables_are_deleted_on_context_exit_unless_kept(spark):
    with scratch_tables(spark):
        with scratch_tables(spark):
            intermediate_df = materialize(spark.range(3), "step")
            result_df = materialize(intermediate_df, "result", keep=True)
        assert (input_files_exist(intermediate_df), input_files_exist(result_df)) == (
            False,
            True,
        )
    assert not input_files_exist(result_df)


@pytest.mark.parametrize(("chosen", "used"), [(None, "524288"), ("2097152", "2097152")])
def test_default_settings_respect_session_config_and_reset_on_exit(
    spark, configure, chosen, used
):
    configure({ARROW_BATCH_BYTES_KEY: chosen})
    with default_settings(spark, {ARROW_BATCH_BYTES_KEY: "524288"}):
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == used
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) == chosen


def test_prepare_workers_and_materialize_leave_config_unchanged(spark, configure):
    configure({ARROW_BATCH_BYTES_KEY: None})
    original_conf = spark.conf.getAll
    prepare_workers(spark)
    materialize(spark.range(3), "step")
    assert spark.conf.getAll == original_conf
