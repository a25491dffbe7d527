"""Tests for model inference: batching, model loading and error handling."""

from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from sparklingo import Reply, generate
from sparklingo.models import ParrotModel
from tests.doubles import ScriptedModel, UnloadableModel
from tests.frames import make_text_df, values


@pytest.fixture
def parrot(model):
    return replace(model, inner=ParrotModel(max_prompt_chars=5))


@pytest.mark.parametrize("batch_size", [1, 3, 100])
def test_error_is_isolated_to_failing_prompt(spark, parrot, batch_size):
    df = make_text_df(spark, ["a", None, "too long", "", "u"]).coalesce(1)
    rows = generate(df, "text", parrot, batch_size=batch_size).collect()
    assert [row.generated for row in rows] == ["a e\n", None, None, " \n", "u a\n"]
    assert [row.error for row in rows] == [None, None, "backend_error", None, None]
    assert None not in parrot.take_prompts()


def test_batches_are_filled_across_rows(spark, parrot):
    generate(
        make_text_df(spark, ["a", None] * 7).coalesce(1), "text", parrot, batch_size=3
    ).collect()
    assert [len(batch) for batch in parrot.batches()] == [3, 3, 1]


def test_prompts_are_batched_by_length(spark, parrot):
    df = make_text_df(spark, ["long", "a", "wide", "b"]).coalesce(1)
    generated = values(generate(df, "text", parrot, batch_size=2), "generated")
    assert generated == ["long lung\n", "a e\n", "wide wodi\n", "b b\n"]
    assert parrot.batches() == [["a", "b"], ["long", "wide"]]


def test_model_is_loaded_once_per_worker(spark, parrot):
    generate(make_text_df(spark, ["a"] * 200).repartition(40), "text", parrot).collect()
    assert len(parrot.loads()) == len(set(parrot.loads())) < 40


def test_filtering_on_result_does_not_call_model_again(spark, parrot):
    generated_df = generate(make_text_df(spark, ["a", "b", "c"]), "text", parrot)
    assert values(generated_df.filter("error IS NULL AND generated > 'b'"), "text") == [
        "b",
        "c",
    ]
    assert sorted(parrot.take_prompts()) == ["a", "b", "c"]


def test_reply_without_text_is_backend_error(spark):
    null_reply_model = ScriptedModel(lambda request: Reply(None))
    assert values(
        generate(make_text_df(spark, ["a"]), "text", null_reply_model), "error"
    ) == ["backend_error"]


def test_model_load_error_fails_job(spark):
    with pytest.raises(PythonException, match="weights are missing"):
        generate(make_text_df(spark, ["a"]), "text", UnloadableModel()).collect()


def test_rejects_zero_batch_size(spark, parrot):
    with pytest.raises(ValueError, match="batch size"):
        generate(make_text_df(spark, ["a"]), "text", parrot, batch_size=0)
