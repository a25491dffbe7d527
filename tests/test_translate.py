"""Tests for column translation, deduplication, long texts, chat messages and length batching."""

from collections import defaultdict
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from sparklingo import (
    ColumnChoiceError,
    Reply,
    StandInModel,
    Translator,
    translate_columns,
)
from sparklingo.operators.batching import translate_in_length_batches
from sparklingo.operators.nested import translate_long_cells, translate_messages
from sparklingo.operators.translate import translate_text
from sparklingo.plans.distinct import translate_deduplicated
from sparklingo.queries import cells as cell_queries
from sparklingo.queries.presets import make_dry_run_translator
from sparklingo.sources.tables import read_table
from tests import plain
from tests.doubles import ScriptedModel
from tests.frames import (
    make_df,
    max_partition_fraction,
    get_query_plan,
    count_shuffles,
    read_stored_rows,
    make_text_df,
    values,
)
from tests.plain import EDGE_CASE_TEXTS


def outcomes(spark, texts, translator):
    translated_df = translate_text(
        make_text_df(spark, texts), F.col("text"), translator
    )
    return values(translated_df, F.struct("translation", "error"))


@pytest.mark.parametrize("batch_size", [1, 7])
def test_each_non_blank_cell_is_sent_exactly_once(spark, model, batch_size):
    pairs = list(zip(EDGE_CASE_TEXTS, reversed(EDGE_CASE_TEXTS)))
    translator = make_dry_run_translator(model=model, batch_size=batch_size)
    df = translate_columns(
        make_df(spark, "a string, b string", pairs), ["b", "a"], translator, "why"
    )
    assert df.columns == ["a", "b", "b_Vietnamese", "a_Vietnamese", "why"]
    assert df.collect() == [
        (a, b, *map(plain.translation, (b, a)), {}) for a, b in pairs
    ]
    expected_prompts = [
        plain.prompt(text) for text in EDGE_CASE_TEXTS * 2 if plain.has_content(text)
    ]
    assert sorted(model.take_prompts()) == sorted(expected_prompts)


def test_preserves_special_characters_in_column_names(spark):
    df = make_df(spark, "`a.b``c` string", [("cat",)])
    actual = (
        translate_columns(df, ["a.b`c"], make_dry_run_translator(trg="Port. (Brazil)"))
        .first()
        .asDict()
    )
    assert actual == {"a.b`c": "cat", "a.b`c_Port. (Brazil)": "[Port. (Brazil)] cet"}


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ([], "non-empty"),
        ("text", "list"),
        (["nope"], "unknown"),
        ([None], "unknown"),
        (["id"], "not strings"),
        (["text", "TEXT"], "repeated"),
        (["old"], "exists already"),
    ],
)
def test_invalid_column_selection_fails_fast(spark, columns, message):
    df = make_df(spark, "id long, text string, old string, OLD_vietnamese string", [])
    with pytest.raises(ColumnChoiceError, match=message):
        translate_columns(df, columns, make_dry_run_translator())


@pytest.mark.parametrize(
    "settings", [{"trg": "\xa0"}, {"batch_size": 0}, {"max_tokens": 0}]
)
def test_invalid_settings_fail_fast(settings):
    with pytest.raises(ValueError):
        make_dry_run_translator(**settings)


def test_prompt_at_token_limit_is_not_sent(spark, model):
    actual = outcomes(
        spark,
        ["a b", "a b c", " ", None],
        make_dry_run_translator(model=model, max_tokens=41),
    )
    assert actual == [
        ("[Vietnamese] e b", None),
        (None, "over_budget"),
        ("", None),
        (None, None),
    ]
    assert model.take_prompts() == [plain.prompt("a b")]


def test_invalid_replies_return_error_instead_of_translation(spark):
    replies = {
        "late": Reply("<s> late x late y"),
        "lost": Reply("something else"),
        "cut": Reply("cut o", "truncated"),
    }
    model = ScriptedModel(lambda request: replies[request.prompt])
    assert outcomes(
        spark,
        [*replies, "unknown"],
        make_dry_run_translator(model=model, template="{text}"),
    ) == [
        ("x late y", None),
        (None, "echo_not_found"),
        (None, "truncated"),
        (None, "backend_error"),
    ]


def test_uses_full_reply_when_model_does_not_echo_prompt(spark):
    model = ScriptedModel(
        lambda request: Reply(f' """{request.prompt}""" '), echoes_prompt=False
    )
    assert outcomes(
        spark, ["42"], make_dry_run_translator(model=model, template="{text}")
    ) == [("42", None)]


def test_compatibility_mode_splits_reply_on_source_text(spark):
    model = ScriptedModel(lambda request: Reply(f"{request.prompt} việc", "truncated"))
    actual = outcomes(
        spark,
        ["Hello", "task", "", None],
        make_dry_run_translator(model=model, compatibility=True),
    )
    leaked_prompt = plain.clean(plain.prompt("task").partition("task")[2])
    assert actual[:2] == [("### Response: việc", None), (f"{leaked_prompt} việc", None)]
    assert actual[2:] == [(None, "empty_cell")] * 2


def test_fingerprint_depends_only_on_settings_that_affect_output():
    base = Translator(StandInModel(), "English", "French")
    overrides = {
        "model": StandInModel(truncates=True),
        "src": "German",
        "trg": "french",
        "template": "{text}",
        "max_tokens": None,
        "compatibility": True,
    }
    fingerprints = {
        replace(base, **{name: value}).fingerprint for name, value in overrides.items()
    }
    assert len(fingerprints - {base.fingerprint}) == len(overrides)
    assert replace(base, batch_size=64).fingerprint == base.fingerprint


def test_translation_avoids_shuffle_and_preserves_pushdown_and_pruning(
    spark, sample_dir
):
    df = read_table(spark, sample_dir, "dataset_rows").filter("split = 'test'")
    translated_df = translate_columns(
        df, ["problem", "solution"], make_dry_run_translator(max_tokens=100)
    )
    plan = get_query_plan(
        translated_df.select("problem_Vietnamese", "solution_Vietnamese")
    )
    assert count_shuffles(translated_df) == 0
    assert plan.count("ArrowEvalPython") == 1
    assert "EqualTo(split,test)" in plan
    assert "ReadSchema: struct<split:string,problem:string,solution:string>" in plan


def test_duplicate_texts_are_translated_once_across_actions(spark, model):
    rows = [(1, "x", "x"), (2, "x", "X"), (3, "x ", None), (4, " ", " ")]
    df = make_df(spark, "id long, a string, b string", rows)
    translated_df = translate_deduplicated(
        df, ["id"], ["a", "b"], make_dry_run_translator(model=model)
    )
    assert values(translated_df.filter("column_name = 'a'"), "n_sharing") == [
        3,
        3,
        1,
        0,
    ]
    assert translated_df.count() == 8
    assert sorted(model.take_prompts()) == sorted(map(plain.prompt, ["x", "X", "x "]))


def test_deduplication_avoids_partition_skew_on_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 16,
        }
    )
    translated_df = translate_deduplicated(
        make_text_df(spark, ["stock"] * 2000),
        ["id"],
        ["text"],
        make_dry_run_translator(),
    )
    assert max_partition_fraction(translated_df) < 1 / 3


def test_long_text_is_fully_translated_or_returns_error(spark):
    texts = ["a b  c d e", "a b enormously long", "\n", None]
    translator = make_dry_run_translator(model=StandInModel(max_cell_chars=9), trg="X")
    translated_df = translate_long_cells(
        make_text_df(spark, texts), "text", translator, max_words=2
    )
    assert count_shuffles(translated_df) == 0
    assert values(translated_df, F.struct("n_pieces", "text_X", "error")) == [
        (3, "[X] e b [X] c d [X] i", None),
        (2, None, "backend_error"),
        (0, "", None),
        (0, None, None),
    ]


def test_translate_messages_preserves_chat_structure(spark):
    # Synthetic chat messages.
    chats = [
        None,
        [],
        [None, (None, None), ("user", "cat"), ("user", "cat"), ("bot", " ")],
    ]
    schema = "id long, chat array<struct<role:string,content:string>>"
    df = make_df(spark, schema, enumerate(chats))
    translated_df = translate_messages(df, "chat", make_dry_run_translator(trg="X"))
    expected_messages = [
        None,
        (None, None),
        ("user", "[X] cet"),
        ("user", "[X] cet"),
        ("bot", ""),
    ]
    assert values(translated_df, "chat_X") == [None, [], expected_messages]
    assert values(translated_df, "n_translated") == [0, 0, 2]
    assert values(translated_df, "errors") == [{}, {}, {}]
    failed_df = translate_messages(
        df, "chat", make_dry_run_translator(model=StandInModel(max_cell_chars=0))
    )
    assert values(failed_df, "errors") == [
        {},
        {},
        {2: "backend_error", 3: "backend_error"},
    ]


def is_lawful(lengths):
    padded_tokens = len(lengths) * max(lengths)
    within_size_and_ratio = len(lengths) <= 32 and max(lengths) <= 1.25 * min(lengths)
    return within_size_and_ratio and (padded_tokens <= 8000 or len(lengths) == 1)


def validate_and_count_batches(rows, texts_by_key):
    """Validate (key, n_tokens, batch_id, translation) rows and return the number of batches."""
    assert sorted(row[0] for row in rows) == sorted(texts_by_key)
    lengths_by_batch = defaultdict(list)
    for key, n_tokens, batch_id, translation, *_ in rows:
        assert translation == plain.translation(texts_by_key[key])
        if plain.has_content(texts_by_key[key]):
            assert n_tokens == len(plain.prompt(texts_by_key[key]).split())
            lengths_by_batch[batch_id].append(n_tokens)
        else:
            assert (n_tokens, batch_id) == (None, None)
    assert None not in lengths_by_batch
    assert all(map(is_lawful, lengths_by_batch.values()))
    return len(lengths_by_batch)


def test_length_batches_respect_limits(spark, data_dir):
    rows = cell_queries.translate_in_length_batches(spark, data_dir).collect()
    solutions = {
        row["row_id"]: row["solution"]
        for row in read_stored_rows(data_dir, "dataset_rows")
    }
    assert validate_and_count_batches(rows, solutions) > 0


@pytest.mark.parametrize("n_cells", [2000, 9000])
def test_length_batches_are_well_packed_and_use_one_call_each(
    spark, model, configure, n_cells
):
    configure({"spark.sql.shuffle.partitions": 200})
    sample_lognormal = Random(0).lognormvariate
    texts = ["w " * (1 + int(sample_lognormal(3, 1.3))) for _ in range(n_cells)] + [
        None
    ] * 5000
    batched_df = translate_in_length_batches(
        make_text_df(spark, texts), ["id"], "text", make_dry_run_translator(model=model)
    )
    assert count_shuffles(batched_df) == 1
    n_batches = validate_and_count_batches(batched_df.collect(), dict(enumerate(texts)))
    assert len(model.batches()) == n_batches

    greedy_batches = [[]]
    for length in sorted(len(plain.prompt(text).split()) for text in texts if text):
        if not is_lawful([*greedy_batches[-1], length]):
            greedy_batches.append([])
        greedy_batches[-1].append(length)
    assert n_batches <= 1.5 * len(greedy_batches)
