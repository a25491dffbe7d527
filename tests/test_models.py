"""Tests for the GPU-backed model, using lightweight fakes of `torch` and `transformers`.

These tests cover how the library calls those packages, not the packages themselves.
"""

import sys
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from sparklingo import CausalLanguageModel, Reply, Request, TranslationJob
from sparklingo.queries.presets import make_dry_run_translator
from tests.frames import make_text_df

END, PAD = 0, 1


class Batch(dict):
    def to(self, device):
        return self


class CharTokenizer:
    """Fake character-level tokenizer. Like SentencePiece, it drops a leading space on decode."""

    eos_token, eos_token_id, pad_token, pad_token_id = "</s>", END, None, PAD

    def __call__(self, prompts):
        return {"input_ids": [list(map(ord, prompt)) for prompt in prompts]}

    def pad(self, encoded, return_tensors):
        max_length = max(map(len, encoded["input_ids"]))
        return Batch(
            input_ids=[
                [PAD] * (max_length - len(ids)) + ids for ids in encoded["input_ids"]
            ]
        )

    def decode(self, tokens, **kwargs):
        return "".join(map(chr, tokens)).removeprefix(" ")


class ReversingModel:
    """Fake model that completes a prompt with its reverse and can resume a partial completion."""

    device = "cuda:0"
    config = SimpleNamespace(max_position_embeddings=100)
    generation_config = SimpleNamespace(eos_token_id=[END])

    def __init__(self):
        self.begun = {}

    def answer(self, tokens):
        sequence = self.begun.get(tuple(tokens)) or [*tokens, *tokens[::-1], END]
        self.begun |= {
            tuple(sequence[:stop]): sequence
            for stop in range(len(tokens) + 1, len(sequence))
        }
        return sequence[len(tokens) :]

    def generate(self, input_ids, max_new_tokens, **kwargs):
        completions = [
            self.answer([token for token in ids if token != PAD]) for ids in input_ids
        ]
        sequences = [
            ids + completion[:max_new_tokens]
            for ids, completion in zip(input_ids, completions)
        ]
        return SimpleNamespace(tolist=lambda: sequences)


@pytest.fixture
def load_options(monkeypatch):
    """Install the fakes and capture the options passed to the model's `from_pretrained`."""
    captured_options = {}

    def fake_from_pretrained(model_id, **options):
        captured_options.update(options)
        return ReversingModel()

    transformers = SimpleNamespace(
        BitsAndBytesConfig=dict,
        AutoModelForCausalLM=SimpleNamespace(from_pretrained=fake_from_pretrained),
        AutoTokenizer=SimpleNamespace(from_pretrained=lambda *_, **__: CharTokenizer()),
    )
    monkeypatch.setitem(sys.modules, "torch", SimpleNamespace(float16="fp16"))
    monkeypatch.setitem(sys.modules, "transformers", transformers)
    return captured_options


@pytest.mark.parametrize("bits", ["none", "8bit", "4bit"])
def test_loads_weights_with_requested_quantization(load_options, bits):
    CausalLanguageModel("some/model", bits).load()
    flags = [
        name
        for name in load_options.get("quantization_config", {})
        if "load_in" in name
    ]
    assert flags == ([] if bits == "none" else [f"load_in_{bits}"])
    assert load_options["torch_dtype"] == "fp16"


def test_enforces_token_limit_per_request_in_batch(load_options):
    generate = CausalLanguageModel("some/model").load()
    requests = [Request(prompt, max_tokens=7) for prompt in ("abc", "abcdefg", "abcde")]
    expected = [
        Reply("abccba"),
        Reply(None, "over_budget"),
        Reply("abcdeed", "truncated"),
    ]
    assert generate([*requests, Request("ab")]) == [*expected, Reply("abba")]
    assert [generate([request])[0] for request in requests] == expected


def test_padded_batch_does_not_exceed_token_limit(load_options, monkeypatch):
    lengths = []

    def generate_without_eos(self, input_ids, max_new_tokens, **kwargs):
        lengths.append(len(input_ids[0]) + max_new_tokens)
        sequences = [ids + [ord("z")] * max_new_tokens for ids in input_ids]
        return SimpleNamespace(tolist=lambda: sequences)

    monkeypatch.setattr(ReversingModel, "generate", generate_without_eos)
    requests = [Request("a", max_tokens=9), Request("abcdefg", max_tokens=9)]
    replies = CausalLanguageModel("some/model").load()(requests)
    assert replies == [Reply("azzzzzzzz", "truncated"), Reply("abcdefgzz", "truncated")]
    assert lengths == [9, 9]


def test_preserves_leading_spaces_in_prompt_and_completion(load_options):
    assert CausalLanguageModel("some/model").load()([Request(" ab ")]) == [
        Reply(" ab  ba ")
    ]


def test_loads_weights_only_on_gpus_assigned_to_task(load_options, monkeypatch):
    task_context = SimpleNamespace(
        resources=lambda: {"gpu": SimpleNamespace(addresses=["2"])}
    )
    monkeypatch.setattr(TaskContext, "get", lambda: task_context)
    sys.modules["torch"].cuda = SimpleNamespace(
        mem_get_info=lambda device: (10 * device, 99)
    )
    CausalLanguageModel("some/model").load()
    assert load_options["max_memory"] == {2: 20}


def test_fingerprint_depends_on_model_quantization_and_decoding_options():
    configs = [("a",), ("b",), ("a", "4bit"), ("a", "none", {"do_sample": False})]
    assert len({CausalLanguageModel(*args).fingerprint for args in configs}) == len(
        configs
    )
    with pytest.raises(ValueError):
        CausalLanguageModel("a", "2bit")


def test_model_load_error_fails_job(spark, tmp_path):
    translator = make_dry_run_translator(
        model=CausalLanguageModel(str(tmp_path / "no-weights"))
    )
    with pytest.raises(PythonException, match="no-weights"):
        TranslationJob(["text"], translator, str(tmp_path), ["id"]).run(
            make_text_df(spark, ["cell"])
        )
