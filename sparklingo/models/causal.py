"""Causal language model inference on executor GPUs using `transformers`."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark import TaskContext

from sparklingo.errors import OVER_BUDGET, TRUNCATED
from sparklingo.models.base import Generate, Model, Reply, Request

QUANTIZATIONS = ("none", "8bit", "4bit")
_OVER_BUDGET_REPLY = Reply(None, OVER_BUDGET)


@dataclass(frozen=True)
class CausalLanguageModel(Model):
    """A model loaded from a Hub ID or an executor-readable path, in FP16, 8-bit or 4-bit NF4.

    Executors require `torch`, `transformers` and `accelerate`, plus `bitsandbytes` to quantize.
    `decoding` is forwarded to `generate`; unset options default to the model's generation config.
    Each request's token limit is enforced with the model's own tokenizer.
    """

    model_id: str
    quantization: str = "none"
    decoding: Mapping[str, Any] = field(default_factory=dict)
    cells_per_second: float = Model.cells_per_second

    def __post_init__(self) -> None:
        if self.quantization not in QUANTIZATIONS:
            raise ValueError(f"quantization must be one of {', '.join(QUANTIZATIONS)}.")

    @property
    def fingerprint(self) -> str:
        return json.dumps(
            [self.model_id, self.quantization, dict(self.decoding)], sort_keys=True
        )

    def load(self) -> Generate:
        try:
            import torch
            import transformers
        except ImportError as error:
            raise RuntimeError(
                f"Running {self.model_id} needs torch and transformers on every executor."
            ) from error

        options = {"torch_dtype": torch.float16, **_get_device_placement(torch)}
        if self.quantization == "8bit":
            options["quantization_config"] = transformers.BitsAndBytesConfig(
                load_in_8bit=True
            )
        if self.quantization == "4bit":
            options["quantization_config"] = transformers.BitsAndBytesConfig(
                load_in_4bit=True,
                bnb_4bit_quant_type="nf4",
                bnb_4bit_compute_dtype=torch.float16,
            )
        model = transformers.AutoModelForCausalLM.from_pretrained(
            self.model_id, **options
        )
        # Left-pad so that all completions in a batch start at the same index.
        tokenizer = transformers.AutoTokenizer.from_pretrained(
            self.model_id, padding_side="left"
        )
        if tokenizer.pad_token is None:
            tokenizer.pad_token = tokenizer.eos_token
        return _LoadedModel(model, tokenizer, self.decoding)


def _get_device_placement(torch: Any) -> dict[str, Any]:
    """Return device options that restrict the weights to this task's Spark-assigned GPUs, if any."""
    task_context = TaskContext.get()
    assigned_gpus = task_context.resources().get("gpu") if task_context else None
    if assigned_gpus is None:
        return {"device_map": "auto"}
    devices = map(int, assigned_gpus.addresses)
    free_memory = {device: torch.cuda.mem_get_info(device)[0] for device in devices}
    return {"device_map": "auto", "max_memory": free_memory}


class _LoadedModel:
    """Runs batched generation while enforcing each request's token limit.

    Padding counts toward the limit, so no sequence on the GPU ever exceeds it. If a shorter prompt
    exhausts its batch's token budget, generation resumes in a later batch of shorter sequences.
    """

    def __init__(self, model: Any, tokenizer: Any, decoding: Mapping[str, Any]):
        self._network = model
        self._tokenizer = tokenizer
        self._decoding = {"pad_token_id": tokenizer.pad_token_id, **decoding}
        eos_ids = decoding.get("eos_token_id", model.generation_config.eos_token_id)
        self._end_tokens = {
            tokenizer.eos_token_id,
            *(eos_ids if isinstance(eos_ids, list) else [eos_ids]),
        }

    def __call__(self, requests: Sequence[Request]) -> list[Reply]:
        input_ids = self._tokenizer([request.prompt for request in requests])[
            "input_ids"
        ]
        context_length = self._network.config.max_position_embeddings
        limits = [request.max_tokens or context_length for request in requests]
        sequences = [list(tokens) for tokens in input_ids]
        unfinished = [
            i for i, tokens in enumerate(input_ids) if len(tokens) < limits[i]
        ]
        while unfinished:
            limit = min(limits[i] for i in unfinished)
            batch = [i for i in unfinished if limits[i] == limit]
            max_new_tokens = limit - max(len(sequences[i]) for i in batch)
            for i, new_tokens in zip(
                batch, self._complete([sequences[i] for i in batch], max_new_tokens)
            ):
                sequences[i] += new_tokens
                if (
                    len(new_tokens) < max_new_tokens
                    or len(sequences[i]) >= limit
                    or self._end_tokens & set(new_tokens)
                ):
                    unfinished.remove(i)
        return [
            (
                self._reply(request.prompt, tokens, sequence[len(tokens) :])
                if len(tokens) < limit
                else _OVER_BUDGET_REPLY
            )
            for request, tokens, sequence, limit in zip(
                requests, input_ids, sequences, limits
            )
        ]

    def _complete(
        self, prompts: list[list[int]], max_new_tokens: int
    ) -> list[list[int]]:
        batch = self._tokenizer.pad({"input_ids": prompts}, return_tensors="pt")
        sequences = self._network.generate(
            **batch.to(self._network.device),
            max_new_tokens=max_new_tokens,
            **self._decoding,
        )
        padded_length = max(map(len, prompts))
        return [sequence[padded_length:] for sequence in sequences.tolist()]

    def _reply(
        self, prompt: str, prompt_tokens: list[int], new_tokens: list[int]
    ) -> Reply:
        eos_index = next(
            (i for i, token in enumerate(new_tokens) if token in self._end_tokens), None
        )
        # Some tokenizers drop the leading space if the completion is decoded without the prompt.
        full_text = self._decode(prompt_tokens + new_tokens[:eos_index])
        completion = full_text[len(self._decode(prompt_tokens)) :]
        # Echo the original prompt, since tokenization may not round-trip exactly.
        return Reply(prompt + completion, TRUNCATED if eos_index is None else None)

    def _decode(self, tokens: list[int]) -> str:
        return self._tokenizer.decode(
            tokens, skip_special_tokens=True, clean_up_tokenization_spaces=False
        )
