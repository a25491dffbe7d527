"""Deterministic stub models for dry runs, to validate a job's data flow without GPU costs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from sparklingo.errors import TRUNCATED
from sparklingo.functions.prompts import DEFAULT_TEMPLATE
from sparklingo.models.base import Generate, Model, Reply, Request

STAND_IN = "stand-in"

_CELLS_PER_SECOND = 10_000
_VOWEL_SHIFT_TABLE = bytes.maketrans(b"aeiou", b"eioua")
_BEFORE_CELL, _AFTER_CELL = DEFAULT_TEMPLATE.partition("{trg}")[2].split("{text}")


def shift_vowels(text: str) -> str:
    """Simulate translation by replacing each lowercase vowel with the next vowel."""
    return text.encode().translate(_VOWEL_SHIFT_TABLE).decode()


@dataclass(frozen=True)
class StandInModel(Model):
    """Stub that echoes the built-in prompt, then the target language and the vowel-shifted cell.

    To simulate failures, set `max_cell_chars` to raise `MemoryError` on longer cells, or set
    `truncates` to report truncation when the prompt and completion word count exceeds the limit.
    """

    max_cell_chars: int | None = None
    truncates: bool = False
    cells_per_second = _CELLS_PER_SECOND

    @property
    def fingerprint(self) -> str:
        # Excludes `max_cell_chars`: running out of memory is a transient fault, not a model change.
        return f"{STAND_IN} truncates={self.truncates}"

    def load(self) -> Generate:
        return lambda requests: [self._reply(*request) for request in requests]

    def _reply(self, prompt: str, language: str, max_tokens: int | None) -> Reply:
        _, separator, rest = prompt.partition(language + _BEFORE_CELL)
        if not separator:
            raise ValueError("The stand-in model understands only the built-in prompt.")
        cell = rest.removesuffix(_AFTER_CELL)
        if self.max_cell_chars is not None and len(cell) > self.max_cell_chars:
            raise MemoryError(f"No room for a cell of {len(cell)} characters.")
        completion = f"[{language}] {shift_vowels(cell)}"
        if self.truncates and max_tokens is not None:
            max_new_tokens = max(max_tokens - len(prompt.split()), 0)
            tokens = completion.split()
            if len(tokens) > max_new_tokens:
                return Reply(" ".join([prompt, *tokens[:max_new_tokens]]), TRUNCATED)
        return Reply(f'{prompt} """{completion}"""')


@dataclass(frozen=True)
class ParrotModel(Model):
    """Stub that echoes any prompt, followed by a vowel-shifted copy of it.

    Simulates a GPU out-of-memory error by failing the entire batch if any prompt is longer than
    `max_prompt_chars`.
    """

    max_prompt_chars: int | None = None
    cells_per_second = _CELLS_PER_SECOND
    fingerprint = "parrot"

    def load(self) -> Generate:
        return self._generate

    def _generate(self, requests: Sequence[Request]) -> list[Reply]:
        prompts = [request.prompt for request in requests]
        max_length = max(map(len, prompts))
        if self.max_prompt_chars is not None and max_length > self.max_prompt_chars:
            raise MemoryError(f"No room for a prompt of {max_length} characters.")
        return [Reply(f"{prompt} {shift_vowels(prompt)}\n") for prompt in prompts]
