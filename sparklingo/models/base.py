"""The interface that a model must implement to be used in a job."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Request(NamedTuple):
    """A prompt with an optional target language and token limit (prompt plus completion)."""

    prompt: str
    language: str | None = None
    max_tokens: int | None = None


class Reply(NamedTuple):
    """The raw model output for one prompt, or an error code from `sparklingo.errors`."""

    text: str | None
    error: str | None = None
    detail: str | None = None


Generate = Callable[[Sequence[Request]], Sequence[Reply]]


class Model(ABC):
    """A lightweight, picklable model specification. The weights are loaded on the workers."""

    # Whether the raw output repeats the prompt before the completion.
    echoes_prompt = True
    # Estimated throughput per worker. Only affects how often a job checkpoints.
    cells_per_second = 0.5

    @property
    @abstractmethod
    def fingerprint(self) -> str:
        """An identifier covering everything that affects the output. Checkpoints are keyed by it."""

    @abstractmethod
    def load(self) -> Generate:
        """Load the model, once per worker, and return a function that maps requests to replies.

        An exception during loading fails the job. An exception from the returned function fails
        only the prompts that caused it.
        """
