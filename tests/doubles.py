"""Test doubles for models. They run in Python workers, so they record their activity in files."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from sparklingo.models import Generate, Model, Reply, Request, StandInModel


@dataclass(frozen=True)
class RecordingModel(Model):
    """Wraps a model and records every load and every batch of prompts."""

    log: str
    inner: Model = StandInModel()

    @property
    def fingerprint(self) -> str:
        return self.inner.fingerprint

    @property
    def echoes_prompt(self) -> bool:
        return self.inner.echoes_prompt

    def load(self) -> Generate:
        self._note("load", os.getpid())
        generate = self.inner.load()

        def record_and_generate(requests):
            self._note("batch", [request.prompt for request in requests])
            return generate(requests)

        return record_and_generate

    def loads(self) -> list[int]:
        """Return the process ID of each model load."""
        return self._notes("load")

    def batches(self) -> list[list[str]]:
        return self._notes("batch")

    def take_prompts(self) -> list[str]:
        """Return the prompts recorded since the last call and clear the log."""
        prompts = [prompt for batch in self.batches() for prompt in batch]
        Path(self.log).write_text("")
        return prompts

    def _note(self, kind: str, value: object) -> None:
        with open(self.log, "ab", buffering=0) as log:
            log.write(f"{json.dumps([kind, value])}\n".encode())

    def _notes(self, target_kind: str) -> list:
        lines = (
            Path(self.log).read_text().splitlines() if Path(self.log).exists() else []
        )
        return [value for kind, value in map(json.loads, lines) if kind == target_kind]


@dataclass(frozen=True)
class ScriptedModel(Model):
    """Generates each reply by calling `answer` with the request."""

    answer: Callable[[Request], Reply]
    echoes_prompt: bool = True
    fingerprint: str = "scripted"

    def load(self) -> Generate:
        return lambda requests: [self.answer(request) for request in requests]


@dataclass(frozen=True)
class CrashingModel(Model):
    """Behaves like `StandInModel`, but kills the first worker that receives `fatal_prompt`."""

    fatal_prompt: str
    crash_note: str
    fingerprint = "crashing"

    def load(self) -> Generate:
        generate = StandInModel().load()
        marker = Path(self.crash_note)

        def crash_once(requests):
            if (
                self.fatal_prompt in [request.prompt for request in requests]
                and not marker.exists()
            ):
                marker.touch()
                os._exit(1)
            return generate(requests)

        return crash_once


class UnloadableModel(Model):
    fingerprint = "unloadable"

    def load(self) -> Generate:
        raise OSError("The weights are missing.")
