"""Word-level and subword tokenizers for counting tokens."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sparklingo.functions.prompts import PLACEHOLDER, Template, custom_prompt
from sparklingo.functions.text import word_count
from sparklingo.session import prepare_workers

# Default token limit for the prompt and completion combined.
DEFAULT_MAX_TOKENS = 8000


class Tokenizer(ABC):
    """Base class for counting tokens in a text column. Null input yields null."""

    @property
    @abstractmethod
    def fingerprint(self) -> str:
        """An identifier that two tokenizers share only if they produce the same counts."""

    @abstractmethod
    def count(self, text: Column) -> Column:
        """Return the token count as a bigint."""

    def count_prompt(
        self, text: Column, src: str | Column, trg: str | Column, template: Template
    ) -> Column:
        """Count the tokens in the prompt rendered from `template` and `text`."""
        return self.count(custom_prompt(text, src, trg, template))

    def fits(self, prompt: Column, max_tokens: int) -> Column:
        """Check whether the prompt leaves room for at least one completion token."""
        return self.count(prompt) < max_tokens


@dataclass(frozen=True)
class WordTokenizer(Tokenizer):
    """Counts one token per word, in the JVM. Subword tokenizers give higher counts."""

    @property
    def fingerprint(self) -> str:
        return "words"

    def count(self, text: Column) -> Column:
        return word_count(text)

    def count_prompt(
        self, text: Column, src: str | Column, trg: str | Column, template: Template
    ) -> Column:
        if not isinstance(template, str):
            return super().count_prompt(text, src, trg, template)
        # Count static template words once on the driver; they often make up most of the prompt.
        words = template.split()
        dynamic = [word for word in words if PLACEHOLDER.search(word)]
        return super().count_prompt(text, src, trg, " ".join(dynamic)) + (
            len(words) - len(dynamic)
        )

    def fits(self, prompt: Column, max_tokens: int) -> Column:
        # Fast path: n words take at least 2n - 1 bytes, so shorter prompts can skip the count.
        return (F.octet_length(prompt) < 2 * max_tokens - 1) | super().fits(
            prompt, max_tokens
        )


@dataclass(frozen=True)
class SubwordTokenizer(Tokenizer):
    """Counts subword tokens using a SentencePiece `.model` or a `tokenizers` `.json` file.

    Special tokens are excluded. The file is read on the driver and shipped to the executors.
    """

    path: str

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256(Path(self.path).read_bytes()).hexdigest()

    def count(self, text: Column) -> Column:
        prepare_workers(SparkSession.active())
        tokenizer_bytes = Path(self.path).read_bytes()
        loader = (
            _load_json_counter
            if self.path.endswith(".json")
            else _load_sentencepiece_counter
        )

        @F.arrow_udf("long")
        def count_subwords(texts: pa.Array) -> pa.Array:
            count_tokens = loader(tokenizer_bytes)
            counts = [
                None if text is None else count_tokens(text)
                for text in texts.to_pylist()
            ]
            return pa.array(counts, pa.int64())

        return count_subwords(text)


@lru_cache(maxsize=2)
def _load_sentencepiece_counter(tokenizer_bytes: bytes) -> Callable[[str], int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_bytes)
    return lambda text: len(processor.encode(text))


@lru_cache(maxsize=2)
def _load_json_counter(tokenizer_bytes: bytes) -> Callable[[str], int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
