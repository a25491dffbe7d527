"""Batched model inference through an Arrow UDF.

Only prompts and replies are transferred between the JVM and Python, as Arrow batches. Other columns
stay in the JVM, and scan pruning still applies. Each row passes all its prompts as one array: a UDF
per column would need a separate Python worker, and so a separate copy of the model, per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.errors import BACKEND_ERROR, ECHO_NOT_FOUND
from sparklingo.functions.names import column
from sparklingo.models import Generate, Model, Reply, Request
from sparklingo.session import prepare_workers

# The model loaded in this Python worker, keyed by its pickled `Model` spec.
_model_cache: dict[bytes, Generate] = {}


def generate(
    df: DataFrame,
    prompt_column: str,
    model: Model,
    *,
    batch_size: int = 1,
    max_tokens: int | None = None,
) -> DataFrame:
    """Run `model` on prebuilt prompts, adding `generated` (the raw output) and `error` columns.

    Null prompts are skipped. Every action on the result reruns inference, so write it out
    before counting, sorting or reusing it.
    """
    reply = F.col("_replies")[0]
    replies = InferenceConfig(model, batch_size, max_tokens).replies(
        F.array(column(prompt_column))
    )
    return (
        df.withColumn("_replies", replies)
        .withColumns({"generated": reply["text"], "error": reply["error"]})
        .drop("_replies")
    )


@dataclass(frozen=True)
class InferenceConfig:
    """Settings for running a model on prompts.

    Prompts are batched across rows in groups of `batch_size`; if it is None, each row is one batch.
    With `cut_echo`, only the text after the echoed prompt is returned to the JVM.
    """

    model: Model
    batch_size: int | None = 1
    max_tokens: int | None = None
    cut_echo: bool = False

    def __post_init__(self) -> None:
        if self.batch_size is not None and self.batch_size < 1:
            raise ValueError(
                f"The batch size must be at least 1, not {self.batch_size}."
            )

    def replies(self, prompts: Column, language: str | Column | None = None) -> Column:
        """Return a (text, error, detail) struct per prompt in an array, or null for a null prompt.

        Each use of the returned expression calls the model, so assign it to a column first.
        """
        prepare_workers(SparkSession.active())
        pickled_model = cloudpickle.dumps(self.model)

        @F.arrow_udf("array<struct<text:string,error:string,detail:string>>")
        def call_model(prompt_lists: pa.Array, languages: pa.Array) -> pa.Array:
            return self._answer_rows(
                _get_or_load_model(pickled_model), prompt_lists, languages
            )

        # If deterministic, the optimizer treats the UDF as cheap and re-evaluates it in filters.
        return call_model.asNondeterministic()(prompts, F.lit(language).cast("string"))

    def _answer_rows(
        self, generate_fn: Generate, prompt_lists: pa.Array, languages: pa.Array
    ) -> pa.Array:
        """Run inference on an Arrow batch, returning replies in the positions of their prompts."""
        prompts = prompt_lists.flatten()
        list_lengths = _to_numpy(prompt_lists.value_lengths().fill_null(0))
        row_indices = np.repeat(np.arange(len(prompt_lists)), list_lengths)
        prompt_indices, batch_starts = self._batches(prompts, row_indices)
        texts = _to_numpy(prompts)[prompt_indices]
        target_languages = _to_numpy(languages)[row_indices[prompt_indices]]
        requests = list(map(Request, texts, target_languages, repeat(self.max_tokens)))

        replies = []
        for start, stop in pairwise([*batch_starts, len(requests)]):
            replies += _call_with_error_isolation(generate_fn, requests[start:stop])
        return _scatter_to_list_array(
            list(map(self._outcome, texts, replies)), prompt_indices, list_lengths
        )

    def _batches(
        self, prompts: pa.Array, row_indices: np.ndarray
    ) -> tuple[np.ndarray, Sequence[int]]:
        """Return the non-null prompt indices in request order, and each batch's start offset."""
        valid_indices = np.flatnonzero(_to_numpy(prompts.is_valid()))
        if self.batch_size is None:
            return (
                valid_indices,
                np.unique(row_indices[valid_indices], return_index=True)[1],
            )
        # Prompts are padded to the longest in their batch, so sort by length to minimize padding.
        length_order = np.argsort(
            _to_numpy(pc.binary_length(prompts))[valid_indices], kind="stable"
        )
        return valid_indices[length_order], range(
            0, len(valid_indices), self.batch_size
        )

    def _outcome(
        self, prompt: str, reply: Reply
    ) -> tuple[str | None, str | None, str | None]:
        text, error, detail = reply
        if text is None:
            return None, error or BACKEND_ERROR, detail
        if not self.cut_echo:
            return reply
        if text.startswith(prompt):
            return text[len(prompt) :], error, detail
        _, echo, completion = text.partition(prompt)
        return (
            (completion, error, detail)
            if echo
            else (None, error or ECHO_NOT_FOUND, detail)
        )


def _get_or_load_model(pickled_model: bytes) -> Generate:
    if pickled_model not in _model_cache:
        _model_cache.clear()
        _model_cache[pickled_model] = cloudpickle.loads(pickled_model).load()
    return _model_cache[pickled_model]


def _call_with_error_isolation(
    generate_fn: Generate, requests: Sequence[Request]
) -> Sequence[Reply]:
    """Call the model, retrying a failed batch one request at a time to isolate the error."""
    try:
        replies = generate_fn(requests)
    except Exception as error:
        error_reply = Reply(None, BACKEND_ERROR, f"{type(error).__name__}: {error}")
    else:
        if len(replies) != len(requests):
            raise RuntimeError(
                f"The model gave {len(replies)} replies to {len(requests)} prompts."
            )
        return replies
    # Retry outside the except block so the failed call's frames and GPU memory are released first.
    if len(requests) == 1:
        return [error_reply]
    return [
        reply
        for request in requests
        for reply in _call_with_error_isolation(generate_fn, [request])
    ]


def _scatter_to_list_array(
    results: list[tuple], flat_indices: np.ndarray, list_lengths: np.ndarray
) -> pa.Array:
    """Build lists of the given lengths, with `results` at `flat_indices` and nulls elsewhere."""
    fields = [
        pa.array([result[i] for result in results], pa.string()) for i in range(3)
    ]
    take_indices = np.full(list_lengths.sum(), -1)
    take_indices[flat_indices] = np.arange(len(flat_indices))
    flat_values = pa.StructArray.from_arrays(fields, Reply._fields).take(
        pa.array(take_indices, mask=take_indices < 0)
    )
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, list_lengths.cumsum()), pa.int32()), flat_values
    )


def _to_numpy(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)
