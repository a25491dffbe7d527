"""Prompt rendering: substitute text and language names into a template without escaping."""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sparklingo.session import prepare_workers

# The Alpaca instruction format. Models fine-tuned on it expect exactly this wording.
DEFAULT_TEMPLATE = (
    "Below is an instruction that describes a task, paired with an input that provides further "
    "context. Write a response that appropriately completes the request.\n"
    "### Instruction:\n"
    "Translate the following sentences from {src} to {trg}.\n"
    "### Input:\n"
    '"""{text}"""\n'
    "### Response:"
)
RESPONSE_MARKER = "### Response:"
TRIPLE_QUOTE = '"""'
PLACEHOLDER = re.compile(r"(\{(?:text|src|trg)\})")

Template = str | Column | Callable[[str, str, str], str]


def render_prompt(text: Column, src: str | Column, trg: str | Column) -> Column:
    """Render the default instruction prompt for `text`. Null text yields a null prompt."""
    return custom_prompt(text, src, trg, DEFAULT_TEMPLATE)


def custom_prompt(
    text: Column, src: str | Column, trg: str | Column, template: Template
) -> Column:
    """Render a prompt from a custom template. Null text yields a null prompt.

    The template is a string with the placeholders {text}, {src} and {trg}, a column of such
    strings, or a Python function of those three values. Placeholders are expanded only in the
    template, never in substituted values. String and column templates are evaluated in the JVM;
    a function incurs the overhead of a Python UDF.
    """
    src, trg = F.lit(src), F.lit(trg)
    if isinstance(template, Column):
        return join_prompt_parts(build_prompt_parts(template, src, trg), text)
    if callable(template):
        return _make_template_udf(template)(text, src, trg)
    if "{text}" not in template:
        raise ValueError("A prompt template needs the placeholder {text}.")
    values = {"{text}": text, "{src}": src, "{trg}": trg}
    parts = PLACEHOLDER.split(template)
    return F.concat(*(F.lit(values.get(part, part)) for part in parts if part))


def build_prompt_parts(body: Column, src: Column, trg: Column) -> Column:
    """Split a template on its {text} placeholders and substitute the languages into each part.

    The parts do not depend on the text, so they can be built once per request and joined to rows.
    """

    def substitute_languages(part: Column) -> Column:
        fragments = F.split(part, r"\{src\}")
        substituted = F.transform(
            fragments, lambda x: F.replace(x, F.lit("{trg}"), trg)
        )
        return join_prompt_parts(substituted, src)

    return F.transform(F.split(body, r"\{text\}"), substitute_languages)


def join_prompt_parts(parts: Column, text: Column) -> Column:
    """Concatenate the prompt parts with `text` as the separator."""
    return F.call_function("array_join", parts, text)


def _make_template_udf(
    template: Callable[[str, str, str], str],
) -> Callable[..., Column]:
    prepare_workers(SparkSession.active())

    @F.arrow_udf("string")
    def prompt(
        texts: pa.Array, src_languages: pa.Array, trg_languages: pa.Array
    ) -> pa.Array:
        rows = zip(
            texts.to_pylist(), src_languages.to_pylist(), trg_languages.to_pylist()
        )
        prompts = [
            None if text is None else template(text, src, trg)
            for text, src, trg in rows
        ]
        return pa.array(prompts, pa.string())

    return prompt
